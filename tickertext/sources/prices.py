"""Price snapshot documents and stock-index rows as (series, date, value) points.

A snapshot document holds one whole price history either as a ``bpi`` map from date text to price
(layout ``map``) or as ``data``, an array of rows ``[date, p1, ..., p6]`` with the used price at
position 6 (layout ``rows``). Documents are exploded in place; only the small table of "latest
document per series" is shuffled and then broadcast back after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertext.functions.dates import parse_iso_date
from tickertext.operators.lookup import bounded_broadcast

# A plain decimal number such as '1038.82', '-3', '.5'.
DECIMAL_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
ROWS_VALUE_POS = 6


def decimal_number(c) -> F.Column:
    """The text as a double when it is a plain decimal number, else null."""
    return F.when(c.rlike(DECIMAL_NUMBER), c.try_cast("double"))


def map_points(docs: DataFrame) -> DataFrame:
    """One row per ``bpi`` entry of every ``map`` document: doc_id, series, date_text, date, value."""
    m = docs.filter(F.col("layout") == "map").select("doc_id", "series", F.explode("bpi").alias("date_text", "value"))
    return m.select("doc_id", "series", "date_text", parse_iso_date("date_text").alias("date"), "value")


def row_points(docs: DataFrame, value_pos: int = ROWS_VALUE_POS) -> DataFrame:
    """One row per inner list of every ``rows`` document: doc_id, series, row_no, date_text, date, value."""
    r = docs.filter(F.col("layout") == "rows").select("doc_id", "series", F.posexplode("data").alias("_pos", "_row"))
    date_text = F.get(F.col("_row"), 0)
    return r.select("doc_id", "series", (F.col("_pos") + 1).cast("int").alias("row_no"),
                    date_text.alias("date_text"), parse_iso_date(date_text).alias("date"),
                    decimal_number(F.get(F.col("_row"), value_pos)).alias("value"))


def snapshot_points(docs: DataFrame, value_pos: int = ROWS_VALUE_POS) -> DataFrame:
    """Valid points of every document in either layout: doc_id, series, date, value.

    Both layouts are turned into one array of (date text, value) per document and exploded in a
    single pass. Only valid 'yyyy-MM-dd' dates count; a date listed twice in a document keeps its
    largest value; a null value is kept (callers drop it where needed).
    """
    from_map = F.transform(F.map_entries("bpi"), lambda e: F.struct(
        e["key"].alias("date_text"), e["value"].alias("value")))
    from_rows = F.transform("data", lambda r: F.struct(
        F.get(r, 0).alias("date_text"), decimal_number(F.get(r, value_pos)).alias("value")))
    entries = F.when(F.col("layout") == "map", from_map).when(F.col("layout") == "rows", from_rows)
    pts = docs.select("doc_id", "series", F.explode(entries).alias("_e"))
    pts = pts.select("doc_id", "series", parse_iso_date(F.col("_e.date_text")).alias("date"), F.col("_e.value").alias("value"))
    pts = pts.filter(F.col("date").isNotNull())
    return pts.groupBy("doc_id", "series", "date").agg(F.max("value").alias("value"))


def ranked_snapshots(docs: DataFrame) -> DataFrame:
    """series, doc_id, fetched_at and ``recency`` (1 = latest: greatest fetched_at, then doc_id).

    The window holds one small row per snapshot of a series (snapshots per series are few).
    """
    w = Window.partitionBy("series").orderBy(F.col("fetched_at").desc(), F.col("doc_id").desc())
    return docs.select("series", "doc_id", "fetched_at").withColumn("recency", F.row_number().over(w))


def latest_doc_ids(docs: DataFrame) -> DataFrame:
    """doc_id of the latest snapshot of each series (greatest fetched_at, ties greatest doc_id)."""
    best = F.max(F.struct("fetched_at", "doc_id")).alias("_best")
    return docs.groupBy("series").agg(best).select(F.col("_best.doc_id").alias("doc_id"))


def latest_docs(docs: DataFrame) -> DataFrame:
    """The latest snapshot document of each series."""
    return docs.join(bounded_broadcast(latest_doc_ids(docs)), "doc_id", "left_semi")


def latest_price_points(docs: DataFrame, series=None) -> DataFrame:
    """series, date, value from each series' latest snapshot; valid dates, non-null values."""
    if series is not None:
        names = [series] if isinstance(series, str) else list(series)
        docs = docs.filter(F.col("series").isin(names))
    pts = snapshot_points(latest_docs(docs)).filter(F.col("value").isNotNull())
    return pts.select("series", "date", "value")


def index_points(quotes: DataFrame) -> DataFrame:
    """series = file name, date = valid trade_date, value = largest non-null ``last`` of the date."""
    q = quotes.select(F.col("file_name").alias("series"), parse_iso_date("trade_date").alias("date"),
                      F.col("last").alias("value"))
    q = q.filter(F.col("date").isNotNull() & F.col("value").isNotNull())
    return q.groupBy("series", "date").agg(F.max("value").alias("value"))


def sort_series(points: DataFrame, series: str = "series", date: str = "date") -> DataFrame:
    """Points ordered by series, then date (a range-partitioned global sort)."""
    return points.orderBy(series, date)


# Layouts of a saved snapshot document: {"bpi": {date: price}} or
# {"dataset": {"column_names": [...], "data": [[date, p1, ..., p6], ...]}}.
SNAPSHOT_DOCUMENT = "bpi map<string,double>, dataset struct<column_names: array<string>, data: array<array<string>>>"


def read_snapshot_documents(spark, path: str) -> DataFrame:
    """Saved snapshot documents (one JSON document per line, in ``series=<name>`` folders) in the
    shape of the ``price_docs`` table: series, layout, bpi, column_names, data.

    Each document gets a ``doc_id`` that is unique within the read (not stable across reads).
    """
    raw = spark.read.schema(SNAPSHOT_DOCUMENT + ", series string").json(path)
    layout = F.when(F.col("bpi").isNotNull(), F.lit("map")).otherwise(F.lit("rows"))
    return raw.select(F.monotonically_increasing_id().alias("doc_id"), "series", layout.alias("layout"),
                      "bpi", F.col("dataset.column_names").alias("column_names"), F.col("dataset.data").alias("data"))


def clip_series(points: DataFrame, start=None, end=None, date: str = "date") -> DataFrame:
    """Keep points with ``start <= date`` and, if given, ``date <= end`` (ISO date strings or dates)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(date) >= F.lit(str(start)).cast("date"))
    if end is not None:
        cond = cond & (F.col(date) <= F.lit(str(end)).cast("date"))
    return points.filter(cond)
