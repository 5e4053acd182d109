"""Price snapshot and stock-index queries: points, smoothing, trend days, runs and revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertext.functions.dates import parse_iso_date
from tickertext.operators import smoothing as SG
from tickertext.operators.lookup import bounded_broadcast
from tickertext.operators.regimes import growth_regimes
from tickertext.sources import prices as P
from tickertext.sources.tables import read_table

COIN = "coin_close"
METAL = "metal_fix"
COIN_START = "2010-07-17"
INDEX_GROUP = ["north_exchange.csv", "east_composite.csv", "harbor_50.csv", "delta_industrials.csv", "summit_tech.csv"]


def _docs(spark, base):
    return read_table(spark, base, "price_docs")


def coin_price_points(spark: SparkSession, base: str) -> DataFrame:
    """One row per bpi entry of every map-layout snapshot (all snapshots)."""
    return P.map_points(_docs(spark, base))


def metal_price_points(spark: SparkSession, base: str) -> DataFrame:
    """One row per inner row of every rows-layout snapshot: date element 0, price element 6."""
    return P.row_points(_docs(spark, base))


def latest_price_points(spark: SparkSession, base: str) -> DataFrame:
    """series, date, value from each series' latest snapshot."""
    return P.latest_price_points(_docs(spark, base))


def clipped_price_series(spark: SparkSession, base: str, start=COIN_START, end=None) -> DataFrame:
    """Latest points of each series with start <= date (<= end when given)."""
    return P.clip_series(latest_price_points(spark, base), start, end)


def smoothed_prices(spark: SparkSession, base: str, window: int = 51, order: int = 3) -> DataFrame:
    """series, date, value, smooth (Savitzky-Golay, edge-padded) for every series."""
    return SG.smooth(latest_price_points(spark, base), window, order).select("series", "date", "value", "smooth")


def price_derivative(spark: SparkSession, base: str, window: int = 51, order: int = 3) -> DataFrame:
    """series, date, derivative: slope of the same local cubic fit, one point per time unit."""
    return SG.derivative(latest_price_points(spark, base), window, order, 1).select("series", "date", "derivative")


def coin_points(spark: SparkSession, base: str, series: str = COIN, start: str = COIN_START) -> DataFrame:
    """The latest snapshot of ``series`` from ``start`` on, as (series, date, value)."""
    return P.clip_series(P.latest_price_points(_docs(spark, base), series), start)


def price_trend_dates(spark: SparkSession, base: str, series: str = COIN, start: str = COIN_START,
                      invert: bool = False) -> DataFrame:
    """date, direction, weight: rising (+1) and falling (-1) days of the smoothed series."""
    t = SG.trend_days(coin_points(spark, base, series, start), invert=invert)
    return t.select("date", "direction", "weight")


def all_series_points(spark: SparkSession, base: str) -> DataFrame:
    """Latest price points of every snapshot series plus every stock-index file."""
    idx = P.index_points(read_table(spark, base, "index_quotes"))
    return latest_price_points(spark, base).unionByName(idx)


def trend_days_all_series(spark: SparkSession, base: str) -> DataFrame:
    """series, date, direction, weight for every price and index series."""
    return SG.trend_days(all_series_points(spark, base))


def trend_runs(spark: SparkSession, base: str) -> DataFrame:
    """series, run_start, run_end, direction, points: maximal runs of one direction."""
    return SG.trend_runs(all_series_points(spark, base))


def snapshot_revisions(spark: SparkSession, base: str) -> DataFrame:
    """series, date, old_value, new_value where the two latest snapshots of a series differ."""
    docs = _docs(spark, base)
    ranked = P.ranked_snapshots(docs).filter(F.col("recency") <= 2)
    # One small row per document: checked and broadcast, so the heavy documents are not shuffled.
    two = docs.join(bounded_broadcast(ranked.select("doc_id", "recency")), "doc_id", "inner")
    multi = ranked.filter(F.col("recency") == 2).select("series")
    pts = P.snapshot_points(two).join(ranked.select("doc_id", "recency"), "doc_id").join(multi, "series", "left_semi")
    old = pts.filter(F.col("recency") == 2).select("series", "date", F.col("value").alias("old_value"), F.lit(True).alias("_o"))
    new = pts.filter(F.col("recency") == 1).select("series", "date", F.col("value").alias("new_value"), F.lit(True).alias("_n"))
    j = old.join(new, ["series", "date"], "full")
    differs = F.col("_o").isNull() | F.col("_n").isNull() | ~F.col("old_value").eqNullSafe(F.col("new_value"))
    return j.filter(differs).select("series", "date", "old_value", "new_value")


def price_regimes(spark: SparkSession, base: str) -> DataFrame:
    """Periods of steady growth or decline in every price series."""
    return growth_regimes(latest_price_points(spark, base))


def index_panel(spark: SparkSession, base: str) -> DataFrame:
    """series (file name), date, value (CSV position 7) for every index file, long form."""
    return P.index_points(read_table(spark, base, "index_quotes"))


def index_panel_wide(spark: SparkSession, base: str, group=tuple(INDEX_GROUP)) -> DataFrame:
    """date and one column per index file of ``group`` (named without '.csv')."""
    files = list(group)
    pts = index_panel(spark, base).filter(F.col("series").isin(files))
    wide = pts.groupBy("date").pivot("series", files).agg(F.max("value"))
    return wide.select("date", *[F.col(f"`{f}`").alias(f[:-4] if f.endswith(".csv") else f) for f in files])


def coin_metal_comparison(spark: SparkSession, base: str, coin: str = COIN, metal: str = METAL) -> DataFrame:
    """date, coin_value, metal_value: both latest snapshots on one date axis (full outer)."""
    docs = _docs(spark, base)
    pts = P.latest_price_points(docs, [coin, metal])
    wide = pts.groupBy("date").pivot("series", [coin, metal]).agg(F.max("value"))
    return wide.select("date", F.col(coin).alias("coin_value"), F.col(metal).alias("metal_value"))


def price_snapshot_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per series, its latest snapshot: layout, doc_id, number of points and first/last valid date."""
    latest = P.latest_docs(_docs(spark, base))
    keys = F.when(F.col("layout") == "map", F.map_keys("bpi")).otherwise(
        F.transform("data", lambda r: F.get(r, 0)))
    dates = F.filter(F.transform(keys, lambda k: parse_iso_date(k)), lambda d: d.isNotNull())
    points = F.when(F.col("layout") == "map", F.size("bpi")).otherwise(F.size("data"))
    return latest.select("series", "layout", "doc_id", F.coalesce(points, F.lit(0)).cast("long").alias("points"),
                         F.array_min(dates).alias("first_date"), F.array_max(dates).alias("last_date"))


# --- DuckDB statements of the same results. ---

_VALID_DATE = "CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
_DECIMAL = "CASE WHEN regexp_matches({c}, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST({c} AS DOUBLE) END"

COIN_PRICE_POINTS_SQL = f"""
WITH e AS (SELECT doc_id, series, unnest(map_keys(bpi)) AS date_text, unnest(map_values(bpi)) AS value
           FROM price_docs WHERE layout = 'map')
SELECT doc_id, series, date_text, {_VALID_DATE.format(c='date_text')} AS date, value FROM e
"""

METAL_PRICE_POINTS_SQL = f"""
WITH e AS (SELECT doc_id, series, CAST(generate_subscripts(data, 1) AS INTEGER) AS row_no, unnest(data) AS r
           FROM price_docs WHERE layout = 'rows')
SELECT doc_id, series, row_no, r[1] AS date_text, {_VALID_DATE.format(c='r[1]')} AS date,
       {_DECIMAL.format(c='r[7]')} AS value FROM e
"""

_DOC_POINTS = f"""
SELECT doc_id, series, date, max(value) AS value FROM (
  SELECT doc_id, series, date, value FROM ({COIN_PRICE_POINTS_SQL})
  UNION ALL SELECT doc_id, series, date, value FROM ({METAL_PRICE_POINTS_SQL})
) WHERE date IS NOT NULL GROUP BY 1, 2, 3
"""

_RANKED_DOCS = "SELECT doc_id, series, row_number() OVER (PARTITION BY series ORDER BY fetched_at DESC, doc_id DESC) AS recency FROM price_docs"

LATEST_PRICE_POINTS_SQL = f"""
SELECT p.series, p.date, p.value FROM ({_DOC_POINTS}) p JOIN ({_RANKED_DOCS}) r USING (doc_id)
WHERE r.recency = 1 AND p.value IS NOT NULL
"""

CLIPPED_PRICE_SERIES_SQL = f"SELECT * FROM ({LATEST_PRICE_POINTS_SQL}) WHERE date >= DATE '2010-07-17'"

INDEX_PANEL_SQL = f"""
SELECT file_name AS series, {_VALID_DATE.format(c='trade_date')} AS date, max(last) AS value FROM index_quotes
WHERE last IS NOT NULL AND {_VALID_DATE.format(c='trade_date')} IS NOT NULL GROUP BY 1, 2
"""


def _smooth_sql(points_sql: str) -> str:
    # Exact numerators on integer micro-units: weights (1949 - 5k^2), denominator 44149.
    terms = " + ".join(f"({1949 - 5 * k * k}) * lead(v, {k}) OVER w" if k >= 0 else
                       f"({1949 - 5 * k * k}) * lag(v, {-k}) OVER w" for k in range(-25, 26))
    return f"""
WITH pts AS ({points_sql}),
n AS (SELECT series, date, value, CAST(round(value * 1000000) AS HUGEINT) AS y,
             row_number() OVER (PARTITION BY series ORDER BY date) - 1 AS i,
             count(*) OVER (PARTITION BY series) AS n,
             first_value(CAST(round(value * 1000000) AS HUGEINT)) OVER (PARTITION BY series ORDER BY date) AS y0,
             last_value(CAST(round(value * 1000000) AS HUGEINT)) OVER (PARTITION BY series ORDER BY date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS yl FROM pts),
pad AS (SELECT series, date, value, i AS p, y AS v, n, true AS real FROM n
        UNION ALL SELECT series, NULL, NULL, -i, y0 - abs(y - y0), n, false FROM n WHERE i BETWEEN 1 AND 25
        UNION ALL SELECT series, NULL, NULL, 2 * (n - 1) - i, yl + abs(y - yl), n, false FROM n WHERE i BETWEEN n - 26 AND n - 2),
s AS (SELECT series, date, value, p, n, real, CASE WHEN n > 25 THEN {terms} END AS num
      FROM pad WINDOW w AS (PARTITION BY series ORDER BY p))
SELECT series, date, value, p, num FROM s WHERE real
"""


SMOOTHED_PRICES_SQL = f"""
SELECT series, date, value, CAST(num AS DOUBLE) / 44149 / 1000000 AS smooth FROM ({_smooth_sql(LATEST_PRICE_POINTS_SQL)})
"""


def _trend_sql(points_sql: str) -> str:
    return f"""
WITH s AS ({_smooth_sql(points_sql)}),
l AS (SELECT series, date, sign(num - lag(num) OVER (PARTITION BY series ORDER BY p)) AS sg, p FROM s)
SELECT series, date, CASE WHEN sg > 0 THEN 'rising' ELSE 'falling' END AS direction, CAST(sg AS INTEGER) AS weight, p
FROM l WHERE sg <> 0
"""


PRICE_TREND_DATES_SQL = f"""
SELECT date, direction, weight FROM ({_trend_sql(LATEST_PRICE_POINTS_SQL.replace('WHERE r.recency = 1', "WHERE p.series = 'coin_close' AND p.date >= DATE '2010-07-17' AND r.recency = 1"))})
"""

_ALL_SERIES = f"SELECT series, date, value FROM ({LATEST_PRICE_POINTS_SQL}) UNION ALL SELECT series, date, value FROM ({INDEX_PANEL_SQL})"

TREND_DAYS_ALL_SERIES_SQL = f"SELECT series, date, direction, weight FROM ({_trend_sql(_ALL_SERIES)})"

TREND_RUNS_SQL = f"""
WITH t AS ({_trend_sql(_ALL_SERIES)}),
g AS (SELECT *, p - row_number() OVER (PARTITION BY series, direction ORDER BY p) AS grp FROM t)
SELECT series, min(date) AS run_start, max(date) AS run_end, direction, CAST(count(*) AS INTEGER) AS points
FROM g GROUP BY series, direction, grp
"""

SNAPSHOT_REVISIONS_SQL = f"""
WITH r AS ({_RANKED_DOCS}),
m AS (SELECT series FROM r WHERE recency = 2),
p AS (SELECT d.series, d.date, d.value, r.recency FROM ({_DOC_POINTS}) d JOIN r USING (doc_id)
      WHERE r.recency <= 2 AND d.series IN (SELECT series FROM m)),
o AS (SELECT * FROM p WHERE recency = 2), nw AS (SELECT * FROM p WHERE recency = 1)
SELECT coalesce(o.series, nw.series) AS series, coalesce(o.date, nw.date) AS date, o.value AS old_value, nw.value AS new_value
FROM o FULL OUTER JOIN nw ON o.series = nw.series AND o.date = nw.date
WHERE o.date IS NULL OR nw.date IS NULL OR o.value IS DISTINCT FROM nw.value
"""

INDEX_PANEL_WIDE_SQL = f"""
SELECT date,
  max(value) FILTER (WHERE series = 'north_exchange.csv') AS north_exchange,
  max(value) FILTER (WHERE series = 'east_composite.csv') AS east_composite,
  max(value) FILTER (WHERE series = 'harbor_50.csv') AS harbor_50,
  max(value) FILTER (WHERE series = 'delta_industrials.csv') AS delta_industrials,
  max(value) FILTER (WHERE series = 'summit_tech.csv') AS summit_tech
FROM ({INDEX_PANEL_SQL}) WHERE series IN ('north_exchange.csv', 'east_composite.csv', 'harbor_50.csv', 'delta_industrials.csv', 'summit_tech.csv')
GROUP BY date
"""

COIN_METAL_COMPARISON_SQL = f"""
SELECT date, max(value) FILTER (WHERE series = 'coin_close') AS coin_value, max(value) FILTER (WHERE series = 'metal_fix') AS metal_value
FROM ({LATEST_PRICE_POINTS_SQL}) WHERE series IN ('coin_close', 'metal_fix') GROUP BY date
"""

PRICE_SNAPSHOT_SUMMARY_SQL = f"""
WITH l AS (SELECT d.* FROM price_docs d JOIN ({_RANKED_DOCS}) r USING (doc_id) WHERE r.recency = 1),
k AS (SELECT doc_id, unnest(CASE WHEN layout = 'map' THEN map_keys(bpi) ELSE list_transform(data, lambda x: x[1]) END) AS key FROM l),
dd AS (SELECT doc_id, min({_VALID_DATE.format(c='key')}) AS first_date, max({_VALID_DATE.format(c='key')}) AS last_date FROM k GROUP BY doc_id)
SELECT l.series, l.layout, l.doc_id, CAST(coalesce(CASE WHEN layout = 'map' THEN cardinality(bpi) ELSE len(data) END, 0) AS BIGINT) AS points,
       dd.first_date, dd.last_date
FROM l LEFT JOIN dd USING (doc_id)
"""
