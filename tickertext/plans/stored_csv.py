"""CSV files kept record by record: split into fields, typed tables, a quarantine and statistics.

The table ``csv_files`` holds one row per record (``folder``, ``file_name``, ``record_no``, ``record``),
so every record is judged on its own, and files of any size are read in parallel. Record 1 is a header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertext.functions.dates import parse_iso_date, utc_day
from tickertext.session import scratch_path, written
from tickertext.sources.csv_files import STORED_COLUMNS, stored_time, stored_values
from tickertext.sources.tables import table_path

INTEGER = r"^[+-]?[0-9]+$"
# Post columns that the statistics add up.
NUMBERS = ["ups", "downs", "score", "num_comments"]


def csv_fields(record: Column) -> Column:
    """The fields of one CSV record, or null if a quote is unclosed or stands in the wrong place.

    Cut at its quotes, a record alternates between pieces outside and inside of quotes. An empty piece
    between two quoted ones is a doubled quote; any other outer piece must have a comma next to each quote.
    """
    # Commas outside quotes become a mark that no field can hold, as each \u0001 of a field gains a \u0002.
    pieces = F.split(F.replace(record, F.lit("\u0001"), F.lit("\u0001\u0002")), '"')
    last = F.size(pieces) - 1
    outside = F.filter(pieces, lambda p, i: i % 2 == 0)
    misplaced = F.exists(F.transform(outside, lambda p, i: (p != "") & (
        ((i > 0) & ~p.startswith(",")) | ((i * 2 < last) & ~p.endswith(",")))), lambda wrong: wrong)
    plain = F.transform(pieces, lambda p, i: F.when(i % 2 == 1, p).when((p == "") & (i > 0) & (i < last), '"')
                        .otherwise(F.replace(p, F.lit(","), F.lit("\u0001\u0003"))))
    fields = F.transform(F.split(F.array_join(plain, ""), "\u0001\u0003"), lambda f: F.replace(f, F.lit("\u0001\u0002"), F.lit("\u0001")))
    return F.when(~F.contains(record, F.lit('"')), F.split(record, ",")).when((last % 2 == 0) & ~misplaced, fields)


def _field(folder: str, name: str) -> Column:
    return F.get("fields", F.lit([c for c, _ in STORED_COLUMNS[folder]].index(name)))


def _post_day() -> Column:
    return utc_day(stored_time("posts", _field("posts", "created")))


def _day() -> Column:
    """The UTC day a good record belongs to; null for a time that is not written as its files do, or impossible."""
    return (F.when(F.col("folder") == "feeds", utc_day(stored_time("feeds", _field("feeds", "date"))))
            .when(F.col("folder") == "posts", _post_day())
            .when(F.col("folder") == "comments", utc_day(stored_time("comments", _field("comments", "created"))))
            .when(F.col("folder") == "indices", parse_iso_date(_field("indices", "date"))))


def split_records(records: DataFrame) -> DataFrame:
    """Adds ``fields`` and ``reason``: null for a good record, else 'quotes' or 'fields' (a wrong number of them)."""
    expected = F.coalesce(*[F.when(F.col("folder") == f, len(c)) for f, c in STORED_COLUMNS.items()])
    return records.withColumn("fields", csv_fields(F.col("record"))).withColumn(
        "reason", F.when(F.col("fields").isNull(), "quotes").when(~F.size("fields").eqNullSafe(expected), "fields"))


def _records(spark: SparkSession, base: str) -> DataFrame:
    return split_records(spark.read.schema("folder string, file_name string, record_no long, record string")
                         .parquet(table_path(base, "csv_files")))


def _split_once(records: DataFrame, name: str) -> DataFrame:
    """Write split records, so that no later step splits them again; only bad ones keep their text."""
    return written(records.withColumn("record", F.when(F.col("reason").isNotNull(), F.col("record"))), name)


def typed_table(records: DataFrame, folder: str) -> DataFrame:
    """Good records of one folder with its columns; a value that does not fit its type, and N/A in feeds, is null."""
    return (records.where((F.col("folder") == folder) & (F.col("record_no") > 1) & F.col("reason").isNull())
            .select("file_name", "record_no", *stored_values(folder, lambda i: F.get("fields", F.lit(i)))))


def file_report(records: DataFrame) -> DataFrame:
    """Per file: data records, good and bad ones, and the first and last day of the good ones."""
    data, good = F.col("record_no") > 1, (F.col("record_no") > 1) & F.col("reason").isNull()
    return records.select("folder", "file_name", data.alias("data"), good.alias("good"), F.when(good, _day()).alias("day")).groupBy(
        "folder", "file_name").agg(
        F.count_if("data").alias("records"), F.count_if("good").alias("good"),
        F.count_if(F.col("data") & ~F.col("good")).alias("bad"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"))


def _quarantine(bad: DataFrame, output: str) -> None:
    bad.select("folder", "file_name", "record_no", "record", "reason").write.parquet(f"{output}/quarantine")


def run_csv_collection_load(spark: SparkSession, input_dir: str, output: str) -> DataFrame:
    """Load stored CSV files: one typed table per folder, the bad records, and a report per file."""
    records = _split_once(_records(spark, input_dir), "csv-records")
    for folder in STORED_COLUMNS:
        typed_table(records, folder).write.parquet(f"{output}/{folder}")
    _quarantine(records.where("record_no > 1 and reason is not null"), output)
    file_report(records).write.parquet(f"{output}/result")
    return spark.read.parquet(f"{output}/result")


def post_records(records: DataFrame) -> DataFrame:
    """Data records of post files with what the statistics need; ``reason`` also names unusable numbers and times."""
    number = lambda c: F.when(c.rlike(INTEGER), c.try_cast("long"))
    posts = (records.where("folder = 'posts' and record_no > 1")
             .select("folder", "file_name", "record_no", "record", "reason", _post_day().alias("day"),
                     _field("posts", "author").alias("author"), _field("posts", "domain").alias("domain"),
                     *[number(_field("posts", c)).alias(c) for c in NUMBERS]))
    return posts.withColumn("reason", F.coalesce("reason", *[F.when(F.col(c).isNull(), c) for c in NUMBERS],
                                                 F.when(F.col("day").isNull(), "created")))


def post_record_stats(posts: DataFrame) -> DataFrame:
    """Posts and their totals per day, author and domain, and one row that counts the bad records."""
    key = lambda dimension, c: F.struct(F.lit(dimension).alias("dimension"), c.alias("key"))
    keys = F.array(key("day", F.date_format("day", "yyyy/MM/dd")), key("author", F.col("author")), key("domain", F.col("domain")))
    good = (posts.where("reason is null").select(F.explode(keys).alias("k"), *NUMBERS).groupBy("k.dimension", "k.key")
            .agg(F.count("*").alias("posts"), *[F.sum(c).alias(c) for c in NUMBERS]).withColumnRenamed("num_comments", "comments"))
    none = F.lit(None).cast("long")
    bad = posts.agg(F.count("reason").alias("posts")).select(
        F.lit("bad").alias("dimension"), F.lit("").alias("key"), "posts", *[none.alias(c) for c in ("ups", "downs", "score", "comments")])
    return good.union(bad)


def run_post_csv_stats(spark: SparkSession, input_dir: str, output: str) -> DataFrame:
    """Post statistics from stored post files: a CSV section with a header per dimension, and the bad records."""
    posts = _split_once(post_records(_records(spark, input_dir)), "post-records")
    _quarantine(posts.where("reason is not null"), output)
    post_record_stats(posts).write.parquet(f"{output}/result")
    result = spark.read.parquet(f"{output}/result")
    (result.where("dimension <> 'bad'").repartition("dimension", "key").sortWithinPartitions("dimension", "key")
     .write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).partitionBy("dimension").csv(f"{output}/sections"))
    return result


def csv_collection_load(spark: SparkSession, input_dir: str) -> DataFrame:
    return run_csv_collection_load(spark, input_dir, scratch_path(spark, "csv-collection"))


def post_csv_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    return run_post_csv_stats(spark, input_dir, scratch_path(spark, "post-csv-stats"))
