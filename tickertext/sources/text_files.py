"""Plain-text inputs and outputs: ranked term lists, sentiment lines, date lists, line files.

Ordered outputs are written from a globally sorted DataFrame: Spark range-partitions the rows, so
the part files, taken in name order, hold the lines in order without funnelling them through one
task. Reading them back recovers each line's position from the file name, the block offset and
the row order inside the block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertext.operators.ranking import rank_rows


# Characters of a term that would break its line, and what is written for them.
ESCAPES = {"\\": "\\\\", "\n": "\\n", "\r": "\\r"}


def read_lines(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Every line of the text files under ``path`` as column ``line``."""
    return spark.read.option("recursiveFileLookup", str(recursive).lower()).text(path).withColumnRenamed("value", "line")


def read_lines_in_order(spark: SparkSession, path: str, name: str = "line_no") -> DataFrame:
    """``line`` and its 1-based position across the part files of ``path`` in name order."""
    df = read_lines(spark, path, recursive=False).select(
        "line", F.col("_metadata.file_name").alias("_f"),
        F.col("_metadata.file_block_start").alias("_b"), F.monotonically_increasing_id().alias("_m"))
    return rank_rows(df, ["_f", "_b", "_m"], name).drop("_f", "_b", "_m")


def write_ordered_lines(df: DataFrame, line, order, path: str) -> None:
    """Write one text line per row, ``line`` expression, in ``order`` across the part files."""
    df.orderBy(*order).select(line.alias("value")).write.text(path)


def write_counts(df: DataFrame, path: str, term: str = "term", value: str = "n", order=None) -> None:
    """'term<TAB>value' lines, no header or quoting, in ``order`` (default: rank).

    Backslashes and line breaks inside a term are written as ``\\\\``, ``\\n`` and ``\\r``, so every term
    has one line.
    """
    order = order or [F.col("rank")]
    text = F.col(term)
    for plain, escape in ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(escape))
    write_ordered_lines(df, F.concat_ws("\t", text, F.col(value).cast("string")), order, path)


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """term, n, rank from 'term<TAB>n' lines; rank is the line position. A term may hold tabs itself."""
    lines = read_lines_in_order(spark, path, "rank")
    count = F.substring_index("line", "\t", -1)
    text = F.substr("line", F.lit(1), F.char_length("line") - F.char_length(count) - 1)
    # A doubled backslash is set apart first, as what follows it is no escape.
    parts = F.transform(F.split(text, r"\\\\"), lambda part: F.replace(
        F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return lines.select(F.array_join(parts, "\\").alias("term"), count.cast("long").alias("n"), "rank")


def write_sentiment(df: DataFrame, path: str) -> None:
    """'tag<TAB>[score,0]' lines in ascending tag order."""
    line = F.format_string("%s\t[%d,0]", F.col("tag"), F.col("score"))
    write_ordered_lines(df, line, [F.col("tag")], path)


def write_date_lists(df: DataFrame, path: str) -> None:
    """One folder per direction (``direction=rising``, ``direction=falling``), one date per line, ascending."""
    (df.select("direction", F.date_format("date", "yyyy-MM-dd").alias("value"))
     .repartition("direction").sortWithinPartitions("direction", "value")
     .write.partitionBy("direction").text(path))
