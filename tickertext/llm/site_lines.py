"""Remove lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertext.llm.tables import restored, set_aside

MAX_SHARE = 0.05


def _trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r\x0b\x0c"))


def _line_hash(line: Column) -> Column:
    return F.xxhash64(_trimmed(line))


def repeated_lines(pages: DataFrame, max_share: float = MAX_SHARE) -> DataFrame:
    """Per ``host``: hashes of the lines that more than ``max_share`` of the other pages share with a page.

    ``pages`` has columns ``host`` and ``text``, one row per page. Pages with the same lines count as one,
    so that a page stored several times does not lose its own text. A host has at most its mean number
    of lines per page divided by ``max_share`` of them.
    """
    filled = F.filter(F.split("text", "\n"), lambda line: _trimmed(line) != "")
    pages = pages.select(F.struct("host").alias("site"), F.array_distinct(F.transform(filled, _line_hash)).alias("lines")).distinct()
    totals = pages.groupBy("site").agg(F.count("*").alias("pages"))
    lines = pages.select("site", F.explode("lines").alias("line"))
    counts = lines.groupBy("site", "line").agg(F.count("*").alias("with_line")).where("with_line > 1")
    return (counts.join(totals, "site").where(F.col("with_line") - 1 > max_share * (F.col("pages") - 1))
            .groupBy("site").agg(F.collect_set("line").alias("repeated")))


def without_site_lines(docs: DataFrame, host_column: str = "source", text_column: str = "text",
                       max_share: float = MAX_SHARE) -> DataFrame:
    """The documents without their site's repeated lines, with ``n_lines`` and ``n_dropped``.

    Lines are compared without surrounding white space; lines of white space always stay. Every document stays, with
    an empty text if all its lines go. A null text stays null with no lines; a null host is a host.
    Every row gives one row, repeated or not. Columns named like a result are replaced.
    """
    inner = set_aside(docs)
    names = {c: f"input_{i}" for i, c in enumerate(docs.columns)}
    inner = inner.withColumn("host", F.col(names[host_column])).withColumn("text", F.col(names[text_column]))
    found = repeated_lines(inner.select("host", "text"), max_share)
    rows = inner.withColumn("site", F.struct("host")).join(found, "site", "left")
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line: (_trimmed(line) == "") | ~F.array_contains("repeated", _line_hash(line)))
    rows = rows.withColumn("kept", F.when(F.col("repeated").isNull(), lines).otherwise(kept))
    count = lambda c: F.when(F.col("text").isNull(), 0).otherwise(F.size(c))
    rows = (rows.withColumn("n_lines", count(lines)).withColumn("n_dropped", F.col("n_lines") - count(F.col("kept")))
            .withColumn("text", F.when(F.col("n_dropped") == 0, F.col("text")).otherwise(F.array_join("kept", "\n"))))
    if text_column != "text":
        rows = rows.withColumnRenamed("text", text_column)
    out = restored(rows, docs, [text_column, "n_lines", "n_dropped"])
    return out.select(*docs.columns, *[c for c in ("n_lines", "n_dropped") if c not in docs.columns])
