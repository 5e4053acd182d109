"""Prepare a training corpus from raw documents, one written stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertext.llm.decontamination import contaminated, question_and_answer
from tickertext.llm.grading import graded
from tickertext.llm.mixing import mixed_texts
from tickertext.llm.near_duplicates import near_duplicate_groups
from tickertext.llm.queries import BEST_GRADE, MIX_SHARE, SOURCE_WEIGHTS, rated_grader, table
from tickertext.llm.site_lines import without_site_lines
from tickertext.llm.tables import set_aside
from tickertext.session import written


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that more likely than not deserve the best grade.

    Null and empty texts are judged like texts of unknown words. If no labelled document has the best grade, nothing
    tells good documents from others, and all stay.
    """
    model = rated_grader(docs, table(spark, sf_dir, "labels"))
    if len(model.thresholds) < BEST_GRADE:
        return docs
    inner = set_aside(docs, "own")  # no column can clash with those of the grades
    good = graded(inner, model, BEST_GRADE, f"own_{docs.columns.index('text')}").where("tail_probability >= 0.5")
    return good.select(*inner.columns).toDF(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the lines that a source repeats; every document stays."""
    return without_site_lines(docs).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates.

    Rows that repeat both id and text are one document; of those, and of groups, one row stays. Documents
    without an id, and those without words, all stay.
    """
    copies = near_duplicate_groups(docs).where(~F.col("kept")).select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    # Only texts of repeated ids have to move.
    repeated = written(kept.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    again = kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).union(again)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark item."""
    leaks = contaminated(docs, question_and_answer(table(spark, sf_dir, "benchmark"))).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their weights: a row per pass over a document."""
    return mixed_texts(docs, SOURCE_WEIGHTS, share=MIX_SHARE)


STAGES = [
    ("quality", keep_good),
    ("repeated lines", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each reads what the one before it wrote."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
