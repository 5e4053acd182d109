"""Stages of the corpus pipeline on small tables with odd rows."""

import corpus_pipeline as P
from tickertext.llm.queries import table
from tickertext.session import scratch_path

DOCS = "doc_id long, source string, text string, expected_grade string"


def saved(spark, labels):
    """A folder with made-up documents, some of them repeated, null or empty, and these labels."""
    good = [" ".join(f"clear{(i * 7 + j) % 50}" for j in range(40)) for i in range(30)]
    bad = [" ".join(f"awful{(i * 3 + j) % 50}" for j in range(40)) for i in range(30)]
    rows = [(i, f"s{i % 2}", text, "own") for i, text in enumerate(good + bad)]
    rows += [rows[3], (100, "s0", good[4], "own"), (101, None, None, None), (102, "s1", "", None), (None, "s1", good[5], "own")]
    path = scratch_path(spark, "small-corpus")
    spark.createDataFrame(rows, DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_grades_decide_and_own_columns_stay(spark):
    path = saved(spark, [(i, int(i < 30), int(i >= 30)) for i in range(0, 60, 2)] + [(None, 1, 0), (1, None, 0)])
    kept = P.keep_good(spark, table(spark, path, "documents"), path)
    rows = [r for r in kept.collect() if r["text"]]
    assert kept.columns == table(spark, path, "documents").columns
    assert {r["doc_id"] for r in rows} == {*range(30), 100, None} and {r["expected_grade"] for r in rows} == {"own"}


def test_without_labels_every_document_stays(spark):
    path = saved(spark, [])
    assert P.keep_good(spark, table(spark, path, "documents"), path).count() == 65


def test_one_row_of_each_group_stays(spark):
    path = saved(spark, [])
    docs = table(spark, path, "documents").where("doc_id is null or doc_id < 7 or doc_id >= 100")
    kept = sorted((r["doc_id"] for r in P.keep_one_of_each_group(spark, docs, path).collect()), key=str)
    assert kept == sorted([*range(7), 101, 102, None], key=str)
    assert P.keep_one_of_each_group(spark, docs.limit(0), path).count() == 0
