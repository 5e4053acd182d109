"""Forum crawl export: posts of chosen forums by crawl window, with their flattened comments.

The export runs in steps of a few crawl windows. A step writes, for its windows only and into a
new ``attempt=<uuid>`` folder, the 17-column post CSV, the 11-column comment CSV (every comment
reachable from an exported post, stamped with its root post and forum), an index of the exported
posts and the posts-per-window report, each partitioned by ``window_no``. Only then does it
append its windows and attempt to the ``_done`` manifest. A restarted export continues with the
first window missing from the manifest; the files of an interrupted attempt stay unlisted and
are ignored by ``read_export``, so every row is exported once and nothing is deleted. The posts
and comments to export are first written as a table partitioned by window (under ``_selection``),
so a step reads only its own windows and a restart does not select them again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertext.functions.dates import epoch_to_timestamp
from tickertext.operators import forum as FO
from tickertext.operators.dedup import latest_per_key
from tickertext.operators.lookup import bounded_broadcast
from tickertext.operators.threads import walk_threads
from tickertext.sources.tables import read_table

POST_CSV_COLUMNS = ["id", "title", "author", "text", "created", "likes", "ups", "downs", "score", "url",
                    "thumbnail", "fullname", "gilded", "num_comments", "num_reports", "over_18", "sub"]
COMMENT_CSV_COLUMNS = ["id", "post_id", "parent_id", "author", "text", "created", "likes", "ups", "downs",
                       "score", "sub"]


def _path(output: str, name: str) -> str:
    return f"{output.rstrip('/')}/{name}"


def _manifest(spark: SparkSession, output: str) -> DataFrame | None:
    try:
        return spark.read.parquet(_path(output, "_done"))
    except AnalysisException:
        return None


def finished_windows(spark: SparkSession, output: str) -> set[int]:
    """Window numbers whose step has completed (read from the manifest; at most one row per window)."""
    done = _manifest(spark, output)
    return set() if done is None else {r[0] for r in done.select("window_no").distinct().collect()}


def read_export(spark: SparkSession, output: str, part: str) -> DataFrame:
    """One exported part (``posts``, ``comments``, ``report`` as CSV; ``index`` as Parquet), completed steps only."""
    path = _path(output, part)
    reader = spark.read.option("basePath", path)
    if part == "index":
        df = reader.parquet(f"{path}/attempt=*")
    else:
        df = (reader.option("header", True).option("multiLine", True).option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{path}/attempt=*"))
    done = _manifest(spark, output).select("attempt", "window_no")
    return df.join(F.broadcast(done), ["attempt", "window_no"], "left_semi").drop("attempt")


def _write_csv(df: DataFrame, path: str) -> None:
    (df.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).partitionBy("window_no").csv(path))


def run_forum_crawl_export(spark: SparkSession, input_dir: str, output: str, forums=tuple(FO.FORUMS),
                           windows_per_step: int = 16, max_steps: int | None = None) -> DataFrame:
    """Export (or resume exporting) the crawl; returns the index of exported posts.

    ``max_steps`` stops after that many steps (a later call resumes).
    """
    n = FO.window_count()
    done = finished_windows(spark, output)
    todo = [w for w in range(n) if w not in done]
    if todo:
        selection = _selection(spark, input_dir, output, forums, n)
        _export_windows(spark, selection, output, forums, [todo[i:i + windows_per_step] for i in range(0, len(todo), windows_per_step)][:max_steps])
    return read_export(spark, output, "index").select(
        "id", "sub", F.col("window_no").cast("int").alias("window_no"), "window_start", "created", "fetched_at")


def _selection(spark: SparkSession, input_dir: str, output: str, forums, n: int) -> str:
    """Folder of the posts and comments to export, written by the first call and found again by later ones."""
    chosen_list = _path(output, "_selected")
    try:
        return _path(output, spark.read.text(chosen_list).first()[0])
    except AnalysisException:
        pass
    posts = latest_per_key(read_table(spark, input_dir, "forum_posts"), ["id"])
    chosen = posts.filter(F.col("sub").isin(list(forums)) & FO.in_crawl_windows(F.col("created"), n))
    chosen = chosen.withColumn("window_no", FO.window_no(F.col("created")))
    comments = latest_per_key(read_table(spark, input_dir, "forum_comments"), ["id"])
    threads = walk_threads(posts.select("id", "sub"), comments.select("id", "parent_id"))
    flat = comments.drop("post_id", "sub").join(threads, "id", "inner")
    roots = bounded_broadcast(chosen.select(F.col("id").alias("root_post_id"), "window_no"))
    flat = flat.join(roots, "root_post_id", "inner").withColumnRenamed("root_post_id", "post_id")
    # The selection is written once, partitioned by window, so each step reads only its windows.
    name = f"_selection/attempt={uuid.uuid4().hex}"
    selection = _path(output, name)
    chosen.write.partitionBy("window_no").parquet(f"{selection}/posts")
    flat.write.partitionBy("window_no").parquet(f"{selection}/comments")
    spark.createDataFrame([(name,)], "value string").write.text(chosen_list)
    return selection


def _export_windows(spark: SparkSession, selection: str, output: str, forums, steps: list[list[int]]) -> None:
    chosen = spark.read.parquet(f"{selection}/posts")
    flat = spark.read.parquet(f"{selection}/comments")
    for ws in steps:
        attempt = uuid.uuid4().hex
        sub = f"attempt={attempt}"
        sel = chosen.filter(F.col("window_no").isin(ws))
        _write_csv(sel.select(*POST_CSV_COLUMNS, "window_no"), _path(output, f"posts/{sub}"))
        _write_csv(flat.filter(F.col("window_no").isin(ws)).select(*COMMENT_CSV_COLUMNS, "window_no"),
                   _path(output, f"comments/{sub}"))
        index = sel.select("id", "sub", "window_no", FO.window_start(F.col("window_no")).alias("window_start"),
                           epoch_to_timestamp(F.col("created")).alias("created"), "fetched_at")
        index.write.partitionBy("window_no").parquet(_path(output, f"index/{sub}"))
        grid = spark.createDataFrame([(f, w) for f in forums for w in ws], "sub string, window_no int")
        found = sel.groupBy("sub", "window_no").agg(F.count(F.lit(1)).alias("posts"))
        report = grid.join(found, ["sub", "window_no"], "left").select(
            "sub", "window_no", F.coalesce("posts", F.lit(0)).cast("long").alias("posts"))
        _write_csv(report, _path(output, f"report/{sub}"))
        marker = spark.createDataFrame([(w, attempt) for w in ws], "window_no int, attempt string")
        marker.write.mode("append").parquet(_path(output, "_done"))
