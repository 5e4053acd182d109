"""Forum crawl queries: typed posts, crawl windows, statistics, upserts, comment threads, activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertext.functions.dates import epoch_to_timestamp, utc_day
from tickertext.operators import forum as FO
from tickertext.operators.archive import read_current, upsert_by_fetch
from tickertext.operators.dedup import latest_per_key
from tickertext.operators.ranking import rank_rows
from tickertext.operators.threads import walk_threads
from tickertext.session import scratch_path
from tickertext.sources.tables import read_table


def _posts(spark, base):
    return read_table(spark, base, "forum_posts")


def _comments(spark, base):
    return read_table(spark, base, "forum_comments")


def latest_posts(spark: SparkSession, base: str, cols=None) -> DataFrame:
    """Each post id's row with the greatest fetched_at (rows equal in id and fetched_at are copies)."""
    p = _posts(spark, base)
    if cols is not None:
        p = p.select("id", "fetched_at", *[c for c in cols if c not in ("id", "fetched_at")])
    return latest_per_key(p, ["id"])


def latest_comments(spark: SparkSession, base: str, cols=None) -> DataFrame:
    c = _comments(spark, base)
    if cols is not None:
        c = c.select("id", "fetched_at", *[x for x in cols if x not in ("id", "fetched_at")])
    return latest_per_key(c, ["id"])


def forum_post_rows(spark: SparkSession, base: str) -> DataFrame:
    """Typed post rows, one per (id, fetched_at), with created as a timestamp, its day and is_self."""
    # Rows sharing (id, fetched_at) are exact copies: ``distinct`` keeps one (hash aggregation).
    p = _posts(spark, base).select("id", "sub", "author", "title", "created", "ups", "downs", "score", "num_comments",
                                   "url", "domain", "fetched_at").distinct()
    created = epoch_to_timestamp(F.col("created"))
    return p.select("id", "sub", "author", "title", created.alias("created"), utc_day(created).alias("day"),
                    "ups", "downs", "score", "num_comments", "url", "domain",
                    F.col("domain").startswith("self.").alias("is_self"), "fetched_at")


def post_row_quarantine(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Write usable and bad post rows apart and return every row's flag and reason.

    A row is bad when author or domain is missing. ``output`` gets the folders ``bad=false`` and
    ``bad=true``, the second being the quarantine.
    """
    output = output or scratch_path(spark, "post-rows")
    flagged = FO.quarantine_flags(_posts(spark, base))
    flagged.write.partitionBy("bad").parquet(output)
    return spark.read.schema(flagged.schema).parquet(output).select("id", "fetched_at", "bad", "reason")


def selected_forum_posts(spark: SparkSession, base: str, forums=tuple(FO.FORUMS),
                         start: int = FO.WINDOW_ORIGIN, end: int = FO.CRAWL_END) -> DataFrame:
    """Latest row of each post of ``forums`` created in [start, end], ranked newest first per window."""
    p = latest_posts(spark, base, ["sub", "created", "title", "author", "score"])
    p = p.filter(F.col("sub").isin(list(forums)) & F.col("created").between(start, end))
    p = p.withColumn("window_no", FO.window_no(F.col("created")))
    p = rank_rows(p, [F.col("created").desc(), F.col("id").asc()], "newest_rank", group=["sub", "window_no"])
    return p.select("id", "sub", epoch_to_timestamp(F.col("created")).alias("created"), "title", "author", "score",
                    "window_no", "newest_rank")


def posts_per_window(spark: SparkSession, base: str, forums=tuple(FO.FORUMS)) -> DataFrame:
    """Posts per forum and crawl window (empty windows as 0) plus one overall total row."""
    n = FO.window_count()
    p = latest_posts(spark, base, ["sub", "created"])
    p = p.filter(F.col("sub").isin(list(forums)) & FO.in_crawl_windows(F.col("created"), n))
    counts = p.groupBy("sub", FO.window_no(F.col("created")).alias("window_no")).agg(F.count(F.lit(1)).alias("posts"))
    grid = spark.range(n).select(F.explode(F.array(*[F.lit(f) for f in forums])).alias("sub"),
                                 F.col("id").cast("int").alias("window_no"))
    cells = grid.join(counts, ["sub", "window_no"], "left").select(
        "sub", "window_no", FO.window_start(F.col("window_no")).alias("window_start"),
        F.coalesce("posts", F.lit(0)).cast("long").alias("posts"))
    total = counts.agg(F.coalesce(F.sum("posts"), F.lit(0)).cast("long").alias("posts")).select(
        F.lit(None).cast("string").alias("sub"), F.lit(None).cast("int").alias("window_no"),
        F.lit(None).cast("timestamp").alias("window_start"), "posts")
    return cells.unionByName(total)


def post_stats_by_day(spark: SparkSession, base: str) -> DataFrame:
    p = _posts(spark, base).withColumn("day", utc_day(epoch_to_timestamp(F.col("created"))))
    return FO.post_stats(p, "day")


def post_stats_by_domain(spark: SparkSession, base: str) -> DataFrame:
    return FO.post_stats(_posts(spark, base), "domain")


def post_stats_by_author(spark: SparkSession, base: str) -> DataFrame:
    return FO.post_stats(_posts(spark, base), "author")


def forum_post_stats(spark: SparkSession, base: str) -> DataFrame:
    """dimension, key and the five measures for days, authors and domains in one pass."""
    return FO.post_stats_stacked(_posts(spark, base))


def forum_post_upsert(spark: SparkSession, base: str, table_path: str | None = None) -> DataFrame:
    """Upsert the crawl, fetch month by fetch month, into a post table keyed by id; return its current rows."""
    table_path = table_path or scratch_path(spark, "post-table")
    upsert_by_fetch(table_path, _posts(spark, base), "posts")
    return read_current(spark, table_path, "posts")


def forum_comment_upsert(spark: SparkSession, base: str, table_path: str | None = None) -> DataFrame:
    """Upsert the crawl, fetch month by fetch month, into a comment table keyed by id; return its current rows."""
    table_path = table_path or scratch_path(spark, "comment-table")
    upsert_by_fetch(table_path, _comments(spark, base), "comments")
    return read_current(spark, table_path, "comments")


def author_activity_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per author: post and comment ids, distinct forums, first and last activity."""
    p = latest_posts(spark, base, ["author", "sub", "created"]).select(
        "author", "sub", "created", F.lit(1).alias("is_post"))
    c = latest_comments(spark, base, ["author", "sub", "created"]).select(
        "author", "sub", "created", F.lit(0).alias("is_post"))
    a = p.unionByName(c).filter(F.col("author").isNotNull())
    g = a.groupBy("author").agg(
        F.sum("is_post").cast("long").alias("posts"), F.sum(1 - F.col("is_post")).cast("long").alias("comments"),
        F.count_distinct("sub").cast("int").alias("forums"),
        F.min("created").alias("_first"), F.max("created").alias("_last"))
    return g.select("author", "posts", "comments", "forums", epoch_to_timestamp(F.col("_first")).alias("first_seen"),
                    epoch_to_timestamp(F.col("_last")).alias("last_seen"))


def comment_threads(spark: SparkSession, base: str) -> DataFrame:
    """Every reachable comment with its root post, the root's forum and its reply depth."""
    posts = latest_posts(spark, base, ["sub"]).select("id", "sub")
    comments = latest_comments(spark, base, ["parent_id"]).select("id", "parent_id")
    return walk_threads(posts, comments)


def thread_depth_profile(spark: SparkSession, base: str) -> DataFrame:
    """sub, depth, comments: reachable comments per forum and reply depth."""
    return comment_threads(spark, base).groupBy("sub", "depth").agg(F.count(F.lit(1)).alias("comments"))


def comment_count_check(spark: SparkSession, base: str) -> DataFrame:
    """Per post: reported comment count, comments reachable in its thread, and the difference."""
    found = comment_threads(spark, base).groupBy("root_post_id").agg(F.count(F.lit(1)).alias("found"))
    p = latest_posts(spark, base, ["num_comments"]).select("id", F.col("num_comments").alias("reported"))
    j = p.join(found.withColumnRenamed("root_post_id", "id"), "id", "left")
    found_n = F.coalesce("found", F.lit(0)).cast("long")
    return j.select("id", "reported", found_n.alias("found"), (F.col("reported") - found_n).alias("diff"))


def sub_daily_activity(spark: SparkSession, base: str) -> DataFrame:
    """sub, day, posts, comments: ids created per forum per UTC day."""
    p = latest_posts(spark, base, ["sub", "created"]).select("sub", "created", F.lit(1).alias("p"))
    c = latest_comments(spark, base, ["sub", "created"]).select("sub", "created", F.lit(0).alias("p"))
    a = p.unionByName(c).withColumn("day", utc_day(epoch_to_timestamp(F.col("created"))))
    return a.groupBy("sub", "day").agg(F.sum("p").cast("long").alias("posts"),
                                       F.sum(1 - F.col("p")).cast("long").alias("comments"))


def approx_distinct_authors_by_day(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """day, est: HyperLogLog++ estimate of distinct authors of posts and comments per UTC day."""
    p = _posts(spark, base).select("author", "created")
    c = _comments(spark, base).select("author", "created")
    a = p.unionByName(c).filter(F.col("author").isNotNull())
    a = a.withColumn("day", utc_day(epoch_to_timestamp(F.col("created"))))
    return a.groupBy("day").agg(F.approx_count_distinct("author", rsd).cast("double").alias("est"))


def approx_post_score_quantiles(spark: SparkSession, base: str, qs=(0.5, 0.9, 0.99),
                                accuracy: int = 10000) -> DataFrame:
    """sub, q, value: approximate score percentiles per forum over each post's latest row."""
    p = latest_posts(spark, base, ["sub", "score"])
    g = p.groupBy("sub").agg(F.percentile_approx("score", list(qs), accuracy).alias("v"))
    return g.select("sub", F.posexplode("v").alias("i", "value")).select(
        "sub", F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("long").alias("value"))


_LATEST_POSTS = "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS k FROM forum_posts) WHERE k = 1"
_LATEST_COMMENTS = "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS k FROM forum_comments) WHERE k = 1"

FORUM_POST_ROWS_SQL = """
SELECT id, sub, author, title, to_timestamp(created) AS created, CAST(to_timestamp(created) AT TIME ZONE 'UTC' AS DATE) AS day,
       ups, downs, score, num_comments, url, domain, starts_with(domain, 'self.') AS is_self, fetched_at
FROM (SELECT DISTINCT ON (id, fetched_at) * FROM forum_posts)
"""

POST_ROW_QUARANTINE_SQL = """
SELECT id, fetched_at, author IS NULL OR domain IS NULL AS bad,
       CASE WHEN author IS NULL AND domain IS NULL THEN 'author,domain' WHEN author IS NULL THEN 'author'
            WHEN domain IS NULL THEN 'domain' END AS reason
FROM forum_posts
"""

SELECTED_FORUM_POSTS_SQL = f"""
WITH p AS (SELECT * FROM ({_LATEST_POSTS})
           WHERE sub IN ('coinforum', 'econ_lounge', 'ledger_circle', 'token_bazaar') AND created BETWEEN 1420070400 AND 1492537581),
w AS (SELECT *, CAST(floor((created - 1420070400) / 1209601) AS INTEGER) AS window_no FROM p)
SELECT id, sub, to_timestamp(created) AS created, title, author, score, window_no,
       CAST(row_number() OVER (PARTITION BY sub, window_no ORDER BY created DESC, id) AS INTEGER) AS newest_rank
FROM w
"""

POSTS_PER_WINDOW_SQL = f"""
WITH p AS (SELECT sub, CAST(floor((created - 1420070400) / 1209601) AS INTEGER) AS w, created FROM ({_LATEST_POSTS})
           WHERE sub IN ('coinforum', 'econ_lounge', 'ledger_circle', 'token_bazaar') AND created >= 1420070400),
c AS (SELECT sub, w, count(*) AS n FROM p WHERE w < 59 AND created <= 1420070400 + 1209601 * w + 1209600 GROUP BY 1, 2),
g AS (SELECT s.sub, CAST(r.w AS INTEGER) AS w FROM (VALUES ('coinforum'), ('econ_lounge'), ('ledger_circle'), ('token_bazaar')) s(sub),
      range(59) r(w))
SELECT g.sub, g.w AS window_no, to_timestamp(1420070400 + 1209601 * g.w) AS window_start, CAST(coalesce(c.n, 0) AS BIGINT) AS posts
FROM g LEFT JOIN c ON g.sub = c.sub AND g.w = c.w
UNION ALL SELECT NULL, NULL, NULL, CAST(coalesce(sum(n), 0) AS BIGINT) FROM c
"""

_STATS = "count(*) AS posts, CAST(sum(ups) AS BIGINT) AS ups, CAST(sum(downs) AS BIGINT) AS downs, CAST(sum(score) AS BIGINT) AS score, CAST(sum(num_comments) AS BIGINT) AS comments"

POST_STATS_BY_DAY_SQL = f"SELECT CAST(to_timestamp(created) AT TIME ZONE 'UTC' AS DATE) AS day, {_STATS} FROM forum_posts GROUP BY 1"
POST_STATS_BY_DOMAIN_SQL = f"SELECT domain, {_STATS} FROM forum_posts GROUP BY 1"
POST_STATS_BY_AUTHOR_SQL = f"SELECT author, {_STATS} FROM forum_posts GROUP BY 1"

FORUM_POST_STATS_SQL = f"""
SELECT 'day' AS dimension, strftime(to_timestamp(created) AT TIME ZONE 'UTC', '%Y/%m/%d') AS key, {_STATS} FROM forum_posts GROUP BY 2
UNION ALL SELECT 'author', author, {_STATS} FROM forum_posts GROUP BY 2
UNION ALL SELECT 'domain', domain, {_STATS} FROM forum_posts GROUP BY 2
"""

FORUM_POST_UPSERT_SQL = f"""
WITH v AS (SELECT id, CAST(count(DISTINCT fetched_at) AS INTEGER) AS versions, min(fetched_at) AS first_fetched_at FROM forum_posts GROUP BY id)
SELECT l.id, title, author, text, created, likes, ups, downs, score, url, thumbnail, fullname, gilded, num_comments,
       num_reports, over_18, sub, domain, fetched_at, versions, first_fetched_at
FROM ({_LATEST_POSTS}) l JOIN v USING (id)
"""

FORUM_COMMENT_UPSERT_SQL = f"""
WITH v AS (SELECT id, CAST(count(DISTINCT fetched_at) AS INTEGER) AS versions FROM forum_comments GROUP BY id)
SELECT l.id, post_id, parent_id, author, text, created, likes, ups, downs, score, sub, fetched_at, versions
FROM ({_LATEST_COMMENTS}) l JOIN v USING (id)
"""

AUTHOR_ACTIVITY_SUMMARY_SQL = f"""
WITH a AS (SELECT author, sub, created, 1 AS is_post FROM ({_LATEST_POSTS})
           UNION ALL SELECT author, sub, created, 0 FROM ({_LATEST_COMMENTS}))
SELECT author, CAST(sum(is_post) AS BIGINT) AS posts, CAST(sum(1 - is_post) AS BIGINT) AS comments,
       CAST(count(DISTINCT sub) AS INTEGER) AS forums, to_timestamp(min(created)) AS first_seen, to_timestamp(max(created)) AS last_seen
FROM a WHERE author IS NOT NULL GROUP BY author
"""

COMMENT_THREADS_SQL = f"""
WITH RECURSIVE c AS (SELECT id, parent_id FROM ({_LATEST_COMMENTS})),
p AS (SELECT id, sub FROM ({_LATEST_POSTS})),
t(id, root_post_id, sub, depth) AS (
  SELECT c.id, p.id, p.sub, 1 FROM c JOIN p ON c.parent_id = 't3_' || p.id
  UNION ALL
  SELECT c.id, t.root_post_id, t.sub, t.depth + 1 FROM c JOIN t ON c.parent_id = 't1_' || t.id
)
SELECT id, root_post_id, sub, CAST(depth AS INTEGER) AS depth FROM t
"""

THREAD_DEPTH_PROFILE_SQL = f"SELECT sub, depth, count(*) AS comments FROM ({COMMENT_THREADS_SQL}) GROUP BY 1, 2"

COMMENT_COUNT_CHECK_SQL = f"""
WITH f AS (SELECT root_post_id AS id, count(*) AS found FROM ({COMMENT_THREADS_SQL}) GROUP BY 1)
SELECT l.id, l.num_comments AS reported, CAST(coalesce(found, 0) AS BIGINT) AS found,
       l.num_comments - coalesce(found, 0) AS diff
FROM ({_LATEST_POSTS}) l LEFT JOIN f USING (id)
"""

SUB_DAILY_ACTIVITY_SQL = f"""
WITH a AS (SELECT sub, created, 1 AS p FROM ({_LATEST_POSTS}) UNION ALL SELECT sub, created, 0 FROM ({_LATEST_COMMENTS}))
SELECT sub, CAST(to_timestamp(created) AT TIME ZONE 'UTC' AS DATE) AS day, CAST(sum(p) AS BIGINT) AS posts,
       CAST(sum(1 - p) AS BIGINT) AS comments
FROM a GROUP BY 1, 2
"""

FORUM_CRAWL_EXPORT_SQL = f"""
SELECT id, sub, CAST(floor((created - 1420070400) / 1209601) AS INTEGER) AS window_no,
       to_timestamp(1420070400 + 1209601 * floor((created - 1420070400) / 1209601)) AS window_start,
       to_timestamp(created) AS created, fetched_at
FROM ({_LATEST_POSTS})
WHERE sub IN ('coinforum', 'econ_lounge', 'ledger_circle', 'token_bazaar') AND created >= 1420070400
  AND floor((created - 1420070400) / 1209601) < 59
  AND created <= 1420070400 + 1209601 * floor((created - 1420070400) / 1209601) + 1209600
"""
