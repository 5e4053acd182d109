"""The crawl export resumes after a stop and writes every post and comment once."""

from pathlib import Path

from tickertext.plans.export import finished_windows, read_export, run_forum_crawl_export
from tickertext.plans.forum import comment_threads
from tickertext.session import scratch_path


def test_resume_writes_each_row_once(spark, odd_dir):
    out = scratch_path(spark, "export")
    run_forum_crawl_export(spark, odd_dir, out, windows_per_step=10, max_steps=2)
    assert finished_windows(spark, out) == set(range(20))
    idx = run_forum_crawl_export(spark, odd_dir, out, windows_per_step=10)
    assert finished_windows(spark, out) == set(range(59))
    ids = [r["id"] for r in idx.collect()]
    assert len(ids) == len(set(ids)) > 0
    posts = read_export(spark, out, "posts")
    assert sorted(r["id"] for r in posts.select("id").collect()) == sorted(ids)
    assert len(posts.columns) == 17 + 1  # 17 file columns and the window_no folder
    comments = read_export(spark, out, "comments")
    cids = [r["id"] for r in comments.select("id").collect()]
    assert len(cids) == len(set(cids))
    reachable = {r["id"]: r["root_post_id"] for r in comment_threads(spark, odd_dir).collect()}
    assert set(cids) == {i for i, root in reachable.items() if root in set(ids)}
    selected = len(list(Path(out.removeprefix("file:"), "_selection").iterdir()))
    again = run_forum_crawl_export(spark, odd_dir, out, windows_per_step=10)
    assert sorted(r["id"] for r in again.collect()) == sorted(ids)
    assert selected == len(list(Path(out.removeprefix("file:"), "_selection").iterdir())) == 1


def test_interrupted_attempt_is_ignored(spark, odd_dir):
    out = scratch_path(spark, "export-interrupted")
    run_forum_crawl_export(spark, odd_dir, out, windows_per_step=59, max_steps=1)
    first = sorted(r["id"] for r in read_export(spark, out, "posts").select("id").collect())
    # An attempt folder without a manifest entry, as an interrupted step leaves behind.
    orphan = read_export(spark, out, "posts").limit(5)
    orphan.write.option("header", True).partitionBy("window_no").csv(f"{out}/posts/attempt=interrupted")
    assert sorted(r["id"] for r in read_export(spark, out, "posts").select("id").collect()) == first
