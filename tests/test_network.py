"""Influence and mood against dense solutions."""

import numpy as np
import pytest

from tickertext.plans import network


def dense(links):
    """Authors, replies to each and influence, for (from, to) pairs."""
    authors = sorted({a for link in links for a in link})
    weight = np.zeros((len(authors),) * 2)
    for source, target in links:
        weight[authors.index(target), authors.index(source)] += 1
    made = weight.sum(axis=0)
    step = np.where(made > 0, weight / np.maximum(made, 1), 1 / len(authors))
    return authors, weight.sum(axis=1).tolist(), np.linalg.solve(np.eye(len(authors)) - 0.85 * step, np.full(len(authors), 0.15 / len(authors)))


def check(rows, links):
    authors, replies, want = dense(links)
    got = {r["author"]: r for r in rows.collect()}
    assert sorted(got) == authors
    assert [got[a]["replies"] for a in authors] == replies
    assert [got[a]["influence"] for a in authors] == pytest.approx(want, rel=0.01)
    assert sum(r["influence"] for r in got.values()) == pytest.approx(1)


def test_reply_influence_matches_a_dense_solution(spark, odd_dir):
    posts, comments = ({r["id"]: r for r in sorted(spark.read.parquet(f"{odd_dir}/{name}.parquet").collect(), key=lambda r: r["fetched_at"])}
                       for name in ("forum_posts", "forum_comments"))
    by = {f"t3_{i}": r["author"] for i, r in posts.items()} | {f"t1_{i}": r["author"] for i, r in comments.items()}
    gone = (None, "[deleted]")
    links = [(r["author"], by.get(r["parent_id"])) for r in comments.values()]
    check(network.forum_reply_rank(spark, odd_dir), [(b, a) for b, a in links if a not in gone and b not in gone and a != b])


def test_authors_who_never_reply_hand_on_to_all(spark):
    posts = spark.createDataFrame([("p", "quiet"), ("q", None), ("r", "[deleted]")], "id string, author string")
    replies = [("1", "t3_p", "a"), ("2", "t1_1", "b"), ("3", "t1_2", "a"), ("4", "t1_1", "a"), ("5", "t3_q", "c"), ("6", "t3_r", "c"),
               ("7", "t1_lost", "c"), ("8", "t1_1", None), ("9", "t1_8", "c"), ("p", "t1_2", "b"), ("10", "t3_p", "d"), ("11", "t3_p", "a")]
    comments = spark.createDataFrame(replies, "id string, parent_id string, author string")
    check(network.influence(network.reply_links(posts, comments)),
          [("a", "quiet"), ("b", "a"), ("a", "b"), ("d", "quiet"), ("a", "quiet")])


def test_mood_spreads_from_known_hashtags(spark):
    pairs = [("#gold", "#moon", 2), ("#moon", "#scam", 1), ("#a", "#b", 4), ("#b", "#moon", 1), ("#c", "#d", 9)]
    lexicon = spark.createDataFrame([("gold", 1), ("scam", -1), ("other", 1)], "word string, polarity int")
    got = {r["term"]: r for r in network.spread_mood(spark.createDataFrame(pairs, "tag_a string, tag_b string, tweets long"), lexicon).collect()}
    tags = ["#moon", "#a", "#b", "#c", "#d"]  # unknown ones; #moon has three partners
    share = np.array([[0, 0, 1, 0, 0], [0, 0, 1, 0, 0], [1, 4, 0, 0, 0], [0, 0, 0, 0, 1], [0, 0, 0, 1, 0]]) / np.array([4, 1, 5, 1, 1])[:, None]
    want = np.linalg.solve(np.eye(5) - 0.85 * share, 0.075 + 0.85 * np.array([2 / 4, 0, 0, 0, 0]))
    assert [got[t]["mood"] for t in tags] == pytest.approx(want, rel=1e-3) and want[3] == pytest.approx(0.5)
    assert (got["#gold"]["mood"], got["#gold"]["known"], got["#scam"]["mood"], got["#moon"]["partners"]) == (1, True, 0, 3)


def test_no_links_give_no_rows(spark):
    assert network.influence(spark.createDataFrame([], "source string, target string, replies long")).count() == 0
