"""Mixing, near-duplicates, site lines, benchmark leaks and grading on small tables made up for the tests."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from tickertext.llm.components import connected_components
from tickertext.llm.decontamination import contaminated, question_and_answer
from tickertext.llm.grading import fit_grader, graded
from tickertext.llm.mixing import mixed_sizes, mixed_texts
from tickertext.llm.near_duplicates import near_duplicate_groups
from tickertext.llm.site_lines import without_site_lines

DOCS = "doc_id long, text string, source string, kept string"


def words(seed, n, pool=4000):
    pick = random.Random(seed)
    return [f"w{pick.randrange(pool)}" for _ in range(n)]


def edited(text, places):
    return [f"x{i}" if i in places else word for i, word in enumerate(text)]


def test_mix_fills_targets_exactly_and_repeats_sources(spark):
    rows = [(i, " ".join(words(i, 1 + i % 40)), ["a", "b", None][i % 3] if i % 2 else "a", "odd") for i in range(300)]
    rows += [(900, None, "a", None), (901, "", "empty", None), (5, "same id again", "b", None), (None, "no id", "b", None)]
    docs = spark.createDataFrame(rows, DOCS)
    got = mixed_sizes(docs, (3, 1, 2), 1.5).collect()
    assert len(got) == len(rows)
    total = sum(r["size"] for r in got)
    targets = {r["source"]: (r["target"], r["source_size"]) for r in got}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * total)
    for source, (target, size) in targets.items():
        assert target <= 2 * size + 1e-9
        assert sum(r["taken"] for r in got if r["source"] == source) == pytest.approx(target, abs=1.5)
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in got)
    texts = mixed_texts(docs, (3, 1, 2), share=1.5).collect()
    assert sum(len(r["text"].split()) for r in texts) == sum(r["taken"] for r in got)
    assert mixed_sizes(docs.limit(0), (1,)).count() == 0


def test_groups_equal_those_of_all_pairs(spark):
    base, quoted = words(1, 120), words(2, 70)
    texts = [base, base, *[edited(base, {i, 60}) for i in range(0, 40, 4)], edited(base, set(range(0, 120, 6))), base[:60]]
    texts += [quoted + words(100 + i, 60) for i in range(45)]  # a passage that many texts quote
    texts += [words(3, 4), words(3, 4), words(3, 3), ["a"], [], words(5, 3000), edited(words(5, 3000), {7})]
    rows = [(i * 3 % 101, " ".join(t), "s", None) for i, t in enumerate(texts)] + [(500, None, None, None)]

    def shingles(text):
        text = (text or "").split()
        return {tuple(text[i:i + 5]) for i in range(len(text) - 4)} or ({tuple(text)} if text else set())
    sets, group = {r[0]: shingles(r[1]) for r in rows}, {r[0]: r[0] for r in rows}
    for a, b in itertools.combinations(sets, 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
            low, high = sorted((group[a], group[b]))
            group = {k: low if v == high else v for k, v in group.items()}
    got = near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near_duplicate_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(10, 90)] + [(3, 3), (None, 4), (200, 150)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in got} == {**{i: 10 for i in range(11, 91)}, 200: 150}


def test_lines_go_by_their_share_within_a_site(spark):
    rows = [(i, f"own {i}\n menu \n\nmore {i}", "big", None) for i in range(20)]
    rows += [(100 + i, f"{'menu' if i < 2 else 'text'} {i}\nmenu" if i < 2 else f"text {i}", "other", None) for i in range(40)]
    rows += [(200, None, "big", None), (201, "", None, None), (202, "menu", "big", None)]
    got = {r["doc_id"]: r for r in without_site_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(got) == len(rows)
    assert got[3]["text"] == "own 3\n\nmore 3" and (got[3]["n_lines"], got[3]["n_dropped"]) == (4, 1)
    assert got[100]["text"] == "menu 0\nmenu" and got[202]["text"] == "" and got[200]["text"] is None


def test_leaks_are_found_and_near_misses_are_not(spark):
    items = [" ".join(words(i, 30)) + ". " + " ".join(words(900 + i, 6)) + "." for i in range(60)]
    items.append(" ".join(words(77, 400)) + ".")
    bench = spark.createDataFrame([*enumerate(items), (98, None), (99, "...")], "item_id long, text string")
    around = lambda i, text: " ".join(words(5000 + i, 150)) + " " + text + " " + " ".join(words(6000 + i, 40))
    rows = [(i, around(i, items[i].upper().replace(".", " !")), None, None) for i in range(0, 61, 3)]
    question = [items[i].split(".")[0] for i in range(60)]
    rows += [(100 + i, around(i, question[i]), None, None) for i in range(5)]  # the answer is missing
    rows += [(200 + i, " ".join(random.Random(i).sample(items[i].split(), 36)), None, None) for i in range(5)]  # shuffled
    rows += [(300, None, None, None), (301, "", None, None)]
    got = contaminated(spark.createDataFrame(rows, DOCS), question_and_answer(bench)).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in got) == [(i, i) for i in range(0, 61, 3)]
    assert contaminated(spark.createDataFrame(rows, DOCS), question_and_answer(bench.limit(0))).count() == 0


def test_grades_of_held_out_texts(spark):
    def text(i):
        # Made up: two words stand in for offensive ones, shouting for poor quality.
        out = words(i, 40 + i % 60, 300)
        out = [w.upper() + "!!" for w in out] if i % 3 == 0 else out
        return " ".join([*out, "badword", "worseword"] if i % 4 == 0 else out)
    rows = [(i, text(i), 2 - (i % 3 == 0) - (i % 4 == 0)) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = fit_grader(docs.where("doc_id < 600"))
    assert list(model.thresholds) == sorted(model.thresholds)
    got = graded(docs.where("doc_id >= 600"), model, 2).collect()
    assert sum((r["tail_probability"] >= 0.5) == (r["grade"] == 2) for r in got) >= 0.97 * len(got)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "?")], "expected_grade long, text string")
    assert [r["expected_grade"] for r in graded(odd, model, 2).collect()][0] == pytest.approx(
        graded(odd, model, 2).collect()[1]["expected_grade"])
    assert graded(docs, fit_grader(docs.limit(0)), 2).agg(F.sum("expected_grade")).first()[0] == 0


def test_no_word_is_split_between_texts():
    import pyarrow as pa

    from tickertext.llm.hashed_words import LETTERS, hashed_words
    texts = ["Ab c", "", None, "ab", "é\tAB", " x  "]
    found = hashed_words(pa.array(texts), LETTERS)
    counts = [len(re.findall(r"\w+", t or "")) for t in texts]
    assert [b - a for a, b in itertools.pairwise(found.first)] == counts
    assert found.hashes[0] == found.hashes[2] == found.hashes[4] and len(set(found.hashes)) == 4


def test_near_duplicates_of_a_widely_quoted_passage_equal_brute_force(spark):
    """Texts made up for the test: one passage with tails of different length, so that only some pairs are similar."""
    rng = random.Random(5)
    passage = [f"w{i}" for i in range(200)]
    texts = [" ".join(passage + [f"t{rng.randrange(10 ** 6)}" for _ in range(20 + i % 40)]) for i in range(150)]
    sets = [{tuple(words[i:i + 5]) for i in range(len(words) - 4)} for words in map(str.split, texts)]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {row.doc_id: row.component_id for row in found} == dict(enumerate(group))
    assert 1 < len(set(group)) < len(texts)


def test_shortened_copies_are_linked(spark):
    """Texts made up for the test: each second one is the beginning of the one before, three quarters or a bit more of it."""
    texts = []
    for i in range(60):
        whole = words(7000 + i, 150 + 5 * (i % 31), 10 ** 6)
        texts += [whole, whole[:4 + -(-(len(whole) - 4) * (75 + i % 3) // 100)]]
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(docs).collect()} == {i: i - i % 2 for i in range(len(texts))}


def test_lines_on_a_tenth_of_a_site_go_whatever_chance_adds(spark):
    rows = [(i, f"own {i}\nmenu" if i % site < site // 11 else f"own {i}\nother", f"s{site}", None)
            for site in (300, 500) for i in range(site)]
    got = without_site_lines(spark.createDataFrame(rows, DOCS)).collect()
    assert {r["text"] for r in got} == {f"own {i}" for i in range(500)}


def test_small_sites_lose_repeated_lines_but_no_copied_page(spark):
    rows = [(i, f"own {i}\nmenu" if i < 3 else f"own {i}", "small", None) for i in range(12)]
    rows += [(100 + i, "one page\nstored often", "small", None) for i in range(5)]
    got = {r["doc_id"]: r["text"] for r in without_site_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {**{i: f"own {i}" for i in range(12)}, **{100 + i: "one page\nstored often" for i in range(5)}}


def test_all_words_of_long_rated_texts_count(spark):
    import pyarrow as pa

    from tickertext.llm.hashed_words import LETTERS, hashed_words
    telling = [f"telling{i}" for i in range(40)]
    rows = [(" ".join(words(i, 3000, 10 ** 6) + telling * (i % 2)), i % 2) for i in range(40)]
    model = fit_grader(spark.createDataFrame(rows, "text string, grade int"), steps=1)
    assert set(hashed_words(pa.array(telling), LETTERS).hashes) <= set(model.features)


def test_small_sites_and_windows_line_ends(spark):
    rows = [(1, "menu\r\n\r\none\r\n", "two pages"), (2, "menu\r\n\r\nother\r\n", "two pages"), (3, "menu\nalone", "one page")]
    got = {r["doc_id"]: r["text"] for r in without_site_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {1: "\r\none\r\n", 2: "\r\nother\r\n", 3: "menu\nalone"}
