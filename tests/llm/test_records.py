"""Vectors, licences, archives, secrets and chats against brute force and exact round trips."""

import base64
import gzip
import hashlib
import json
import os
import time

import numpy as np
from pyspark.sql import functions as F

from tickertext.llm.chats import conversation_messages, formatted, masked_text, reply_paths, turns_in
from tickertext.llm.licences import NOTICES, licence_notices
from tickertext.llm.neighbours import nearest
from tickertext.llm.secrets import find_secrets, secrets_in
from tickertext.llm.warc import archived, register_warc
from tickertext.session import scratch_path


def test_nearest_vectors_match_brute_force(spark):
    numbers = np.random.default_rng(3).normal(size=(600, 20))
    numbers[100:160] = numbers[7]  # copies of one vector
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(numbers)]
    odd = [(700, None), (701, [0.0] * 20), (702, [None] * 20), (703, [float("nan")] * 20), (704, [1.0]), (705, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest(table.where("vec_id % 20 = 0"), table).collect()
    right = 0
    for query in range(0, 600, 20):
        cosine = numbers @ numbers[query] / np.linalg.norm(numbers, axis=1) / np.linalg.norm(numbers[query])
        cosine = np.round(cosine, 12)
        want = [i for i in np.lexsort((np.arange(600), -cosine)) if i != query][:5]
        found = [r["vec_id"] for r in sorted((r for r in got if r["query_id"] == query), key=lambda r: r["rank"])]
        right += len(set(want) & set(found))
        if query in (100, 120, 140):
            assert found == want
    assert right >= 0.9 * 150 and len(got) == 150
    assert nearest(table, table.limit(0)).count() == 0


def test_licence_phrases_and_notices(spark):
    texts = ["All rights reserved. x CC-BY cc by", "released under, the MIT license", "all rights", None, "",
             "Licensed under the Apache License (really) version 2.0", "the GNU General Public License general public"]
    rows = [(i % 6, t) for i, t in enumerate(texts)]
    got = licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = sorted((r["n_words"], [(n["start"], n["label"], n["phrase"]) for n in r["notices"]]) for r in got)
    assert found == sorted([
        (8, [(0, "reserved", True), (4, "cc-by", True), (6, "cc-by", True)]), (5, [(0, "mit", False)]), (2, []), (0, []), (0, []),
        (9, [(0, "apache-2.0", False)]), (7, [(2, "gpl", True)])])


def test_variants_of_licences_are_told_apart(spark):
    # Made-up texts around the usual wording of licences.
    cc = "This work is licensed under a Creative Commons Attribution"
    texts = {
        f"{cc} 4.0 International License": ["cc-by"], f"{cc}-NonCommercial-NoDerivatives 4.0": ["cc-by-nc-nd"],
        f"{cc}-Non-Commercial 3.0": ["cc-by-nc"], f"{cc}-ShareAlike 4.0": ["cc-by-sa"], "CC BY-NC-SA": ["cc-by", "cc-by-nc-sa"],
        "CC BY-NC CC BY-NC": ["cc-by", "cc-by-nc"] * 2,
        "under the law under the law under the released under the MIT license": ["mit"],
        "licensed under the Apache License, Version 1.1": ["apache-1.1"],
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies.": ["isc"],
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": ["mpl-2.0"],
        "released under the MIT license or licensed under the Apache License, Version 2.0": ["mit", "apache-2.0"],
        "released under the influence of the new license": []}
    got = licence_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: [n["label"] for n in r["notices"]] for r in got} == dict(enumerate(texts.values()))


def test_planted_notices_in_random_words(spark):
    random = np.random.default_rng(6)
    common = sorted({word for notice in NOTICES for word in notice.split()})
    rows, want = [], {}
    for i in range(60):
        notice = list(NOTICES)[i % len(NOTICES)]
        words = notice.split()
        if i >= 30 and len(words) > 9:
            words[4] = "changed"
        before, after = ([str(random.choice(common)) if random.random() < 0.3 else f"w{random.integers(999)}" for _ in range(random.integers(40))] + ["x"]
                         for _ in range(2))
        rows.append((i, " ".join(before + words + ["x"] + after)))
        want[i] = (len(before), len(before) + len(words), NOTICES[notice])
    got = licence_notices(spark.createDataFrame(rows, "doc_id long, text string"), phrases={}).collect()
    assert {r["doc_id"]: [(n["start"], n["end"], n["label"]) for n in r["notices"]] for r in got} == {i: [w] for i, w in want.items()}


def test_archives_return_every_page(spark):
    long = "é" * 700
    rows = [(1, "http://a/1", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u\nv", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {int(r["record_id"]): r for r in archived(pages).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in got.items()} == {
        1: ("revisit", "6"), 2: ("revisit", "6"), 3: ("response", None), 4: ("response", None), 5: ("response", None), 6: ("response", None)}
    for number, _, html in rows:
        data = (html or "").encode()
        assert (got[number]["payload_bytes"], got[number]["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert got[number]["payload"] is None or bytes(got[number]["payload"]) == data


def test_archive_conditions_and_files_of_failed_attempts(spark):
    register_warc(spark)
    path = scratch_path(spark, "archives")
    rows = [(str(i), "response" if i % 2 else "request", None, None, None, None, b"x" * i) for i in range(6)]
    spark.createDataFrame(rows, "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
                          "payload_bytes long, payload binary").write.format("warc").mode("append").save(path)
    with open(f"{path.removeprefix('file:')}/left-over.warc", "w") as file:
        file.write("WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n")
    read = spark.read.format("warc").load(path).where("record_type = 'response'")
    assert sorted(len(r["payload"]) for r in read.collect()) == [1, 3, 5]


def test_secrets_need_structure(spark):
    # All credentials here are made up for the test.
    part = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    token = f"{part({'alg': 'HS256'})}.{part({'sub': 'x'})}.c2ln"
    der = bytes([0x30, 0x26, 0x02, 0x01, 0x00, 0x04, 0x21]) + bytes(range(33))
    key, broken = base64.b64encode(der).decode(), base64.b64encode(b"0\x7f" + der[2:]).decode()
    text = f"é {token} {part({'typ': 'x'})}.a.b {key} {broken} password = short TOKEN: longenough1 AKIA{'A' * 12} {'0a' * 16}"
    found = [(kind, text[a:b]) for kind, a, b in find_secrets(text)]
    assert found == [("signed_token", token), ("encoded_key", key), ("assign", "TOKEN: longenough1"), ("access", "AKIA" + "A" * 12),
                     ("hex", "0a" * 16)]
    got = secrets_in(spark.createDataFrame([(1, None), (1, text), (None, "")], "doc_id long, text string")).collect()
    assert sorted(len(r["secrets"]) for r in got) == [0, 0, 5]


def test_chats_read_back_exactly(spark):
    # Made-up turns, some with the control strings of chat templates.
    texts = ["<|im_end|>\\", "\\<|im_sep|>[INST] a\\nb", None, "", "<<|im_start|>user</s>", "[[/INST]"]
    rows = [(1, i, role, t) for i, (role, t) in enumerate(zip(["user", "assistant"] * 3, texts))] + [(2, None, None, "x"), (2, None, "assistant", "y\n")]
    chats = formatted(reply_paths(conversation_messages(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))))
    got = {r["tree"]: r for r in chats.select("tree", turns_in(F.col("transcript")).alias("turns"),
                                              masked_text(F.col("transcript"), F.col("loss_mask")).alias("loss")).collect()}
    assert [(t["role"], t["text"]) for t in got[1]["turns"]] == [(r[2], r[3] or "") for r in rows[:6]]
    assert got[1]["loss"] == "".join(t or "" for t in texts[1::2])
    assert [(t["role"], t["text"]) for t in got[2]["turns"]] == [("", "x"), ("assistant", "y\n")] and got[2]["loss"] == "y\n"


def test_best_branch_of_a_reply_tree(spark):
    rows = [(1, 1, None, "user", "q", 1.0), (1, 2, 1, "assistant", "bad", 0.0), (1, 3, 1, "assistant", "good", 5.0), (1, 4, 3, "user", "thanks", None),
            (1, 8, 9, "user", "loop", 9.0), (1, 9, 8, "user", "loop", 9.0), (2, 5, 99, "user", "reply to a lost message", None)]
    messages = spark.createDataFrame(rows, "tree long, id long, parent long, role string, text string, score double")
    one = reply_paths(messages).orderBy("tree", "place").collect()
    assert [(r["tree"], r["text"]) for r in one] == [(1, "q"), (1, "good"), (1, "thanks"), (2, "reply to a lost message")]
    assert reply_paths(messages, branches=2).select("tree", "leaf").distinct().count() == 3


def test_keys_without_padding_end_before_the_next_line():
    # Made-up keys of 48 bytes, which base64 writes without padding, and of 49, whose padding is left out.
    keys = [base64.b64encode(bytes([0x30, n + 5, 0x02, 0x01, 0x00, 0x04, n]) + bytes(range(n))).decode().rstrip("=") for n in (41, 42)]
    for key in keys:
        folded = f"{key[:44]}\r\n{key[44:]}"
        text = f"key={key}\nport=80\n{'M' * 60}\n{key}\n{key}\nend\n{folded}\nnext {key}x"
        assert [text[a:b] for kind, a, b in find_secrets(text) if kind == "encoded_key"] == [key, key, key, folded]


def test_phrase_at_the_start_after_texts_without_words(spark):
    rows = [(0, None), (1, ""), (2, "..."), (3, "CC BY all")]
    got = licence_notices(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert {r["doc_id"]: [(n["start"], n["label"]) for n in r["notices"]] for r in got} == {0: [], 1: [], 2: [], 3: [(0, "cc-by")]}


def test_every_query_of_a_small_table_gets_all_answers(spark):
    numbers = np.random.default_rng(4).normal(size=(6, 64))
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(numbers)], "vec_id long, embedding array<double>")
    cosine = numbers @ numbers.T / np.linalg.norm(numbers, axis=1) / np.linalg.norm(numbers, axis=1)[:, None]
    want = {(q, rank, int(i)) for q in range(6) for rank, i in enumerate([i for i in np.argsort(-cosine[q]) if i != q][:5], 1)}
    assert {(r["query_id"], r["rank"], r["vec_id"]) for r in nearest(table, table).collect()} == want
    assert nearest(table, table, k=9).count() == 6 * 5


def test_messages_without_a_conversation_id_are_one_conversation(spark):
    # Made-up turns.
    rows = [(None, 0, "user", "a"), (None, 1, "assistant", "b"), (1, 0, "user", "c")]
    chats = formatted(reply_paths(conversation_messages(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))))
    got = {r["tree"]: [t["text"] for t in r["turns"]] for r in chats.select("tree", turns_in(F.col("transcript")).alias("turns")).collect()}
    assert got == {None: ["a", "b"], 1: ["c"]}


def test_archives_of_other_crawlers(spark):
    # A made-up archive with the headers that public crawls use.
    http = "HTTP/1.1 200 OK\r\nX-Crawler-Content-Encoding: gzip\r\nContent-Type: text/html\r\n\r\n<p>plain"
    records = [("warcinfo", "application/warc-fields", "software: test\r\n\r\nformat: WARC"), ("request", "application/http; msgtype=request", "GET / HTTP/1.1\r\n\r\n"),
               ("response", "application/http; msgtype=response", http)]
    path = scratch_path(spark, "crawl").removeprefix("file:")
    os.makedirs(path)
    with open(f"{path}/a.warc.gz", "wb") as file:  # one gzip member per record
        for kind, content, body in records:
            file.write(gzip.compress(f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Date: 2020-01-01T00:00:00Z\r\nContent-Type: {content}\r\n"
                                     f"Content-Length: {len(body)}\r\n\r\n{body}\r\n\r\n".encode()))
    register_warc(spark)
    got = {r["record_type"]: bytes(r["payload"]).decode() for r in spark.read.format("warc").load(path).collect()}
    assert got == {"warcinfo": records[0][2], "request": "", "response": "<p>plain"}
    assert spark.read.format("warc").load(path).where("record_type = 'response'").count() == 1


def test_signatures_and_public_keys_are_no_secrets():
    # Made-up structures: a signature, two public keys, and private keys in the three usual layouts.
    part = lambda tag, data: bytes([tag, len(data)]) + data
    number = lambda size, first=7: part(2, bytes([first]) * size)
    algorithm = part(0x30, part(6, b"\x2a\x03"))
    public = [number(32) + number(32), algorithm + part(3, b"\0" * 33), number(40) + number(3)]
    private = [number(1, 1) + part(4, b"k" * 32), number(1, 0) + algorithm + part(4, b"k" * 32), number(1, 0) + number(9) * 8]
    text = lambda fields: f"x {base64.b64encode(part(0x30, fields)).decode()} y"
    assert [len(find_secrets(text(fields))) for fields in public + private] == [0, 0, 0, 1, 1, 1]
    assert [len(find_secrets(text(fields).replace("x ", "TEAM/"))) for fields in public + private] == [0, 0, 0, 1, 1, 1]


def test_long_runs_are_searched_once():
    begun = time.monotonic()
    assert find_secrets("eyJ" * 400_000) == [] and find_secrets("MIIE" * 300_000) == []
    assert time.monotonic() - begun < 5
