"""Properties over random text: Spark expressions agree with a plain Python statement of the rules."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickertext.functions.text import extract_hashtags, tokenize
from tickertext.operators.counting import hashtag_counts

TAG = re.compile(r"(?:^|[ \t\n\x0b\f\r])(#+[A-Za-z0-9_-]+)")
ALPHABET = st.sampled_from(list("#ab_-Z9 \t\n\x0b\f\r,.(é😀x"))
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=60)


def python_tags(text):
    out = []
    for t in TAG.findall(text):
        out.append("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t))
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(TEXTS)
def test_hashtags_and_tokens_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = {r["i"]: (r["tags"], r["toks"]) for r in df.select(
        "i", extract_hashtags("text").alias("tags"), tokenize("text").alias("toks")).collect()}
    for i, t in enumerate(texts):
        assert got[i][0] == python_tags(t)
        assert got[i][1] == [x for x in t.split(" ") if x != ""]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(TEXTS)
def test_counts_sum_to_occurrences(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    total = sum(len(python_tags(t)) for t in texts)
    counted = hashtag_counts(df).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    assert counted == total
