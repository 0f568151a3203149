"""Text expressions: cleaning, tokens, phrases, stop words, scores."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from opinio.functions.text import (
    clean_text, clean_words, remove_stopwords, scale_score, sentiment_parts, strip_non_ascii, word_tokens,
)


def _python_clean(text):
    """Brute-force restatement of the cleaning rule, used as the expected value."""
    if text is None:
        return None
    out = []
    for piece in text.split(" "):
        w = re.sub(r"[^a-z\-]+", " ", piece.lower()).replace("-", " ").strip(" ")
        if w:
            out.append(w)
    return " ".join(out)


CASES = [None, "", "a.-b", "Hello,  World!", "new\nline\tand tab", "Ünïcödé wörds ok", "x-y-z", "   ",
         "émoji 🙂 end", "ALL-CAPS--text", "a", "12 monkeys", "trailing- -"]


def test_clean_text_matches_rule(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(CASES)], "id int, t string")
    got = {r["id"]: r["c"] for r in df.select("id", clean_text("t").alias("c")).collect()}
    for i, t in enumerate(CASES):
        assert got[i] == _python_clean(t), t
    assert got[2] == "a  b"
    assert got[1] == ""
    assert got[0] is None


def test_clean_text_idempotent_up_to_blanks(spark):
    df = spark.createDataFrame([(t,) for t in CASES if t is not None], "t string")
    rows = df.select(clean_text("t").alias("a"), clean_text(clean_text("t")).alias("b")).collect()
    for r in rows:
        assert re.sub(" +", " ", r["a"]) == re.sub(" +", " ", r["b"])
        assert re.fullmatch("[a-z ]*", r["a"])


def test_word_tokens_two_or_more_word_chars(spark):
    df = spark.createDataFrame([("I am_a Tëst, x 42 ok",)], "t string")
    assert df.select(word_tokens("t").alias("w")).first()["w"] == ["am_a", "tëst", "42", "ok"]


def test_remove_stopwords_keeps_order_and_repeats(spark):
    df = spark.createDataFrame([("The cat and the cat sat",)], "t string")
    words = df.select(F.array_join(remove_stopwords(clean_words("t")), " ").alias("w")).first()["w"]
    assert words == "cat cat sat"
    none = df.select(F.array_join(remove_stopwords(clean_words("t"), []), " ").alias("w")).first()["w"]
    assert none == "the cat and the cat sat"


def test_scale_score_edges(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (-1.3,), (0.4,), (float("-inf"),), (float("nan"),)], "r double")
    got = [r["s"] for r in df.select(scale_score("r").alias("s")).collect()]
    assert got[:5] == [0.0, 1.0, 1.0, 0.4, 1.0]
    assert got[5] != got[5]


def test_sentiment_parts(spark):
    df = spark.createDataFrame([("pos_nimbra",), ("oot",), ("neg_a_b",)], "n string")
    rows = df.select(sentiment_parts("n").alias("p")).collect()
    assert [(r.p.polarity, r.p.product_key) for r in rows] == [("pos", "nimbra"), (None, None), ("neg", "a_b")]


def test_strip_non_ascii(spark):
    df = spark.createDataFrame([("café ✓ ok",)], "t string")
    assert df.select(strip_non_ascii("t").alias("s")).first()["s"] == "caf  ok"
