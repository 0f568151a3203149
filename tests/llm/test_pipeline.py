"""All stages of the corpus pipeline on small made-up tables."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    words = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(400)]
    line = lambda n: " ".join(rng.choice(words) for _ in range(n))
    item, shared, copied = line(25), line(8), line(60)
    found = {k: line(50) for k in range(40)}
    found |= {50: copied, 51: copied, 52: found[0] + " " + item, 53: shared + "\n" + line(40), 54: line(40) + "\n" + shared, 55: "12 !", 56: "", 57: None}
    return found, item, shared


def test_stages_take_out_what_they_are_for(spark, tmp_path, texts):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    found, item, shared = texts
    rows = [(k, t, "xx", "s", len(t or "")) for k, t in found.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("i", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    tokens = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(tokens) == [*range(40), 50, 53, 54]
    # The tokenizer marks the ends of words and puts blanks between tokens.
    holds = lambda row: shared in row.decoded.replace(" ", "").replace("</w>", " ")
    assert holds(tokens[53]) and not holds(tokens[54])
    assert all(r.n_tokens == len(r.ids) > 0 for r in tokens.values())


def test_empty_tables_give_no_tokens(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
