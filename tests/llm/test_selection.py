"""Sharding, importance resampling and token alignment against brute force on small made-up texts."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from opinio.llm import alignment, queries, resampling, sharding

SCHEMA = "doc_id long, text string, weight string, shard int, slot int"


def table(spark, texts):
    """Rows with extra columns whose names the results use too."""
    return spark.createDataFrame([(i, t, "x", -1, -1) for i, t in texts], SCHEMA)


def jump(key, shards):
    """The published algorithm."""
    key, shard, after = key % (1 << 64), -1, 0
    while after < shards:
        shard, key = after, (key * 2862933555777941757 + 1) % (1 << 64)
        after = int((shard + 1) * (float(1 << 31) / float((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 2, 40, 1000, 100_000])
def test_jumps_follow_the_published_algorithm(spark, shards):
    rng = random.Random(shards)
    keys = [0, 1, -1, (1 << 63) - 1, -(1 << 63)] + [rng.getrandbits(64) - (1 << 63) for _ in range(200)]
    rows = spark.createDataFrame([(k,) for k in keys], "k long").select("k", sharding.jump(F.col("k"), shards).alias("to")).collect()
    for row in rows:
        assert row.to.shard == jump(row.k, shards)
        assert (shards if row.to.next == shards else row.to.shard) == jump(row.k, shards + 1)


def test_keys_that_need_many_jumps_arrive(spark, monkeypatch):
    monkeypatch.setattr(sharding, "STEPS", 2)
    rows = spark.range(500).select("id", sharding.jump(F.xxhash64("id"), 300).alias("to"), F.xxhash64("id").alias("k")).collect()
    assert all(row.to.shard == jump(row.k, 300) for row in rows)


def test_slots_have_no_gaps(spark):
    # Most rows share a key.
    docs = table(spark, [(i if i % 3 else 7, f"t{i}") for i in range(300)] + [(None, None)] * 3).repartition(5)
    rows = sharding.numbered(sharding.sharded(docs, 4)).collect()
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert len(rows) == 303 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({row.shard for row in rows if row.doc_id is None}) == 1
    assert sharding.numbered(sharding.sharded(docs.limit(0), 4)).count() == 0


def test_shards_are_written_in_files_of_bounded_size(spark, tmp_path):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    sharding.write_shards(docs, str(tmp_path / "out"), 3, rows_per_file=50)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(r.doc_id for r in back.collect()) == list(range(400))
    largest = back.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert largest <= 50 and {p.name for p in (tmp_path / "out").glob("shard=*")} == {"shard=0", "shard=1", "shard=2"}


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, words + [" ".join(p) for p in pairwise(words)]


@pytest.mark.parametrize("sizes", [{}, {"FREQUENT": 20, "PAIRED": 4, "FREQUENT_BYTES": 8, "BLOCK": 50}, {"FREQUENT": 0}])
def test_draws_follow_exact_bucket_totals(spark, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(resampling, name, value)
    rng = random.Random(9)
    pool = [f"w{int(rng.paretovariate(0.7))}" for _ in range(300)] + ["ÄÖ", "中文字", "x-y", "A\x85b", "it's", "l" * 90, "😀"]
    texts = [" ".join(rng.choice(pool) for _ in range(rng.choice([0, 1, 19, 20, 40, 200]))) for _ in range(120)]
    rows = [*enumerate(texts), (500, None), (501, " \n"), (502, texts[-1])]
    target = [(0, " ".join(rng.choice(pool[:40]) for _ in range(200))), (1, None)]
    got = {r.doc_id: tuple(r) for r in resampling.draw(table(spark, rows), table(spark, target)).collect()}

    bucket = lambda feature: zlib.crc32(feature.encode()) % 10_000
    source, wanted = (Counter(bucket(f) for _, text in some for f in features(text)[1]) for some in (rows, target))
    s, t = source.total() + 10_000, wanted.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s / ((source[b] + 1) * t)))
    expected, enough = {}, []
    for i, text in rows:
        words, found = features(text)
        weight = sum(gain(bucket(f)) for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
        enough += [(-expected[i][2], i)] if len(words) >= 20 else []
    rank = {i: k for k, (_, i) in enumerate(sorted(enough)[:25 * len(enough) // 100], 1)}
    assert got == {i: (i, *e, rank.get(i)) for i, e in expected.items()}


def test_draws_of_odd_rows(spark):
    target = table(spark, [(1, "a b c")])
    assert resampling.draw(table(spark, []), target).count() == 0
    same = resampling.draw(table(spark, [(None, "a b " * 20)] * 4 + [(3, "a b " * 20)] * 4), target.limit(0)).collect()
    assert sorted(r.rank for r in same if r.rank) == [1, 2]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.mark.parametrize(("broadcast", "large"), [(1 << 19, 1 << 12), (30, 3)])
def test_aligned_tokens(spark, tokenizers, monkeypatch, broadcast, large):
    """Chunks, spans and links give what whole texts, compared byte by byte, do."""
    monkeypatch.setattr(alignment, "BROADCAST", broadcast)
    monkeypatch.setattr(alignment, "LARGE", large)
    monkeypatch.setattr(alignment, "TOGETHER", 30)
    rng = random.Random(5)
    parts = ["the", "Haus", "don't", "日本", "é", "😀", "🧿", "<s>", "<|endoftext|>", "<0x41>", "\n", "\t", "  ", " ", " ", " ", "　", "12", "...", "ing", "\x00", "\x1c"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.choice([1, 5, 60]))) for _ in range(150)]
    rows = [*enumerate(texts), (200, None), (201, ""), (202, "a ▁ b"), (203, " "), (None, "the end"), (None, "the end"), (204, "a" * 3000)]

    with open(tokenizers[0], encoding="utf-8") as one, open(tokenizers[1], "rb") as two:
        both = alignment.Aligner(one.read(), two.read())
    groups = []
    for _, text in rows:
        a = both.first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = both.second.encode(text) if text else []
        spelled = [[both.first_bytes[t] for t in a], [both.second_bytes[t] for t in b]]
        if any(b"".join(s) != (" " + (text or "")).encode() for s in spelled):
            groups.append([])
            continue
        ends = [list(accumulate(map(len, s))) for s in spelled]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        places = [(0, 0)] + [(ends[0].index(c) + 1, ends[1].index(c) + 1) for c in cuts]
        groups.append([(a[i:k], b[j:m]) for (i, j), (k, m) in pairwise(places)])
    assert sum(not g for g in groups) == 3
    links = [Counter((x, y) for a, b in g for x in a for y in b) for g in groups]
    documents = Counter(pair for found in links for pair in found)
    highest = defaultdict(int)
    for (x, _), n in documents.items():
        highest[x] = max(highest[x], n)
    expected = []
    for (i, _), g, found in zip(rows, groups, links, strict=True):
        best = sum(n for p, n in found.items() if documents[p] == highest[p[0]])
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        expected.append((i, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), found.total(), written, best, sum(n * documents[p] for p, n in found.items())))
    got = alignment.with_support(alignment.align(table(spark, rows), *tokenizers))
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
    assert alignment.with_support(alignment.align(table(spark, []), *tokenizers)).count() == 0


@pytest.mark.parametrize("query", [queries.document_shards, queries.benchmark_like_documents, queries.aligned_tokens])
def test_queries_return_every_document_once(spark, tokenizers, tmp_path, query):
    table(spark, [(1, "One two."), (2, None), (3, ""), (4, "One two.")]).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("a", "two three")], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = {r.doc_id: r.asDict() for r in query(spark, str(tmp_path)).collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    if query is queries.document_shards:
        assert [rows[i]["size"] for i in (1, 2)] == [24, 16] and rows[1]["text_crc32"] == zlib.crc32(b"One two.")
    if query is queries.aligned_tokens:
        assert rows[2]["groups_sha256"] == "" and rows[1]["groups_sha256"] == rows[4]["groups_sha256"] != ""
