"""Exact, near, line and passage de-duplication against brute force on small made-up texts."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from opinio.llm import exact, lines, passages, simhash

SCHEMA = "doc_id long, text string, keep_id string, line int"


def table(spark, texts):
    """Rows with extra columns whose names the results use too."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], SCHEMA)


def some_texts():
    rng = random.Random(7)
    words = ["alpha", "beta", "gamma", "delta", "één", "中文", "Zeta,", "eta."]
    texts = [" ".join(rng.choice(words) for _ in range(rng.choice([1, 2, 5, 60, 90]))) for _ in range(40)]
    texts += [t.replace(" ", "\n", 3) for t in texts[:10]] + texts[:5] + [texts[30] + " end"] + ["", " \t", "😀"]
    return [*enumerate(texts), (100, None)]


@pytest.mark.parametrize("digest", [None, "weak"])
def test_exact_copies(spark, digest):
    from pyspark.sql import functions as F

    texts = some_texts()
    weak = {"digest": lambda text: F.length(text) % 3} if digest else {}
    got = {r.doc_id: r for r in exact.exact_copies(table(spark, texts), **weak).collect()}
    groups = collections.defaultdict(list)
    for i, t in texts:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    assert len(got) == len(texts)
    for content, group in groups.items():
        for _, i in group:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (min(group)[1], len(group), i == min(group)[1])
            assert got[i].text_sha256 == hashlib.sha256(content.encode()).hexdigest()


def test_repeated_rows_and_null_ids_are_counted(spark):
    got = exact.exact_copies(spark.createDataFrame([(1, "a"), (1, "a"), (None, "a")], "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.keep_id, r.group_size, r.kept) for r in got) == [("1", 1, 3, True)] * 2 + [("None", 1, 3, False)]


def test_fingerprints_and_components(spark):
    texts = some_texts()
    got = {r.doc_id: r for r in simhash.near_copies(table(spark, texts)).collect()}

    def fingerprint(text):
        words = re.findall(r"[^\x20\t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        parts = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts}
    assert {i: r["print"] % (1 << 64) for i, r in got.items()} == prints
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    assert {i: r.component_id for i, r in got.items()} == group


def test_all_close_fingerprints_are_linked(spark):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(20)]
    values = {c ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(0, 4))}) for c in centres for _ in range(40)}
    signed = sorted(int(np.uint64(v).astype(np.int64)) for v in values)
    links = simhash.links(spark.createDataFrame([(v,) for v in signed], "print long"), 2).collect()
    groups = {v: v for v in signed}

    def root(v):
        while groups[v] != v:
            v = groups[v]
        return v

    for a, b in links:
        groups[max(root(a), root(b))] = min(root(a), root(b))
    for a in signed:
        for b in signed:
            if ((a ^ b) % (1 << 64)).bit_count() <= 2:
                assert root(a) == root(b)


def test_near_copies_leave_one_document(spark):
    docs = spark.createDataFrame([(3, "a b c d"), (2, "A b c d"), (5, None), (7, ""), (9, "x y z w v")], "doc_id long, text string")
    assert sorted(r.doc_id for r in simhash.without_near_copies(docs).collect()) == [2, 5, 9]


def test_near_copies_with_repeated_and_null_ids(spark):
    rows = [(1, "a b c d", 1), (1, "a b c d", 2), (1, "x y z w v", 3), (None, "A b c d", 4), (None, "k l m n o p", 5)]
    left = simhash.without_near_copies(spark.createDataFrame(rows, "doc_id long, text string, body int")).collect()
    assert sorted((str(r.doc_id), r.text) for r in left) == [("1", "a b c d"), ("1", "x y z w v"), ("None", "k l m n o p")]


@pytest.mark.parametrize("common", [1, 20, 1000])
def test_copied_runs_are_measured(spark, monkeypatch, common):
    monkeypatch.setattr(lines, "COMMON", common)
    rng = random.Random(11)
    pool = [f"line {k}" for k in range(12)]
    texts = [[rng.choice(pool) for _ in range(rng.randint(1, 20))] for _ in range(50)]
    texts += [[f"own {k}" for k in range(23)], ["new", *(f"own {k}" for k in range(23)), "newer", "own 3", "own 4", "newest"]]
    found = {r.doc_id: r for r in lines.copied_runs(table(spark, [(d, "\n\n".join(t)) for d, t in enumerate(texts)])).collect()}
    for d, text in enumerate(texts):
        # The longest run from each line that an earlier place has too.
        earlier = [(e, k) for e in range(d + 1) for k in range(len(texts[e]))]
        def common_lines(a, e, k):
            n = 0
            while a + n < len(text) and k + n < len(texts[e]) and text[a + n] == texts[e][k + n]:
                n += 1
            return n
        longest = [max((common_lines(a, e, k) for e, k in earlier if (e, k) < (d, a)), default=0) for a in range(len(text))]
        assert (d in found) == any(longest)
        if any(longest):
            assert found[d].lines == [2 * a for a, n in enumerate(longest) if n]
            assert max(longest) / 2 < found[d].longest <= max(longest)
    assert (found[51].runs, found[51].longest) == (2, 23)


@pytest.mark.parametrize("floor", [{}, {"min_words": 10}])
def test_later_copies_of_line_runs_go(spark, floor):
    rng = random.Random(3)
    # Made-up lines of one to twelve words, and blank ones.
    pool = ["a b c", "d", "e f", "g h i j k", "l m n o p q r s t u v w", "x y", "", "  ", "z z z z"]
    texts = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randint(1, 14)))) for i in range(60)]
    seen, split = {}, []
    for d, text in texts:
        split.append([(k, x.strip()) for k, x in enumerate(text.split("\n")) if x.strip()])
    runs = [(d, a, b) for d, s in enumerate(split) for a in range(len(s)) for b in range(a, len(s))
            if sum(len(x.split()) for _, x in s[a:b + 1]) >= floor.get("min_words", 1)]
    gone = collections.defaultdict(set)
    for d, a, b in runs:
        content = tuple(x for _, x in split[d][a:b + 1])
        if seen.setdefault(content, (d, a)) < (d, a):
            gone[d] |= {k for k, _ in split[d][a:b + 1]}
    expected = {d: "\n".join(x for k, x in enumerate(t.split("\n")) if k not in gone[d]) for d, t in texts}
    result = lines.without_repeated_lines(table(spark, texts), removed="n", **floor)
    assert result.columns == ["doc_id", "text", "keep_id", "line", "n"]
    assert {r.doc_id: r.text for r in result.collect()} == expected


def test_repeated_passages(spark, monkeypatch):
    monkeypatch.setattr(passages, "BLOCK", 4000)
    monkeypatch.setattr(passages, "BUCKET", 500)
    rng = random.Random(5)
    noise = lambda n: "".join(rng.choice("abcdé fgh") for _ in range(n))
    shared = [noise(n) for n in (150, 199, 201, 260, 700)]
    texts = [noise(rng.randint(0, 300)) + rng.choice(shared) + noise(rng.randint(0, 300)) for _ in range(40)]
    texts += [texts[0], texts[1], "ab" * 300, "short", "short", ""]
    rows = [*enumerate(texts), (100, None)]
    data = {i: (t or "").encode() for i, t in rows}
    count = collections.Counter(b[k:k + 200] for b in data.values() for k in range(len(b) - 199))
    got = {r.doc_id: tuple(r)[1:] for r in passages.repeated_passages(table(spark, rows)).collect()}
    for i, b in data.items():
        gone = np.zeros(len(b) + 1, bool)
        for k in range(len(b) - 199):
            if count[b[k:k + 200]] > 1:
                gone[k:k + 200] = True
        kept = bytes(x for x, g in zip(b, gone, strict=False) if not g)
        spans = int((gone[1:] & ~gone[:-1]).sum()) + int(gone[0])
        assert got[i] == (len(b), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())


@pytest.mark.parametrize("operator", [exact.exact_copies, simhash.near_copies, lines.without_repeated_lines, passages.repeated_passages])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(table(spark, [])).count() == 0
