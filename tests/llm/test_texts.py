"""Tokens, languages, page texts, personal data and benchmark leaks on small made-up texts."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from opinio.llm import bpe, counts, languages, leaks, pages, personal

SCHEMA = "doc_id long, text string, lang string, score int"


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_tokens_equal_the_librarys(spark, vocabulary, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(bpe, "PART", 50)
    whole = Tokenizer.from_file(vocabulary)
    whole.no_truncation()
    whole.no_padding()
    rng = random.Random(2)
    letters = ["a", "th", "in", "'s", "'", "!", "é", "中", "文", "x", "1", "😀", "<|endoftext|>", "\x01", " ", "\n"]
    texts = ["".join(rng.choice(letters[:rng.choice([3, 9, 13, 16])]) for _ in range(rng.choice([0, 10, 300]))) for _ in range(200)]
    rows = [(i if i % 9 else None, t, None, 1) for i, t in enumerate([*texts, None])]
    got = bpe.encode(spark.createDataFrame(rows, SCHEMA), vocabulary, lambda ids, decode: (ids, decode(ids)), "ids array<int>, back string")
    expected = [(i or -1, whole.encode(t or "", add_special_tokens=False).ids) for i, t, _, _ in rows]
    expected = sorted((i, ids, whole.decode(ids, skip_special_tokens=False)) for i, ids in expected)
    assert sorted((r.doc_id or -1, list(r.ids), r.back) for r in got.collect()) == expected


def test_piece_counts_equal_greedy_splitting(spark):
    pieces = [tuple(p.encode()) for p in ("ab", "abc", "bcd", "cde", "abcdex")] + [(*b"cd", counts.END), (*b"e", counts.END)]
    machine, known = counts.automaton(pieces), set(pieces) | {(b,) for b in range(256)}

    def greedy(word):
        rest, n = (*word.encode(), counts.END), 0
        while rest and rest != (counts.END,):
            size = next(k for k in range(len(rest), 0, -1) if rest[:k] in known)
            rest, n = rest[size:], n + 1
        return n

    rng = random.Random(1)
    for _ in range(2000):
        word = "".join(rng.choice("abcdexé") for _ in range(rng.randint(1, 12)))
        assert counts.count_pieces(word, *machine) == greedy(word)


def test_piece_counts_of_odd_texts(spark, vocabulary):
    docs = spark.createDataFrame([(1, None, "", 1), (2, "", "", 1), (3, "The the!", "", 1)], SCHEMA)
    assert [r[0] for r in docs.orderBy("doc_id").select(counts.piece_count(F.col("text"), vocabulary, spark)).collect()] == [0, 0, 3]


def test_memory_for_languages_does_not_grow_with_a_batch():
    weights = np.random.default_rng(3).normal(size=(languages.BUCKETS + 1, 4)).astype(np.float32)
    model = languages.LanguageModel(list("abcd"), np.zeros(4), weights)
    # Made-up texts of 2,000 letters.
    texts = pd.Series([f"{chr(97 + k % 26)}bc de" * 333 for k in range(24000)])
    tracemalloc.start()
    found = languages.fits(texts, model)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == len(texts) and peak < texts.str.len().sum() / 2


def test_languages_of_held_out_texts(spark):
    rng = random.Random(4)
    syllables = {"xx": ["ba", "lo", "ki", "mu"], "yy": ["stra", "gen", "ich", "tz"], "zz": ["éa", "ñi", "ó", "lla"]}
    text = lambda lang: " ".join("".join(rng.choice(syllables[lang]) for _ in range(3)) for _ in range(20))
    rows = [(i, text(lang), lang, 1) for i in range(60) for lang in syllables]
    model = languages.fit(spark.createDataFrame(rows, SCHEMA))
    new = [(i, text(lang), lang, 1) for i in range(20) for lang in syllables] + [(99, None, "xx", 1), (100, "12 !", "xx", 1), (101, "", None, 1)]
    docs = spark.createDataFrame(new, SCHEMA)
    found = docs.select("doc_id", "lang", languages.language_of(F.col("text"), model, spark).alias("f")).collect()
    assert all(r.f.lang == ("und" if r.doc_id > 98 else r.lang) and 0 <= r.f.score <= 1 for r in found)
    assert languages.in_known_language(docs).count() == 60
    assert languages.in_known_language(docs.limit(0)).count() == 0


def test_long_texts_in_an_unknown_language_go(spark):
    rng = random.Random(8)
    # Made-up languages; no row is labelled with the third.
    syllables = {"xx": ["ba", "lo", "ki", "mu"], "yy": ["stra", "gen", "ich", "tz"], None: ["wep", "dvo", "juq", "fy"]}
    text = lambda lang, n: " ".join("".join(rng.choice(syllables[lang]) for _ in range(3)) for _ in range(n))
    rows = [(i, text(lang, 60), lang, 1) for i in range(60) for lang in syllables]
    rows += [(100, text("xx", 60).upper() + "!! 12", None, 1), (101, "b", None, 1)]
    kept = languages.in_known_language(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.lang or "") for r in kept) == sorted([(i, lang) for i in range(60) for lang in ("xx", "yy")] + [(100, ""), (101, "")])


def test_every_label_is_learned(spark, monkeypatch):
    monkeypatch.setattr(languages, "BLOCK", 700)
    # Made-up languages of four letters each.
    rows = [(i, "".join(chr(0x4E00 + 4 * (i % 70) + k) for k in (0, 1, 2, 3, i // 70)) * 5, f"l{i % 70}", 1) for i in range(210)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = docs.select("lang", languages.language_of(F.col("text"), languages.fit(docs), spark)["lang"].alias("found")).collect()
    assert len(found) == 210 and all(r.lang == r.found for r in found)


def test_no_ngram_is_lost_where_a_long_text_is_cut():
    text = "abcdefghij" * 7 + "k"
    counted = lambda size: sum(
        languages.np.bincount(languages.ngram_buckets(points, ends, order, lent), minlength=languages.BUCKETS + 1)[:-1]
        for points, ends, _, lent in languages._blocks([text, "lm", text[:21]], size) for order in languages.ORDERS)
    for size in (1, 2, 3, 7, 10, 20, 70):
        assert (counted(size) == counted(1000)).all()


def test_a_texts_language_does_not_depend_on_its_neighbours():
    points, ends = languages._points(["abc", "de"]), [3, 5]
    alone = languages.ngram_buckets(languages._points(["de"]), languages.np.array([2]), 2)
    assert list(languages.ngram_buckets(points, languages.np.array(ends), 2)[3:]) == list(alone)


PAGE = """<html><head><title>t</title></head><body><div id="top-menu"><a href=x>Home</a></div><div class="content"><h2>Title</h2>
<div>First &lt;part&gt; which goes on for a while, so that it is long enough to count as the main text of this page.</div>
<div class="ad-box">Buy now!</div><div>Second part,<br>also with a <a href="#">link</a> and   more words.</div></div>
<div class=sidebar><p>Long side text that goes on and on and on and on and on and on and on and on and on and on and on</p></div>
<div id="comments"><p>A reader says something</p></div><script>var t = "</p>";</script><footer>(c)</footer></body></html>"""


@pytest.mark.parametrize(("page", "text"), [
    (PAGE, "Title\n\nFirst <part> which goes on for a while, so that it is long enough to count as the main text of this page.\n\n"
           "Second part, also with a link and more words."),
    ("<nav>n</nav><article><h1>T</h1><p>Be.<p>Two&nbsp;x<aside>no</aside></article><p>after</p>", "T\n\nBe.\n\nTwo x"),
    ("a < b <p>tiny", "a < b\n\ntiny"), ("<nav>only</nav>", ""), ("", ""), (None, ""),
])
def test_main_text(page, text):
    assert pages.main_text(page) == text


@pytest.mark.parametrize("between", ['<div class="ad">Buy now!</div>', "<aside>Look here</aside>" * 4, '<p><a href="#">more</a></p>' * 4])
def test_text_on_both_sides_of_an_advert_stays(between):
    first, second = "The first part goes on. " * 20, "The second part is shorter. " * 10
    page = f'<body><div class="content"><p>{first}</p>{between}<p>{second}</p><div class="ad">Buy!</div><p>The end.</p></div></body>'
    assert pages.main_text(page) == f"{first.strip()}\n\n{second.strip()}\n\nThe end."


@pytest.mark.parametrize("around", ["article", "div"])
def test_parts_of_a_text_may_have_names_of_furniture(around):
    long = "We compare what was found with earlier work. " * 5
    page = (f'<{around}><h2 id="related-work"><a href="#related-work">Related work</a></h2><p>{long}</p><section id="discussion"><p>{long}</p></section>'
            f'<h2 id="search-methods">Search</h2><div class="notice">Note <a href="#">this</a> well.</div><div class="share-buttons">Share</div>'
            f'<div class="related"><p><a href="#">Another page</a></p></div><p>End.</p></{around}>')
    text = [long.strip(), long.strip(), "Search", "Note this well.", "End."]
    assert pages.main_text(page).split("\n\n")[-5:] == text
    assert around == "div" or pages.main_text(page).startswith("Related work")


STORY = "The story goes on and on, and tells all that happened. " * 6
SAID = "A reader says at length what they think about all of this. " * 4


@pytest.mark.parametrize(("page", "text"), [
    ("<div><p>{0}</p><p>{0}</p></div><article><p>Another story in short.</p></article>", "{0}\n\n{0}"),
    ("<div class=post><p>{0}</p></div><article><p>{1}</p></article>", "{0}"),
    ("<h1>Title</h1><article><p>{0}</p></article>", "Title\n\n{0}"),
    ('<main><p>{0}</p><div id="comments"><p>{1}</p></div></main>', "{0}"),
    ('<main><p>{0}</p><div class="post-comments"><p>{1}</p></div></main>', "{0}"),
    ('<div><p>{0}</p></div><section id="comments"><p>{1}</p></section>', "{0}"),
    ('<main><p>{0}</p><div class="sidebar-right"><p>{1}</p></div></main>', "{0}"),
    ('<main><div id="cookie-notice"><p>{1}</p></div><p>{0}</p></main>', "{0}"),
    ("<article><p>{0}</p></article><article><p>Read this too.</p></article><article><p>And this.</p></article>", "{0}"),
    ('<div class="content has-sidebar"><p>{0}</p></div><div class="sidebar">{1}</div>', "{0}"),
    ("<main><h1>Title</h1><article><p>{0}</p></article></main>", "Title\n\n{0}"),
])
def test_the_story_is_found_in_common_layouts(page, text):
    """Made-up pages: elements for articles hold the story, a part of it, or something else."""
    assert pages.main_text(f"<body>{page.format(STORY, SAID)}</body>") == text.format(STORY.strip())


def base_spans(text):
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def valid(kind, match):
        digits = [int(c) for c in match if c.isdigit()]
        luhn = sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits)))
        return [True, kind == 1 and all(int(p) <= 255 for p in match.split(".")), 12 <= len(digits) <= 19 and luhn % 10 == 0, 9 <= len(digits) <= 15][kind]

    return sorted((m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text or "") if valid(k, m[0]))


def test_base_spans_of_personal_data(spark):
    rng = random.Random(5)
    # Made-up numbers and addresses.
    parts = [*"0123456789" * 3, *" .-+@()_a%b,é", "4111111111111111", "+1 555", "1.2.3.4", "x@y.z", "😀"]
    texts = dict(enumerate("".join(rng.choice(parts) for _ in range(rng.randint(0, 120))) for _ in range(3000))) | {9999: None}
    docs = spark.createDataFrame([(i, t, "", 1) for i, t in texts.items()], SCHEMA)
    for row in personal.personal_data(docs).collect():
        assert [(s.start, s.kind, s.end) for s in row.spans if s.base] == base_spans(texts[row.doc_id])
    assert personal.personal_data(docs.limit(0)).count() == 0


def test_announced_phone_numbers_are_added(spark):
    texts = ["call +1 (724) 555-7058 now", "phone (724) 555-7058 today", "mail a.b@example.com"] * 5
    found = personal.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id % 3, len(r.spans)) for r in found} == {(0, 1), (1, 1), (2, 1)}


def test_benchmark_leaks(spark):
    rng = random.Random(6)
    words = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    items = [words(n) for n in (15, 30, 30, 55)] + [["too", "short"]]
    edited = [*items[3][:27], "changed", *items[3][28:]]
    docs = [words(80) + items[0] + words(9), words(300), edited + words(50), items[1], ["too", "short"] * 9, items[2][:12] + words(50)]
    rows = [(i, " ".join(d).title() + ".", "", 1) for i, d in enumerate(docs)] + [(50, None, "", 1), (51, "", "", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(9, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in leaks.benchmark_leaks(docs, benchmark).collect()}
    assert found.keys() == {(0, 0), (2, 3), (3, 1), (4, 4)} and found[0, 0] == found[4, 4] == 1 and 0.8 <= found[2, 3] < 1
    assert sorted(r.doc_id for r in leaks.without_leaks(docs, benchmark).collect()) == [1, 5, 50, 51]
    assert leaks.benchmark_leaks(docs, benchmark.limit(0)).count() == 0
    # Rows that share an id are judged one by one.
    alike = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert leaks.without_leaks(alike, benchmark).count() == 4


def test_edited_benchmark_items_are_found_among_few_candidates(monkeypatch):
    monkeypatch.setattr(leaks, "BLOCK", 300)
    rng = random.Random(2)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    items = [words(rng.choice([50, 90, 160])) for _ in range(300)]
    index = leaks.Index([(k, " ".join(i)) for k, i in enumerate(items)], 5)
    shingles = lambda text: Counter(zip(*(text[k:] for k in range(5)), strict=False))
    expected = found = 0
    for k, item in enumerate(items):
        changed = rng.sample(range(len(item)), rng.randint(1, 4))
        edited = ["new" if at in changed else w for at, w in enumerate(item)]
        a, b = shingles(item), shingles(edited)
        if (a & b).total() / (a | b).total() >= 0.8:
            expected += 1
            found += k in index.search(" ".join(words(60) + edited + words(60)), 0.8)
    assert expected > 50 and found >= 0.9 * expected
    looked_up = [len(index.candidates(size, rng.getrandbits(64))) for size in index.by_size for _ in range(300)]
    assert sum(looked_up) / 300 < 0.1 * len(items)


def test_every_labelled_text_counts_for_languages(spark):
    # Made-up texts: one letter for most of them, and a rare one in the last.
    rows = [(k, "aaaa", "xx") for k in range(6000)] + [(6000 + k, "qqqq", "xx") for k in range(3)]
    model = languages.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    bucket = languages.ngram_buckets(languages._points(["a", "q"]), languages.np.array([1, 2]), 1)
    often, rarely = model.weights[bucket, 0]
    assert abs(often - rarely - languages.np.log(24000.5 / 12.5)) < 1e-3
