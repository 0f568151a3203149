"""Seeded dummy articles with random sentiment scores, for demos and load tests.

Rows are generated per source with ``sequence`` + ``explode`` (no cross
join), and every random value is a hash of (seed, source, article number,
purpose), so the same seed gives the same rows whatever the partitioning.
Content is made of invented words built from a syllable list.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinio.functions.text import first_n_words
from opinio.sources.catalog import sentiment_table

# Syllables the invented words are built from.
SYLLABLES = ("ka", "lo", "mi", "ren", "tus", "vo", "da", "shi", "per", "nu", "qua", "zel", "bri", "op", "tan", "ex")

WINDOW_DAYS = 90
BLOCKS = 3


def _u(seed: int, *parts) -> Column:
    """A uniform number in [0, 1) from a hash of the seed and the parts."""
    h = F.xxhash64(F.lit(seed), *parts)
    return (F.pmod(h, F.lit(1_000_003)).cast("double")) / F.lit(1_000_003.0)


def _word(seed: int, key: Column, i: Column) -> Column:
    syl = F.array(*[F.lit(s) for s in SYLLABLES])
    n = F.lit(len(SYLLABLES))
    picks = [F.get(syl, F.pmod(F.xxhash64(F.lit(seed), key, i, F.lit(j)), n).cast("int")) for j in range(3)]
    two = _u(seed, key, i, F.lit("len")) < F.lit(0.5)
    return F.when(two, F.concat(picks[0], picks[1])).otherwise(F.concat(*picks))


def _block(seed: int, key: Column, b: int) -> Column:
    length = (F.lit(8) + F.floor(_u(seed, key, F.lit(b), F.lit("n")) * 13)).cast("int")
    idx = F.sequence(F.lit(1), length)
    return F.array_join(F.transform(idx, lambda i: _word(seed, key, i * F.lit(100) + F.lit(b))), " ")


def synth_articles(media: DataFrame, catalog: DataFrame, per_media: int = 100, seed: int = 0,
                   now: dt.datetime | str = "2025-07-01 00:00:00") -> tuple[DataFrame, DataFrame]:
    """``(articles, scores)`` of dummy data.

    articles: ``(id, media_id, content, url, published_at, is_analyzed)``;
    title = first 10 words + ' ' + media id; url = website_url + '/' + the
    title lower-cased with blanks replaced by '-'; published_at uniform in
    the 90 days before ``now``.
    scores: ``(article_id, sentiment_id, confident_score_raw, confident_score_scaled)``
    with 1 to 3 distinct sentiment ids per article and raw = scaled uniform
    in [0.5, 1.0].
    """
    ids = [r["id"] for r in sentiment_table(catalog).select("id").collect()]
    base = media.select(F.col("id").alias("media_id"), "website_url",
                        F.explode(F.sequence(F.lit(1), F.lit(per_media))).alias("n"))
    key = F.concat_ws(":", F.col("media_id").cast("string"), F.col("n").cast("string"))
    content = F.concat_ws("\n\n", *[_block(seed, key, b) for b in range(BLOCKS)])
    stamp = F.lit(now).cast("timestamp_ntz")
    offset = F.floor(_u(seed, key, F.lit("t")) * WINDOW_DAYS * 86400).cast("int")
    articles = base.select(
        (F.col("media_id") * F.lit(per_media) + F.col("n")).alias("id"), "media_id", "website_url",
        content.alias("content"), F.timestamp_add("SECOND", -offset, stamp).alias("published_at"), key.alias("_key"))
    title = F.concat(F.array_join(first_n_words("content", 10), " "), F.lit(" "), F.col("media_id").cast("string"))
    articles = articles.withColumns({
        "url": F.concat(F.col("website_url"), F.lit("/"), F.replace(F.lower(title), F.lit(" "), F.lit("-"))),
        "is_analyzed": F.lit(False),
    })
    pool = F.array(*[F.lit(int(i)).cast("bigint") for i in ids])
    k = (F.lit(1) + F.floor(_u(seed, F.col("_key"), F.lit("k")) * 3)).cast("int")
    order = F.array_sort(F.transform(pool, lambda s: F.struct(_u(seed, F.col("_key"), s).alias("r"), s.alias("s"))))
    chosen = F.slice(F.transform(order, lambda x: x["s"]), 1, k)
    scores = articles.select(F.col("id").alias("article_id"), "_key", F.explode(chosen).alias("sentiment_id"))
    score = F.lit(0.5) + F.lit(0.5) * _u(seed, F.col("_key"), F.col("sentiment_id"), F.lit("score"))
    scores = scores.select("article_id", "sentiment_id", score.alias("confident_score_raw"),
                           score.alias("confident_score_scaled"))
    return articles.select("id", "media_id", "content", "url", "published_at", "is_analyzed"), scores
