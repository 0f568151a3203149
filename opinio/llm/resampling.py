"""Importance resampling of documents towards a target distribution of hashed one- and two-word features.

Features are counted in buckets of their CRC-32. The CRC states of frequent
words and the buckets of frequent words' pairs are broadcast; the CRC of every
other feature is computed from its bytes. So a bucket's total is exact,
whatever the frequent words are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinio.operators.indexing import dense_index
from opinio.session import materialize

BUCKETS = 10_000
#: Words that make up one in so many of all words are frequent, so there can't be more of them; their bytes at most; those whose pairs are broadcast too.
FREQUENT = 1 << 16
FREQUENT_BYTES = 64
PAIRED = 1 << 10
#: Bytes of text handled together.
BLOCK = 1 << 22
#: A-Z in lower case, and blanks for all that separates words: ASCII without letters and digits.
PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


class Lot(NamedTuple):
    """The words of some texts: ``words[ids[k]]`` is the k-th one, in text ``rows[k]``.

    ``joined[k]`` tells whether the word before is in the same text; a word
    that only stands for the end of the lot before is not ``new``.
    """

    words: list[bytes]
    ids: np.ndarray
    rows: np.ndarray
    joined: np.ndarray
    new: np.ndarray


def lots(texts: list[bytes | None]) -> Iterator[Lot]:
    """All words of the texts; a long text goes over several lots, each beginning with the last word of the one before."""
    parts, size = [], 0
    for row, text in enumerate(texts):
        data = (text or b"").translate(PLAIN)
        start = stop = 0
        while stop < len(data):
            again, stop = stop > 0, data.find(b" ", stop + BLOCK)
            stop = len(data) if stop < 0 else stop
            part = data[start:stop]
            parts.append((row, again, part))
            size += len(part)
            if size >= BLOCK:
                yield _lot(parts)
                parts, size = [], 0
            if part.strip():
                start += part.rstrip().rfind(b" ") + 1
    if parts:
        yield _lot(parts)


def _lot(parts: list[tuple[int, bool, bytes]]) -> Lot:
    data = np.frombuffer(b" " + b" ".join(part for _, _, part in parts) + b" ", np.uint8)
    inside = data != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    found = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])]).dictionary_encode()
    # Parts follow each other with a blank between.
    part = np.searchsorted(1 + np.cumsum([0] + [len(p) + 1 for _, _, p in parts[:-1]]), starts, "right") - 1
    first = np.diff(part, prepend=-1) != 0
    again = np.array([a for _, a, _ in parts], bool)
    return Lot(found.dictionary.to_pylist(), found.indices.to_numpy(), np.array([r for r, _, _ in parts])[part], ~first, ~(first & again[part]))


def _shifts() -> np.ndarray:
    """``[n, k, b]``: what byte ``k`` of a CRC state, if it is ``b``, turns into when ``n`` more bytes follow."""
    table = np.zeros((FREQUENT_BYTES + 1, 4, 256), np.uint32)
    for n in range(FREQUENT_BYTES + 1):
        nothing = crc32(bytes(n))
        for bit in range(32):
            k, low = bit // 8, 1 << bit % 8
            table[n, k, low:2 * low] = table[n, k, :low] ^ np.uint32(crc32(bytes(n), 1 << bit) ^ nothing)
    return table


class Features:
    """Finds the buckets of all features of texts."""

    def __init__(self, frequent: list[bytes]):
        self.shifts = _shifts()
        self.states = {word: (k, crc32(word), crc32(word + b" ")) for k, word in enumerate(frequent)}
        some = frequent[:PAIRED]
        known = np.array([self.states[word] for word in some], np.int64).reshape(-1, 3)
        first, second = np.divmod(np.arange(len(some) ** 2), max(1, len(some)))
        found = self._after(known[first, 2], known[second, 1], np.array([len(word) for word in some], np.int64)[second])
        self.pairs = (found % BUCKETS).reshape(len(some), len(some))

    def _after(self, state: np.ndarray, crc: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The CRC of a text with this state when words of these CRCs and sizes follow."""
        result = crc.copy()
        for k in range(4):
            result ^= self.shifts[size, k, state >> 8 * k & 255]
        return result

    def __call__(self, lot: Lot) -> tuple[np.ndarray, np.ndarray]:
        """The text and the bucket of each feature: first the words, then the pairs."""
        get = self.states.get
        known = np.array([get(word) or (PAIRED, crc32(word), crc32(word + b" ")) for word in lot.words], np.int64).reshape(-1, 3)
        sizes = np.array([len(word) for word in lot.words], np.int64)
        second = np.flatnonzero(lot.joined)
        a, b = lot.ids[second - 1], lot.ids[second]
        double = np.zeros(len(second), np.int64)
        common = np.maximum(known[a, 0], known[b, 0]) < len(self.pairs)
        double[common] = self.pairs[known[a[common], 0], known[b[common], 0]]
        long = sizes[b] > FREQUENT_BYTES
        rest = ~common & ~long
        double[rest] = self._after(known[a[rest], 2], known[b[rest], 1], sizes[b[rest]]) % BUCKETS
        for k in np.flatnonzero(long):
            double[k] = crc32(lot.words[b[k]], known[a[k], 2]) % BUCKETS
        single = known[lot.ids[lot.new], 1] % BUCKETS
        return np.concatenate([lot.rows[lot.new], lot.rows[second]]), np.concatenate([single, double])


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("text").cast("binary").alias("text"))


def frequent_words(docs: DataFrame) -> list[bytes]:
    """The frequent words of ``docs`` (text), counted over all of them; the first is the most frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lot in lots(batch.column(0).to_pylist()):
                n = np.bincount(lot.ids[lot.new], minlength=len(lot.words))
                yield pa.RecordBatch.from_arrays([pa.array(lot.words, pa.binary()), pa.array(n, pa.int64())], ["word", "n"])

    sums = _texts(docs).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    sums = materialize(sums, "word-counts")
    total = sums.agg(F.sum("n")).first()[0] or 0
    found = sums.where((F.octet_length("word") <= FREQUENT_BYTES) & (F.col("n") * FREQUENT >= total)).collect()
    return [bytes(row.word) for row in sorted(found, key=lambda row: (-row.n, row.word))]


def bucket_totals(docs: DataFrame, frequent) -> np.ndarray:
    """How many features of all rows of ``docs`` (text) fall into each bucket; ``frequent`` is a broadcast word list."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, total = Features(frequent.value), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for lot in lots(batch.column(0).to_pylist()):
                total += np.bincount(features(lot)[1], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS, dtype=np.int32)), pa.array(total)], ["bucket", "n"])

    total = np.zeros(BUCKETS, np.int64)
    for row in _texts(docs).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n
    return total


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, a thousand times the log of how much more frequent it is in the target, smoothed by one."""
    s, t = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t))) for a, b in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def weights(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` for each row of ``docs`` (doc_id, text).

    ``weight`` is the floored mean of the gains of a text's features towards
    the texts of ``target``; 0 without a feature. Null texts have no words;
    null and repeated ``doc_id`` are kept; other columns are not read.
    """
    context = docs.sparkSession.sparkContext
    frequent = context.broadcast(frequent_words(docs))
    gain = context.broadcast(gains(bucket_totals(docs, frequent), bucket_totals(target, frequent)))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        features, gain_of = Features(frequent.value), gain.value
        for texts in batches:
            total = np.zeros((3, len(texts)), np.int64)
            for lot in lots(list(texts)):
                rows, buckets = features(lot)
                total[0] += np.bincount(lot.rows[lot.new], minlength=len(texts))
                total[1] += np.bincount(rows, minlength=len(texts))
                np.add.at(total[2], rows, gain_of[buckets])
            yield pd.DataFrame({"n_words": total[0], "n_features": total[1], "weight": total[2] // np.maximum(total[1], 1)})

    return docs.select("doc_id", weigh(F.col("text").cast("binary")).alias("found")).select("doc_id", "found.*")


def draw(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for each row of ``docs``; ``rank`` is null where a row isn't drawn.

    Of the rows with at least ``min_words`` words, ``percent`` in a hundred are
    drawn without replacement, with chances that rise with their weight: a
    score adds Gumbel noise, which follows from ``seed`` and ``doc_id``, and the highest
    scores win, then the smaller ``doc_id``. Rows with a null ``doc_id`` share
    their noise and lose ties. An empty table gives an empty result.
    """
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    uniform = (noise.cast("double") + 0.5) / 4294967296.0
    rows = weights(docs, target).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    # Stored, as sorting reads its input twice.
    rows = materialize(rows.withColumn("enough", F.col("n_words") >= min_words), "weights")
    order = [F.desc("enough"), F.desc("score"), F.asc_nulls_last("doc_id"), "n_features", "weight"]
    placed = dense_index(rows, order, name="place", start=1)
    drawn = F.lit(percent) * placed.where("enough").count()
    rank = F.when(F.col("enough") & (F.col("place") * 100 <= drawn), F.col("place"))
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
