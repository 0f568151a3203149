"""SimHash fingerprints of texts and groups of texts whose fingerprints nearly agree.

All fingerprints are compared exactly, tile by tile: a tile holds the
fingerprints with the same population counts in each byte, and two tiles are
compared only if these counts differ by no more than the radius in all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opinio.llm.components import components

SEED = 42
#: Bytes of text whose words are held at once.
BLOCK = 1 << 20
#: Pairs of fingerprints that are compared at once.
PAIRS = 1 << 20


def shingles(text: str, words: int) -> Iterator[list[bytes]]:
    """Lists of the text's shingles, repeats included, with A-Z in lower case; shorter texts are one shingle."""
    data = text.encode("utf-8", "surrogatepass").lower()
    at, rest, any_yet = 0, [], False
    while at < len(data):
        stop = at + BLOCK
        while stop < len(data) and data[stop] not in b" \t\n\r\v\f":
            stop += 1
        found = rest + data[at:stop].split()
        if len(found) >= words:
            any_yet = True
            yield [b" ".join(s) for s in zip(*(found[k:] for k in range(words)), strict=False)]
        rest = found[len(found) - words + 1:] if len(found) >= words else found
        at = stop
    if rest and not any_yet:
        yield [b" ".join(rest)]


def fingerprint(text: str | None, words: int) -> int:
    """The bits that are set in over half the XXH64 hashes of the shingles; 0 without a word."""
    total, ones = 0, np.zeros(64, np.int64)
    for found in shingles(text or "", words):
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in found), np.uint64, len(found))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(found)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def fingerprint_of(text: Column, words: int) -> Column:
    """The fingerprint of a text column as a (signed) long."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return prints(text)


def byte_counts(prints: np.ndarray) -> np.ndarray:
    """The population counts of the eight bytes of each fingerprint."""
    return np.bitwise_count(prints.view(np.uint8).reshape(-1, 8))


def tile_names(counts: np.ndarray) -> np.ndarray:
    """Byte counts as one number; they have four bits each."""
    return (counts.astype(np.int64) << np.arange(0, 32, 4)).sum(axis=1)


def neighbour_steps(radius: int) -> np.ndarray:
    """Changes of the eight byte counts by ``radius`` in all at most, one of each pair of opposite ones."""
    steps = {(0,) * 8}
    for _ in range(radius):
        steps |= {s[:k] + (s[k] + d,) + s[k + 1:] for s in steps for k in range(8) for d in (-1, 1)}
    return np.array(sorted(s for s in steps if s > (0,) * 8), np.int8).reshape(-1, 8)


def links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints (column ``print``) at ``radius`` bits or fewer.

    Of each comparison of tiles only as many links are kept as connect the
    same fingerprints, so a cluster of any size gives no more than its size.
    """
    steps = neighbour_steps(radius)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1 << 16):
                values = batch.column(0).slice(at, 1 << 16).to_numpy(zero_copy_only=False).astype(np.int64)
                counts = byte_counts(values).astype(np.int8)
                yield _rows(tile_names(counts), values, True)
                for step in steps:
                    moved = counts + step
                    fits = ((moved >= 0) & (moved <= 8)).all(axis=1)
                    yield _rows(tile_names(moved[fits]), values[fits], False)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, guests in _tiles(batches):
            for a, b in _connect(own, guests, radius):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    dealt = prints.select("print").mapInArrow(deal, "tile long, print long, own boolean")
    tiles = dealt.repartition("tile").sortWithinPartitions("tile", F.desc("own"))
    return tiles.mapInArrow(compare, "a long, b long")


def _rows(tiles: np.ndarray, values: np.ndarray, own: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(tiles), pa.array(values), pa.array(np.full(len(values), own))], ["tile", "print", "own"])


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """A tile's own fingerprints with those of its neighbours, which come in several lots if they are many."""
    last, own = None, np.zeros(0, np.int64)
    for batch in batches:
        tile, value, mine = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(tile)) + 1, [len(tile)]])
        lots = np.stack([cuts[:-1], cuts[1:]], axis=1)[:len(tile)]
        # A tile's own rows come first: where there are none, nothing is compared.
        for start, stop in lots[mine[lots[:, 0]] | (tile[lots[:, 0]] == last)]:
            if tile[start] != last:
                last, own = tile[start], np.zeros(0, np.int64)
            new = int(mine[start:stop].sum())
            first, more, guests = own, value[start:start + new], value[start + new:stop]
            if new:
                own = np.concatenate([first, more])
                yield own, more
            if len(own) and len(guests):
                yield own, guests


def _connect(own: np.ndarray, others: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between close fingerprints of both arrays that span each cluster of them."""
    size = max(1, PAIRS // len(own))
    for at in range(0, len(others), size):
        part = others[at:at + size]
        i, j = np.nonzero(np.bitwise_count((part[:, None] ^ own[None, :]).view(np.uint64)) <= radius)
        a, b = part[i], own[j]
        differ = a != b
        if differ.any():
            yield _forest(a[differ], b[differ])


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As many links as connect what the pairs connect: each fingerprint with its cluster's first one."""
    if len(a) < 64:
        return a, b
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = places[:len(a)], places[len(a):]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, least)
        np.minimum.at(new, j, least)
        new = new[new]
        if (new == label).all():
            break
        label = new
    rest = label != np.arange(len(nodes))
    return nodes[rest], nodes[label[rest]]


def near_copies(docs: DataFrame, words: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id, print, component_id`` for each row of ``docs`` (doc_id, text).

    ``print`` is the SimHash of the text's shingles of ``words`` words.
    Documents are linked when their fingerprints differ in ``radius`` bits at
    most; ``component_id`` is the smallest ``doc_id`` that links lead to.
    Texts without a word, and null texts, have fingerprint 0 and are linked
    like others. Null and repeated ``doc_id`` are kept; other columns are not read.
    """
    prints = docs.select("doc_id", fingerprint_of(F.col("text"), words).alias("print")).checkpoint()
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = components(links(distinct, radius))
    rooted = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    names = rooted.join(least, "root").select("print", "component_id")
    return prints.join(names, "print").select("doc_id", "print", "component_id")


def without_near_copies(docs: DataFrame, words: int = 3, radius: int = 2) -> DataFrame:
    """The rows of ``docs`` that stay when one document of each group of near copies does: that with the smallest ``doc_id``.

    Rows with a null ``doc_id`` stay only if no other of their group has one.
    Rows that repeat a ``doc_id`` are told apart by their texts, and one of equal rows stays.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("body"))
    found = near_copies(docs.select(row.alias("doc_id"), "text"), words, radius)
    stay = found.select(F.col("component_id").alias("_row")).distinct()
    rows = docs.withColumn("_row", row).join(stay, "_row", "left_semi")
    # The join has brought equal rows together already.
    place = F.row_number().over(Window.partitionBy("_row").orderBy("_row"))
    return rows.withColumn("_place", place).where("_place = 1").select(*docs.columns)
