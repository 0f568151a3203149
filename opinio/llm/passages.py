"""Removal of repeated passages: every byte that a string of 200 bytes covers which occurs elsewhere too.

Instead of sorting all suffixes of a corpus at once, a difference cover picks
one position in eleven. Of two equal strings of 200 bytes, some position of
the cover lies at the same place in both, so the names of the short strings at
these positions tell beforehand which suffixes can be alike. Only those are
named by their first 200 bytes and sorted, one bucket of names at a time, and
no bucket holds more than a bounded number of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A perfect difference set: every number modulo PERIOD is the difference of two of its elements.
COVER = (1, 10, 11, 13, 27, 31, 68, 75, 83, 110, 115, 121)
PERIOD = 133
#: Length of the passages, and of the strings at cover positions, which lie within them.
LENGTH = 200
SHORT = LENGTH - PERIOD + 1
#: Bytes of text handled together, positions hashed at once, names sorted at once.
BLOCK = 1 << 21
SLICE = 1 << 19
BUCKET = 1 << 20
#: Kinds of the rows that go with a block's texts, after 0 and 1 for flags of short and long names: a text's own name.
SINGLE, COPIED = 2, 3


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    h = a * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(32)
    h += b
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    return h


def names(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit name of the string of ``length`` bytes (64 at least) from each position, by doubling."""
    n = len(data) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    eight = np.ndarray(len(data) - 7, "<u8", data.tobytes(), strides=(1,)).copy()
    size, name = 8, eight
    levels = {8: eight}
    while 2 * size <= length:
        name = _mix(name[:-size], name[size:])
        size *= 2
        levels[size] = name
    name = name[:n]
    while size < length:
        # The longest known string that still fits, or the last eight bytes.
        step = max((s for s in levels if s <= length - size), default=8)
        at = min(size, length - step)
        name = _mix(name, levels[step][at:at + n])
        size = at + step
    return name


class Block:
    """The texts of a block as bytes, one after the other."""

    def __init__(self, texts: pa.ChunkedArray):
        parts = [t.as_py() or b"" for t in texts]
        self.bounds = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
        self.data = np.frombuffer(b"".join(parts), np.uint8)

    def strings(self, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Positions with a string of ``length`` bytes within their text, their places in it, and the strings' names."""
        for at in range(0, len(self.data), SLICE):
            found = names(self.data[at:at + SLICE + length - 1], length)
            place = np.arange(at, at + len(found))
            text = np.searchsorted(self.bounds, place, "right") - 1
            fits = place + length <= self.bounds[text + 1]
            yield place[fits], (place - self.bounds[text])[fits], found[fits]

    def cover(self) -> tuple[np.ndarray, np.ndarray]:
        """Cover positions and the names of their short strings."""
        chosen = np.zeros(PERIOD, bool)
        chosen[list(COVER)] = True
        found = [(place[keep], name[keep]) for place, own, name in self.strings(SHORT) for keep in [chosen[own % PERIOD]]]
        return _joined(found)

    def candidates(self, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions whose passage holds a short string that is repeated, and the passages' names."""
        place, name = self.cover()
        hits = np.zeros(len(self.data) + PERIOD + 1, np.int32)
        hits[place[_is_repeated(name, repeated)] + 1] = 1
        np.cumsum(hits, out=hits)
        found = [(p[keep], name[keep]) for p, _, name in self.strings(LENGTH) for keep in [hits[p + PERIOD] > hits[p]]]
        return _joined(found)


def _joined(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    found = found or [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _is_repeated(name: np.ndarray, elsewhere: np.ndarray) -> np.ndarray:
    """Whether each name occurs again in this block or, by the flags of its sorted distinct names, in another one."""
    _, places, counts = np.unique(name, return_inverse=True, return_counts=True)
    return ((counts > 1) | elsewhere.astype(bool))[places]


def _lots(block: int, name: np.ndarray, buckets: int, width: int) -> pa.Table:
    """The distinct names of a block, a row for each bucket; of a name the first ``width`` bytes count."""
    name = np.unique(name)
    bucket = ((name >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(bucket)) + 1, [len(name)]]) if len(name) else np.zeros(1, int)
    first = name.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :width]
    # Byte by byte, as the first bytes of sorted names compress well.
    return pa.table({"bucket": bucket[cuts[:-1]], "block": np.full(len(cuts) - 1, block),
                     "names": pa.array([first[a:b].T.tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())})


def _compared(table: pa.Table, flags: pa.Table) -> pa.Table:
    """The texts of a block that are compared, with a column ``single`` that tells those without a copy."""
    stages = dict(zip(flags["flags"].to_pylist(), flags["stage"].to_pylist(), strict=True))
    found = [stages.get(name, 0) for name in table["name"].to_pylist()]
    return table.append_column("single", pa.array([s == SINGLE for s in found], pa.bool_())).filter(pa.array([s >= SINGLE for s in found], pa.bool_()))


def _compare(width: int, stage: int):
    """Sorts the names of one bucket and flags those that more than one block has."""

    def compare(table: pa.Table) -> pa.Table:
        lots = [np.frombuffer(x.as_py(), np.uint8).reshape(width, -1) for x in table["names"]]
        whole = np.zeros((sum(x.shape[1] for x in lots), 8), np.uint8)
        np.concatenate([x.T for x in lots], out=whole[:, :width])
        whole = whole.view(">u8").ravel().astype(np.uint64)
        order = np.argsort(whole)
        same = np.concatenate([[False], whole[order[1:]] == whole[order[:-1]], [False]])
        flags = np.zeros(len(whole), np.uint8)
        flags[order] = same[1:] | same[:-1]
        flags = np.split(flags, np.cumsum([x.shape[1] for x in lots])[:-1])
        return pa.table({"block": table["block"], "stage": np.full(len(lots), stage, np.int32), "bucket": table["bucket"],
                         "flags": pa.array([f.tobytes() for f in flags], pa.binary())})

    return compare


def _flags(table: pa.Table, stage: int) -> np.ndarray:
    """The flags of a block's sorted distinct names."""
    rows = sorted((b.as_py(), f.as_py()) for s, b, f in zip(table["stage"], table["bucket"], table["flags"], strict=True) if s.as_py() == stage)
    return np.frombuffer(b"".join(f for _, f in rows), np.uint8)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for each row of ``docs`` (doc_id, text).

    Removed is every byte of a text, in UTF-8, that lies in a string of
    ``LENGTH`` bytes which also starts anywhere else, in the same text or
    another. Null texts are empty. ``n_spans`` counts the maximal removed runs;
    ``kept_sha256`` is the digest of the bytes left. Null and repeated
    ``doc_id`` are kept, equal rows as copies of each other; other columns are not read.

    Whole copies are told by their digests; of each text one copy takes part
    in the comparison, so groups of copies of any size cost nothing more.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("data")).withColumn("digest", F.unhex(F.sha2("data", 256)))
    texts = rows.select("doc_id", "digest", F.octet_length("data").cast("long").alias("n_bytes")).checkpoint()
    groups = texts.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"), F.max("n_bytes").alias("n_bytes"))
    groups = groups.checkpoint()
    size = groups.agg(F.sum("n_bytes")).first()[0] or 0
    blocks, short_buckets, long_buckets = 1 + size // BLOCK, 1 + size // (8 * BUCKET), 1 + size // (2 * BUCKET)

    # One copy of each text is compared. Which one travels with the flags, so that texts are shuffled once.
    name = lambda doc_id: F.concat("digest", F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary"))
    data = rows.select("digest", name("doc_id").alias("name"), "data").withColumn("block", F.pmod(F.xxhash64("name"), F.lit(blocks)))
    firsts = groups.where(F.col("n_bytes") >= LENGTH).select(
        name("first").alias("flags"), F.when(F.col("copies") == 1, SINGLE).otherwise(COPIED).alias("stage"))
    firsts = firsts.select(F.pmod(F.xxhash64("flags"), F.lit(blocks)).alias("block"), "stage", F.lit(0).cast("long").alias("bucket"), "flags")

    def cover(key: tuple[pa.Scalar, ...], table: pa.Table, flags: pa.Table) -> pa.Table:
        return _lots(key[0].as_py(), Block(_compared(table, flags)["data"]).cover()[1], short_buckets, 6)

    def candidates(key: tuple[pa.Scalar, ...], table: pa.Table, flags: pa.Table) -> pa.Table:
        return _lots(key[0].as_py(), Block(_compared(table, flags)["data"]).candidates(_flags(flags, 0))[1], long_buckets, 8)

    def remove(key: tuple[pa.Scalar, ...], table: pa.Table, flags: pa.Table) -> pa.Table:
        table = _compared(table, flags)
        block = Block(table["data"])
        place, name = block.candidates(_flags(flags, 0))
        place = place[_is_repeated(name, _flags(flags, 1))]
        change = np.zeros(len(block.data) + 1, np.int32)
        np.add.at(change, place, 1)
        np.add.at(change, place + LENGTH, -1)
        gone = np.cumsum(change[:-1]) > 0
        result = []
        for digest, single, start, stop in zip(table["digest"], table["single"], block.bounds[:-1], block.bounds[1:], strict=True):
            if single.as_py():
                out = gone[start:stop]
                spans = int(out[0]) + int((out[1:] & ~out[:-1]).sum())
                result.append((digest.as_py(), int(out.sum()), spans, hashlib.sha256(block.data[start:stop][~out].tobytes()).hexdigest()))
        columns = list(zip(*result, strict=True)) or [[]] * 4
        kinds = (pa.binary(), pa.int64(), pa.int64(), pa.string())
        return pa.table({n: pa.array(c, k) for n, c, k in zip(("_digest", "removed", "spans", "kept"), columns, kinds, strict=True)})

    lot, flag = "bucket long, block long, names binary", "block long, stage int, bucket long, flags binary"
    short = data.groupBy("block").cogroup(firsts.groupBy("block")).applyInArrow(cover, lot).groupBy("bucket").applyInArrow(_compare(6, 0), flag)
    long = (data.groupBy("block").cogroup(firsts.unionByName(short).groupBy("block")).applyInArrow(candidates, lot)
            .groupBy("bucket").applyInArrow(_compare(8, 1), flag))
    single = data.groupBy("block").cogroup(firsts.unionByName(short).unionByName(long).groupBy("block")).applyInArrow(remove, "_digest binary, removed long, spans long, kept string")

    found = texts.join(single, F.col("digest") == F.col("_digest"), "left")
    # Without a result of their own, texts are whole copies or too short for a passage.
    copied = F.col("n_bytes") >= LENGTH
    return found.select(
        "doc_id", "n_bytes",
        F.coalesce("removed", F.when(copied, F.col("n_bytes")).otherwise(0)).alias("n_removed"),
        F.coalesce("spans", copied.cast("long")).alias("n_spans"),
        F.coalesce("kept", F.when(copied, F.sha2(F.lit(""), 256)).otherwise(F.lower(F.hex("digest")))).alias("kept_sha256"))
