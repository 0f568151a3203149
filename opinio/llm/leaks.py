"""Documents that hold benchmark items, found by SimHash of item-sized windows.

Windows whose shingles could reach the wanted similarity are fingerprinted;
multi-index Hamming blocks look up every item whose fingerprint lies within
the radius; the exact weighted similarity of the shingles decides. An item
shorter than a shingle is one shingle, so it has to occur word by word.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
#: Bits in which an item and a window may differ. At a similarity of 0.8 some 10 do, and more than 14 in one window of twenty.
RADIUS = 14
#: Blocks of a fingerprint. Within the radius, one of them differs in a BLOCKS-th of its bits at most.
BLOCKS = 5
#: Benchmark text, in characters, that is sent to all executors at once.
INDEXED = 1 << 24
#: Characters of a document whose words are held at once.
BLOCK = 1 << 20


def words_of(text: str, overlap: int) -> Iterator[list[str]]:
    """The lower-case words of a text, in lists that repeat the last ``overlap`` words of the one before."""
    at, rest = 0, []
    while at < len(text):
        stop = at + BLOCK
        while stop < len(text) and not text[stop].isspace():
            stop += 1
        found = rest + WORD.findall(text[at:stop].lower())
        yield found
        rest, at = found[max(0, len(found) - overlap):], stop


def word_hashes(words: list[str]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(w) for w in words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each ``size`` neighbouring word hashes."""
    n = max(0, len(words) - size + 1)
    h = np.full(n, size, np.uint64)
    for k in range(size):
        h = (h ^ words[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    return h


def window_prints(hashes: np.ndarray, size: int, starts: np.ndarray) -> np.ndarray:
    """SimHash of ``size`` shingles from each start."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.int32)
    sums = np.vstack([np.zeros((1, 64), np.int32), bits.cumsum(axis=0, dtype=np.int32)])
    return np.packbits(2 * (sums[starts + size] - sums[starts]) > size, axis=1, bitorder="little").view(np.uint64).ravel()


def _flips(bits: int, most: int) -> list[int]:
    """All numbers of so many bits with ``most`` ones at most."""
    return [sum(1 << k for k in some) for n in range(most + 1) for some in combinations(range(bits), n)]


class Index:
    """Benchmark items by the blocks of their fingerprints."""

    def __init__(self, items: list[tuple[object, str]], shingle: int):
        self.shingle, self.items = shingle, []
        #: By number of words and hash, the items shorter than a shingle.
        self.short: dict[int, dict[int, list[object]]] = defaultdict(lambda: defaultdict(list))
        self.vocabulary: dict[str, int] = {}
        known: set[int] = set()
        sizes = defaultdict(list)
        for item_id, text in items:
            words = WORD.findall(text.lower())
            if len(words) < shingle:
                if words:
                    self.short[len(words)][int(shingle_hashes(word_hashes(words), len(words))[0])].append(item_id)
                    self.vocabulary.update(dict.fromkeys(words))
                continue
            hashes = shingle_hashes(word_hashes(words), shingle)
            sizes[len(hashes)].append(len(self.items))
            self.items.append((item_id, Counter(hashes.tolist()), int(window_prints(hashes, len(hashes), np.zeros(1, np.int64))[0])))
            known.update(hashes.tolist())
            self.vocabulary.update(dict.fromkeys(words))
        self.vocabulary = dict(zip(self.vocabulary, word_hashes(list(self.vocabulary)).tolist(), strict=True))
        self.known = np.array(sorted(known), np.uint64)
        cuts = np.linspace(0, 64, BLOCKS + 1).astype(int).tolist()
        self.blocks = [(a, (1 << b - a) - 1, _flips(b - a, RADIUS // BLOCKS)) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        self.by_size = {}
        for size, numbers in sizes.items():
            tables = [defaultdict(list) for _ in self.blocks]
            for number in numbers:
                for table, (shift, mask, _) in zip(tables, self.blocks, strict=True):
                    table[self.items[number][2] >> shift & mask].append(number)
            self.by_size[size] = [dict(table) for table in tables]
        self.longest = max(sizes, default=0) + shingle

    def candidates(self, size: int, fingerprint: int) -> set[int]:
        """The items of ``size`` shingles that have a block close to the same one of a fingerprint."""
        found = set()
        for table, (shift, mask, flips) in zip(self.by_size[size], self.blocks, strict=True):
            own = fingerprint >> shift & mask
            # Either way finds the same; the shorter list is gone through.
            if len(table) < len(flips):
                close = [key for key in table if (key ^ own).bit_count() <= RADIUS // BLOCKS]
            else:
                close = [own ^ flip for flip in flips if own ^ flip in table]
            for key in close:
                found.update(table[key])
        return found

    def near(self, size: int, fingerprint: int) -> set[int]:
        """The items of ``size`` shingles within the radius of a fingerprint."""
        return {n for n in self.candidates(size, fingerprint) if (self.items[n][2] ^ fingerprint).bit_count() <= RADIUS}

    def search(self, text: str, similarity: float) -> dict[object, float]:
        """The items that a text holds, with the similarity of the best window."""
        best: dict[object, float] = {}
        get = self.vocabulary.get
        for words in words_of(text, self.longest):
            # Words that no item has count as 0 here, so their shingles are never known.
            own = np.fromiter((get(w, 0) for w in words), np.uint64, len(words))
            foreign = np.concatenate([[0], (own == 0).cumsum()])
            for size, table in self.short.items():
                places = np.flatnonzero(foreign[size:] == foreign[:-size])
                for found in set(shingle_hashes(own, size)[places].tolist()) & table.keys():
                    best.update(dict.fromkeys(table[found], 1.0))
            if len(own) < self.shingle or not self.items:
                continue
            whole = np.flatnonzero(foreign[self.shingle:] == foreign[:-self.shingle])
            if not len(whole):
                continue
            hashes = shingle_hashes(own, self.shingle)
            place = np.minimum(np.searchsorted(self.known, hashes[whole]), len(self.known) - 1)
            hits = np.zeros(len(hashes) + 1, np.int64)
            hits[whole[self.known[place] == hashes[whole]] + 1] = 1
            if not hits.any():
                continue
            hits = hits.cumsum()
            exact = None
            for size in self.by_size:
                width = min(size, len(hashes))
                shared = hits[width:] - hits[:-width]
                starts = np.flatnonzero(shared * (1 + similarity) >= similarity * (size + width) - 1e-9)
                if not len(starts):
                    continue
                if exact is None:
                    exact = shingle_hashes(word_hashes(words), self.shingle)
                for lot in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1):
                    region = exact[lot[0]:lot[-1] + width]
                    for start, found in zip(lot, window_prints(region, width, lot - lot[0]).tolist(), strict=True):
                        for number in self.near(size, found):
                            item_id, shingles, _ = self.items[number]
                            common = (Counter(exact[start:start + width].tolist()) & shingles).total()
                            value = common / (size + width - common)
                            if value >= similarity:
                                best[item_id] = max(value, best.get(item_id, 0.0))
        return best


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, shingle: int = 5, similarity: float = 0.8) -> DataFrame:
    """``doc_id, item_id, similarity`` for each benchmark item (item_id, text) that a document (doc_id, text) holds.

    A document holds an item if a window of the item's length has at least
    that weighted Jaccard similarity of ``shingle``-word shingles with it.
    Items of fewer words are held where all their words stand in a row. Null
    texts and items without a word are never found. The benchmark is searched
    for in blocks of bounded size. Null and repeated ids are reported as they
    are; other columns are not read.
    """
    result = None
    for search in _searches(benchmark, shingle, similarity):
        found = docs.select("doc_id", F.explode(search("text")).alias("found")).select("doc_id", "found.*")
        result = found if result is None else result.unionByName(found)
    return result


def _searches(benchmark: DataFrame, shingle: int, similarity: float) -> Iterator[Callable[[str], Column]]:
    """For each block of the benchmark, a function of a text column that gives the items found."""
    items = benchmark.select("item_id", "text").where("text is not null")
    blocks = 1 + (items.agg(F.sum(F.char_length("text"))).first()[0] or 0) // INDEXED
    kind = benchmark.schema["item_id"].dataType.simpleString()
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        yield _search(benchmark.sparkSession.sparkContext.broadcast([tuple(row) for row in rows]), kind, shingle, similarity)


def _search(shared, kind: str, shingle: int, similarity: float):
    @F.pandas_udf(f"array<struct<item_id:{kind},similarity:double>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = Index(shared.value, shingle)
        for texts in batches:
            found = (index.search(text, similarity) if text else {} for text in texts)
            yield pd.Series([[{"item_id": k, "similarity": v} for k, v in sorted(f.items(), key=lambda x: -x[1])] for f in found], dtype=object)

    return search


def without_leaks(docs: DataFrame, benchmark: DataFrame, shingle: int = 5, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, with all their columns.

    Each row is judged by its own text, whatever other rows have its ``doc_id``.
    """
    for search in _searches(benchmark, shingle, similarity):
        docs = docs.where(F.coalesce(F.size(search("text")), F.lit(0)) == 0)
    return docs
