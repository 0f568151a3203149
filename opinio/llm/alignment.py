"""Alignment of the tokens that two tokenizers make of the same texts.

Texts are cut at blanks that no token of either tokenizer crosses, so each
distinct chunk is aligned once. Character and byte spans of the libraries give
the coarse cuts, where a token of both ends between two characters; tokens
that share a character are told apart by their decoded bytes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, chain
from operator import sub
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opinio.session import materialize

#: A blank after something else than white space.
CUT = re.compile(r"(?<=\S) (?=.)", re.DOTALL)
#: New chunks that are encoded together, and texts.
TOGETHER = 200
#: Distinct chunks, of so many characters at most, whose alignment a task remembers.
REMEMBERED = 200_000
REMEMBERED_LENGTH = 40
#: Links that are found by broadcast: those that at least one in so many linked pairs of a document is.
BROADCAST = 1 << 19
#: Links of a group that are listed one by one.
LARGE = 1 << 12


class Aligned(NamedTuple):
    """Groups as text, the numbers of first and second tokens, groups and links, and linked ids with how often they are."""

    groups: str
    counts: tuple[int, ...]
    links: bytes | np.ndarray
    repeats: bytes | np.ndarray


def byte_of_character() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable ones as they are, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


def piece_bytes(piece: str, is_byte: bool) -> bytes:
    return bytes([int(piece[3:5], 16)]) if is_byte else piece.replace("▁", " ").encode()


def clean_ends(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which tokens end between two characters: they have some of their own, and the next one begins after them."""
    return (begins < ends) & (ends <= np.append(begins[1:], ends[-1:]))


class Aligner:
    """Aligns the tokens of a byte-level BPE file (``first``) and a sentencepiece model (``second``)."""

    def __init__(self, first: str, second: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer, processors

        self.first = Tokenizer.from_str(first)
        self.first.no_padding()
        self.first.no_truncation()
        self.first.encode_special_tokens = True
        # Blanks belong to the spans of their tokens.
        self.first.post_processor = processors.ByteLevel(trim_offsets=False)
        self.second = SentencePieceProcessor(model_proto=second)
        byte_of = byte_of_character()
        names = [self.first.id_to_token(k) or "" for k in range(self.first.get_vocab_size())]
        self.first_bytes = [bytes(map(byte_of.__getitem__, name)) for name in names]
        pieces = range(self.second.get_piece_size())
        self.second_bytes = [piece_bytes(self.second.id_to_piece(k), self.second.is_byte(k)) for k in pieces]
        self.first_written = np.array([[f"{k}{mark}" for k in range(len(names))] for mark in ",|"], object)
        self.second_written = np.array([[f"{k}{mark}" for k in pieces] for mark in ",;"], object)
        self.seen: dict[str, Aligned | None] = {}

    def aligned(self, chunks: list[str]) -> list[Aligned | None]:
        """The alignment of a blank and each chunk; None where the tokens spell something else."""
        text = " " + " ".join(chunks)
        data = text.encode()
        one = self.first.encode(text, add_special_tokens=False)
        two = self.second.encode(text[1:], return_type="proto").pieces
        a, b = one.ids, [piece.id for piece in two]
        if b"".join(map(self.first_bytes.__getitem__, a)) != data or b"".join(map(self.second_bytes.__getitem__, b)) != data:
            return [None] if len(chunks) == 1 else [x for chunk in chunks for x in self.aligned([chunk])]
        spans = np.fromiter(chain.from_iterable(one.offsets), np.int64, 2 * len(a)).reshape(-1, 2)
        borders = np.cumsum([1 + len(chunk) for chunk in chunks])
        if len(data) > len(text):
            points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            at = np.concatenate([[0], np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))])
            spans, borders = at[spans], at[borders]
        # The blank before the text belongs to the first piece.
        ends = 1 + np.fromiter([piece.end for piece in two], np.int64, len(b))
        begins = 1 + np.fromiter([piece.begin for piece in two], np.int64, len(b))
        begins[0] = 0
        stops = self._stops(a, b, spans, np.stack([begins, ends], axis=1), len(data))
        # How many first tokens, groups and second tokens there are up to the end of each chunk.
        upto_a = np.searchsorted(spans[:, 1], borders, "right")
        upto = np.searchsorted(stops[0], upto_a, "right")
        bounds = np.stack([upto_a, stops[1][upto - 1], upto])
        return self._written(np.array(a), np.array(b), stops, bounds) or [x for chunk in chunks for x in self.aligned([chunk])]

    def _stops(self, a: list[int], b: list[int], spans_a: np.ndarray, spans_b: np.ndarray, size: int) -> np.ndarray:
        """The numbers of first and of second tokens up to the end of each group."""
        clean_a, clean_b = clean_ends(*spans_a.T), clean_ends(*spans_b.T)
        in_a, in_b = np.zeros((2, size + 1), bool)
        in_a[spans_a[clean_a, 1]] = in_b[spans_b[clean_b, 1]] = True
        stops = np.stack([np.flatnonzero(clean_a & in_b[spans_a[:, 1]]), np.flatnonzero(clean_b & in_a[spans_b[:, 1]])]) + 1
        # Only where both split a character, they may end within it together.
        split = [np.diff(np.cumsum(~clean)[stop - 1], prepend=0) > 0 for clean, stop in zip((clean_a, clean_b), stops, strict=True)]
        more = []
        for k in np.flatnonzero(split[0] & split[1]):
            (i, j), (m, n) = stops[:, k - 1].tolist() if k else (0, 0), stops[:, k].tolist()
            inner_a = {end: x for x, end in enumerate(accumulate(len(self.first_bytes[t]) for t in a[i:m]), i + 1)}
            inner_b = {end: x for x, end in enumerate(accumulate(len(self.second_bytes[t]) for t in b[j:n]), j + 1)}
            more += [(inner_a[end], inner_b[end]) for end in inner_a.keys() & inner_b.keys() if inner_a[end] < m]
        return np.sort(np.concatenate([stops, np.array(more, np.int64).reshape(-1, 2).T], axis=1), axis=1)

    def _written(self, a: np.ndarray, b: np.ndarray, stops: np.ndarray, bounds: np.ndarray) -> list[Aligned] | None:
        """The alignment of the chunks that end at ``bounds``; None if a group of several chunks is too large to be handled with them."""
        sizes = np.diff(stops, axis=1, prepend=0)
        products = sizes[0] * sizes[1]
        starts = stops - sizes
        # Tokens in the order in which they are written, each with the mark that follows it.
        items = np.empty(len(a) + len(b), object)
        last_a, last_b = np.zeros(len(a), int), np.zeros(len(b), int)
        last_a[stops[0] - 1] = last_b[stops[1] - 1] = 1
        items[np.arange(len(a)) + np.repeat(starts[1], sizes[0])] = self.first_written[last_a, a]
        items[np.arange(len(b)) + np.repeat(stops[0], sizes[1])] = self.second_written[last_b, b]
        items = items.tolist()
        if products.max() > LARGE:
            if bounds.shape[1] > 1:
                return None
            # Ids are counted first: long groups repeat few of them.
            found = Counter()
            for (i, j), (m, n) in zip(starts.T.tolist(), stops.T.tolist(), strict=True):
                ids = Counter(b[j:n].tolist())
                for x, times in Counter(a[i:m].tolist()).items():
                    for y, more in ids.items():
                        found[x << 32 | y] += times * more
            counts = (len(a), len(b), len(products), sum(found.values()))
            return [Aligned("".join(items)[:-1], counts, np.array([*found], np.int64).tobytes(), np.array([*found.values()], np.int64).tobytes())]
        until = np.cumsum(products)
        group = np.repeat(np.arange(len(products)), products)
        first, second = np.divmod(np.arange(len(group)) - (until - products)[group], sizes[1][group])
        links = (a[starts[0][group] + first] << 32 | b[starts[1][group] + second]).tobytes()
        ones = np.ones(len(group), np.int64).tobytes()
        result, before = [], (0, 0, 0, 0)
        for now in zip(*bounds.tolist(), until[bounds[2] - 1].tolist(), strict=True):
            counts = tuple(map(sub, now, before))
            written = "".join(items[before[0] + before[1]:now[0] + now[1]])[:-1]
            result.append(Aligned(written, counts, links[8 * before[3]:8 * now[3]], ones[:8 * counts[3]]))
            before = now
        return result

    def texts(self, texts: list[str]) -> Iterator[Aligned | None]:
        """The alignment of each whole text; links are distinct and sorted. None for an empty text and one that the tokens don't spell."""
        if len(self.seen) >= REMEMBERED:
            self.seen = {}
        parts = [CUT.split(text) if text else [] for text in texts]
        new = list(set().union(*parts).difference(self.seen))
        # Where a chunk ends in white space, tokens would go on into the next one.
        open_end = [c for c in new if not c or c[-1].isspace() or len(c) > REMEMBERED_LENGTH]
        closed = list(set(new).difference(open_end))
        now = {chunk: self.aligned([chunk])[0] for chunk in open_end}
        for at in range(0, len(closed), TOGETHER):
            some = closed[at:at + TOGETHER]
            self.seen.update(zip(some, self.aligned(some), strict=True))
        for chunks in parts:
            found = [now[c] if c in now else self.seen[c] for c in chunks] if now else [*map(self.seen.__getitem__, chunks)]
            yield _joined(found) if found and None not in found else None


def _joined(found: list[Aligned]) -> Aligned:
    groups, counts, links, repeats = zip(*found, strict=True)
    links, repeats = (np.frombuffer(b"".join(x), np.int64) for x in (links, repeats))
    order = np.argsort(links)
    links = links[order]
    starts = np.flatnonzero(np.diff(links, prepend=-1))
    return Aligned(";".join(groups), tuple(map(sum, zip(*counts, strict=True))), links[starts], np.add.reduceat(repeats[order], starts))


def align(docs: DataFrame, first_file: str, second_file: str) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, groups, links`` for each row of ``docs`` (doc_id, text).

    ``first_file`` is a byte-level BPE file of the tokenizers library, which
    gets a blank and the text; ``second_file`` is a sentencepiece model, which
    puts that blank in itself. Strings of special tokens are plain text.
    ``groups`` writes the shortest groups of tokens that cover the same bytes,
    as ``a1,a2|b1;a3|b2,b3``. Every token of a group is linked with each of the
    other tokenizer; ``links`` holds the distinct pairs of ids (``pair``, the
    first id times 2^32 plus the second) and how often they occur (``n``).

    Null and empty texts, and those whose tokens spell something else, have no
    tokens: zeros and empty values. Null and repeated ``doc_id`` are kept; other columns are not read.
    """
    with open(first_file, encoding="utf-8") as one, open(second_file, "rb") as two:
        shared = docs.sparkSession.sparkContext.broadcast((one.read(), two.read()))

    @F.pandas_udf("n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, repeats array<long>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(*shared.value)
        nothing = Aligned("", (0, 0, 0, 0), np.zeros(0, np.int64), np.zeros(0, np.int64))
        names = ["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "repeats"]
        for texts in batches:
            for at in range(0, len(texts), TOGETHER):
                found = (x or nothing for x in aligner.texts(list(texts[at:at + TOGETHER])))
                yield pd.DataFrame([(*x.counts, x.groups, x.links, x.repeats) for x in found], columns=names)

    links = F.arrays_zip(F.col("found.pairs").alias("pair"), F.col("found.repeats").alias("n")).alias("links")
    return (docs.select("doc_id", find("text").alias("found"))
            .select("doc_id", *[f"found.{c}" for c in ("n_a", "n_b", "n_groups", "n_links", "groups")], links))


def pair_counts(rows: DataFrame) -> DataFrame:
    """``pair, documents, best`` for all linked pairs of ids in ``rows`` (links).

    ``documents`` tells how many rows have the pair; ``best`` whether no other
    partner of its first id has more.
    """
    counts = rows.select(F.explode("links.pair").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
    # One id has no more partners than the other vocabulary has tokens.
    partners = Window.partitionBy(F.shiftright("pair", 32))
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(partners))


def with_support(rows: DataFrame) -> DataFrame:
    """``rows`` of :func:`align` with ``n_best, count_sum`` instead of ``links``: how well all documents support each one's links.

    ``count_sum`` adds up the documents that have a link's pair of ids, over all links;
    ``n_best`` counts the links whose pair is the most common one of its first id.

    Pairs that make up one in ``BROADCAST`` of all or more, of which there can be
    no more than that many, are broadcast. Only the rare others are joined by
    a shuffle, so no pair of ids is a hot key.
    """
    rows = materialize(rows.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    counts = materialize(pair_counts(rows), "pair-counts")
    total = counts.agg(F.sum("documents")).first()[0] or 0
    common = F.col("documents") * BROADCAST >= total
    links = rows.select("_row", F.explode("links").alias("link")).select("_row", "link.pair", "link.n")
    found = links.join(F.broadcast(counts.where(common)), "pair", "left")
    support = [F.sum(F.when(F.col("best"), F.col("n"))).alias("n_best"), F.sum(F.col("n") * F.col("documents")).alias("count_sum")]
    near = found.groupBy("_row").agg(*support)
    rare = found.where("documents is null").select("_row", "pair", "n").join(counts.where(~common), "pair").groupBy("_row").agg(*support)
    both = near.unionByName(rare).groupBy("_row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    filled = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")]
    return rows.drop("links").join(both, "_row", "left").select(*[c for c in rows.columns if c not in ("links", "_row")], *filled)
