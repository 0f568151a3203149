"""BPE encoding and decoding of whole texts, with very long texts spread over many tasks.

White space always separates tokens, so a text is encoded chunk by chunk and
each distinct chunk only once. Long texts are cut into parts that are encoded
in parallel. A cut may fall into text without white space; such halves are put
together as a tree, encoding anew a window around each join that grows until
both sides agree with it exactly.
"""

from __future__ import annotations

import itertools
import os
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SPACE = re.compile(r"[ \t-\r]")
#: Longer texts, in characters, are cut into parts of this length and encoded in parallel.
PART = 1 << 15
#: First window on either side of a join, in characters.
WINDOW = 64
#: A character with a token of its own, put between chunks that are encoded together.
MARK = b"\x01"
#: Texts, or chunks, that are encoded together.
TOGETHER = 200
#: Distinct chunks whose tokens a task remembers, and as many older ones.
REMEMBERED = 60_000


class Piece(NamedTuple):
    """Tokens of a text without white space, with the characters that each one covers."""

    text: str
    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def encode_piece(tokenizer, text: str) -> Piece:
    found = tokenizer.encode(text, add_special_tokens=False)
    spans = np.array(found.offsets, np.int64).reshape(-1, 2)
    return Piece(text, np.array(found.ids, np.int32), spans[:, 0], spans[:, 1])


def join(tokenizer, left: Piece, right: Piece) -> Piece:
    """The tokens of ``left.text + right.text``, encoding anew only a window around the join.

    A window agrees with a side when both have the same token over the same
    characters: BPE tokens depend on their neighbours alone, so beyond such a
    token the side's own tokens are right.
    """
    text, cut, size = left.text + right.text, len(left.text), WINDOW
    while True:
        first = int(np.searchsorted(left.starts, cut - size, "right")) - 1 if cut > size else 0
        first = max(first, 0)
        start = int(left.starts[first]) if first else 0
        stop = min(cut + size, len(text))
        middle = encode_piece(tokenizer, text[start:stop])
        starts, ends = middle.starts + start, middle.ends + start
        agrees = not start or len(middle.ids) and first + 1 < len(left.ids) and left.starts[first - 1] < start and (
            middle.ids[0], starts[0], ends[0]) == (left.ids[first], left.starts[first], left.ends[first])
        upto, since = len(middle.ids), len(right.ids)
        if agrees and stop < len(text):
            upto = _shared(starts, ends, middle.ids, right, cut)
            agrees = upto is not None
            if agrees:
                since = int(np.searchsorted(right.starts + cut, starts[upto]))
        if agrees:
            pick = lambda a, b, c: np.concatenate([a[:first], b[:upto], c[since:]])
            return Piece(text, pick(left.ids, middle.ids, right.ids), pick(left.starts, starts, right.starts + cut), pick(left.ends, ends, right.ends + cut))
        size *= 2


def _shared(starts: np.ndarray, ends: np.ndarray, ids: np.ndarray, right: Piece, cut: int) -> int | None:
    """The first token of a window, right of the cut and at the start of a character, that ``right`` has too."""
    for k in range(int(np.searchsorted(starts, cut)), len(ids)):
        at = int(np.searchsorted(right.starts + cut, starts[k]))
        if 0 < at < len(right.ids) and starts[k - 1] < starts[k] and (right.ids[at], right.starts[at] + cut, right.ends[at] + cut) == (ids[k], starts[k], ends[k]):
            return k
    return None


def join_all(tokenizer, pieces: list[Piece]) -> Piece:
    """Join neighbours pairwise until one piece is left."""
    while len(pieces) > 1:
        pairs = [pieces[k:k + 2] for k in range(0, len(pieces), 2)]
        pieces = [join(tokenizer, *pair) if len(pair) > 1 else pair[0] for pair in pairs]
    return pieces[0]


class ChunkEncoder:
    """Encodes texts chunk by chunk and remembers the tokens of the distinct chunks that it met last."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.seen: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.mark, = self._encode(MARK)

    def _encode(self, data: bytes) -> np.ndarray:
        return np.array(self.tokenizer.encode(data.decode("utf-8", "replace"), add_special_tokens=False).ids, np.int32)

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        chunks = [text.encode("utf-8", "surrogatepass").split() for text in texts]
        if len(self.seen) > REMEMBERED:
            self.seen, self.older = {}, self.seen
        seen, older = self.seen, self.older
        new = []
        for chunk in set().union(*chunks).difference(seen):
            if chunk in older:
                seen[chunk] = older[chunk]
            else:
                new.append(chunk)
        plain = [chunk for chunk in new if MARK not in chunk]
        for at in range(0, len(plain), TOGETHER):
            some = plain[at:at + TOGETHER]
            ids = self._encode((b" " + MARK + b" ").join(some))
            cuts = [-1, *np.flatnonzero(ids == self.mark).tolist(), len(ids)]
            seen.update((chunk, ids[a + 1:b].tobytes()) for chunk, (a, b) in zip(some, itertools.pairwise(cuts), strict=True))
        if len(plain) < len(new):
            seen.update((chunk, self._encode(chunk).tobytes()) for chunk in new if MARK in chunk)
        return [np.frombuffer(b"".join(map(seen.__getitem__, c)), np.int32) for c in chunks]


def cut(text: str, size: int = PART) -> Iterator[tuple[int | None, str]]:
    """Parts of at most ``size`` characters, cut at white space where there is any.

    Parts of one chunk that is too long for that carry the chunk's number;
    other parts hold whole chunks and carry none.
    """
    at = number = 0
    while at < len(text):
        stop = min(at + size, len(text))
        space = max(text.rfind(c, at, stop) for c in " \n\t\r\v\f") if stop < len(text) else stop - 1
        if space >= at:
            yield None, text[at:space + 1]
            at = space + 1
            continue
        found = SPACE.search(text, stop)
        end = found.start() if found else len(text)
        for k in range(at, end, size):
            yield number, text[k:min(k + size, end)]
        at, number = end, number + 1


def _tokenizer(spec: str):
    # Spark's tasks share the cores already.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    found = Tokenizer.from_str(spec)
    found.no_padding()
    found.no_truncation()
    return found


def read_spec(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, path: str, result: Callable = lambda ids, decode: (ids,), columns: str = "ids array<int>") -> DataFrame:
    """``doc_id, ids`` for each row of ``docs`` (doc_id, text): the token ids of the whole text.

    ``result(ids, decode)`` may make other ``columns`` of the ids of a text, and
    of the text that ``decode`` gives for them, before they leave the Python worker.

    ``path`` is a tokenizer file in which white space separates tokens. The
    ids equal those of the tokenizers library without added special tokens.
    Null texts count as empty and have no ids; null and repeated ``doc_id``
    are kept, other columns are not read.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(read_spec(path))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    long = F.char_length("text") > PART
    names = StructType.fromDDL(columns).names

    @F.pandas_udf(columns)
    def whole(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(shared.value)
        encoder, decode = ChunkEncoder(tokenizer), Decoder(tokenizer)
        for texts in batches:
            for at in range(0, len(texts), TOGETHER):
                found = [result(ids, decode) for ids in encoder(list(texts[at:at + TOGETHER]))]
                yield pd.DataFrame(found, columns=names)

    @F.pandas_udf("array<struct<chunk:int,text:string>>")
    def parts(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"chunk": chunk, "text": part} for chunk, part in cut(text)] for text in texts])

    def encode_parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(shared.value)
        encoder = ChunkEncoder(tokenizer)
        for frame in frames:
            found = []
            for chunk, text in zip(frame["chunk"], frame["text"], strict=True):
                if pd.isna(chunk):
                    found.append((None, encoder([text])[0], None, None))
                else:
                    found.append(tuple(encode_piece(tokenizer, text)))
            yield frame.drop(columns="text").join(pd.DataFrame(found, columns=["text", "ids", "starts", "ends"], index=frame.index))

    def join_parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(shared.value)
        decode = Decoder(tokenizer)
        parts = (row for frame in frames for row in frame.itertuples(index=False))
        for _, rows in itertools.groupby(parts, lambda row: row.key):
            ids = []
            for chunk, group in itertools.groupby(rows, lambda row: None if pd.isna(row.chunk) else row.chunk):
                group = list(group)
                doc_id = group[0].doc_id
                if chunk is None:
                    ids += [row.ids for row in group]
                else:
                    ids.append(join_all(tokenizer, [Piece(row.text, row.ids, row.starts, row.ends) for row in group]).ids)
            yield pd.DataFrame([(doc_id, *result(np.concatenate(ids), decode))], columns=["doc_id", *names])

    spread = (rows.where(long).withColumn("doc_id", F.col("doc_id").cast("string")).withColumn("key", F.monotonically_increasing_id())
              .select("key", "doc_id", F.posexplode(parts("text")).alias("place", "part"))
              .select("key", "doc_id", "place", "part.*").repartition("key", "place"))
    encoded = spread.mapInPandas(
        encode_parts, "key long, doc_id string, place int, chunk int, text string, ids array<int>, starts array<long>, ends array<long>")
    joined = (encoded.repartition("key").sortWithinPartitions("key", "place")
              .mapInPandas(join_parts, f"doc_id string, {columns}"))
    return rows.where(~long).select("doc_id", whole("text").alias("found")).select("doc_id", "found.*").unionByName(
        joined.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType)))


class Decoder:
    """Texts that the tokenizers library decodes from token ids, special tokens included."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        # Without a decoder of its own, a tokenizer joins its tokens by blanks.
        self.tokens = None if tokenizer.decoder else [tokenizer.id_to_token(k) for k in range(tokenizer.get_vocab_size())]

    def __call__(self, ids: np.ndarray) -> str:
        if self.tokens:
            return " ".join(map(self.tokens.__getitem__, ids.tolist()))
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)
