"""Word-piece token counts by a linear longest-match automaton, without building the pieces."""

from __future__ import annotations

import json
import re
from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: A word is a run of letters, digits and underscores, or one other visible character.
WORD = re.compile(r"\w+|[^\w\s]")
#: The symbol after a word's last byte; pieces that end a word hold it.
END = 256
WORD_END = "</w>"
#: Distinct chunks of text whose counts a task remembers at once.
REMEMBERED = 200_000


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def read_vocabulary(path: str) -> list[tuple[int, ...]]:
    """The pieces of a tokenizer file as symbols: bytes, and ``END`` for the end of a word."""
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    letters = byte_letters()
    return [tuple(letters[c] for c in piece.removesuffix(WORD_END)) + (END,) * piece.endswith(WORD_END)
            for piece in vocabulary if set(piece.removesuffix(WORD_END)) <= letters.keys()]


def automaton(pieces: list[tuple[int, ...]]) -> tuple[list[dict[int, int]], list[int], list[int]]:
    """Trie of the pieces (``following``) with failure links (``rest``) and popped-piece counts (``popped``).

    When no longer match is possible at a node, greedy splitting gives
    ``popped[node]`` pieces and goes on at ``rest[node]``, which stands for
    the bytes read since. Every single byte is a piece, so splitting never fails.
    """
    following: list[dict[int, int]] = [{}]
    ends = set()
    for piece in [*((b,) for b in range(END)), *pieces]:
        node = 0
        for symbol in piece:
            if symbol not in following[node]:
                following.append({})
                following[node][symbol] = len(following) - 1
            node = following[node][symbol]
        ends.add(node)
    rest, popped = [0] * len(following), [0] * len(following)
    queue = deque((symbol, node, 0) for symbol, node in following[0].items())
    while queue:
        symbol, node, parent = queue.popleft()
        if node in ends:
            popped[node] = 1
        else:
            at, total = rest[parent], popped[parent]
            while symbol not in following[at]:
                total += popped[at]
                at = rest[at]
            rest[node], popped[node] = following[at][symbol], total
        queue.extend((s, child, node) for s, child in following[node].items())
    return following, rest, popped


def count_pieces(word: str, following: list[dict[int, int]], rest: list[int], popped: list[int]) -> int:
    """Pieces that greedy longest-match-first splitting of ``word`` gives, reading each byte once."""
    node = total = 0
    for symbol in (*word.encode("utf-8", "surrogatepass"), END):
        while node and symbol not in following[node]:
            total += popped[node]
            node = rest[node]
        node = following[node].get(symbol, 0)
    while node:
        total += popped[node]
        node = rest[node]
    return total


def piece_count(text: Column, vocabulary: str, spark: SparkSession) -> Column:
    """The number of word pieces of a whole text, in lower case; null texts have none."""
    shared = spark.sparkContext.broadcast(automaton(read_vocabulary(vocabulary)))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        machine, seen = shared.value, {}

        def pieces(chunk: str) -> int:
            found = seen.get(chunk)
            if found is None:
                if len(seen) >= REMEMBERED:
                    seen.clear()
                found = seen[chunk] = sum(count_pieces(word, *machine) for word in WORD.findall(chunk))
            return found

        for texts in batches:
            yield pd.Series([sum(map(pieces, (t or "").lower().split())) for t in texts], dtype="int64")

    return count(text)
