"""Finding the phrases of a vocabulary in many texts at once, on Arrow and numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words, or numbers of phrases, that are worked on at once.
BLOCK = 1 << 20


def lists(rows: np.ndarray) -> pa.ListArray:
    """A matrix as one list for each row."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * np.int32(rows.shape[1])), pa.array(rows.ravel()))


def dense(places: pa.ChunkedArray, values: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of places and of the values there as a matrix; values of one place add up."""
    places, values = places.combine_chunks(), values.combine_chunks()
    table = np.zeros((len(values), width))
    rows = np.repeat(np.arange(len(values)), pc.list_value_length(values).to_numpy(zero_copy_only=False))
    np.add.at(table, (rows, places.flatten().to_numpy()), values.flatten().to_numpy())
    return table


class Vocabulary:
    """Phrases of one to three words by the numbers of their words."""

    def __init__(self, terms: pa.Array):
        words = pc.split_pattern(terms, " ")
        n = pc.list_value_length(words).to_numpy(zero_copy_only=False)
        self.words = pc.unique(words.flatten())
        self.unknown = len(self.words)
        number = pc.index_in(words.flatten(), value_set=self.words).to_numpy().astype(np.int64)
        start, at = np.cumsum(n) - n, [np.flatnonzero(n == k) for k in (1, 2, 3)]
        self.single = np.full(self.unknown + 1, -1)
        self.single[number[start[at[0]]]] = at[0]
        # A phrase of three words goes by the number of its first two.
        pair = lambda k: number[start[at[k]]] * self.unknown + number[start[at[k]] + 1]
        self.pairs = np.unique(np.concatenate([pair(1), pair(2)]))
        self.pair = np.full(len(self.pairs), -1)
        self.pair[np.searchsorted(self.pairs, pair(1))] = at[1]
        triples = np.searchsorted(self.pairs, pair(2)) * self.unknown + number[start[at[2]] + 2]
        order = np.argsort(triples)
        self.triples, self.triple = triples[order], at[2][order]

    def find(self, words: pa.Array, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(text, phrase)`` of every place where a phrase stands; ``text`` numbers the text of each word."""
        number = pc.fill_null(pc.index_in(words, value_set=self.words), self.unknown).to_numpy().astype(np.int64)
        single = self.single[number]
        at = np.flatnonzero((text[:-1] == text[1:]) & (number[:-1] < self.unknown) & (number[1:] < self.unknown))
        at, pair = _among(self.pairs, number[at] * self.unknown + number[at + 1], at)
        longer = np.flatnonzero(at + 2 < len(text))
        longer = longer[(text[at[longer]] == text[at[longer] + 2]) & (number[at[longer] + 2] < self.unknown)]
        last, triple = _among(self.triples, pair[longer] * self.unknown + number[at[longer] + 2], at[longer])
        texts = np.concatenate([text, text[at], text[last]])
        found = np.concatenate([single, self.pair[pair], self.triple[triple]])
        return texts[found >= 0], found[found >= 0]


def _among(known: np.ndarray, keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places ``at`` whose key is known, and the numbers of those keys."""
    if not len(known):
        return at[:0], at[:0]
    number = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    hit = known[number] == keys
    return at[hit], number[hit]


def matches(lot: pa.Table, terms: pa.ChunkedArray, keys: list[str]) -> tuple[pa.Table, Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """The documents of a lot (``keys``, text), and ``(document, phrase, count)`` of the phrases in them, by document.

    Rows with equal keys are one document; no phrase reaches from one row into the next.
    """
    code = np.zeros(len(lot), np.int64)
    for key in keys:
        part = lot[key].combine_chunks().dictionary_encode(null_encoding="encode")
        code = code * (len(part.dictionary) + 1) + part.indices.to_numpy()
    _, first, document = np.unique(code, return_index=True, return_inverse=True)
    order = np.argsort(document, kind="stable")

    def found() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        if not len(terms) or not len(lot):
            return
        vocabulary, texts = Vocabulary(terms.combine_chunks()), lot["text"].combine_chunks().take(pa.array(order))
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64)) // (4 * BLOCK)
        of = document[order]
        # A cut lies where both the block and the document change.
        cuts = np.searchsorted(of, np.unique(of[np.flatnonzero(np.diff(sizes, prepend=0))])).tolist()
        for start, end in zip([0, *cuts], [*cuts, len(of)]):
            words = pc.split_pattern(texts.slice(start, end - start), " ")
            row = np.repeat(np.arange(start, end), pc.fill_null(pc.list_value_length(words), 0).to_numpy())
            row, phrase = vocabulary.find(words.flatten(), row)
            pairs, count = np.unique(of[row] * len(terms) + phrase, return_counts=True)
            yield pairs // len(terms), pairs % len(terms), count.astype(float)

    return lot.select(keys).take(pa.array(first)), found()
