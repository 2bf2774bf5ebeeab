"""Words and shingles of whole Arrow batches, as NumPy arrays.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and carriage return.
All functions work on the concatenated UTF-8 bytes of a batch, so their cost per text is a few array
operations rather than a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_random = np.random.default_rng(20240229)
BYTE_VALUE = _random.integers(1, 2**63, 256, dtype=np.uint64)
STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each begins; NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, starts, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    starts = np.frombuffer(starts, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[starts[0]:starts[-1]], starts - starts[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about `limit` bytes of text (a longer text stands alone),
    which bounds the memory of the arrays made from them."""
    for batch in batches:
        _, starts = flat(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(starts, starts[first] + limit, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last


class Words:
    """The words of a batch of texts. Texts keep their order; `bounds` delimits each one's words.

    `breaks` marks the byte values that end a word; with line feeds alone, lines take the words' place.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, breaks: np.ndarray = SPACE):
        data, offsets = flat(texts)
        self.data = LOWER[data] if lower else data
        self.offsets = offsets
        self.inside = ~breaks[data]
        opens = np.zeros(len(data) + 1, bool)
        opens[offsets] = True
        opens[1:] |= ~self.inside
        closes = np.zeros(len(data) + 1, bool)
        closes[offsets] = True
        closes[:-1] |= ~self.inside
        self.starts = np.flatnonzero(self.inside & opens[:-1])
        self.ends = np.flatnonzero(self.inside & closes[1:]) + 1
        self.bounds = np.searchsorted(self.starts, offsets)

    def cut(self, places: np.ndarray) -> None:
        """Begin a new word at each of `places`, which lie inside words; before any hash is taken."""
        self.starts = np.sort(np.concatenate([self.starts, places]))
        self.ends = np.sort(np.concatenate([self.ends, places]))
        self.bounds = np.searchsorted(self.starts, self.offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        lengths = self.ends - self.starts
        first = np.cumsum(lengths) - lengths
        place = np.arange(first[-1] + lengths[-1]) - np.repeat(first, lengths)
        powers = np.full(int(lengths.max()), STEP)
        powers = np.multiply.accumulate(powers)
        return mix(np.add.reduceat(BYTE_VALUE[self.data[self.inside]] * powers[place], first))


def distinct(values: np.ndarray, text_of: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of each text, and where each text's begin. `text_of` is ascending."""
    values = values.copy()
    starts = np.searchsorted(text_of, np.arange(texts + 1))
    for a, b in zip(starts[:-1], starts[1:]):
        values[a:b].sort()
    fresh = np.ones(len(values), bool)
    fresh[1:] = (values[1:] != values[:-1]) | (text_of[1:] != text_of[:-1])
    return values[fresh], np.searchsorted(text_of[fresh], np.arange(texts + 1))


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of distinct hashed `size`-word shingles, sorted, and where each set begins.

    A text with fewer words has its whole sequence as its only shingle; one without words has none.
    """
    hashes, counts, bounds = words.hashes, words.counts, words.bounds
    n = len(hashes)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    left = np.repeat(bounds[1:], counts) - np.arange(n)
    value = np.zeros(n, np.uint64)
    for k in range(size):
        value = value * STEP + np.where(left > k, padded[k:k + n], np.uint64(k + 1))
    whole = (left >= size) | (np.arange(n) == np.repeat(bounds[:-1], counts))
    return distinct(mix(value)[whole], words.text_of[whole], len(counts))
