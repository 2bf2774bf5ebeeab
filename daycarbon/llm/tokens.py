"""Token ids of texts, with each distinct piece of text tokenized once per worker.

The vocabularies used here split a text at white space before anything else, so the ids of a text are those
of its words in a row. Most words of a corpus repeat. A worker keeps the ids of the words it has met in flat
arrays and asks the tokenizer only for new ones.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa

from daycarbon.llm.words import Words, flat, mix, slices

#: Words whose ids a worker keeps; beyond that it starts afresh, which costs time but no memory.
KEPT_WORDS = 1_500_000
#: Words sent to the tokenizer in one text.
JOINED = 256
SLICE_BYTES = 4 << 20

LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
#: Punctuation of ASCII, but for the bar that follows a letter inside special tokens.
STOP = np.isin(np.arange(256), [ord(c) for c in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{}~"])
#: The byte before the letters À to ÿ, and the second bytes of × and ÷, which lie between them.
ACCENTED, SIGNS = 0xC3, np.isin(np.arange(256), [0x97, 0xB7])
#: a to z, and the space between words.
SMALL = np.array([chr(b).islower() and b < 128 or b == 32 for b in range(256)])
#: Words of more bytes are hashed one by one.
LONG = 64
#: Keeps the first 0 to 8 bytes of a little-endian number.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def joined(words: list[str], between: str) -> list[str]:
    """The words in texts of a few hundred, with `between` behind each."""
    return [between.join(words[i:i + JOINED]) + between for i in range(0, len(words), JOINED)]


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, taken eight bytes at a time."""
    lengths = words.ends - words.starts
    eight = np.ndarray(len(words.data) + 1, "<u8", np.append(words.data, np.zeros(8, np.uint8)), strides=(1,))
    hashes = mix(lengths.astype(np.uint64))
    own = slice(None)
    for done in range(0, min(LONG, int(lengths.max(initial=0))), 8):
        if done:
            own = np.flatnonzero(lengths > done)
        part = eight[words.starts[own] + done] & FIRST_BYTES[np.minimum(lengths[own] - done, 8)]
        hashes[own] = mix(hashes[own] ^ part)
    for i in np.flatnonzero(lengths > LONG).tolist():
        word = words.data[words.starts[i]:words.ends[i]]
        hashes[i] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
    return hashes


class WordTokenizer:
    """Token ids by a `tokenizers` file that drops white space and has an end mark among its tokens."""

    def __init__(self, path: str, separator: str = "<|endoftext|>"):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on every core already
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.separator = separator
        self.mark = self.tokenizer.token_to_id(separator)
        # For words that are letters in normal form already: no normalizer and no pattern to match.
        self.lettered = Tokenizer(self.tokenizer.model)
        self.lettered.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        # For a to z, which stand for themselves in the vocabulary.
        self.small = Tokenizer(self.tokenizer.model)
        self.small.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        suffix = self.lettered.model.end_of_word_suffix or ""
        self.closing = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.closing[[i for token, i in self.tokenizer.get_vocab(False).items() if suffix and token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.words = np.zeros(0, np.uint64)
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    @staticmethod
    def _ids(tokenizer, texts: list[str]) -> np.ndarray:
        return np.concatenate([np.array(e.ids, np.uint32) for e in
                               tokenizer.encode_batch_fast(texts, add_special_tokens=False)])

    def _tokenize(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each has. Every word gives at least one id."""
        if any("<|" in word for word in words):
            each = [np.array(e.ids, np.uint32) for e in
                    self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            return np.concatenate(each), np.array([len(ids) for ids in each])
        ids = self._ids(self.tokenizer, joined(words, f" {self.separator} "))
        ends = np.flatnonzero(ids == self.mark)
        return ids[ids != self.mark], np.diff(ends, prepend=-1) - 1

    def _tokenize_letters(self, tokenizer, texts: list[str], words: int) -> tuple[np.ndarray, np.ndarray]:
        """The same for texts of words of letters in normal form, each of which ends with its only closing token."""
        ids = self._ids(tokenizer, texts)
        ends = np.flatnonzero(self.closing[ids])
        if len(ends) != words:
            return self._tokenize(" ".join(texts).split())
        return ids, np.diff(ends, prepend=-1)

    def _learn(self, words: Words, hashes: np.ndarray, first: np.ndarray) -> None:
        """Add words by their hashes, ascending, and where each first occurs."""
        # Their bytes in a row, with a space behind each word.
        sizes = words.ends[first] - words.starts[first] + 1
        ends = np.cumsum(sizes)
        source = np.repeat(words.starts[first] - ends + sizes, sizes) + np.arange(ends[-1])
        data = words.data[np.minimum(source, len(words.data) - 1)]
        data[ends - 1] = ord(" ")
        small = np.logical_and.reduceat(SMALL[data], ends - sizes)
        if small.any():
            text = data[np.repeat(small, sizes)].tobytes().decode()
            cuts = [0, *np.cumsum(sizes[small])[JOINED - 1:-1:JOINED].tolist(), len(text)]
            self._keep(hashes[small], *self._tokenize_letters(
                self.small, [text[a:b] for a, b in zip(cuts, cuts[1:])], int(small.sum())))
        if small.all():
            return
        hashes, texts = hashes[~small], data[np.repeat(~small, sizes)].tobytes().decode().split(" ")[:-1]
        letters = np.array([t.isalpha() and is_normalized("NFC", t) and t == t.lower() for t in texts])
        if letters.any():
            own = [t for t, chosen in zip(texts, letters.tolist()) if chosen]
            self._keep(hashes[letters], *self._tokenize_letters(self.lettered, joined(own, " "), len(own)))
        if not letters.all():
            self._keep(hashes[~letters], *self._tokenize(
                [t for t, chosen in zip(texts, letters.tolist()) if not chosen]))

    def _keep(self, hashes: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        place = np.searchsorted(self.words, hashes)
        self.words = np.insert(self.words, place, hashes)
        self.starts = np.insert(self.starts, place, len(self.ids) + np.cumsum(lengths) - lengths)
        self.lengths = np.insert(self.lengths, place, lengths)
        self.ids = np.concatenate([self.ids, ids])

    def _find(self, words: Words) -> np.ndarray:
        """The place of each word among the kept ones, after learning the new ones."""
        number, own = pd.factorize(word_hashes(words))
        first = np.empty(len(own), np.int64)
        first[number[::-1]] = np.arange(len(number) - 1, -1, -1)
        order = np.argsort(own)
        own, first = own[order], first[order]
        missing = np.ones(len(own), bool)
        if len(self.words):
            missing = self.words[np.minimum(np.searchsorted(self.words, own), len(self.words) - 1)] != own
        if len(self.words) + missing.sum() > KEPT_WORDS:
            self._forget()
            missing[:] = True
        if missing.any():
            self._learn(words, own[missing], first[missing])
        place = np.empty(len(own), np.int64)
        place[order] = np.searchsorted(self.words, own)
        return place[number]

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each followed by `end`, and where each text's begin."""
        # The vocabulary is lower case; special tokens alone are told apart by case.
        words = Words(texts, lower=b"<|" not in flat(texts)[0].tobytes())
        # Punctuation after a letter always begins a new token, so it need not make a new word.
        letter = LETTER[words.data]
        letter[1:] |= (words.data[:-1] == ACCENTED) & ~SIGNS[words.data[1:]]
        inside = words.inside[1:] & words.inside[:-1]
        inside[words.offsets[(words.offsets > 0) & (words.offsets < len(words.data))] - 1] = False
        words.cut(np.flatnonzero(STOP[words.data[1:]] & letter[:-1] & inside) + 1)
        place = self._find(words)
        counts = words.counts
        # An end mark after each text's words: a piece of length 1 that lies behind all known ids.
        lengths = np.insert(self.lengths[place], words.bounds[1:], 1)
        starts = np.insert(self.starts[place], words.bounds[1:], len(self.ids))
        ends = np.cumsum(lengths)
        source = np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
        last = np.cumsum(counts + 1) - 1
        return np.append(self.ids, np.uint32(end))[source], np.concatenate([[0], ends[last]]).astype(np.int64)


@lru_cache(maxsize=1)
def tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def binary_rows(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Runs of `values` as one binary value each, little-endian."""
    return pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(starts * values.itemsize, np.int64)),
        pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def binary_values(rows: pa.Array, kind: str = "<u2") -> tuple[np.ndarray, np.ndarray]:
    """The reverse of `binary_rows`: all values in a row, and where each run begins."""
    rows = rows.cast(pa.large_binary())
    if not len(rows):
        return np.zeros(0, kind), np.zeros(1, np.int64)
    _, starts, data = rows.buffers()
    starts = np.frombuffer(starts, np.int64)[rows.offset:rows.offset + len(rows) + 1]
    data = np.frombuffer(data, np.uint8)[starts[0]:starts[-1]] if data else np.zeros(0, np.uint8)
    return data.view(kind), (starts - starts[0]) // np.dtype(kind).itemsize


def token_batches(path: str, end: int):
    """A function for `mapInArrow` that replaces the column `text` by `tokens`.

    The vocabularies have under 65,536 entries, so an id takes two bytes. A NULL or empty text has only the
    end mark.
    """
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE_BYTES):
            ids, starts = tokenizer(path).encode(batch.column("text"), end)
            others = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in others), binary_rows(ids.astype("<u2"), starts)], [*others, "tokens"])
    return tokenize
