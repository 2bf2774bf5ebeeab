"""Counts that describe how a text is written, as inputs of quality rules."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daycarbon.llm.words import STEP, Words, distinct, mix, slices

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper",
          "n_digits", "n_marks", "n_distinct_words", "n_stutters")


def _bytes(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


SYMBOLS, UPPER, DIGITS, MARKS, NEWLINE = map(
    _bytes, ("#*$%&|<>", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:!?", "\n"))
LEAD = np.ones(256, bool)
LEAD[0x80:0xC0] = False


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    running = np.concatenate([[0], np.cumsum(flags)])
    return running[offsets[1:]] - running[offsets[:-1]]


def count(texts: pa.Array) -> dict[str, np.ndarray]:
    """The `COUNTS` of each text; all are 0 for a NULL or empty one."""
    words = Words(texts)
    data, offsets, bounds, n = words.data, words.offsets, words.bounds, len(words.counts)
    hashes, text_of = words.hashes, words.text_of

    # Words in 3-word windows that the text holds more than once.
    repeated = np.zeros(len(hashes), bool)
    if len(hashes) > 2:
        own = text_of.astype(np.uint64) * STEP
        window = mix((hashes[:-2] * STEP + hashes[1:-1]) * STEP + hashes[2:] + own[2:])
        whole = text_of[2:] == text_of[:-2]
        ordered = np.sort(window[whole])
        again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if len(again):
            found = whole & (again[np.minimum(np.searchsorted(again, window), len(again) - 1)] == window)
            for k in range(3):
                repeated[k:len(hashes) - 2 + k] |= found

    lines = Words(texts, breaks=NEWLINE)
    first_word = np.searchsorted(words.starts, lines.starts)
    worded = np.searchsorted(words.starts, lines.ends) > first_word
    line_of = lines.text_of[worded]
    _, line_starts = distinct(lines.hashes[worded], line_of, n)
    n_lines = np.bincount(line_of, minlength=n)
    stutter = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (text_of[1:] == text_of[:-1])])[:len(hashes)]
    return {
        "n_words": words.counts, "word_chars": _per_text(words.inside & LEAD[data], offsets),
        "n_symbols": _per_text(SYMBOLS[data], offsets), "n_dup_lines": n_lines - np.diff(line_starts),
        "n_repeat_words": _per_text(repeated, bounds), "n_lines": n_lines,
        "n_upper": _per_text(UPPER[data], offsets), "n_digits": _per_text(DIGITS[data], offsets),
        "n_marks": _per_text(MARKS[data], offsets),
        "n_distinct_words": np.diff(distinct(hashes, text_of, n)[1]), "n_stutters": _per_text(stutter, bounds),
    }


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        counts = count(batch.column("text"))
        others = [n for n in batch.schema.names if n != "text"]
        yield pa.RecordBatch.from_arrays(
            [batch.column(n) for n in others] + [pa.array(counts[c].astype(np.int64)) for c in COUNTS],
            others + list(COUNTS))


def text_counts(docs: DataFrame) -> DataFrame:
    """(id, text_key, *COUNTS) for each row of `docs`; `text_key` tells rows that repeat an id apart."""
    source = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_key"), "text")
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(_count_batches, f"id {kind}, text_key bigint, "
                             + ", ".join(f"{c} bigint" for c in COUNTS))


def shares() -> dict[str, Column]:
    """Counts relative to the text's length, so that a long text is judged like a short one."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "chars_per_word": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "repeat_share": F.col("n_repeat_words") / words,
        "stutter_share": F.col("n_stutters") / words,
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "upper_share": F.col("n_upper") / chars,
        "digit_share": F.col("n_digits") / chars,
        "marks_per_word": F.col("n_marks") / words,
    }


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows of `docs` named by (id, text_key) in `kept`, with all their columns."""
    names = kept.select("id", "text_key").distinct()
    return keyed_rows(docs).join(names, F.col("doc_id").eqNullSafe(F.col("id"))
                                 & (F.col("row_key") == F.col("text_key")), "left_semi").select("row.*")


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Each row whole in `row`, so that no column of it can clash with others, and what tells it apart."""
    return docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), docs["doc_id"].alias("doc_id"),
                       F.xxhash64(docs["text"]).alias("row_key"))
