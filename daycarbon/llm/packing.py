"""Pack documents into training windows next to documents on the same subject.

The tokenized documents are ordered by subject, which their heaviest tokens name, and cut into shards, so that
related documents from the whole corpus meet. Each task reads a shard and builds a BM25 index of it. A window
begins with the first document not yet used, and the index returns its best unused neighbours by all of its
tokens, which fill the window in that order. The last one is cut where the window ends, and what is left of it
begins the next window. Document frequencies are those of the whole corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daycarbon.llm.tables import read, stored
from daycarbon.llm.tokens import binary_rows, binary_values, token_batches, vocabulary

WINDOW = 4096
END = 2
VOCABULARY = "word_bpe_49k.json"
#: Tokens of a shard: what a task holds and indexes at a time.
SHARD_TOKENS = 8_000_000
#: Documents that hold a token which can name a subject, as a share of a shard's documents, at least. Rarer
#: tokens would gather too few.
SUBJECT = 1 / 4
#: BM25's usual constants.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
#: A token in more than this share of a shard's documents has a score for each of them laid out in a row.
FREQUENT = 1 / 8


def distinct_tokens(tokens: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, token, occurrences) for each distinct token of each document, by document."""
    lengths = np.diff(starts)
    # Numbers of half the size sort faster, and few documents fit into them.
    kind = np.uint32 if len(lengths) <= 1 << 16 else np.int64
    pairs = np.repeat(np.arange(len(lengths), dtype=kind) << 16, lengths)
    pairs |= tokens
    pairs.sort()
    first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]])[:len(pairs)])
    times = np.diff(np.append(first, len(pairs)))
    pairs = pairs[first]
    return (pairs >> 16).astype(np.int32), (pairs & 0xFFFF).astype(np.uint16), times


def postings(tokens: np.ndarray, starts: np.ndarray, weights: np.ndarray,
             mean_length: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, token, BM25 weight) for each distinct token of each document, by document."""
    lengths = np.diff(starts)
    row, token, times = distinct_tokens(tokens, starts)
    score = weights[token] * times * (SATURATION + 1) / (times + SATURATION * (
        1 - LENGTH_WEIGHT + LENGTH_WEIGHT * lengths[row] / mean_length))
    return row, token, score.astype(np.float32)


def heaviest(row: np.ndarray, token: np.ndarray, score: np.ndarray, documents: int) -> tuple[np.ndarray, np.ndarray]:
    """The two tokens of each document with the highest scores, of equal ones the smaller; a single token counts twice.

    Takes the postings of documents that all have tokens.
    """
    first = np.searchsorted(row, np.arange(documents, dtype=row.dtype))
    found, score = [], score.copy()
    for _ in range(2):
        top = np.flatnonzero(score == np.maximum.reduceat(score, first)[row])
        top = top[np.searchsorted(top, first)]
        found.append(token[top].astype(np.int32))
        score[top] = -1
    return found[0], found[1]


class Index:
    """An inverted index of one shard: for each token the documents that hold it and their BM25 weights."""

    def __init__(self, tokens: np.ndarray, starts: np.ndarray, weights: np.ndarray, mean_length: float):
        row, self.own, score = postings(tokens, starts, weights, mean_length)
        self.documents = len(starts) - 1
        self.bounds = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=self.documents))])
        order = np.argsort(self.own, kind="stable")
        self.row, self.score = row[order], score[order]
        held = np.bincount(self.own, minlength=len(weights))
        lists = np.concatenate([[0], np.cumsum(held)])
        self.frequent = {}
        for token in np.flatnonzero(held > FREQUENT * self.documents).tolist():
            own = slice(lists[token], lists[token + 1])
            self.frequent[token] = np.zeros(self.documents, np.float32)
            self.frequent[token][self.row[own]] = self.score[own]
        self.lists = lists.tolist()

    def neighbours(self, row: int, used: np.ndarray, most: int) -> np.ndarray:
        """Up to `most` unused documents that share tokens with `row`, best first."""
        asked = self.own[self.bounds[row]:self.bounds[row + 1]].tolist()
        lists = [slice(self.lists[t], self.lists[t + 1]) for t in asked if t not in self.frequent]
        total = np.zeros(self.documents, np.float32)
        if lists:
            total += np.bincount(np.concatenate([self.row[s] for s in lists]),
                                 np.concatenate([self.score[s] for s in lists]), self.documents).astype(np.float32)
        for token in asked:
            if token in self.frequent:
                total += self.frequent[token]
        total[used] = 0
        best = np.argpartition(-total, most)[:most] if most < len(total) else np.arange(len(total))
        best = best[total[best] > 0]
        return best[np.lexsort((best, -total[best]))]


def pack(lengths: np.ndarray, index: Index, window: int) -> np.ndarray:
    """Pieces (document, start, length, sequence, offset) that hold each token once.

    All sequences are full except the shard's last tokens. These are cut into lengths that are powers of
    two, which need no padding.
    """
    used, done = np.zeros(len(lengths), bool), np.zeros(len(lengths), np.int64)
    usual = max(1, int(np.median(lengths))) if len(lengths) else 1
    pieces, sequence, offset, first, pending, seed = [], 0, 0, 0, -1, -1
    left = int(lengths.sum())
    room = window
    queue: list[int] = []
    while left:
        if offset == 0:
            room = window if left >= window else 1 << (left.bit_length() - 1)
            queue = []
        elif not queue:
            queue = index.neighbours(seed, used, 4 + 2 * (room - offset) // usual)[::-1].tolist()
        if pending >= 0:
            row = pending
        elif queue:
            row = queue.pop()
        else:
            while used[first]:
                first += 1
            row = first
        if offset == 0:
            seed = row
        used[row] = True
        take = min(int(lengths[row] - done[row]), room - offset)
        pieces.append((row, done[row], take, sequence, offset))
        done[row] += take
        left -= take
        offset += take
        pending = row if done[row] < lengths[row] else -1
        if offset == room:
            sequence, offset = sequence + 1, 0
    return np.array(pieces, np.int64).reshape(-1, 5)


def _token_weights(tokens: DataFrame) -> tuple[np.ndarray, np.ndarray, int, int]:
    """Inverse document frequency and document count of each token over the whole corpus; all documents and tokens.

    The result has as many rows as the vocabulary has entries at most.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, documents, total = np.zeros(1 << 16, np.int64), 0, 0
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                ids, starts = binary_values(batch.column("tokens").slice(a, 500))
                found += np.bincount(distinct_tokens(ids, starts)[1], minlength=1 << 16)
                documents, total = documents + len(starts) - 1, total + len(ids)
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([[-2, -1], held])), pa.array(np.concatenate([[total, documents], found[held]]))],
            ["token", "documents"])

    counts = tokens.select("tokens").mapInArrow(count, "token bigint, documents bigint") \
        .groupBy("token").agg(F.sum("documents").alias("documents")).toPandas().set_index("token").documents
    total, documents = int(counts.get(-2, 0)), int(counts.get(-1, 0))
    counts = counts[counts.index >= 0]
    weights, held = np.zeros(1 << 16), np.zeros(1 << 16, np.int64)
    held[counts.index] = counts
    weights[counts.index] = np.log1p((documents - counts + 0.5) / (counts + 0.5))
    return weights, held, documents, total


def _by_subject(tokens: DataFrame, weights: np.ndarray, mean_length: float, shards: int) -> DataFrame:
    """`tokens` in `shards` parts, ordered by the two heaviest of those tokens that have a weight here.

    A subject too large for one part goes on in the next, in the order of the files.
    """
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId() << 40
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                part = batch.slice(a, 500)
                row, token, score = postings(*binary_values(part.column("tokens")), weights, mean_length)
                subject, detail = heaviest(row, token, score, part.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(subject), pa.array(detail), pa.array(place + np.arange(part.num_rows))],
                    [*part.schema.names, "subject", "detail", "place"])
                place += part.num_rows

    kind = tokens.schema["doc_id"].dataType.simpleString()
    order = ["subject", "detail", "place"]
    return tokens.mapInArrow(name, f"doc_id {kind}, tokens binary, subject int, detail int, place bigint") \
        .repartitionByRange(shards, *order).sortWithinPartitions(*order).select("doc_id", "tokens")


def pack_documents(docs: DataFrame, vocabulary_path: str, window: int = WINDOW, end: int = END) -> DataFrame:
    """Pack all rows of `docs` (doc_id, text) into sequences of `window` tokens.

    Returns a row per piece: doc_id, start (the document's tokens before it), length, doc_tokens, sequence_id,
    offset (in the sequence) and ids (32-bit little-endian). Each document ends with the token `end`, so one
    that is NULL or empty has a single token; rows that repeat an id are packed one by one. An empty table
    gives no sequence. Other columns are not read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    tokens = stored(docs.select("doc_id", "text").mapInArrow(
        token_batches(vocabulary_path, end), f"doc_id {kind}, tokens binary"), "document-tokens", "zstd")
    weights, held, documents, total = _token_weights(tokens)
    mean_length = total / max(1, documents)
    # A few parts more than full shards, so that one a little larger than others is not broken in two.
    parts = max(1, math.ceil(1.25 * total / SHARD_TOKENS))
    naming = np.where(held >= SUBJECT * documents / parts, weights, 0.0)
    model = docs.sparkSession.sparkContext.broadcast((weights, mean_length))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, size = [], 0
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                held.append(batch.slice(a, 500))
                size += held[-1].column("tokens").nbytes // 2
                if size >= SHARD_TOKENS:
                    yield pa.Table.from_batches(held)
                    held, size = [], 0
        if held:
            yield pa.Table.from_batches(held)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, mean_length = model.value
        sequence = TaskContext.get().partitionId() << 36
        for shard in shards(batches):
            ids, starts = binary_values(shard.column("tokens").combine_chunks())
            lengths = np.diff(starts)
            pieces = pack(lengths, Index(ids, starts, weights, mean_length), window)
            doc_ids = shard.column("doc_id").combine_chunks()
            for a in range(0, len(pieces), 2000):
                row, start, length, number, offset = pieces[a:a + 2000].T
                ends = np.cumsum(length)
                own = ids[np.repeat(starts[row] + start - ends + length, length) + np.arange(ends[-1])]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.take(pa.array(row)), *map(pa.array, (start, length, lengths[row], number + sequence, offset)),
                     binary_rows(own.astype("<u4"), np.concatenate([[0], ends]))],
                    ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            sequence += int(pieces[-1, 3]) + 1

    return _by_subject(tokens, naming, mean_length, parts).mapInArrow(fill, f"doc_id {kind}, start bigint, length bigint, doc_tokens bigint, "
                             "sequence_id bigint, offset bigint, ids binary")


def packed_documents(spark, folder: str) -> DataFrame:
    """Where each token of the `documents` lies in training sequences of 4096 tokens."""
    return pack_documents(read(spark, folder, "documents"), vocabulary(VOCABULARY)) \
        .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
