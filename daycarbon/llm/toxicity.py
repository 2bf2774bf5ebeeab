"""Toxicity classifier: a factorization machine over hashed terms.

Each distinct term of a text has a linear weight and a short vector; the score adds the weights and the
dot products of all pairs of vectors, so that two terms can count for more together than apart. Terms are
the text's words and their first letters, which covers inflected and compounded forms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daycarbon.llm.quality_classifier import held_out, labelled_rows
from daycarbon.llm.statistics import LEAD
from daycarbon.llm.tables import read, stored
from daycarbon.llm.words import BYTE_VALUE, STEP, Words, distinct, mix, slices

#: Buckets for hashed terms, factors of each, and letters of a word's beginning. Only buckets that tell
#: the labels apart are stored, so there can be many, which keeps rare words from sharing one with an
#: insult.
BUCKETS, FACTORS, LETTERS = 1 << 31, 4, 4
#: The model learns from about this many labelled documents at most, drawn by a hash of id and text. Half of
#: them have the rarer label, if there are so many.
TRAINING_ROWS = 10_000
EPOCHS, BATCH, RATE, SHRINK, SEED = 6, 32, 0.05, 1e-3, 3
#: Texts seen in training, repeats included, at least.
LEAST_STEPS = 20_000
#: A term is used if it stands in `SEEN` texts or more and its share of label 1 differs from that of all
#: texts by this many standard deviations.
SEEN = 3
SURPRISE = 2.5

#: Everything in ASCII that is neither letter nor digit ends a term.
BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of each text's terms, and where each text's begin. An empty text has none."""
    words = Words(texts, lower=True, breaks=BREAKS)
    whole = words.hashes
    if not len(whole):
        return np.zeros(0, np.int32), np.zeros(len(words.counts) + 1, np.int64)
    lengths = words.ends - words.starts
    first = np.cumsum(lengths) - lengths
    data = words.data[words.inside]
    letter = np.cumsum(LEAD[data])
    letter -= np.repeat(letter[first], lengths)
    # The beginning's hash: a running sum over bytes in the first letters, with powers by position.
    place = np.arange(len(data)) - np.repeat(first, lengths)
    powers = np.multiply.accumulate(np.full(4 * LETTERS + 1, STEP))
    value = np.where(letter < LETTERS, BYTE_VALUE[data] * powers[np.minimum(place, 4 * LETTERS)], np.uint64(0))
    begins = mix(np.add.reduceat(value, first) + STEP)
    both = np.concatenate([whole, begins]) & np.uint64(BUCKETS - 1)
    text_of = np.concatenate([words.text_of, words.text_of])
    order = np.argsort(text_of, kind="stable")
    values, starts = distinct(both[order], text_of[order], len(words.counts))
    return values.astype(np.int32), starts


@dataclass
class FactorizationMachine:
    """Weights and vectors of the known buckets, which are in ascending order."""

    bias: float
    known: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def find(self, buckets: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the known buckets of each text, and where each text's begin."""
        if not len(self.known):
            return np.zeros(0, np.int64), np.zeros_like(starts)
        place = np.minimum(np.searchsorted(self.known, buckets), len(self.known) - 1)
        found = self.known[place] == buckets
        return place[found], np.concatenate([[0], np.cumsum(found)])[starts]

    def probability(self, place: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each text, given the places of its known buckets."""
        total = np.full(len(starts) - 1, self.bias)
        full = np.flatnonzero(np.diff(starts))
        if len(full):
            at, vectors = starts[:-1][full], self.vectors[place]
            sums = np.add.reduceat(vectors, at)
            squares = np.add.reduceat((vectors * vectors).sum(axis=1), at)
            total[full] += np.add.reduceat(self.weights[place], at) + ((sums * sums).sum(axis=1) - squares) / 2
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(buckets: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> FactorizationMachine:
    """Learn by gradient descent over small batches, from weights of zero.

    Terms in many toxic texts get their weight first. Words that only stand in the copies of one toxic
    text then have nothing left to explain, so they stay near zero.
    """
    random = np.random.default_rng(SEED)
    share = (labels.sum() + 1) / (len(labels) + 2)
    known, seen = np.unique(buckets, return_counts=True)
    toxic, times = np.unique(buckets[np.repeat(labels > 0, np.diff(starts))], return_counts=True)
    positive = np.zeros(len(known))
    positive[np.searchsorted(known, toxic)] = times
    # Terms spread over both labels as chance would have it say nothing about other texts.
    surprise = np.abs(positive - seen * share) / np.sqrt(seen * share * (1 - share))
    telling = (seen >= SEEN) & (surprise >= SURPRISE)
    model = FactorizationMachine(float(np.log(share / (1 - share))), known[telling], np.zeros(int(telling.sum())),
                                 random.normal(0, 0.01, (int(telling.sum()), FACTORS)))
    place, starts = model.find(buckets, starts)
    counts = np.diff(starts)
    for _ in range(max(EPOCHS, LEAST_STEPS // max(1, len(labels)))):
        order = random.permutation(len(labels))
        for rows in np.split(order, range(BATCH, len(order), BATCH)):
            size = counts[rows]
            own = place[np.repeat(starts[:-1][rows] - np.cumsum(size) + size, size) + np.arange(size.sum())]
            at = np.concatenate([[0], np.cumsum(size)])
            error = model.probability(own, at) - labels[rows]
            model.bias -= RATE * float(error.mean())
            if not len(own):
                continue
            # A text with many known terms moves each of them less, so that no step overshoots.
            each = np.repeat(error / np.maximum(1, size / 10), size)
            vectors, full = model.vectors[own], np.flatnonzero(size)
            sums = np.zeros((len(rows), FACTORS))
            sums[full] = np.add.reduceat(vectors, at[:-1][full])
            pull = each[:, None] * (np.repeat(sums, size, axis=0) - vectors)
            used, inverse = np.unique(own, return_inverse=True)
            slope_w = np.bincount(inverse, each) + SHRINK * model.weights[used]
            slope_v = np.stack([np.bincount(inverse, pull[:, k]) for k in range(FACTORS)], axis=1) \
                + SHRINK * model.vectors[used]
            model.weights[used] -= RATE * slope_w
            model.vectors[used] -= RATE * slope_v
    return model


def _term_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        buckets, starts = terms(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.ListArray.from_arrays(starts.astype(np.int32), buckets)], ["label", "terms"])


def draw_rows(labelled: DataFrame) -> tuple[DataFrame, dict[int, float]]:
    """The rows (id, text_key, label) to learn from, and the share of each label's rows that they are."""
    seen = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    total = sum(seen.values())
    share = {label: min(1.0, max(TRAINING_ROWS / 2, TRAINING_ROWS - (total - rows)) / rows) for label, rows in seen.items()}
    limit = F.when(F.col("label") == 1, share.get(1, 1.0)).otherwise(share.get(0, 1.0)) * 1_000_000
    return labelled.where(F.pmod(F.xxhash64("id", "text_key", F.lit(SEED)), F.lit(1_000_000)) < limit), share


def fit_toxicity(docs: DataFrame, labelled: DataFrame) -> FactorizationMachine:
    """Learn from `docs` (id, text_key, text) as `labelled` (id, text_key, label, each row once) marks them.

    Only the texts drawn leave their place. Without rows of both labels all scores are their label (0 for an
    empty table).
    """
    drawn, share = draw_rows(labelled)
    if len(share) < 2:
        return FactorizationMachine(20.0 if 1 in share else -20.0, np.zeros(0, np.int32), np.zeros(0),
                                    np.zeros((0, FACTORS)))
    rows = docs.join(stored(drawn, "toxicity-sample"), ["id", "text_key"]).dropDuplicates(["id", "text_key"]) \
        .select("label", "text").mapInArrow(_term_batches, "label int, terms array<int>").toArrow()
    listed = rows.column("terms").combine_chunks()
    order = np.lexsort([np.add.reduceat(np.append(listed.flatten().to_numpy().astype(np.int64), 0),
                                        listed.offsets.to_numpy()[:-1]), listed.value_lengths().to_numpy()])
    listed = listed.take(pa.array(order))
    lengths = listed.value_lengths().to_numpy()
    model = fit(listed.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lengths)]),
                rows.column("label").to_numpy()[order].astype(float))
    # Scores are for the labels as common as they are, not as drawn.
    model.bias += float(np.log(share[0] / share[1]))
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """(id, text_key, score) for every row of `docs`; higher means toxic likelier.

    `labels` has doc_id and toxic (0 or 1); `learn_from`, a condition on `id`, restricts the labelled rows
    to learn from. Only the text enters a score. A NULL or empty text gets the score of a text without
    any known term.
    """
    source = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_key"), "text")
    labelled = labelled_rows(source.select("id", "text_key"), labels, "toxic")
    labelled = stored((labelled if learn_from is None else labelled.where(learn_from))
                      .select("id", "text_key", "label").distinct(), "toxicity-labels")
    model = docs.sparkSession.sparkContext.broadcast(fit_toxicity(source, labelled))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_key"),
                 pa.array(model.value.probability(*model.value.find(*terms(batch.column("text")))))], ["id", "text_key", "score"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(score, f"id {kind}, text_key bigint, score double")


def document_toxicity(spark, folder: str) -> DataFrame:
    """Toxicity score of all `documents`, learnt from three quarters of the labelled ones."""
    scores = score_toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"), ~held_out(4, 2))
    return scores.select(F.col("id").alias("doc_id"), held_out(4, 2).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
