"""Quality rules with an isolation forest for what fixed limits miss.

Random splits of well-written documents form trees. A document whose statistics lie apart from theirs is
isolated after few splits; an ordinary one travels far. The path length below which a document counts
as anomalous is calibrated on labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daycarbon.llm.quality_classifier import labelled_rows
from daycarbon.llm.statistics import keep_rows, shares, text_counts
from daycarbon.llm.tables import read, stored

TREES, SAMPLE, DEPTH, SEED = 100, 256, 8, 5
#: The forest grows from about this many good documents at most, drawn by a hash of id and text.
FOREST_ROWS = 20_000
#: Dropping one good document costs as much as keeping this many bad ones.
COST_OF_GOOD = 30.0


def average_path(n: np.ndarray) -> np.ndarray:
    """Mean depth of an unsuccessful search among `n` rows, for paths that end before a single row."""
    n = np.maximum(n, 1).astype(float)
    return np.where(n > 1, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, 0.0)


def grow_forest(rows: np.ndarray) -> list[np.ndarray]:
    """Trees as tables (statistic, split, lowest, highest, depth, rows below), children of i at 2i+1, 2i+2."""
    random, forest = np.random.default_rng(SEED), []
    for _ in range(TREES):
        tree = np.zeros((2 ** (DEPTH + 1) - 1, 6))
        tree[:, 0], tree[:, 4], tree[:, 5] = -1, np.log2(np.arange(1, len(tree) + 1)) // 1, 1
        members = {0: rows[random.choice(len(rows), min(SAMPLE, len(rows)), replace=False)]}
        for node in range(len(tree)):
            own = members.pop(node, None)
            if own is None:
                continue
            tree[node, 5] = len(own)
            if tree[node, 4] == DEPTH or len(own) < 2:
                continue
            kind = random.integers(rows.shape[1])
            low, high = own[:, kind].min(), own[:, kind].max()
            split = random.uniform(low, high)
            tree[node, :4] = kind, split, low, high
            right = own[:, kind] > split
            members[2 * node + 1], members[2 * node + 2] = own[~right], own[right]
            if low == high:
                members[2 * node + 2] = None
        forest.append(tree)
    return forest


def path_lengths(forest: list[np.ndarray], rows: np.ndarray, margin: np.ndarray) -> np.ndarray:
    """Mean path length of each row.

    A row further than `margin` outside the range that a node was split over is isolated at that node.
    """
    total = np.zeros(len(rows))
    for tree in forest:
        at = np.zeros(len(rows), np.int64)
        live = np.arange(len(rows))
        while len(live):
            node = tree[at[live]]
            inner = node[:, 0] >= 0
            total[live[~inner]] += node[~inner, 4] + average_path(node[~inner, 5])
            live, node = live[inner], node[inner]
            kind = node[:, 0].astype(int)
            value = rows[live, kind]
            outside = (value < node[:, 2] - margin[kind]) | (value > node[:, 3] + margin[kind])
            total[live[outside]] += node[outside, 4] + 1
            at[live] = 2 * at[live] + 1 + (value > node[:, 1])
            live = live[~outside]
    return total / max(1, len(forest))


def _path_column(forest: list[np.ndarray], margin: np.ndarray) -> Column:
    @F.pandas_udf("double")
    def path(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for columns in batches:
            yield pd.Series(path_lengths(forest, np.column_stack(columns), margin))
    return path(*shares())


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(id, text_key, counts, path_length, base_failed, kept) for every row of `docs`.

    A document fails the base rules with under 50 words, or with over half of its words in 3-word windows
    that it repeats; so do NULL and empty texts. Of the others, those with a path length under the
    calibrated limit go. Without labelled documents of both kinds nothing is calibrated, and the base
    rules decide alone.
    """
    counts = stored(text_counts(docs).withColumns(shares()), "quality-statistics")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    labelled = labelled_rows(counts, labels, "quality").where(~failed)
    good = labelled.where("label = 1")
    part = min(1.0, FOREST_ROWS / max(1, good.count()))
    rows = good.where(F.pmod(F.xxhash64("id", "text_key", F.lit(SEED)), F.lit(1_000_000)) < part * 1_000_000) \
        .select(*shares()).toPandas().to_numpy()
    verdict, path = F.lit(True), F.lit(None).cast("double")
    if len(rows):
        rows = rows[np.lexsort(rows.T)]
        margin = rows.std(axis=0)
        path = _path_column(grow_forest(rows), margin)
        # Counts by path length to two decimals: a small table whatever the number of documents.
        seen = labelled.select(F.round(path, 2).alias("path"), "label").groupBy("path") \
            .agg(F.sum("label").alias("good"), F.sum(1 - F.col("label")).alias("bad")).toPandas() \
            .sort_values("path")
        gain = seen.bad.cumsum() / max(1, seen.bad.sum()) \
            - COST_OF_GOOD * seen.good.cumsum() / max(1, seen.good.sum())
        if len(gain) and gain.max() > 0:
            verdict = F.col("path_length") > float(seen.path[gain.idxmax()]) + 0.005
    return counts.withColumn("path_length", path).withColumn("base_failed", failed) \
        .withColumn("kept", ~F.col("base_failed") & verdict)


def keep_regular_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of `docs` that pass the base rules and are not anomalous."""
    return keep_rows(docs, judge_documents(docs, labels).where("kept"))


def document_rules(spark, folder: str) -> DataFrame:
    """Rule counts and verdict for all `documents`."""
    return judge_documents(read(spark, folder, "documents"), read(spark, folder, "labels")) \
        .select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                "n_repeat_words", "base_failed", "kept", "path_length")
