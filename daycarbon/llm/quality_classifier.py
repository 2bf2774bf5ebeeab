"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow trees propose rules: each path from a root is a conjunction of limits on statistics. A logistic
regression with an L1 penalty then weighs the rules and drops most of them. What is left is a short
readable list, evaluated for every document as one Spark column expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daycarbon.llm.statistics import keep_rows, shares, text_counts
from daycarbon.llm.tables import checkpointed, read, stored

#: The classifier learns from about this many labelled documents at most, drawn by a hash of id and text.
TRAINING_ROWS = 20_000
TREES, DEPTH, PENALTY, SEED = 20, 3, 0.001, 11

Rule = tuple[tuple[int, str, float], ...]


def tree_rules(forest: str) -> list[Rule]:
    """All conjunctive rules along the paths of a forest given in Spark's printed form."""
    rules, path = set(), []
    for line in forest.splitlines():
        test = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-+0-9.eE]+)\)", line)
        if line.lstrip().startswith("Tree"):
            path = []
        elif test:
            indent = len(test[1])
            path = [p for p in path if p[0] < indent] + [(indent, (int(test[2]), test[3], float(test[4])))]
            rules.add(tuple(sorted({p[1] for p in path})))
    return sorted(rules)


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules over named statistics; `score` is the probability of label 1."""

    intercept: float
    rules: tuple[tuple[float, Rule], ...]

    def score(self) -> Column:
        terms = [F.when(rule_column(rule), weight).otherwise(0.0) for weight, rule in self.rules]
        return F.lit(1.0) / (F.exp(-reduce(lambda a, b: a + b, terms, F.lit(self.intercept))) + 1.0)


def rule_column(rule: Rule) -> Column:
    names = list(shares())
    tests = [F.col(names[i]) <= limit if sign == "<=" else F.col(names[i]) > limit for i, sign, limit in rule]
    return reduce(lambda a, b: a & b, tests)


def fit_rules(labelled: DataFrame) -> RuleEnsemble:
    """Learn from rows with the columns of `shares()` and `label` (0 or 1).

    Without rows of both labels there is nothing to tell apart, and every score is the share of label 1
    (1 for an empty table).
    """
    seen = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    if len(seen) < 2:
        return RuleEnsemble(-20.0 if 0 in seen else 20.0, ())
    part = min(1.0, TRAINING_ROWS / sum(seen.values()))
    rows = checkpointed(
        labelled.where(F.pmod(F.xxhash64("id", "text_key", F.lit(SEED)), F.lit(1_000_000)) < part * 1_000_000)
        .withColumn("features", array_to_vector(F.array(*shares())))
        .withColumn("label", F.col("label").cast("double")).coalesce(4))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED, subsamplingRate=0.5,
                                    featureSubsetStrategy="sqrt").fit(rows)
    rules = tree_rules(forest.toDebugString)
    if not rules:
        return RuleEnsemble(20.0 if seen[1] > seen[0] else -20.0, ())
    marks = rows.select("label", array_to_vector(F.array(
        *(rule_column(rule).cast("double") for rule in rules))).alias("features"))
    weights = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False,
                                 maxIter=60).fit(checkpointed(marks))
    return RuleEnsemble(float(weights.intercept), tuple(
        (float(w), rule) for w, rule in zip(weights.coefficients, rules) if w))


def labelled_rows(counts: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """Rows of `counts` with a 0 or 1 in `column` of `labels`; an id labelled both ways is left out."""
    marks = labels.where(F.col(column).isin(0, 1)).groupBy("doc_id") \
        .agg(F.min(column).alias("label"), F.max(column).alias("other")).where("label = other")
    return counts.join(marks.select(F.col("doc_id").alias("id"), "label"), "id")


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """(id, text_key, score) for every row of `docs`.

    `labels` has doc_id and quality (1 good, 0 bad); `learn_from`, a condition on `id`, restricts the
    labelled rows to learn from. Only statistics of the text enter a score. A NULL or empty text has all
    statistics 0 and is scored by the same rules.
    """
    counts = stored(text_counts(docs).withColumns(shares()), "quality-statistics")
    labelled = labelled_rows(counts, labels, "quality")
    model = fit_rules(labelled if learn_from is None else labelled.where(learn_from))
    return counts.select("id", "text_key", model.score().alias("score"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of `docs` that the classifier finds more likely good than bad."""
    return keep_rows(docs, score_quality(docs, labels).where("score >= 0.5"))


def held_out(parts: int, part: int, column: str = "id") -> Column:
    """Whether a document belongs to the part kept for evaluation, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % parts == part, F.lit(False))


def document_quality(spark, folder: str) -> DataFrame:
    """Quality score of all `documents`, learnt from two thirds of the labelled ones."""
    scores = score_quality(read(spark, folder, "documents"), read(spark, folder, "labels"), ~held_out(3, 1))
    return scores.select(F.col("id").alias("doc_id"), held_out(3, 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
