"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daycarbon.llm.tables import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that stands in `links` (a, b), both BIGINT.

    In each pass every node moves to its smallest neighbour and the links follow, so a star
    collapses at once and a chain of randomly numbered nodes shrinks by a constant share. Callers
    number nodes by a hash for that reason. Minima combine before the shuffle and joins can be split
    by adaptive execution, so a node with very many links is no task's burden. The component is one
    of its nodes. Links with a NULL end are ignored.
    """
    links = checkpointed(links.where("a <> b").select("a", "b").distinct())
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct() \
        .withColumn("component", F.col("node"))
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = both.groupBy(F.col("a").alias("old")).agg(F.min("b").alias("to")) \
            .select("old", F.least("old", "to").alias("new"))
        step = checkpointed(step)
        labels = checkpointed(labels.join(step, labels.component == step.old, "left")
                              .select("node", F.coalesce("new", "component").alias("component")))
        ends = step.select(F.col("old").alias("old_b"), F.col("new").alias("new_b"))
        links = checkpointed(links.join(step, links.a == step.old).join(ends, links.b == ends.old_b)
                             .where("new <> new_b")
                             .select(F.least("new", "new_b").alias("a"),
                                     F.greatest("new", "new_b").alias("b")).distinct())
    return labels
