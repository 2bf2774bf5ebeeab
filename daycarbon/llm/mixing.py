"""Mix sources to target weights by entropy balancing.

Every document gets a rate: how often it is taken on average. Of all rates that give each source its target
number of words and stay within the most copies allowed, entropy balancing takes those closest to 1 in
relative entropy. They have the form `min(most, exp(dual of the source * term of the document))`. A document
weighs `size / log(1 + size)` in the entropy, so its term is `log(1 + size)`: longer documents, which move the
sum most, are repeated or left out somewhat more than short ones. The duals are found by Newton steps on sums
over all documents, and the rates are then rounded into whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daycarbon.llm.statistics import keyed_rows
from daycarbon.llm.tables import checkpointed, read, stored

#: Weights of the sources in the order of their names, repeating; a NULL source comes last.
WEIGHTS = (5.0, 2.0, 1.0)
#: Most copies of a document.
MOST_COPIES = 3
#: Most Newton steps; they end as soon as every source is within half a word, or 1e-9, of its target.
NEWTON_STEPS = 60
#: About how many documents of one source and size are numbered by one task.
CELL_ROWS = 100_000

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights=WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Add `target` to a table of (source, source_size).

    The total size is shared by weight; a target stops at `most` times its source's size, and what is
    over is shared by weight among the others until none is above. Sources fill up in the order of
    size over weight, so the level at which the rest share is found by running sums.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("ratio", "place")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    return sizes.withColumn("place", F.row_number().over(by_name) - 1).withColumn("weight", weight) \
        .withColumn("ratio", F.col("source_size") * most / F.col("weight")) \
        .withColumn("level", (F.sum("source_size").over(whole)
                              - most * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
                    / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))) \
        .withColumn("level", F.max(F.when(F.col("ratio") > F.col("level"), F.col("level"))).over(whole)) \
        .withColumn("target", F.least(F.col("source_size") * F.lit(float(most)),
                                      F.coalesce(F.col("level") * F.col("weight"), F.lit(float("inf"))))) \
        .drop("place", "weight", "ratio", "level")


def document_term(size: Column) -> Column:
    return F.log1p(size.cast("double"))


def rate(dual: Column, size: Column) -> Column:
    """How often documents of a size are taken on average."""
    return F.least(F.lit(float(MOST_COPIES)), F.exp(dual * document_term(size)))


def source_duals(groups: DataFrame, targets: DataFrame) -> DataFrame:
    """Add `dual` to `targets` (source, source_size, target), given the number `n` of documents per (source, size).

    Documents of one source and size have one rate, so each step's sums over all documents are taken on these
    counts. A step that leaves the interval known to hold the dual is replaced by its middle, as the limit on
    copies bends the curve. Sums are decimal, so they do not depend on the order of rows and reruns agree.
    """
    columns = targets.columns
    share = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(1.0))
    # Terms of documents with words are at least log 2, which bounds the duals.
    reach = F.greatest(F.lit(-700.0), F.log(share)) / F.log(F.lit(2.0))
    top = F.log(F.lit(float(MOST_COPIES))) / F.log(F.lit(2.0))
    state = targets.withColumn("low", F.least(reach, F.lit(0.0))) \
        .withColumn("high", F.when(share < 1, 0.0).otherwise(top)) \
        .withColumn("dual", F.when(share >= MOST_COPIES * (1 - 1e-12), top).otherwise(0.0))
    counts = groups.select(F.col("source").alias("of"), "size", "n")

    def total(value: Column) -> Column:
        return F.sum(value.cast("decimal(28,6)")).cast("double")

    for _ in range(NEWTON_STEPS):
        at = rate(F.col("dual"), F.col("size"))
        words = F.col("size") * F.col("n") * at
        free = at < MOST_COPIES
        error = F.col("taken") - F.col("target")
        step = F.col("dual") - F.try_divide(F.log(F.col("taken") / F.col("target")) * F.col("taken"), F.col("slope"))
        inside = (step > F.col("low")) & (step < F.col("high"))
        state = checkpointed(
            state.join(counts, F.col("source").eqNullSafe(F.col("of")))
            .groupBy(*columns, "low", "high", "dual")
            .agg(total(words).alias("taken"),
                 total(F.when(free, words * document_term(F.col("size"))).otherwise(0.0)).alias("slope"))
            .withColumn("met", F.abs(error) <= F.greatest(F.lit(0.5), F.col("target") * 1e-9))
            .withColumn("low", F.when(error < 0, F.col("dual")).otherwise(F.col("low")))
            .withColumn("high", F.when(error >= 0, F.col("dual")).otherwise(F.col("high")))
            .withColumn("dual", F.when(F.col("met"), F.col("dual")).when(inside, step)
                        .otherwise((F.col("low") + F.col("high")) / 2)))
        if state.where("not met").isEmpty():
            break
        state = state.select(*columns, "low", "high", "dual")
    return state.select(*columns, "dual")


def mix_sources(docs: DataFrame, weights=WEIGHTS) -> DataFrame:
    """Add `source_size`, `target`, `rate` and `copies` (0 to 3) to documents of (id, text_key, source, size).

    Rates are rounded down, and what is cut off is summed up along the documents of a source, longest first:
    whenever the sum passes a half, the document there is taken once more. So the words taken differ from the
    target by at most half the longest document. Documents of one source and size follow each other in a hashed
    order, numbered in cells of bounded size. Those of size 0 have rate 1. Of rows equal in all columns any may
    get the further copy, so reruns agree as a whole. NULL sources form one source; a NULL size counts as 0; an
    empty table stays empty. `docs` is read several times and should be a stored table.
    """
    cells = 1 + docs.count() // CELL_ROWS
    docs = docs.withColumn("size", F.coalesce("size", F.lit(0)))
    hashed = docs.withColumn("order", F.xxhash64("id", "text_key", "size")) \
        .withColumn("cell", F.pmod("order", F.lit(cells)))
    counted = stored(hashed.groupBy("source", "size", "cell").agg(F.count(F.lit(1)).alias("n")), "mix-counts")
    groups = counted.groupBy("source", "size").agg(F.sum("n").alias("n"))
    sums = groups.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    duals = source_duals(groups, source_targets(sums, weights)).withColumnRenamed("source", "of")

    longest_first = Window.partitionBy("source").orderBy(F.desc("size"))
    rates = groups.join(duals, F.col("source").eqNullSafe(F.col("of"))) \
        .withColumn("rate", rate(F.col("dual"), F.col("size"))) \
        .withColumn("part", F.col("rate") - F.floor("rate")) \
        .withColumn("start", F.sum(F.col("part") * F.col("n")).over(longest_first) - F.col("part") * F.col("n")) \
        .select("of", F.col("size").alias("of_size"), "source_size", "target", "rate", "part", "start")
    by_cell = Window.partitionBy("source", "size").orderBy("cell")
    places = counted.withColumn("earlier", F.sum("n").over(by_cell) - F.col("n")) \
        .join(rates, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("of_size"))) \
        .select("of", "of_size", F.col("cell").alias("of_cell"), "source_size", "target", "rate", "part", "start",
                "earlier")

    number = F.row_number().over(Window.partitionBy("source", "size", "cell").orderBy("order", "id", "text_key"))

    def passed(count: Column) -> Column:
        return F.floor(F.col("start") + count * F.col("part") + 0.5)

    return hashed.withColumn("number", number) \
        .join(places, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("of_size"))
              & (F.col("cell") == F.col("of_cell"))) \
        .withColumn("number", F.col("number") + F.col("earlier")) \
        .withColumn("copies", (F.floor("rate") + passed(F.col("number")) - passed(F.col("number") - 1)).cast("int")) \
        .select(*docs.columns, "source_size", "target", "rate", "copies")


def _sized(docs: DataFrame) -> DataFrame:
    return stored(docs.select(
        F.col("doc_id").alias("id"), "source", F.xxhash64("text").alias("text_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")), "document-sizes")


def repeat_documents(docs: DataFrame, weights=WEIGHTS) -> DataFrame:
    """The mix itself: rows of `docs` (doc_id, text, source, ...), each as often as it is taken.

    Documents are told apart by id, text and source. Rows equal in all three share their copies: each gets the
    whole part of an equal share, and one of them what is left over.
    """
    copies = stored(
        mix_sources(_sized(docs), weights).groupBy("id", "text_key", "source")
        .agg(F.sum("copies").alias("all"), F.count(F.lit(1)).alias("rows")).where("all > 0")
        .select(F.col("id").alias("mix_id"), "text_key", F.col("source").alias("mix_source"),
                F.floor(F.col("all") / F.col("rows")).alias("each"), (F.col("all") % F.col("rows")).alias("left")),
        "document-copies")

    def taken(times: str) -> DataFrame:
        return keyed_rows(docs).join(copies.where(F.col(times) > 0),
                                     F.col("doc_id").eqNullSafe(F.col("mix_id"))
                                     & (F.col("row_key") == F.col("text_key"))
                                     & F.col("row.source").eqNullSafe(F.col("mix_source")))

    def repeated(rows: DataFrame, times: str) -> DataFrame:
        return rows.select("row", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(times)))).select("row.*")

    mix = repeated(taken("each"), "each")
    if copies.where("left > 0").isEmpty():
        return mix
    one = taken("left").groupBy("mix_id", "text_key", "mix_source", "left").agg(F.any_value("row").alias("row"))
    return mix.unionByName(repeated(one, "left"))


def document_mix(spark, folder: str) -> DataFrame:
    """Words that a mix of all `documents` by source weight takes from each."""
    return mix_sources(_sized(read(spark, folder, "documents"))) \
        .select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                (F.col("size") * F.col("copies")).alias("taken"), "source", "rate", "copies")
