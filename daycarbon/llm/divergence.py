"""How the wording of each source differs from that of the other sources in its language.

Occurrences of terms form a matrix with a row per source and a column per term, most of it zeros. It is cut into
tiles; each is held as a quadtree, whose nodes are the quadrants with a count in them. Two sources are compared by
going down both trees together. Where neither has a count, all terms differ alike, so such quadrants are not
opened: their terms are priced by one multiplication.

Probabilities are whole billionths and all sums are exact, so results do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daycarbon.llm.tables import read, stored
from daycarbon.llm.words import STEP, Words, distinct, mix, slices

#: Documents of its language that a term has to occur in.
LEAST_DOCUMENTS = 3
#: Terms listed for a source at most.
LISTED = 200
#: Sources and terms of a tile, about; they bound the memory of a task.
TILE_ROWS, TILE_COLUMNS = 64, 4096
#: Pairs of quadrants opened at once.
FRONTIER = 1 << 17

#: In ASCII only letters belong to a term; all other characters do.
BREAKS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = Words(batch.column("text"), lower=True, breaks=BREAKS)
        lang, source = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
        group = lang.indices.to_numpy() * len(source.dictionary) + source.indices.to_numpy()
        salt = mix(group.astype(np.uint64) + STEP)
        _, at, counts = np.unique(words.hashes ^ salt[words.text_of], return_index=True, return_counts=True)
        own, starts = distinct(words.hashes, words.text_of, len(group))
        # The same keys in the same order, each counted once a document.
        _, documents = np.unique(own ^ np.repeat(salt, np.diff(starts)), return_counts=True)
        sizes = (words.ends - words.starts)[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        letters = words.data[np.arange(ends[-1]) + np.repeat(words.starts[at] - ends[:-1], sizes)]
        terms = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters))
        text = pa.array(words.text_of[at])
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang").take(text), batch.column("source").take(text), terms.cast(pa.string()),
             pa.array(counts.astype(np.int64)), pa.array(documents.astype(np.int64))],
            ["lang", "source", "term", "n", "documents"])


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, lang_n, first): occurrences of each kept term in each source that has it.

    `lang_n` counts them in the whole language; `first` is 1 in one row of each (lang, term), else 0.
    """
    term = Window.partitionBy("lang", "term")
    return docs.mapInArrow(_count_batches, "lang string, source string, term string, n bigint, documents bigint") \
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")) \
        .withColumn("all", F.sum("documents").over(term)).withColumn("lang_n", F.sum("n").over(term)) \
        .withColumn("first", (F.col("source") == F.min("source").over(term)).cast("bigint")) \
        .where(F.col("all") >= LEAST_DOCUMENTS).select("lang", "source", "term", "n", "lang_n", "first")


def billionths(count: Column, total: str, terms: str = "n_terms") -> Column:
    """Smoothed probability of a term that occurs `count` times; decimals keep the product exact."""
    part = (count.cast("decimal(19,0)") + 1) * F.lit(1_000_000_000).cast("decimal(10,0)")
    return F.call_function("div", part, F.greatest(F.col(total) + F.col(terms), F.lit(1)).cast("decimal(19,0)")) + 1


class Quadtree:
    """The quadrants of a square matrix that hold a number, level by level up to the whole."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, levels: int):
        order = np.lexsort([columns, rows])
        rows, columns = rows[order], columns[order]
        self.values = values[order]
        #: For each level from 1 on, the places of each node's four quadrants one level below, -1 if empty.
        self.quadrants: list[np.ndarray] = [np.empty((0, 4), np.int64)]
        for level in range(1, levels + 1):
            up = (rows >> 1 << (levels - level)) + (columns >> 1)
            nodes, parent = np.unique(up, return_inverse=True)
            below = np.full((len(nodes) + 1, 4), -1)
            below[parent, 2 * (rows & 1) + (columns & 1)] = np.arange(len(rows))
            self.quadrants.append(below)
            rows, columns = nodes >> (levels - level), nodes & ((1 << (levels - level)) - 1)
        self.root = 0 if len(rows) else -1


def compare_rows(a: Quadtree, b: Quadtree, zero_a: np.ndarray, zero_b: np.ndarray, levels: int,
                 same: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Differences of each row of `a` from each row of `b`, the reverse, and how many columns they cover.

    Only columns in which one of the two rows has a number are covered; `zero_a` and `zero_b` stand for the
    other's missing number. With `same`, both are one tree and only pairs of a row with a later one count.
    """
    forward, backward, covered = (np.zeros((len(zero_a), len(zero_b)), np.int64) for _ in range(3))
    todo = [(levels, *(np.array([v]) for v in (a.root, b.root, 0, 0)))]
    while todo:
        level, x, y, row_a, row_b = todo.pop()
        if not level:
            p = np.where(x >= 0, a.values[x] if len(a.values) else 0, zero_a[row_a])
            q = np.where(y >= 0, b.values[y] if len(b.values) else 0, zero_b[row_b])
            square = (p - q) * (p - q)
            np.add.at(forward, (row_a, row_b), square // q)
            np.add.at(backward, (row_a, row_b), square // p)
            np.add.at(covered, (row_a, row_b), 1)
            continue
        # The last row of `quadrants` belongs to the empty node, -1.
        below_a, below_b = a.quadrants[level][x], b.quadrants[level][y]
        parts = []
        for i in (0, 1):
            for j in (0, 1):
                next_a, next_b = 2 * row_a + i, 2 * row_b + j
                inside = (next_a << (level - 1) < len(zero_a)) & (next_b << (level - 1) < len(zero_b))
                if same:
                    inside &= next_a < next_b if level == 1 else next_a <= next_b
                for c in (0, 1):
                    u, v = below_a[:, 2 * i + c], below_b[:, 2 * j + c]
                    open_ = inside & ((u >= 0) | (v >= 0))
                    parts.append((u[open_], v[open_], next_a[open_], next_b[open_]))
        arrays = [np.concatenate(column) for column in zip(*parts)]
        for at in range(0, len(arrays[0]), FRONTIER):
            todo.append((level - 1, *(column[at:at + FRONTIER] for column in arrays)))
    return forward, backward, covered


def tile_comparison(tile_rows: int) -> Callable[[tuple[pa.Scalar, ...], pa.Table], pa.Table]:
    """The function that compares all sources of row block `a` with those of block `b` over a tile's terms."""

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        lang, _, block_a, block_b = (k.as_py() for k in key)
        term = table.column("term").combine_chunks().dictionary_encode()
        rows, p = table.column("row").to_numpy(), table.column("p").to_numpy()
        missing = table.column("term").is_null().to_numpy()
        columns = term.indices.fill_null(0).to_numpy()
        levels = (max(tile_rows, len(term.dictionary), 2) - 1).bit_length()
        trees, zeros = [], []
        for block in (block_a, block_b):
            own = rows // tile_rows == block
            # One row per source has no term and gives the probability of terms that the source lacks.
            base = rows[own & missing] - block * tile_rows
            zero = np.zeros(len(base), np.int64)
            zero[base] = p[own & missing]
            zeros.append(zero)
            full = own & ~missing
            trees.append(Quadtree(rows[full] - block * tile_rows, columns[full].astype(np.int64), p[full], levels))
        results = compare_rows(*trees, *zeros, levels, block_a == block_b)
        row_a, row_b = np.indices(results[0].shape).reshape(2, -1)
        row_a, row_b = row_a + block_a * tile_rows, row_b + block_b * tile_rows
        kept = row_a < row_b
        return pa.table({"lang": pa.array([lang] * int(kept.sum()), pa.string()), "row_a": row_a[kept],
                         "row_b": row_b[kept], **{n: r.reshape(-1)[kept] for n, r in zip(("forward", "backward", "covered"), results)}})

    return compare


def source_pairs(counts: DataFrame, sources: DataFrame, tile_rows: int = TILE_ROWS,
                 tile_columns: int = TILE_COLUMNS) -> DataFrame:
    """(lang, source, item, value): how far each source is from each other one (`item`) of its language."""
    tiles = F.greatest(F.lit(1), F.ceil(F.col("n_terms") / tile_columns)).cast("int")
    rows = sources.withColumn("row", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1) \
        .withColumn("tiles", tiles).withColumn("zero", billionths(F.lit(0), "total")) \
        .withColumn("blocks", F.ceil(F.count("*").over(Window.partitionBy("lang")) / tile_rows).cast("int"))
    cells = counts.join(rows, ["lang", "source"]) \
        .select("lang", F.pmod(F.xxhash64("term"), "tiles").cast("int").alias("tile"), "row", "term",
                billionths(F.col("n"), "total").alias("p"), "blocks")
    empty = rows.select("lang", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"), "row",
                        F.lit(None).cast("string").alias("term"), F.col("zero").alias("p"), "blocks")
    block = F.floor(F.col("row") / tile_rows).cast("int")
    compared = cells.unionByName(empty) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("lang", "tile", F.least(block, "other").alias("a"), F.greatest(block, "other").alias("b"),
                F.col("row").cast("bigint").alias("row"), "term", "p") \
        .groupBy("lang", "tile", "a", "b").applyInArrow(
            tile_comparison(tile_rows), "lang string, row_a bigint, row_b bigint, forward bigint, backward bigint, covered bigint") \
        .groupBy("lang", "row_a", "row_b").agg(*(F.sum(c).alias(c) for c in ("forward", "backward", "covered")))

    def side(name: str) -> DataFrame:
        return rows.select("lang", F.col("row").alias(f"row_{name}"), F.col("source").alias(f"source_{name}"),
                           F.col("zero").alias(f"zero_{name}"), *(["n_terms"] if name == "a" else []))

    named = compared.join(side("a"), ["lang", "row_a"]).join(side("b"), ["lang", "row_b"]) \
        .withColumn("rest", F.col("n_terms") - F.col("covered")) \
        .withColumn("square", (F.col("zero_a") - F.col("zero_b")) * (F.col("zero_a") - F.col("zero_b")))
    ways = F.array(*(F.struct(F.col(f"source_{one}").alias("source"), F.col(f"source_{other}").alias("item"),
                              F.expr(f"{way} + rest * (square div zero_{other})").alias("value"))
                     for one, other, way in (("a", "b", "forward"), ("b", "a", "backward"))))
    return named.select("lang", F.explode(ways).alias("way")).select("lang", "way.*")


def telling_terms(counts: DataFrame, sources: DataFrame) -> DataFrame:
    """(lang, source, item, value): the terms that each source uses more than its language does."""
    p, q = billionths(F.col("n"), "total"), billionths(F.col("lang_n"), "lang_total")
    return counts.join(sources, ["lang", "source"]).withColumn("p", p).withColumn("q", q).where("p > q") \
        .select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))


def source_divergence(docs: DataFrame, listed: int = LISTED, tile_rows: int = TILE_ROWS,
                      tile_columns: int = TILE_COLUMNS) -> DataFrame:
    """(lang, source, part, item, value, rank) for the sources of `docs` (text, lang, source).

    Part `pair` ranks all other sources of the language by their distance, part `term` the `listed` terms
    that set the source apart most. A distance is (p - q)^2 / q, with q the other side's probability, in
    billionths and rounded down for each term. NULLs count as empty strings. A source without terms still has
    its pairs; a language with a single source has none. Terms in under 3 documents of a language are left
    out, and repeated rows count as documents. An empty table gives an empty result.
    """
    source = docs.select(*(F.coalesce(docs[c].cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = stored(term_counts(source), "term-counts")
    language = Window.partitionBy("lang")
    sources = stored(
        source.select("lang", "source").distinct()
        .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("n"), F.sum("first").alias("terms")),
              ["lang", "source"], "left").fillna(0, ["n", "terms"])
        .select("lang", "source", F.col("n").alias("total"), F.sum("n").over(language).alias("lang_total"),
                F.sum("terms").over(language).alias("n_terms")), "source-totals")
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs, terms = (part.withColumn("rank", F.row_number().over(ranked))
                    for part in (source_pairs(counts, sources, tile_rows, tile_columns), telling_terms(counts, sources)))
    return pairs.withColumn("part", F.lit("pair")) \
        .unionByName(terms.where(F.col("rank") <= listed).withColumn("part", F.lit("term"))) \
        .select("lang", "source", "part", "item", "value", "rank")


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of the sources of all `documents`."""
    return source_divergence(read(spark, folder, "documents"))
