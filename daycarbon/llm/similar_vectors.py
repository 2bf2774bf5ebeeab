"""Near-duplicate embeddings through an inverted multi-index.

Each half of a unit vector has a codebook of its own, and pairs of codewords form a grid of cells. A vector
is kept in the cell of its nearest codewords and compared with those in the cells nearest to it, visited by
increasing distance. How many cells to visit is measured: a sample of vectors is compared with all rows,
and the visit is as long as it takes to meet the wanted share of their true partners. The sample grows until
enough of its vectors have partners. Where these are too rare for that, generated partners that are only just
similar enough make up the number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daycarbon.llm.components import connected_components
from daycarbon.llm.tables import read, stored

COSINE = 0.9
#: Share of a vector's true partners that the visited cells must hold, on average over the measured sample.
RECALL = 0.999
#: Vectors that the codebooks are fitted on, rows per cell aimed at.
FIT_ROWS, CELL_ROWS = 20_000, 1_000
#: Vectors in the first sample whose partners are measured, how many with a partner it takes, and the
#: components that a sample may have in all.
MEASURED_ROWS, PARTNERED, MEASURED_VALUES = 400, 300, 1 << 20
#: Products that are held at a time.
HELD = 4_000_000
#: Vectors of one cell that a task compares with as many visitors at once.
BLOCK = 2_000
SEED = 17


def unit_vectors(lists: pa.Array, size: int) -> np.ndarray:
    """Rows of length 1 in double precision."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    rows = lists.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=1e-300)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def codebook(rows: np.ndarray, words: int) -> np.ndarray:
    """`words` centres by k-means."""
    centres = rows[np.random.default_rng(SEED).choice(len(rows), words, replace=False)]
    for _ in range(12):
        nearest = distances(rows, centres).argmin(axis=1)
        sums = np.stack([np.bincount(nearest, column, words) for column in rows.T], axis=1)
        counts = np.bincount(nearest, minlength=words)[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


def distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (rows ** 2).sum(axis=1)[:, None] - 2 * rows @ centres.T + (centres ** 2).sum(axis=1)


def steps(rows: np.ndarray, books: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """Distances of both halves to their codewords in billionths, whole so that sums compare alike anywhere."""
    half = rows.shape[1] // 2
    return [np.rint(distances(part, book) * 1e9).astype(np.int64)
            for part, book in zip((rows[:, :half], rows[:, half:]), books)]


def nearest_cells(rows: np.ndarray, books: tuple[np.ndarray, np.ndarray], visits: int) -> np.ndarray:
    """The first `visits` cells of each row by the sum of both distances, nearest first.

    A cell is given as its distance times the number of cells, plus its own number. A cell made of the i-th
    and j-th nearest codewords (from 0) has (i + 1) * (j + 1) - 1 cells before it at least, so only few
    combinations can be among the first.
    """
    words = len(books[0])
    ranked = []
    for away in steps(rows, books):
        order = np.argsort(away, axis=1, kind="stable")[:, :visits]
        ranked.append((order, np.take_along_axis(away, order, axis=1)))
    (left, left_away), (right, right_away) = ranked
    i, j = np.divmod(np.arange(min(visits, words) ** 2), min(visits, words))
    i, j = i[(i + 1) * (j + 1) <= visits], j[(i + 1) * (j + 1) <= visits]
    first = np.empty((len(rows), visits), np.int64)
    for a in range(0, len(rows), size := max(1, HELD // len(i))):
        own = slice(a, a + size)
        cells = (left_away[own][:, i] + right_away[own][:, j]) * words ** 2 + left[own][:, i] * words + right[own][:, j]
        first[own] = np.sort(cells, axis=1)[:, :visits]
    return first


def _partners(classes: DataFrame, names: np.ndarray, sample: np.ndarray, books, size: int) -> pd.DataFrame:
    """(row, cell, pairs): how many partners each row of the sample has in each cell, without itself."""
    count = len(books[0]) ** 2

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, node = unit_vectors(batch.column("vector"), size), batch.column("class").to_numpy()
            cells = nearest_cells(rows, books, 1)[:, 0] % count
            for a in range(0, len(rows), part := max(1, HELD // len(sample))):
                row, met = np.nonzero(sample @ rows[a:a + part].T >= COSINE)
                other = names[row] != node[a + met]
                found, pairs = np.unique(row[other] * count + cells[a + met[other]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found // count), pa.array(found % count), pa.array(pairs)],
                                                 ["row", "cell", "pairs"])

    return classes.select("class", "vector").mapInArrow(meet, "row bigint, cell bigint, pairs bigint") \
        .groupBy("row", "cell").agg(F.sum("pairs").alias("pairs")).toPandas()


def _just_similar(rows: np.ndarray) -> np.ndarray:
    """For each row a unit vector at the cosine `COSINE`, in a random direction."""
    aside = np.random.default_rng(SEED).normal(size=rows.shape)
    aside -= (aside * rows).sum(axis=1, keepdims=True) * rows
    return COSINE * rows + math.sqrt(1 - COSINE ** 2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)


def _measured_visits(classes: DataFrame, total: int, draw, books, size: int) -> int:
    """Cells to visit so that a vector meets `RECALL` of its partners among all `total` vectors on average.

    `draw` gives the names and vectors of a sample of about as many rows as asked for.
    """
    count = len(books[0]) ** 2
    if count == 1:
        return 1
    most = min(total, max(MEASURED_ROWS, MEASURED_VALUES // size))
    rows = min(most, MEASURED_ROWS)
    while True:
        names, sample = draw(rows)
        partners = _partners(classes, names, sample, books, size)
        found = partners.row.nunique()
        if found >= PARTNERED or rows == most:
            break
        rows = min(most, math.ceil(rows * max(2, 1.2 * PARTNERED / max(1, found))))

    met = np.zeros(count)

    def add(row: np.ndarray, cells: np.ndarray, shares: np.ndarray) -> None:
        place = np.empty(count, np.int64)
        place[nearest_cells(row[None], books, count)[0] % count] = np.arange(count)
        np.add.at(met, place[cells], shares)

    for row, own in partners.groupby("row"):
        add(sample[row], own.cell.to_numpy(), (own.pairs / own.pairs.sum()).to_numpy())
    if rows < total and found < PARTNERED:
        chosen = sample[np.random.default_rng(SEED).integers(len(sample), size=PARTNERED - found)]
        for row, cell in zip(chosen, nearest_cells(_just_similar(chosen), books, 1) % count):
            add(row, cell, np.ones(1))
    return min(count, int(np.searchsorted(np.cumsum(met), RECALL * met.sum() - 1e-9)) + 1)


def _links_in_block(size: int, books: tuple[np.ndarray, np.ndarray]):
    def links(block: pa.Table) -> pa.Table:
        """Partners of a block's residents and visitors, and a link from each to one of its group.

        A pair is met from both ends if each visits the other's cell. So it counts for the visitor, and for
        the resident only if that one does not visit the visitor's home.
        """
        visits = block.column("visitor").to_numpy()
        node, copies, home, reach = (block.column(c).to_numpy() for c in ("class", "copies", "home", "reach"))
        rows = unit_vectors(block.column("vector"), size)
        guest, host = np.flatnonzero(visits), np.flatnonzero(~visits)
        a, b = np.nonzero(rows[guest] @ rows[host].T >= COSINE)
        a, b = guest[a], host[b]
        other = node[a] != node[b]
        a, b = a[other], b[other]
        left, right = steps(rows, books)
        i, j = np.divmod(home[a], len(books[0]))
        back = (left[b, i] + right[b, j]) * len(books[0]) ** 2 + home[a] <= reach[b]
        partners = np.bincount(a, copies[b], len(rows)) + np.bincount(b[~back], copies[a[~back]], len(rows))
        group = np.unique(node, return_inverse=True)[1]
        names, left, right = np.unique(node), group[a], group[b]
        group = np.arange(len(names))
        while True:
            low = np.minimum(group[left], group[right])
            new = group.copy()
            np.minimum.at(new, left, low)
            np.minimum.at(new, right, low)
            new = new[new]
            if (new == group).all():
                break
            group = new
        linked = np.unique(np.concatenate([a, b]))
        return pa.table({"a": node[linked], "b": names[group[np.searchsorted(names, node[linked])]],
                         "partners": partners[linked].astype(np.int64)})
    return links


def similar_vector_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, n_links, component_id) for every row: vectors with a cosine of 0.9 or more, and their groups.

    Equal vectors are one class with a count, so copies are never compared. A vector that is NULL, empty, all
    zero, or holds a NULL or a non-finite component has no links and is its own group. Vectors of different
    lengths have no cosine; each length is searched by itself.
    """
    source = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    proper = F.coalesce(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                        & F.exists("vector", lambda x: x != 0), F.lit(False))
    named = stored(source.withColumn("length", F.when(proper, F.size("vector")))
                   .withColumn("class", F.when(proper, F.xxhash64("vector"))), "similar-vectors")
    groups = named.where("length is null").select("id", F.lit(0).cast("bigint").alias("n_links"),
                                                  F.col("id").alias("component_id"))
    for row in named.where("length is not null").select("length").distinct().orderBy("length").collect():
        same = named.where(F.col("length") == row["length"])
        # The search needs two halves; a zero behind a single component leaves all cosines as they are.
        padded = same.withColumn("vector", F.concat("vector", F.array(F.lit(0.0)))) if row["length"] == 1 else same
        groups = groups.unionByName(_groups_of_length(padded, max(2, row["length"])))
    return groups


def _groups_of_length(named: DataFrame, size: int) -> DataFrame:
    """Links and groups of the rows (id, class, vector), whose vectors all have `size` components."""
    classes = stored(named.groupBy("class")
                     .agg(F.count("*").alias("copies"), F.first("vector").alias("vector")), "vector-classes")
    total = classes.count()

    def sample(rows: int, salt: int) -> tuple[np.ndarray, np.ndarray]:
        part = min(1.0, rows / total) * 1_000_000
        found = classes.where(F.pmod(F.xxhash64("class", F.lit(salt)), F.lit(1_000_000)) < part) \
            .orderBy("class").select("class", "vector").toArrow()
        found = found if len(found) else classes.select("class", "vector").limit(1).toArrow()
        return found.column("class").to_numpy(), unit_vectors(found.column("vector"), size)

    _, fitted = sample(FIT_ROWS, 1)
    words = max(1, min(len(fitted), round(math.sqrt(total / CELL_ROWS))))
    books = codebook(fitted[:, :size // 2], words), codebook(fitted[:, size // 2:], words)
    visits = _measured_visits(classes, total, lambda rows: sample(rows, 2), books, size)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = nearest_cells(unit_vectors(batch.column("vector"), size), books, visits)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cells[:, 0] % words ** 2), pa.array(cells[:, -1]),
                 pa.ListArray.from_arrays(np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1],
                                          cells.reshape(-1) % words ** 2)], [*batch.schema.names, "home", "reach", "cells"])

    placed = stored(classes.mapInArrow(place, "class bigint, copies bigint, vector array<double>, home bigint, "
                                       "reach bigint, cells array<bigint>"), "placed-vectors")
    calls = placed.select("*", F.explode("cells").alias("cell"))
    # Blocks of a cell: residents and visitors are each dealt by hash, and every two parts meet once.
    parts = lambda count: F.ceil(F.coalesce(F.col(count), F.lit(0)) / BLOCK).cast("int")
    sizes = placed.groupBy(F.col("home").alias("cell")).agg(F.count("*").alias("residents")) \
        .join(calls.groupBy("cell").agg(F.count("*").alias("visitors")), "cell") \
        .select("cell", parts("residents").alias("rows"), parts("visitors").alias("columns"))
    own = lambda count: F.pmod(F.xxhash64("class"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    columns = ["cell", "row", "column", "visitor", "class", "copies", "vector", "home", "reach"]
    residents = placed.withColumn("cell", F.col("home")).join(sizes, "cell").withColumn("row", own("rows")) \
        .withColumn("column", every("columns")).withColumn("visitor", F.lit(False)).select(columns)
    visitors = calls.join(sizes, "cell").withColumn("column", own("columns")) \
        .withColumn("row", every("rows")).withColumn("visitor", F.lit(True)).select(columns)
    links = stored(residents.unionByName(visitors).groupBy("cell", "row", "column")
                   .applyInArrow(_links_in_block(size, books), "a bigint, b bigint, partners bigint"), "vector-links")

    groups = connected_components(links).withColumnRenamed("node", "class")
    partners = links.groupBy(F.col("a").alias("class")).agg(F.sum("partners").alias("partners"))
    labelled = named.join(classes.select("class", "copies"), "class") \
        .join(partners, "class", "left").join(groups, "class", "left") \
        .select("id", (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"),
                F.coalesce("component", "class").alias("component"))
    smallest = stored(labelled.groupBy("component").agg(F.min("id").alias("component_id")), "vector-components")
    return labelled.join(smallest, "component").select("id", "n_links", "component_id")


def embedding_near_duplicates(spark, folder: str) -> DataFrame:
    """Links and groups of all `embeddings` at a cosine of 0.9 or more."""
    groups = similar_vector_groups(read(spark, folder, "embeddings"))
    return groups.select(F.col("id").alias("vec_id"), "n_links", "component_id",
                         F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
