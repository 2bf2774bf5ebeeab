"""Near-duplicate texts: a multi-index Hamming join over b-bit MinHash signatures.

A text's set holds its distinct shingles of `SHINGLE_WORDS` words, A-Z lower-cased. Its signature has
`CHUNKS * CHUNK_SYMBOLS` symbols of `SYMBOL_BITS` bits, and two texts agree in a symbol with a chance
equal to their similarity. Signatures that differ in at most `2 * CHUNKS - 1` symbols differ, by the
pigeonhole principle, in at most one symbol of some chunk. So each chunk is indexed once per
position left out, and every such pair meets under at least one key. Pairs that meet are confirmed on
the full shingle sets.

Where many texts meet under one key, their pairs are not written out. Equal sets are one class from
the start. Each class is first compared with the smallest class under each of its keys, and the
confirmed links join classes into groups. Pairs that still lie in different groups are then compared by
signatures long enough to tell nearly all of them apart, and the rest on their full sets, so every group is
the one that all links together give.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daycarbon.llm.components import connected_components
from daycarbon.llm.statistics import keyed_rows
from daycarbon.llm.tables import read, stored
from daycarbon.llm.words import Words, mix, shingles, slices

SHINGLE_WORDS = 5
#: The lowest similarity in % that keys and sketches are laid out for. Below it they would miss links.
LOWEST_PERCENT = 80
CHUNKS = 7
CHUNK_SYMBOLS = 6
SYMBOL_BITS = 16
#: Bits in which the one-bit sketches of two texts may differ. At similarity 0.8 the mean is 6.4 of 64
#: and a pair beyond this bound has a chance of about one in a million.
SKETCH_DISTANCE = 19

#: One-bit symbols of the long signatures, and how far beyond the mean distance of a pair at the wanted
#: similarity two of them may differ, in standard deviations.
LONG_BITS, LONG_MARGIN = 2048, 4.5

_seeds = np.random.default_rng(7).integers(1, 2**63, (2, CHUNKS * CHUNK_SYMBOLS + 64), dtype=np.uint64)
FACTORS, SHIFTS = _seeds[0] | np.uint64(1), _seeds[1]

SIGNATURE = "n_shingles bigint, class bigint, sketch bigint, keys array<bigint>"


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, set digest, sketch and index keys of each text."""
    # Runs of half a megabyte keep the arrays of each pass in the processor's cache.
    for batch in slices(batches, limit=1 << 19):
        values, starts = shingles(Words(batch.column("text"), lower=True), SHINGLE_WORDS)
        sizes = np.diff(starts)
        full = np.flatnonzero(sizes)
        digest = np.zeros(len(sizes), np.uint64)
        sketch = np.zeros(len(sizes), np.uint64)
        keys = np.zeros((len(full), CHUNKS, CHUNK_SYMBOLS), np.uint64)
        if len(full):
            at = starts[:-1][full]
            digest[full] = mix(np.add.reduceat(mix(values ^ SHIFTS[0]), at)
                               + sizes[full].astype(np.uint64))
            least = [np.minimum.reduceat(values * a + b, at) for a, b in zip(FACTORS, SHIFTS)]
            least = mix(np.stack(least, axis=1))
            bits = (least[:, :64] & np.uint64(1)) << np.arange(64, dtype=np.uint64)
            sketch[full] = np.bitwise_or.reduce(bits, axis=1)
            symbols = (least[:, 64:] >> np.uint64(64 - SYMBOL_BITS)).reshape(-1, CHUNKS, CHUNK_SYMBOLS)
            place = np.arange(CHUNKS * CHUNK_SYMBOLS, dtype=np.uint64).reshape(CHUNKS, CHUNK_SYMBOLS)
            terms = mix((symbols << np.uint64(16)) + place + np.uint64(1))
            # The key that leaves out a position: the chunk's sum without that position's term.
            keys = mix(terms.sum(axis=2, keepdims=True) - terms + mix(place + np.uint64(99)))
        lengths = np.zeros(len(sizes) + 1, np.int32)
        lengths[1:][full] = CHUNKS * CHUNK_SYMBOLS
        yield pa.RecordBatch.from_arrays(
            [batch.column(i) for i in range(batch.num_columns) if batch.schema.names[i] != "text"]
            + [pa.array(sizes), pa.array(digest.view(np.int64)), pa.array(sketch.view(np.int64)),
               pa.ListArray.from_arrays(np.cumsum(lengths, dtype=np.int32),
                                        keys.reshape(-1).view(np.int64))],
            [n for n in batch.schema.names if n != "text"] + ["n_shingles", "class", "sketch", "keys"])


def _sign_long(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """`LONG_BITS` one-bit symbols of each text, which has a word at least.

    Numbers of 32 bits tell the shingles of a text apart and take half the time of longer ones.
    """
    factors, shifts = np.random.default_rng(8).integers(1, 2**32, (2, LONG_BITS), dtype=np.uint32)
    factors |= np.uint32(1)
    # Small runs keep the arrays of each of the many passes in the processor's cache.
    for batch in slices(batches, limit=1 << 17):
        values, starts = shingles(Words(batch.column("text"), lower=True), SHINGLE_WORDS)
        values = (values >> np.uint64(32)).astype(np.uint32)
        words = np.zeros((batch.num_rows, LONG_BITS // 64), np.uint64)
        for k in range(LONG_BITS):
            least = np.minimum.reduceat(values * factors[k] + shifts[k], starts[:-1])
            words[:, k // 64] |= (mix(least.astype(np.uint64)) & np.uint64(1)) << np.uint64(k % 64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("class"), batch.column("keys"), pa.ListArray.from_arrays(
                np.arange(len(words) + 1, dtype=np.int32) * words.shape[1], words.reshape(-1).view(np.int64))],
            ["class", "keys", "bits"])


def _compare(percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep the pairs whose full sets are similar enough."""
        for batch in slices(slices(batches, "text_a"), "text_b"):
            sets = [shingles(Words(batch.column(c), lower=True), SHINGLE_WORDS)
                    for c in ("text_a", "text_b")]
            (left, at_left), (right, at_right) = sets
            keep = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                a, b = left[at_left[i]:at_left[i + 1]], right[at_right[i]:at_right[i + 1]]
                both = np.concatenate([a, b])
                both.sort()
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep[i] = 100 * common >= percent * (len(both) - common)
            yield pa.RecordBatch.from_arrays(
                [batch.column("a").filter(pa.array(keep)), batch.column("b").filter(pa.array(keep))],
                ["a", "b"])
    return compare


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of classes that are similar on their full sets."""
    a = texts.select(F.col("class").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("class").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(b, "b").join(a, "a").select("a", "b", "text_a", "text_b") \
        .mapInArrow(_compare(percent), "a bigint, b bigint")


def _near(percent: int) -> Column:
    """Whether sizes and one-bit sketches allow a pair to be similar enough."""
    return (F.bit_count(F.col("sketch").bitwiseXOR(F.col("to_sketch"))) <= SKETCH_DISTANCE) \
        & (100 * F.least("n_shingles", "to_size") >= percent * F.greatest("n_shingles", "to_size"))


def _open_keys(met: DataFrame, groups: DataFrame) -> DataFrame:
    """Classes under the keys that hold more than one group, with their group and the key's largest (`top`)."""
    placed = met.select("key", "class", "sketch", "n_shingles") \
        .join(groups.withColumnRenamed("node", "class"), "class", "left") \
        .withColumn("component", F.coalesce("component", "class"))
    per_group = placed.groupBy("key", "component").agg(F.count("*").alias("members"))
    largest = per_group.groupBy("key").agg(F.max(F.struct("members", "component")).alias("top"),
                                           F.count("*").alias("groups")) \
        .where("groups > 1").select("key", F.col("top.component").alias("top"))
    return placed.join(largest, "key")


def _open_pairs(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of classes in different groups whose long signatures are close enough.

    Under each key, whatever is not in the key's largest group meets all that is in another group. A pair
    that shares several keys comes from the smallest alone.
    """
    others = rows.where("component <> top").select(
        F.col("key").alias("to_key"), F.col("class").alias("to"), F.col("sketch").alias("to_sketch"),
        F.col("n_shingles").alias("to_size"), F.col("component").alias("to_component"), F.col("keys").alias("to_keys"), F.col("bits").alias("to_bits"))
    chance = (1 - percent / 100) / 2
    limit = LONG_BITS * chance + LONG_MARGIN * math.sqrt(LONG_BITS * chance * (1 - chance))
    # As a sum written out over all words, the generated method would be too long for Java to compile.
    apart = F.aggregate(F.zip_with("bits", "to_bits", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), add)
    return rows.join(others, (F.col("key") == F.col("to_key")) & (F.col("component") != F.col("to_component"))
                     & ((F.col("component") == F.col("top")) | (F.col("class") < F.col("to")))
                     & _near(percent) & (F.col("key") == F.array_min(F.array_intersect("keys", "to_keys")))
                     & (apart <= limit)) \
        .select(F.least("class", "to").alias("a"), F.greatest("class", "to").alias("b"))


def near_duplicate_groups(docs: DataFrame, percent: int = 80, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Group texts linked, directly or through others, by `percent` % similarity or more.

    Returns a row per row of `docs`: `id`, `text_key` (a hash of the text, which tells rows that
    repeat an id apart), `n_shingles`, `component_id`, the smallest id of the group, and `component`, which
    names the group itself: ids may be NULL or stand for several texts. Texts that are NULL, empty or without
    words have 0 shingles, no `component`, and are a group of their own. Other columns of `docs` are not read,
    so their names do not matter. A `percent` under `LOWEST_PERCENT` is refused.
    """
    if percent < LOWEST_PERCENT:
        raise ValueError(f"near duplicates can be found from {LOWEST_PERCENT} % similarity on, not {percent} %")
    source = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"),
                         F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    signed = stored(source.mapInArrow(_sign, f"id {kind}, text_key bigint, {SIGNATURE}"),
                    "near-duplicate-signatures")
    classes = signed.where("n_shingles > 0").groupBy("class") \
        .agg(F.min(F.struct("n_shingles", "sketch", "text_key", "keys")).alias("one")) \
        .select("class", "one.*")
    entries = classes.select(F.explode("keys").alias("key"), "class", "sketch", "n_shingles")
    # Most keys have one class. A plain number as minimum is found by hashing, a struct would need a sort of all entries.
    shared = entries.groupBy("key").agg(F.count("*").alias("members"), F.min("class").alias("to")).where("members > 1")
    hubs = classes.select(F.col("class").alias("to"), F.col("sketch").alias("to_sketch"),
                          F.col("n_shingles").alias("to_size"))
    met = stored(entries.join(shared.join(hubs, "to"), "key").withColumn("near", _near(percent)), "near-duplicate-keys")

    first = stored(met.where("near and class <> to").select(F.col("to").alias("a"), F.col("class").alias("b"))
                   .distinct(), "near-duplicate-pairs")
    involved = met.select("class").distinct().join(classes.select("class", "text_key"), "class")
    texts = stored(source.join(involved, "text_key").groupBy("class").agg(F.first("text").alias("text")),
                   "near-duplicate-texts")
    links = stored(_confirmed(first, texts, percent), "near-duplicate-links")
    groups = connected_components(links)

    open_keys = stored(_open_keys(met, groups), "near-duplicate-open-keys")
    held = open_keys.groupBy("class").agg(F.collect_list("key").alias("keys"))
    signatures = stored(texts.join(held, "class").select("class", "keys", "text")
                        .mapInArrow(_sign_long, "class bigint, keys array<bigint>, bits array<bigint>"),
                        "near-duplicate-long-signatures")
    rest = _open_pairs(open_keys.join(signatures, "class"), percent).join(first, ["a", "b"], "left_anti")
    more = stored(_confirmed(rest, texts, percent), "near-duplicate-links")
    groups = connected_components(links.unionByName(more))

    labelled = signed.select("id", "text_key", "n_shingles", "class") \
        .join(groups.withColumnRenamed("node", "class"), "class", "left") \
        .withColumn("component", F.coalesce("component", "class"))
    # Stored, so that nothing stands between shuffle and join and Spark can split a very large group there.
    smallest = stored(labelled.where("n_shingles > 0").groupBy("component").agg(F.min("id").alias("component_id")),
                      "near-duplicate-components")
    return labelled.where("n_shingles > 0").join(smallest, "component") \
        .select("id", "text_key", "n_shingles", "component_id", "component") \
        .unionByName(labelled.where("n_shingles = 0")
                     .select("id", "text_key", "n_shingles", F.col("id").alias("component_id"),
                             F.lit(None).cast("bigint").alias("component")))


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row of `docs` for each group of near-duplicate texts, the one with the smallest `doc_id`.

    Different texts under one `doc_id`, or under none, stay. Rows without any word stay, except repeats of the
    same `doc_id`. All columns are kept.
    """
    groups = stored(near_duplicate_groups(docs, percent), "near-duplicate-groups")
    first = F.min(F.struct(F.col("id").isNull(), F.col("id").alias("kept_id"), F.col("text_key").alias("kept_key")))
    kept = groups.where("n_shingles > 0").groupBy("component").agg(first.alias("one")) \
        .select("one.kept_id", "one.kept_key") \
        .unionByName(groups.where("n_shingles = 0").select(F.col("id").alias("kept_id"),
                                                           F.col("text_key").alias("kept_key")).distinct())
    return keyed_rows(docs).join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id"))
                                 & (F.col("row_key") == F.col("kept_key"))) \
        .groupBy("kept_id", "kept_key").agg(F.first("row").alias("row")).select("row.*")


def document_near_duplicates(spark, folder: str) -> DataFrame:
    """Near-duplicate group of each of the `documents`: texts linked at 85 % similarity or more."""
    groups = near_duplicate_groups(read(spark, folder, "documents"), percent=85)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                         F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
