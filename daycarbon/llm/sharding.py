"""Deal documents to training shards by a reproducible shuffle.

A keyed permutation gives each row number a place in the shuffled order; the place modulo the number
of shards is the shard, the rest of the division is the slot in it. Both can be computed from a row
number alone, shard sizes differ by one row at most, and a rerun gives the same shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daycarbon.llm.permutation import permuted, row_numbers
from daycarbon.llm.tables import read, stored

SHARDS = 24
#: Bytes that each document takes in a shard besides its text (a length field).
ROW_OVERHEAD = 8


def assign_shards(rows: DataFrame, order: list[str], shards: int = SHARDS, key: int = 1) -> DataFrame:
    """Add `shard` (0 to `shards` - 1) and `slot` (from 0, without gaps) to all rows.

    `order` names columns that tell the rows apart; rows equal in all of them, repeats included, may
    swap places. NULLs count as values. An empty table stays empty.
    """
    numbered = row_numbers(rows, order, "_row")
    place = permuted(F.col("_row"), rows.count(), key)
    return numbered.withColumn("_at", place).withColumn("shard", (F.col("_at") % shards).cast("int")) \
        .withColumn("slot", F.floor(F.col("_at") / shards).cast("bigint")).drop("_row", "_at")


def document_shards(spark, folder: str) -> DataFrame:
    """Shard and slot of each of the `documents`, with the size and CRC-32 of its text."""
    text = F.coalesce("text", F.lit(""))
    rows = read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + ROW_OVERHEAD).cast("bigint").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    return assign_shards(stored(rows, "document-sizes"), ["doc_id", "text_crc32", "size"]) \
        .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                F.lit(None).cast("int").alias("grown_shard"))
