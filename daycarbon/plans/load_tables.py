"""The readings table and the hourly and daily load tables.

The readings table is keyed by (zone_name, ts), partitioned by date, and stores the fetch time of
each value, and the slot's instant where the feed tells it, so that a record arriving after a newer
one for the same key never replaces it. A
batch only rewrites the date partitions it touches, which keeps revisions cheap however long the
history grows, and merging the same batch twice changes nothing.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daycarbon.operators import load as L
from daycarbon.operators.validation import assert_unique_key
from daycarbon.sources.pages import feed_readings, split_feed_pages
from daycarbon.sources.sinks import finished_write, restrict_to, table_exists

log = logging.getLogger(__name__)

KEYS = ["zone_name", "ts"]
STORED_COLUMNS = ["zone_name", "ts", "date", "time", "group_code", "load_mw", "fetched_at", "instant"]
READINGS = ("zone_name string, ts timestamp_ntz, date date, time string, group_code int, load_mw int, "
            "fetched_at timestamp_ntz, instant timestamp")
DAILY_KEYS = ["date", "zone_name"]


def batch_readings(records: DataFrame) -> DataFrame:
    """Latest revision per key within a batch of raw records, with its fetch time."""
    return L.latest_readings(L.clean_load(L.region_records(records)), keep_fetched_at=True)


def merge_readings(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Full merge of two keyed reading sets; the greater fetch time wins, then the later instant, then incoming.

    Adds `action`: insert (new key), update (incoming wins with another value) or keep.
    """
    cur = current.select(*KEYS, F.struct(*[c for c in STORED_COLUMNS if c not in KEYS]).alias("c"))
    inc = incoming.select(*KEYS, F.struct(*[c for c in STORED_COLUMNS if c not in KEYS]).alias("i"))
    merged = cur.join(inc, KEYS, "full")
    # A NULL instant is the earliest.
    at_least = F.struct("i.fetched_at", "i.instant") >= F.struct("c.fetched_at", "c.instant")
    take_incoming = F.col("c").isNull() | (F.col("i").isNotNull() & at_least)
    action = (F.when(F.col("c").isNull(), F.lit("insert"))
              .when(take_incoming & ~F.col("i.load_mw").eqNullSafe(F.col("c.load_mw")), F.lit("update"))
              .otherwise(F.lit("keep")))
    winner = F.when(take_incoming, F.col("i")).otherwise(F.col("c"))
    return merged.select(*KEYS, winner.alias("w"), action.alias("action")).select(
        *KEYS, *[F.col(f"w.{c}").alias(c) for c in STORED_COLUMNS if c not in KEYS], "action")


def stage_merged_days(spark: SparkSession, target: str, incoming: DataFrame, staging: str) -> None:
    """Write the days that `incoming` touches, merged with the table's readings of them, to `staging`."""
    if "instant" not in incoming.columns:
        incoming = incoming.withColumn("instant", F.lit(None).cast("timestamp"))
    incoming = incoming.select(*STORED_COLUMNS)
    current = spark.createDataFrame([], incoming.schema)
    if table_exists(spark, target):
        touched = incoming.select("date").distinct()
        current = restrict_to(spark.read.schema(incoming.schema).parquet(target), touched, "date")
    merged = merge_readings(current.select(*STORED_COLUMNS), incoming)
    # One day of readings is bounded (slots x zones), so hashing on the date keeps each day in one
    # task and writes one file per touched day.
    merged.repartition("date").write.mode("errorifexists").partitionBy("date").parquet(staging)


def upsert_into_readings(spark: SparkSession, target: str, incoming: DataFrame, staging_root: str,
                         batch: str | None = None) -> tuple[DataFrame, dict[str, int]]:
    """Merge a batch of keyed readings into the readings table at `target`.

    Only the touched date partitions are read, merged, staged apart and then replaced. Returns
    the staged merged rows of the touched partitions (with `action`) and the action counts.
    A repeated or NULL key fails the write.

    `batch` is a unique name for a batch that may be replayed. A crash while days are being replaced
    can take older readings out of the table that only the staged copy still holds, so a replay puts
    that copy in place again instead of merging anew.
    """
    folder = f"{staging_root}/{batch or uuid.uuid4().hex}"
    staging = finished_write(spark, folder)
    if staging is None:
        staging = f"{folder}/{uuid.uuid4().hex}"
        stage_merged_days(spark, target, incoming, staging)
    # The declared schema also reads a batch without any usable record, which leaves no file.
    staged = spark.read.schema(f"{READINGS}, action string").parquet(staging)
    assert_unique_key(staged, KEYS, "readings")
    counts = {"insert": 0, "update": 0, "keep": 0} | {
        r["action"]: int(r["n"]) for r in staged.groupBy("action").agg(F.count(F.lit(1)).alias("n")).collect()}
    (staged.drop("action").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(target))
    log.info("readings merged into %s: %s", target, counts)
    return staged, counts


def merge_feed_pages(pages: DataFrame, root: str, batch: str | None = None) -> dict[str, int]:
    """Merge landed feed pages into `root/readings`; returns the counts of inserted, updated and kept readings.

    Unreadable pages are listed in `root/rejected_pages`, each page_id once. Pages already listed are not
    added again, so a page that lands twice or a batch that is replayed changes nothing.
    """
    spark = pages.sparkSession
    readable, unreadable = split_feed_pages(pages)
    rejected = unreadable.groupBy("page_id").agg(F.min("fetched_at").alias("fetched_at"))
    listed = f"{root}/rejected_pages"
    if table_exists(spark, listed):
        rejected = rejected.join(read_rejected_pages(spark, root), "page_id", "left_anti")
    rejected.write.mode("append").parquet(listed)
    _, counts = upsert_into_readings(spark, f"{root}/readings", feed_readings(readable), f"{root}/staging", batch)
    return counts


def read_rejected_pages(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema("page_id bigint, fetched_at timestamp_ntz").parquet(f"{root}/rejected_pages")


def read_readings(spark: SparkSession, target: str) -> DataFrame:
    """The readings table in its published column order (fetch time dropped)."""
    return spark.read.schema(READINGS).parquet(target).select(*L.READING_COLUMNS)


def refresh_daily_load(readings: DataFrame, root: str) -> DataFrame:
    """Rebuild the hourly and daily load tables whole from the readings; returns the daily one."""
    spark = readings.sparkSession
    hourly = L.hourly_load(readings)
    # Range partitioning on (zone, time) keeps each file one zone's sorted stretch while a zone
    # with a long history is still split over many tasks (the feed has only a few zones, so
    # hashing on the zone alone would cap the write at one task per zone).
    (hourly.repartitionByRange("zone_name", "hour").sortWithinPartitions("zone_name", "hour")
     .write.mode("overwrite").parquet(f"{root}/hourly_load"))
    daily = L.daily_load_from_hourly(spark.read.parquet(f"{root}/hourly_load"))
    assert_unique_key(daily, DAILY_KEYS, "daily load")
    (daily.repartitionByRange("zone_name", "date").sortWithinPartitions("zone_name", "date")
     .write.mode("overwrite").parquet(f"{root}/daily_load"))
    return spark.read.parquet(f"{root}/daily_load").select(*L.DAILY_LOAD_COLUMNS)


def refresh_touched_days(spark: SparkSession, readings: DataFrame, root: str, staging_root: str) -> None:
    """Recompute hourly and daily totals of the touched days and upsert them.

    `readings` holds these days in full, as merging a batch returns them. Totals of one day depend only
    on that day's readings, so no other day is read.
    """
    if readings.isEmpty():
        return
    touched_dates = readings.select("date").distinct()
    hourly = L.hourly_load(readings.select(*L.READING_COLUMNS)).withColumn("date", F.to_date("hour"))
    staging = f"{staging_root}/{uuid.uuid4().hex}"
    hourly.repartition("date").write.mode("errorifexists").partitionBy("date").parquet(f"{staging}/hourly")
    staged_hourly = spark.read.parquet(f"{staging}/hourly")
    (staged_hourly.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(f"{root}/hourly_load"))
    incoming = L.daily_load_from_hourly(staged_hourly.drop("date"))
    daily_target = f"{root}/daily_load"
    if table_exists(spark, daily_target):
        current = restrict_to(spark.read.parquet(daily_target), touched_dates, "date")
        merged = L.upsert_daily_load(current.select(*L.DAILY_LOAD_COLUMNS), incoming)
    else:
        merged = incoming
    merged.repartition("date").write.mode("errorifexists").partitionBy("date").parquet(f"{staging}/daily")
    staged_daily = spark.read.parquet(f"{staging}/daily")
    assert_unique_key(staged_daily, DAILY_KEYS, "daily load")
    (staged_daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(daily_target))


def read_daily_load(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/daily_load").select(*L.DAILY_LOAD_COLUMNS)


def read_hourly_load(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/hourly_load").select("zone_name", "hour", "energy_mwh", "n_readings")
