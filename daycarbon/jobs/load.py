"""Jobs of the metered load feed: readings table, roll-ups, upserts and landed pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daycarbon import config
from daycarbon.jobs._common import model
from daycarbon.functions import ntz
from daycarbon.operators import load as L
from daycarbon.plans import load_tables as LT
from daycarbon.session import new_run_folder
from daycarbon.sources.pages import read_load_pages as read_pages
from daycarbon.sources.tables import Tables


def clean_load_records(spark: SparkSession, base_path: str) -> DataFrame:
    """Typed readings of all zones, records without a load dropped."""
    return model(spark, base_path).clean_load


def zone_from_label(spark: SparkSession, base_path: str) -> DataFrame:
    """Zone id of each distinct zone label of the feed."""
    return L.zone_labels(Tables(spark, base_path).load_records)


def recent_load_days(spark: SparkSession, base_path: str) -> DataFrame:
    """Cleaned region readings of the newest 15 days after skipping the newest one."""
    dates = config.DEFAULT_DATES
    records = Tables(spark, base_path).load_records
    return L.recent_days(L.clean_load(L.region_records(records)), dates.recent_days, dates.recent_delay)


def ingest_load_readings(spark: SparkSession, base_path: str) -> DataFrame:
    """Load all fetched records of the region zones into a keyed readings table."""
    run = new_run_folder(spark, "readings")
    incoming = LT.batch_readings(Tables(spark, base_path).load_records)
    LT.upsert_into_readings(spark, f"{run}/readings", incoming, f"{run}/staging")
    return LT.read_readings(spark, f"{run}/readings")


def hourly_load(spark: SparkSession, base_path: str) -> DataFrame:
    """Mean load per region zone and local hour."""
    return model(spark, base_path).hourly_load


def daily_load_from_hourly(spark: SparkSession, base_path: str) -> DataFrame:
    """Daily energy and missing share per zone from hourly means."""
    return model(spark, base_path).daily_load


def daily_load_from_readings(spark: SparkSession, base_path: str) -> DataFrame:
    """Daily energy per zone from the latest record of each quarter-hour slot."""
    return L.daily_load_from_readings(Tables(spark, base_path).load_records)


def load_completeness(spark: SparkSession, base_path: str) -> DataFrame:
    """Missing share of quarter-hour readings per zone and day."""
    return L.load_completeness(model(spark, base_path).readings)


def load_revision_profile(spark: SparkSession, base_path: str) -> DataFrame:
    """How often, how late and by how much each day's metered load was revised, per zone."""
    return L.revision_profile(Tables(spark, base_path).load_records)


def upsert_load_readings(spark: SparkSession, base_path: str) -> DataFrame:
    """Merge the records fetched from the cutoff on into the table built from earlier ones.

    Only touched date partitions are rewritten; every key is returned with its action.
    """
    records = Tables(spark, base_path).load_records
    cutoff = ntz(config.DEFAULT_DATES.load_cutoff)
    run = new_run_folder(spark, "upsert")
    target, staging = f"{run}/readings", f"{run}/staging"
    LT.upsert_into_readings(spark, target, LT.batch_readings(records.filter(F.col("fetched_at") < cutoff)),
                            staging)
    incoming = LT.batch_readings(records.filter(F.col("fetched_at") >= cutoff))
    touched_rows, _ = LT.upsert_into_readings(spark, target, incoming, staging)
    touched = touched_rows.select("date").distinct()
    untouched = (spark.read.parquet(target).join(touched, "date", "left_anti")
                 .withColumn("action", F.lit("keep")))
    cols = ["zone_name", "ts", "load_mw", "action"]
    return touched_rows.select(*cols).unionByName(untouched.select(*cols))


def upsert_daily_load(spark: SparkSession, base_path: str) -> DataFrame:
    """Upsert daily zone energy computed from all records into the one from earlier records."""
    records = Tables(spark, base_path).load_records
    cutoff = ntz(config.DEFAULT_DATES.load_cutoff)
    run = new_run_folder(spark, "daily_upsert")
    current = L.daily_load_from_hourly(L.hourly_load(L.ingest_readings(records.filter(F.col("fetched_at") < cutoff))))
    current.write.mode("overwrite").parquet(f"{run}/current")
    incoming = L.daily_load_from_hourly(L.hourly_load(L.ingest_readings(records)))
    merged = L.upsert_daily_load(spark.read.parquet(f"{run}/current"), incoming)
    merged.repartition("date").write.mode("overwrite").partitionBy("date").parquet(f"{run}/daily_load")
    return spark.read.parquet(f"{run}/daily_load").select(*L.DAILY_LOAD_COLUMNS)


def read_load_pages(spark: SparkSession, base_path: str) -> DataFrame:
    """Landed load records of the region zones, typed but otherwise as fetched."""
    return read_pages(spark, f"{base_path.rstrip('/')}/load_records.parquet", fmt="parquet")


def load_feed_pages(spark: SparkSession, base_path: str) -> DataFrame:
    """Build the readings table from landed feed pages; unreadable pages are stored apart by page_id."""
    run = new_run_folder(spark, "feed_pages")
    LT.merge_feed_pages(Tables(spark, base_path).load_pages, run)
    return LT.read_readings(spark, f"{run}/readings")


def refresh_daily_load(spark: SparkSession, base_path: str) -> DataFrame:
    """Rebuild and publish the hourly and daily zone load tables from the readings."""
    run = new_run_folder(spark, "load_tables")
    return LT.refresh_daily_load(model(spark, base_path).readings, run)
