"""Landed pages of the public quarter-hour load feed.

The feed serves JSON pages holding an array of records. Pages are landed as files and read here
with a declared schema; a page that does not parse stops the job (FAILFAST) instead of loading a
part of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daycarbon import config
from daycarbon.operators.load import region_records
from daycarbon.functions.columns import matches_any_zone
from daycarbon.sources.schemas import FEED_FIELDS, LOAD_PAGE, LOAD_RECORDS


def page_records(pages: DataFrame) -> DataFrame:
    """All records of pages with a `results` list; a page without one, such as an error answer, stops the job."""
    missing = F.raise_error(F.lit("a load page has no results"))
    return pages.select(F.inline(F.coalesce("results", missing.cast(pages.schema["results"].dataType))))


def split_feed_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Readable and unreadable pages of (page_id, fetched_at, body) in the feed's own format.

    A page is readable if its body is one complete JSON text with a list `results`. The parser stops after
    the first value, so the body is parsed inside a list and inside an object: no text can follow it in both.
    """
    alone = F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]")))
    closed = F.try_parse_json(F.concat(F.lit('{"page":'), "body", F.lit("}")))
    readable = (F.try_variant_get(alone, "$[0].results", "array<variant>").isNotNull()
                & F.try_variant_get(alone, "$[1]", "variant").isNull() & closed.isNotNull())
    return pages.where(readable), pages.where(~F.coalesce(readable, F.lit(False)))


def feed_readings(pages: DataFrame,
                  patterns: Sequence[tuple[str, int]] = config.ZONE_LABEL_PATTERNS) -> DataFrame:
    """Latest load per region zone and local time from readable feed pages.

    The page fetched last wins. Two slots of a page share a local time when clocks go back; the later
    instant wins. Entries of `results` that are no records, or have no valid local time, are left out.
    """
    entries = pages.select("fetched_at", F.explode(
        F.try_variant_get(F.try_parse_json("body"), "$.results", "array<variant>")).alias("entry"))
    fields = {name: F.try_variant_get("entry", f"$.{name}", "string") for name in FEED_FIELDS}
    load = F.col("consommation").try_cast("double").try_cast("int")
    rows = (entries.select("fetched_at", *(value.alias(name) for name, value in fields.items()))
            .withColumn("ts", F.concat("date", F.lit(" "), "heures").try_cast("timestamp_ntz"))
            .where(matches_any_zone("libelle_metropole", patterns) & load.isNotNull() & F.col("ts").isNotNull()))
    newest = F.max(F.struct("fetched_at", F.col("date_heure").try_cast("timestamp").alias("instant"),
                            load.alias("load_mw"), F.col("code_insee_epci").try_cast("int").alias("group_code"),
                            F.col("heures").alias("time")))
    return (rows.groupBy(F.col("libelle_metropole").alias("zone_name"), "ts").agg(newest.alias("w"))
            .select("zone_name", "ts", F.to_date("ts").alias("date"), "w.time", "w.group_code", "w.load_mw",
                    "w.fetched_at", "w.instant"))


def read_load_pages(spark: SparkSession, path: str, fmt: str = "json",
                    patterns: Sequence[tuple[str, int]] = config.ZONE_LABEL_PATTERNS) -> DataFrame:
    """Records of landed load pages of the region zones, typed but otherwise as fetched.

    `fmt="json"` reads pages shaped {"results": [record, ...]} (one page per line or file);
    `fmt="parquet"` reads records already landed flat.
    """
    if fmt == "json":
        pages = (spark.read.schema(LOAD_PAGE).option("mode", "FAILFAST")
                 .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
                 .json(path))
        records = page_records(pages)
    elif fmt == "parquet":
        records = spark.read.schema(LOAD_RECORDS).parquet(path)
    else:
        raise ValueError(f"unknown page format {fmt!r}")
    return region_records(records, patterns).select(*LOAD_RECORDS.fieldNames())
