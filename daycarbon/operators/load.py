"""Metered quarter-hour load: cleaning, latest revisions, roll-ups and keyed merges.

The feed is re-fetched, so one slot arrives many times; the record with the greatest fetch time
is the current revision. Picking it is an aggregation of max(struct(fetched_at, ...)) per key,
which combines on the map side and is deterministic when two fetches tie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daycarbon import config
from daycarbon.functions import hour_of, matches_any_zone, round_half_away, round_half_even, safe_ratio, zone_from_label

CLEAN_COLUMNS = ["fetched_at", "ts", "date", "time", "zone_name", "group_code", "load_mw"]
READING_COLUMNS = ["zone_name", "ts", "date", "time", "group_code", "load_mw"]
DAILY_LOAD_COLUMNS = ["date", "zone_name", "zone_id", "energy_mwh", "missing_pct"]


def region_records(records: DataFrame,
                   patterns: Sequence[tuple[str, int]] = config.ZONE_LABEL_PATTERNS) -> DataFrame:
    """Records of the zones whose label contains one of the patterns (case-sensitive)."""
    return records.filter(matches_any_zone("zone_label", patterns))


def zone_labels(records: DataFrame,
                patterns: Sequence[tuple[str, int]] = config.ZONE_LABEL_PATTERNS) -> DataFrame:
    """Each distinct zone label with the zone id of its first matching pattern, else NULL."""
    return (records.select("zone_label").distinct()
            .withColumn("zone_id", zone_from_label("zone_label", patterns)))


def clean_load(records: DataFrame) -> DataFrame:
    """Typed readings: local timestamp from date and time text, integer load, no NULL load."""
    ts = F.to_timestamp_ntz(F.concat_ws(" ", "date_text", "time_text"), F.lit("yyyy-MM-dd HH:mm"))
    return (records.filter(F.col("load_mw").isNotNull())
            .select("fetched_at", ts.alias("ts"), F.col("time_text").alias("time"),
                    F.col("zone_label").alias("zone_name"),
                    F.col("group_code").try_cast("int").alias("group_code"),
                    F.col("load_mw").cast("int").alias("load_mw"))
            .withColumn("date", F.to_date("ts"))
            .select(*CLEAN_COLUMNS))


def latest_readings(clean: DataFrame, keep_fetched_at: bool = False) -> DataFrame:
    """One reading per (zone_name, ts): the one fetched last (ties resolved deterministically)."""
    latest = (clean.groupBy("zone_name", "ts")
              .agg(F.max(F.struct("fetched_at", "load_mw", "group_code", "time")).alias("w")))
    cols = [F.col("zone_name"), F.col("ts"), F.to_date("ts").alias("date"), F.col("w.time").alias("time"),
            F.col("w.group_code").alias("group_code"), F.col("w.load_mw").alias("load_mw")]
    if keep_fetched_at:
        cols.append(F.col("w.fetched_at").alias("fetched_at"))
    return latest.select(*cols)


def ingest_readings(records: DataFrame) -> DataFrame:
    """Readings table of the region zones, keyed by (zone_name, ts), latest revision winning."""
    return latest_readings(clean_load(region_records(records)))


def recent_days(clean: DataFrame, n_days: int = 15, delay: int = 1) -> DataFrame:
    """Rows of the `n_days` newest dates after skipping the `delay` newest ones.

    The list of dates is at most `n_days` rows, so it is broadcast for the semi join.
    """
    kept = (clean.select("date").distinct()
            .orderBy(F.col("date").desc()).offset(delay).limit(n_days))
    return clean.join(F.broadcast(kept), "date", "left_semi").select(*clean.columns)


def hourly_load(readings: DataFrame) -> DataFrame:
    """Mean MW per zone and local hour, read as the hour's MWh; hours without readings are absent."""
    return (readings.groupBy("zone_name", hour_of("ts").alias("hour"))
            .agg(F.avg(F.col("load_mw").cast("double")).alias("energy_mwh"),
                 F.count(F.lit(1)).alias("n_readings")))


def daily_load_from_hourly(hourly: DataFrame) -> DataFrame:
    """Daily energy (sum of hourly means, rounded) and missing share from hours above 0.

    A partial hour counts as full at its mean.
    """
    daily = (hourly.groupBy(F.to_date("hour").alias("date"), "zone_name")
             .agg(F.sum("energy_mwh").alias("e"),
                  F.count_if(F.col("energy_mwh") > 0).alias("n")))
    return daily.select(
        "date", "zone_name", zone_from_label("zone_name").alias("zone_id"),
        round_half_away("e", 0).cast("int").alias("energy_mwh"),
        round_half_away(F.lit(100.0) - F.col("n") / F.lit(0.24), 2).alias("missing_pct"))


def daily_load_from_readings(records: DataFrame, slots: int = config.SLOTS_PER_DAY) -> DataFrame:
    """Daily energy as trunc(sum of quarter-hour MW / 4) over the latest record of each slot.

    The latest record may carry a NULL load; gaps count as zero energy. Missing share rounds half
    to even, as the loader did.
    """
    latest = (region_records(records)
              .groupBy("zone_label", "slot_text")
              .agg(F.max(F.struct("fetched_at", "load_mw", "date_text")).alias("w")))
    daily = (latest.groupBy(F.to_date(F.col("w.date_text")).alias("date"),
                            F.col("zone_label").alias("zone_name"))
             .agg(F.sum("w.load_mw").alias("s"), F.count("w.load_mw").alias("n")))
    return daily.select(
        "date", "zone_name", zone_from_label("zone_name").alias("zone_id"),
        F.when(F.col("n") > 0, F.col("s") / F.lit(4.0)).cast("int").alias("energy_mwh"),
        round_half_even(F.lit(100.0) - F.lit(100.0) * F.col("n") / F.lit(float(slots)), 2)
        .alias("missing_pct"))


def load_completeness(readings: DataFrame, slots: int = config.SLOTS_PER_DAY) -> DataFrame:
    """Share of expected quarter-hour readings missing per zone and day (valid = above 0)."""
    return (readings.groupBy("date", "zone_name")
            .agg(F.count_if(F.col("load_mw") > 0).alias("slots_valid"))
            .withColumn("missing_pct",
                        round_half_away(F.lit(100.0) - F.lit(100.0) * F.col("slots_valid")
                                        / F.lit(float(slots)), 2)))


def revision_profile(records: DataFrame) -> DataFrame:
    """How often, how late and by how much the slots of each zone and day were revised.

    A revision is a load that differs from the one fetched before for the same slot. A slot has as many
    records as fetches, so the window over it stays small however long the history is.
    """
    fetched = Window.partitionBy("zone_label", "slot_text").orderBy("fetched_at", "load")
    values = (region_records(records).filter(F.col("load_mw").isNotNull())
              .withColumn("load", F.col("load_mw").cast("bigint"))
              .withColumn("change", F.col("load") - F.lag("load").over(fetched)))
    revised = F.col("change") != 0
    slots = (values.groupBy("zone_label", "slot_text", F.to_date("date_text").alias("date"))
             .agg(F.count_if(revised).alias("n"), F.sum(F.abs("change")).alias("moved"),
                  F.max(F.when(revised, F.abs("change"))).alias("most"), F.sum("change").alias("net"),
                  F.max(F.when(revised, F.col("fetched_at"))).alias("last")))
    return (slots.groupBy("date", F.col("zone_label").alias("zone_name"))
            .agg(F.count(F.lit(1)).alias("n_slots"), F.count_if(F.col("n") > 0).alias("n_revised_slots"),
                 F.sum("n").alias("n_revisions"), F.sum("moved").alias("moved"), F.max("most").alias("max_change_mw"),
                 (F.coalesce(F.sum("net"), F.lit(0)) / F.lit(4.0)).alias("net_change_mwh"), F.max("last").alias("last"))
            .select("date", "zone_name", zone_from_label("zone_name").alias("zone_id"), "n_slots", "n_revised_slots",
                    "n_revisions", safe_ratio("moved", "n_revisions").alias("mean_change_mw"), "max_change_mw",
                    "net_change_mwh", F.date_diff(F.to_date("last"), "date").alias("last_revision_days")))


def upsert_readings(current: DataFrame, incoming: DataFrame, keys: Sequence[str] = ("zone_name", "ts"),
                    value: str = "load_mw") -> DataFrame:
    """Merge newer readings into the current ones by full key, marking insert, update or keep.

    A key only in `incoming` is an insert; a key in both with another value is an update; every
    other key is kept. The value is the incoming one when present.
    """
    keys = list(keys)
    cur = current.select(*keys, F.col(value).alias("_cur"), F.lit(True).alias("_in_cur"))
    inc = incoming.select(*keys, F.col(value).alias("_inc"), F.lit(True).alias("_in_inc"))
    merged = cur.join(inc, keys, "full")
    action = (F.when(F.col("_in_cur").isNull(), F.lit("insert"))
              .when(F.col("_in_inc") & ~F.col("_cur").eqNullSafe(F.col("_inc")), F.lit("update"))
              .otherwise(F.lit("keep")))
    return merged.select(*keys,
                         F.when(F.col("_in_inc"), F.col("_inc")).otherwise(F.col("_cur")).alias(value),
                         action.alias("action"))


def upsert_daily_load(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """On a (date, zone_name) conflict take energy and missing share from `incoming` and keep
    the stored zone id; keys only in `current` are kept as they are."""
    keys = ["date", "zone_name"]
    cur = current.select(*keys, F.col("zone_id").alias("c_zone"), F.col("energy_mwh").alias("c_e"),
                         F.col("missing_pct").alias("c_m"), F.lit(True).alias("_in_cur"))
    inc = incoming.select(*keys, F.col("zone_id").alias("i_zone"), F.col("energy_mwh").alias("i_e"),
                          F.col("missing_pct").alias("i_m"), F.lit(True).alias("_in_inc"))
    merged = cur.join(inc, keys, "full")
    in_inc = F.col("_in_inc").isNotNull()
    in_cur = F.col("_in_cur").isNotNull()
    return merged.select(
        *keys,
        F.when(in_cur, F.col("c_zone")).otherwise(F.col("i_zone")).alias("zone_id"),
        F.when(in_inc, F.col("i_e")).otherwise(F.col("c_e")).alias("energy_mwh"),
        F.when(in_inc, F.col("i_m")).otherwise(F.col("c_m")).alias("missing_pct"))
