"""One continuous series of labelled daily emissions: the last months by observed weather, the next days by forecast.

Each run writes the whole window as a new version under one target. Days that have left the window are then gone,
days whose forecast has been replaced by an observation change over, and a failed run leaves the version before
readable. Versions that no reader needs any more are listed by `retired_versions`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daycarbon import config
from daycarbon.operators import weather as W
from daycarbon.operators.emissions import EXPORT_COLUMNS
from daycarbon.plans.coefficients import read_coefficients
from daycarbon.plans.daily import export_of_weather, read_daily
from daycarbon.sources.sinks import new_version, write_ranged
from daycarbon.sources.tables import Tables

_split = EXPORT_COLUMNS.index("temperature") + 1
SERIES_COLUMNS = [*EXPORT_COLUMNS[:_split], "observed", *EXPORT_COLUMNS[_split:]]


def in_window(as_of: date, months_back: int, days_ahead: int) -> Column:
    """Whether `ts` lies in the window, first and last day included; constants on one side, so that scans skip the rest."""
    first = F.add_months(F.lit(as_of), -months_back).cast("timestamp_ntz")
    end = F.date_add(F.lit(as_of), days_ahead + 1).cast("timestamp_ntz")
    return (F.col("ts") >= first) & (F.col("ts") < end)


def continuous_weather(observed: DataFrame, forecast: DataFrame) -> DataFrame:
    """One temperature per area and day: the observed one, or the forecast one where that is missing or NULL."""
    o = observed.select("area_id", "date", F.col("temperature").alias("measured"))
    return (o.join(forecast.select("area_id", "date", "temperature"), ["area_id", "date"], "full")
            .select("area_id", "date", F.coalesce("measured", "temperature").alias("temperature"),
                    F.col("measured").isNotNull().alias("observed")))


def publish_recent(tables: Tables, coefficient_root: str, root: str, as_of: date,
                   months_back: int = config.SERIES_MONTHS_BACK, days_ahead: int = config.SERIES_DAYS_AHEAD) -> DataFrame:
    """Publish the series around `as_of` as the newest version under `root`; returns it as read back."""
    spark = tables.spark
    window = in_window(as_of, months_back, days_ahead)
    with new_version(spark, root) as version:
        continuous_weather(W.daily_observed_weather(tables.station_readings.filter(window)),
                           W.daily_forecast_weather(tables.forecast_readings.filter(window))) \
            .write.parquet(f"{version}/weather")
        rows = export_of_weather(spark.read.parquet(f"{version}/weather"), read_coefficients(spark, coefficient_root),
                                 tables, keep=["observed"])
        write_ranged(rows, f"{version}/series", partition_by=("date",), sort_by=("area_id",))
    return read_daily(tables, root, "series").select(*SERIES_COLUMNS)
