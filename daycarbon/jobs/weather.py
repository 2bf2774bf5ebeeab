"""Jobs over weather readings and the area list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daycarbon.jobs._common import model
from daycarbon.operators.weather import DAILY_COLUMNS
from daycarbon.session import new_run_folder
from daycarbon.sources.sinks import publish_table as publish

BASELINE_COLUMNS = ["cold_mean", "cold_median", "hot_mean", "hot_median", "base_hdd", "base_cdd"]


def freshest_forecast(spark: SparkSession, base_path: str) -> DataFrame:
    """Forecast rows at each area-day's smallest horizon."""
    return model(spark, base_path).freshest_forecast


def daily_forecast_weather(spark: SparkSession, base_path: str) -> DataFrame:
    """Daily mean forecast temperature per area with weekday and degree days."""
    return model(spark, base_path).forecast_daily


def daily_observed_weather(spark: SparkSession, base_path: str) -> DataFrame:
    """Daily mean observed temperature per area of the region with weekday and degree days."""
    return model(spark, base_path).observed_daily


def merge_weather(spark: SparkSession, base_path: str) -> DataFrame:
    """Distinct union of observed and forecast daily weather of the region."""
    return model(spark, base_path).merged_weather


def mean_temperature(spark: SparkSession, base_path: str) -> DataFrame:
    """Mean of raw readings per area over the three full years before the run date."""
    return model(spark, base_path).mean_temperature


def zone_daily_weather(spark: SparkSession, base_path: str) -> DataFrame:
    """Population-weighted observed daily temperature per metropolitan zone."""
    return model(spark, base_path).zone_observed_weather.select("zone_id", "date", "temperature", "hdd", "cdd")


def degree_day_baselines_area(spark: SparkSession, base_path: str) -> DataFrame:
    """Typical degree days per area from exact medians of cold and hot readings."""
    return model(spark, base_path).area_baselines.select("area_id", *BASELINE_COLUMNS)


def degree_day_baselines_zone(spark: SparkSession, base_path: str) -> DataFrame:
    """Typical degree days per zone from member readings of the previous calendar year."""
    return model(spark, base_path).zone_baselines.select("zone_id", *BASELINE_COLUMNS)


def degree_day_baselines_approx(spark: SparkSession, base_path: str) -> DataFrame:
    """Area baselines with approximate (sketch) medians for long histories."""
    return model(spark, base_path).area_baselines_approx.select("area_id", *BASELINE_COLUMNS)


def latest_area_version(spark: SparkSession, base_path: str) -> DataFrame:
    """Each area's rows at its greatest reference year."""
    return model(spark, base_path).area_versions


def publish_table(spark: SparkSession, base_path: str) -> DataFrame:
    """Publish the observed daily weather partitioned by year, sorted and described."""
    daily = model(spark, base_path).observed_daily.withColumn("year", F.year("date"))
    target = f"{new_run_folder(spark, 'published')}/daily_observed_weather"
    back = publish(daily, target, partition_by=("year",), sort_by=("date", "area_id"),
                   comment="Daily mean observed temperature per area with degree days")
    return back.select(*DAILY_COLUMNS)
