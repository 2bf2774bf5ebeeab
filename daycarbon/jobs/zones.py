"""Jobs of the degree-day rebalancing (method 1) and the seasonal method on zones and areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daycarbon.jobs._common import model, stored
from daycarbon.session import new_run_folder

ZONE_EMISSION_COLUMNS = ["date", "zone_id", "pollutant_id", "usage_id", "energy_id",
                         "consumption_mwh", "factor", "emission_kg"]


def rebalance_ratios(spark: SparkSession, base_path: str) -> DataFrame:
    """Zone ratios rebalanced by forecast degree days (margins 0.1, 0.1)."""
    return model(spark, base_path).rebalanced_forecast


def apply_ratios(spark: SparkSession, base_path: str) -> DataFrame:
    """Metered daily zone load times rebalanced ratios."""
    return model(spark, base_path).applied_forecast


def split_metered_load(spark: SparkSession, base_path: str) -> DataFrame:
    """Metered daily zone load split into a capped base and a weather-driven rest."""
    return model(spark, base_path).split_metered_load


def seasonal_allocation(spark: SparkSession, base_path: str) -> DataFrame:
    """Metered zone load allocated to usages by base, degree days and season lengths."""
    return model(spark, base_path).seasonal_allocation


def rebalanced_zone_emissions_metered(spark: SparkSession, base_path: str) -> DataFrame:
    """Live method 1: metered load x rebalanced ratios x zone factors; both tables are written."""
    m = model(spark, base_path)
    run = new_run_folder(spark, "zone_metered")
    # The daily zone load (rolled up from every fetched record) and the zone weather feed both
    # written tables; store each once so the raw records and forecasts are read a single time.
    m.daily_load.write.mode("overwrite").parquet(f"{run}/daily_load")
    m.daily_load = spark.read.parquet(f"{run}/daily_load")
    m.zone_forecast_weather.write.mode("overwrite").parquet(f"{run}/zone_weather")
    m.zone_forecast_weather = spark.read.parquet(f"{run}/zone_weather")
    m.applied_forecast.write.mode("overwrite").parquet(f"{run}/consumption")
    m.zone_emissions_metered.write.mode("overwrite").parquet(f"{run}/emissions")
    return spark.read.parquet(f"{run}/emissions").select(*ZONE_EMISSION_COLUMNS)


def rebalanced_zone_emissions_history(spark: SparkSession, base_path: str) -> DataFrame:
    """Historical method 1 with observed zone weather."""
    return model(spark, base_path).zone_emissions_history


def rebalanced_zone_emissions_estimated(spark: SparkSession, base_path: str) -> DataFrame:
    """Method 1 on zones with demand estimated per weekday."""
    return model(spark, base_path).zone_emissions_estimated


def rebalanced_area_emissions(spark: SparkSession, base_path: str) -> DataFrame:
    """Method 1 per area on historical estimated demand, all areas."""
    return model(spark, base_path).area_rebalanced_emissions


def seasonal_zone_emissions(spark: SparkSession, base_path: str) -> DataFrame:
    """Seasonal allocation of metered load times zone factors."""
    return model(spark, base_path).seasonal_zone_emissions


def zone_export_emissions(spark: SparkSession, base_path: str) -> DataFrame:
    """Labelled daily emissions per zone by all variants of method 1, to publish beside the area export.

    The variants share the daily load, the weather and the zone coefficients, which are written once.
    """
    m = model(spark, base_path)
    for table in ("forecast_daily", "zone_observed_weather", "daily_load", "zone_baselines", "zone_mix_ratios",
                  "zone_emission_factors"):
        setattr(m, table, stored(getattr(m, table), table))
    return m.zone_export
