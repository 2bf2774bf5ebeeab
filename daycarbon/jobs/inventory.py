"""Jobs over the annual inventory: totals, shares, ratios, factors and the coefficient refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daycarbon.jobs._common import model
from daycarbon.plans.coefficients import refresh_coefficients as publish_coefficients
from daycarbon.session import new_run_folder


def annual_inventory_totals(spark: SparkSession, base_path: str) -> DataFrame:
    """Yearly labelled inventory totals of the region in the accounting format in use."""
    return model(spark, base_path).annual_totals


def consumption_shares(spark: SparkSession, base_path: str) -> DataFrame:
    """Area shares of regional residential electricity over the last four inventory years."""
    return model(spark, base_path).consumption_shares


def department_shares(spark: SparkSession, base_path: str) -> DataFrame:
    """Department shares of regional electricity, all sectors, latest year."""
    return model(spark, base_path).department_shares


def mix_ratios(spark: SparkSession, base_path: str) -> DataFrame:
    """Residential usage x energy consumption over the area's residential electricity."""
    return model(spark, base_path).mix_ratios


def zone_mix_ratios(spark: SparkSession, base_path: str) -> DataFrame:
    """Usage x energy consumption over the zone's electricity, all sectors, ratios of sums."""
    return model(spark, base_path).zone_mix_ratios


def usage_ratios(spark: SparkSession, base_path: str) -> DataFrame:
    """Residential consumption per energy over electricity of the same usage."""
    return model(spark, base_path).usage_ratios


def fixed_daily_consumption(spark: SparkSession, base_path: str) -> DataFrame:
    """Average daily residential consumption per area, usage and energy (four years / 1461)."""
    return model(spark, base_path).fixed_daily


def inventory_base_load(spark: SparkSession, base_path: str) -> DataFrame:
    """Daily residential electricity not driven by temperature, from the inventory."""
    return model(spark, base_path).inventory_base_load


def emission_factors(spark: SparkSession, base_path: str) -> DataFrame:
    """kg per MWh by area, pollutant, usage and energy, all sectors, latest year."""
    return model(spark, base_path).emission_factors


def residential_factors(spark: SparkSession, base_path: str) -> DataFrame:
    """Residential factors completed with the all-sector cooling factors."""
    return model(spark, base_path).residential_factors


def zone_emission_factors(spark: SparkSession, base_path: str) -> DataFrame:
    """Zone factors as total emissions over total consumption of member areas."""
    return model(spark, base_path).zone_emission_factors.select(
        "zone_id", "pollutant_id", "usage_id", "energy_id", "emission_kg", "consumption_mwh", "factor")


def inventory_cooling_carve(spark: SparkSession, base_path: str) -> DataFrame:
    """Yearly residential consumption with the cooling part of usage 34 moved to cooling."""
    return model(spark, base_path).cooling_carve


def refresh_coefficients(spark: SparkSession, base_path: str) -> DataFrame:
    """Publish the seven coefficient tables of the daily job; one row count per table."""
    return publish_coefficients(model(spark, base_path), new_run_folder(spark, "coefficients"))
