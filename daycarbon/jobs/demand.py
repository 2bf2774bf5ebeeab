"""Jobs of the daily model: demand, decomposition, allocation, emissions and the export."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from daycarbon import config
from daycarbon.jobs._common import model
from daycarbon.operators import demand as D
from daycarbon.operators import emissions as E
from daycarbon.operators import inventory as I
from daycarbon.operators.curve_fit import fit_piecewise_curve
from daycarbon.plans.coefficients import refresh_coefficients as publish_coefficients
from daycarbon.plans.coefficients import summed_inventory
from daycarbon.plans.daily import run_daily_emissions
from daycarbon.plans.recent import publish_recent
from daycarbon.session import new_run_folder, shared_folder
from daycarbon.sources.tables import Tables


def estimate_demand(spark: SparkSession, base_path: str) -> DataFrame:
    """Daily residential demand per area from forecast temperature, curve and share."""
    return model(spark, base_path).estimate_demand


def historical_demand(spark: SparkSession, base_path: str) -> DataFrame:
    """Daily residential demand per area over the observed weather history."""
    return model(spark, base_path).historical_demand


def estimate_demand_by_weekday(spark: SparkSession, base_path: str) -> DataFrame:
    """Daily all-sector demand per area with one curve per weekday."""
    return model(spark, base_path).demand_by_weekday


def zone_demand(spark: SparkSession, base_path: str) -> DataFrame:
    """Daily demand, share and population-weighted temperature per zone."""
    return model(spark, base_path).zone_demand


def estimated_base_load(spark: SparkSession, base_path: str) -> DataFrame:
    """Per-area minimum, mild-day mean and midpoint of historical demand."""
    return model(spark, base_path).estimated_base_load


def hot_water_demand(spark: SparkSession, base_path: str) -> DataFrame:
    """Daily electric hot-water demand moved with the temperature anomaly."""
    return model(spark, base_path).hot_water_demand.select(
        "date", "area_id", "temperature", "hot_water_fixed_mwh", "hot_water_mwh")


def decompose_demand(spark: SparkSession, base_path: str) -> DataFrame:
    """Split of each area-day's demand into base, hot water, heating and cooling."""
    return model(spark, base_path).decomposed


def decompose_demand_clamped(spark: SparkSession, base_path: str) -> DataFrame:
    """Back-cast split of historical demand with the inventory base and no negative parts."""
    return model(spark, base_path).decomposed_clamped


def daily_consumption(spark: SparkSession, base_path: str) -> DataFrame:
    """Daily residential consumption per area, usage and energy."""
    return model(spark, base_path).daily_consumption


def compute_emissions(spark: SparkSession, base_path: str) -> DataFrame:
    """Daily emissions per area, pollutant, usage and energy."""
    return model(spark, base_path).emissions


def export_emissions(spark: SparkSession, base_path: str) -> DataFrame:
    """Labelled daily emissions for publication."""
    return model(spark, base_path).export


def department_daily_emissions(spark: SparkSession, base_path: str) -> DataFrame:
    """Daily emissions per department and pollutant, for the publication dashboard.

    The area-days are stored first, so that the tasks that fan them out hold nothing but the totals.
    """
    m = model(spark, base_path)
    path = f"{new_run_folder(spark, 'department_totals')}/decomposition"
    m.decomposed.write.mode("errorifexists").parquet(path)
    m.decomposed = spark.read.parquet(path)
    return E.department_totals(m.export)


def area_dictionary(spark: SparkSession, base_path: str) -> DataFrame:
    """Departments, groupings and areas of the export."""
    return E.area_dictionary(model(spark, base_path).export_keys)


def category_dictionary(spark: SparkSession, base_path: str) -> DataFrame:
    """Pollutant, usage and energy codes of the export with their labels."""
    return E.category_dictionary(model(spark, base_path).export_keys)


def _new_coefficients(spark: SparkSession, base_path: str) -> str:
    root = f"{new_run_folder(spark, 'coefficients')}/tables"
    publish_coefficients(model(spark, base_path), root).collect()
    return root


def _own_target(spark: SparkSession, base_path: str, name: str) -> str:
    return f"{shared_folder(spark)}/daycarbon/{name}/{uuid.uuid5(uuid.NAMESPACE_URL, base_path).hex}"


def daily_emissions(spark: SparkSession, base_path: str, target: str | None = None,
                    coefficients: str | None = None) -> DataFrame:
    """The daily job: forecast weather to the published export.

    Each run adds a version to `target`, by default a folder of the shared one that belongs to `base_path`.
    `coefficients` names published coefficient tables; without them they are refreshed first.
    """
    coefficients = coefficients or _new_coefficients(spark, base_path)
    target = target or _own_target(spark, base_path, "daily_emissions")
    return run_daily_emissions(Tables(spark, base_path), coefficients, target)["export"]


def publish_recent_emissions(spark: SparkSession, base_path: str, target: str | None = None,
                             coefficients: str | None = None) -> DataFrame:
    """Publish one series of daily emissions: six months of observed weather and three days of forecast.

    `target` and `coefficients` are those of `daily_emissions`.
    """
    coefficients = coefficients or _new_coefficients(spark, base_path)
    target = target or _own_target(spark, base_path, "recent_emissions")
    return publish_recent(Tables(spark, base_path), coefficients, target, config.DEFAULT_DATES.as_of)


def backcast_emissions(spark: SparkSession, base_path: str) -> DataFrame:
    """Historical back-cast of daily consumption and emissions on all areas; both are written.

    The inventory is read once, to yearly sums that all its coefficients are made of. The allocation profile, which
    both tables need, is stored too.
    """
    m = model(spark, base_path)
    run = new_run_folder(spark, "backcast")
    m.t.inventory, m.latest = summed_inventory(m.t, f"{run}/inventory_sums")
    m.allocation_profile.write.mode("overwrite").parquet(f"{run}/profile")
    m.allocation_profile = spark.read.parquet(f"{run}/profile")
    m.decomposed_clamped.write.mode("overwrite").parquet(f"{run}/decomposition")
    decomposed = spark.read.parquet(f"{run}/decomposition")
    D.allocate_consumption(decomposed, m.allocation_profile).write.mode("overwrite").parquet(f"{run}/consumption")
    emissions = (E.emissions_from_profile(decomposed, m.allocation_profile, m.residential_factors)
                 .select("date", "area_id", "pollutant_id", "usage_id", "energy_id",
                         "consumption_mwh", "factor", "emission_kg"))
    emissions.write.mode("overwrite").parquet(f"{run}/emissions")
    return spark.read.parquet(f"{run}/emissions")


def daily_inventory_emissions(spark: SparkSession, base_path: str) -> DataFrame:
    """The yearly residential inventory spread over its days by modelled consumption."""
    m = model(spark, base_path)
    totals = I.residential_totals(m.t.inventory, *I.year_window(m.latest, config.INVENTORY_YEARS))
    return E.spread_over_days(totals, m.backcast_consumption)


def fit_demand_curve(spark: SparkSession, base_path: str) -> DataFrame:
    """Fit the piecewise daily demand curve from metered regional load and observed weather.

    The daily zone load is stored once: the samples read it twice (to count the zones of the feed
    and to sum the regional energy), and each read would otherwise roll up every fetched record.
    """
    m = model(spark, base_path)
    path = f"{new_run_folder(spark, 'curve_fit')}/daily_load"
    m.daily_load.write.mode("overwrite").parquet(path)
    m.daily_load = spark.read.parquet(path)
    return fit_piecewise_curve(m.curve_samples)
