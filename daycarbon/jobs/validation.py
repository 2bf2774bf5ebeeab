"""Jobs comparing the model with the inventory, and data-quality checks."""

from __future__ import annotations

from copy import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daycarbon import config
from daycarbon.functions import in_departments
from daycarbon.jobs._common import model, stored
from daycarbon.operators import validation as V
from daycarbon.operators import weather as W
from daycarbon.operators.demand import estimate_demand_by_weekday, hot_water_reference, regional_curve
from daycarbon.operators.emissions import (count_factors, department_changes, department_uses, emission_keys,
                                           label_emissions)
from daycarbon.plans.coefficients import summed_inventory
from daycarbon.plans.model import Model
from daycarbon.session import new_run_folder
from daycarbon.sources.tables import Tables


def compare_annual_consumption(spark: SparkSession, base_path: str) -> DataFrame:
    """Yearly back-cast consumption against the inventory per area, usage and energy."""
    return model(spark, base_path).compare_annual_consumption


def compare_annual_emissions(spark: SparkSession, base_path: str) -> DataFrame:
    """Yearly modelled zone emissions against the inventory of member areas."""
    m = model(spark, base_path)
    return V.compare_annual_emissions(m.zone_emissions_history, m.t.inventory, m.t.zone_membership, m.latest)


def compare_annual_seasonal(spark: SparkSession, base_path: str) -> DataFrame:
    """Yearly zone consumption by the seasonal method, under observed weather, against the inventory."""
    m = model(spark, base_path)
    return V.compare_annual_seasonal(m.seasonal_history, m.t.inventory, m.t.zone_membership, m.t.usage_labels,
                                     m.t.energy_labels, m.latest)


def validation_report(spark: SparkSession, base_path: str) -> DataFrame:
    """Yearly fit of the back-cast to the inventory per area, department and region, per usage and over all."""
    return V.validation_report(model(spark, base_path).compare_annual_consumption)


def forecast_accuracy(spark: SparkSession, base_path: str) -> DataFrame:
    """Errors of forecast temperatures and of the demand estimated from them, per forecast lead."""
    m = model(spark, base_path)
    return V.forecast_accuracy(m.t.forecast_readings, m.observed_daily, m.consumption_shares,
                               regional_curve(m.t.demand_curves))


def demand_backtest(spark: SparkSession, base_path: str) -> DataFrame:
    """Weekday demand curves under observed weather against metered load, per zone and month."""
    m = model(spark, base_path)
    metered = stored(V.metered_days(m.hourly_load), "metered_days")
    first, last = metered.agg(F.min(F.year("date")), F.max(F.year("date"))).first()
    if first is None:
        first = last = m.latest
    # Only the metered years of the long weather history are read.
    weather = W.daily_observed_weather(W.readings_between(m.t.station_readings, first, last))
    demand = estimate_demand_by_weekday(weather, m.all_sector_shares, m.t.demand_curves)
    return V.demand_backtest(metered, demand, m.all_sector_shares, m.t.zone_membership)


def export_coverage(spark: SparkSession, base_path: str) -> DataFrame:
    """Areas missing from the daily export and why, and the energy use that the export leaves out."""
    m = model(spark, base_path)
    t = m.t
    m.reading_sums = stored(m.reading_sums, "reading_sums")
    m.forecast_daily = stored(m.forecast_daily, "forecast_daily")
    _store_coefficients(m)
    days = stored(m.decomposed.groupBy("area_id").agg(F.count_distinct("date").alias("n_days")), "modelled_days")
    keys = stored(emission_keys(days, m.allocation_profile, m.residential_factors), "emission_keys")
    exported = label_emissions(keys, m.area_versions, t.usage_labels, t.energy_labels, t.pollutant_labels)
    steps = {
        "weather": m.forecast_daily,
        "share": m.consumption_shares,
        "history": m.estimated_base_load.join(m.mean_temperature_shared, "area_id", "left_semi"),
        "hot water": hot_water_reference(m.fixed_daily),
        "usage": days.join(m.allocation_profile, "area_id", "left_semi"),
        "factor": keys,
    }
    areas = t.municipalities.select("area_id").unionByName(t.inventory.select("area_id")) \
        .unionByName(t.forecast_readings.select("area_id")).filter(in_departments("area_id")).distinct()
    return V.export_coverage(areas, days, steps, m.fixed_daily, exported)


def inventory_update_impact(spark: SparkSession, base_path: str) -> DataFrame:
    """What the newest inventory year changes in the daily emissions, per department, pollutant, usage and energy.

    The model runs with and without that year. Both runs start from the same yearly sums of the inventory and
    the same daily weather, so the large inputs are read once.
    """
    now = model(spark, base_path)
    raw = now.t.inventory
    now.t.inventory, now.latest = summed_inventory(now.t, new_run_folder(spark, "inventory_sums"))
    then = Model(copy(now.t))
    then.t.inventory = now.t.inventory.filter(F.col("year") < now.latest)
    earlier = raw.filter(F.col("year") < now.latest).agg(F.max("year")).first()[0]
    then.latest = now.latest - 1 if earlier is None else earlier
    now.reading_sums = then.reading_sums = stored(now.reading_sums, "reading_sums")
    now.forecast_daily = then.forecast_daily = stored(now.forecast_daily, "forecast_daily")
    before, after = (stored(_department_uses(m), "department_uses") for m in (then, now))
    return department_changes(before, after)


def _department_uses(m: Model) -> DataFrame:
    _store_coefficients(m)
    return department_uses(m.decomposed, m.allocation_profile, m.residential_factors)


def _store_coefficients(m: Model) -> None:
    """Write the small tables that the model uses many times, which keeps its plans short."""
    m.fixed_daily = stored(m.fixed_daily, "fixed_daily")
    m.consumption_shares = stored(m.consumption_shares, "consumption_shares")


def compare_day(spark: SparkSession, base_path: str) -> DataFrame:
    """One model day against the day's share of the yearly inventory."""
    m = model(spark, base_path)
    d = config.DEFAULT_DATES
    return V.compare_day(m.backcast_consumption, m.cooling_carve, d.compare_day, d.compare_year)


def error_metrics(spark: SparkSession, base_path: str) -> DataFrame:
    """RMSE and MAE of the back-cast against the inventory over matched rows."""
    return V.error_metrics(model(spark, base_path).compare_annual_consumption)


def total_bias(spark: SparkSession, base_path: str) -> DataFrame:
    """Model and inventory totals and their ratio per area."""
    return V.total_bias(model(spark, base_path).compare_annual_consumption)


def reconcile_metered_load(spark: SparkSession, base_path: str) -> DataFrame:
    """Yearly metered zone electricity beside the inventory electricity of member areas."""
    m = model(spark, base_path)
    d = config.DEFAULT_DATES
    return V.reconcile_sources(m.daily_load, m.t.inventory, m.t.zone_membership, d.load_year,
                               d.inventory_year)


def check_ratio_conservation(spark: SparkSession, base_path: str) -> DataFrame:
    """Ratio sums before and after rebalancing per day, zone and energy class."""
    return V.check_ratio_conservation(model(spark, base_path).rebalanced_forecast)


def check_energy_balance(spark: SparkSession, base_path: str) -> DataFrame:
    """Allocated electricity against the metered input per zone and day."""
    return V.check_energy_balance(model(spark, base_path).applied_forecast)


def check_emission_balance(spark: SparkSession, base_path: str) -> DataFrame:
    """Metered electricity that reaches the emissions, against the input, per zone, day and pollutant."""
    m = model(spark, base_path)
    return V.check_emission_balance(m.applied_forecast, m.zone_emission_factors)


def check_factor_keys(spark: SparkSession, base_path: str) -> DataFrame:
    """Modelled energy use that gets no emissions of a pollutant, or counts several times, by its factors."""
    m = model(spark, base_path)
    used = m.daily_consumption.groupBy("area_id", "usage_id", "energy_id").agg(
        F.count_distinct("date").alias("n_days"), F.sum("consumption_mwh").alias("consumption_mwh"))
    return count_factors(used, m.residential_factors).select(
        "area_id", "pollutant_id", "usage_id", "energy_id", "n_factors", "n_days", "consumption_mwh")


def factor_variability(spark: SparkSession, base_path: str) -> DataFrame:
    """Distinct positive factor values per pollutant, usage and energy."""
    return V.factor_variability(model(spark, base_path).emission_factors)


def usage_coverage(spark: SparkSession, base_path: str) -> DataFrame:
    """Usages occurring in each sector of the in-scope inventory."""
    return V.usage_coverage(Tables(spark, base_path).inventory)


def check_foreign_keys(spark: SparkSession, base_path: str) -> DataFrame:
    """Inventory codes missing from their label tables, with row counts."""
    t = Tables(spark, base_path)
    return V.check_foreign_keys(t.inventory, {"sector_id": t.sector_labels, "usage_id": t.usage_labels,
                                              "energy_id": t.energy_labels,
                                              "pollutant_id": t.pollutant_labels})


def check_primary_key(spark: SparkSession, base_path: str) -> DataFrame:
    """Repeated or NULL (area_id, ref_year) keys of the area list."""
    return V.check_primary_key(Tables(spark, base_path).municipalities, ["area_id", "ref_year"])
