"""Degree-day rebalancing of consumption ratios and the allocation of metered load.

Rebalancing scales the heating and cooling ratios by the day's degree days over the typical ones
(capped) and rescales the other usages so that, within each (day, key, electric or not), the sum
of ratios is kept. The sums S (heating + cooling) and O (others) do not depend on the day, so they
are computed once on the small ratio table; the day-dependent change of the thermal ratios is
S0 (scale0 - 1) + S21 (scale21 - 1). So the day-level work is two rows per key and day, and no
window or shuffle runs over the (days x usages) fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daycarbon import config
from daycarbon.functions import safe_ratio

REBALANCED_COLUMNS_TAIL = ["usage_id", "energy_id", "ratio", "temperature", "corrected_ratio"]


def _is_elec() -> Column:
    return F.col("energy_id") == config.ENERGY_ELECTRICITY


def ratio_sums(ratios: DataFrame, key: str) -> DataFrame:
    """Per (key, electric or not): sums of heating, cooling, thermal and other ratios."""
    u, r = F.col("usage_id"), F.col("ratio")
    thermal = u.isin(config.USAGE_HEATING, config.USAGE_COOLING)
    return (ratios.withColumn("is_elec", _is_elec())
            .groupBy(key, "is_elec")
            .agg(F.sum(F.when(u == config.USAGE_HEATING, r)).alias("s_heat"),
                 F.sum(F.when(u == config.USAGE_COOLING, r)).alias("s_cool"),
                 F.sum(F.when(thermal, r)).alias("s_thermal"),
                 F.sum(F.when(~thermal, r)).alias("s_other")))


def class_day_scales(ratios: DataFrame, weather: DataFrame, baselines: DataFrame, key: str,
                     margins: tuple[float, float]) -> DataFrame:
    """Per (date, key, electric or not): the heating and cooling scales and the thermal change.

    ratios: (key, usage_id, energy_id, ratio); weather: (key, date, temperature, hdd, cdd);
    baselines: (key, base_hdd, base_cdd). cap = O / S + 1 - margin; NULL terms are skipped by
    `least`, as in SQL, so a missing cap leaves the degree-day scale uncapped. The table has two
    rows per key and day, whatever the number of usages.
    """
    margin_elec, margin_other = margins
    margin = F.when(F.col("is_elec"), F.lit(margin_elec)).otherwise(F.lit(margin_other))
    cap = safe_ratio("s_other", "s_thermal") + F.lit(1.0) - margin
    classes = (ratio_sums(ratios, key)
               .join(baselines.select(key, "base_hdd", "base_cdd"), key)
               .withColumn("_cap", cap))
    change_heat = F.col("s_heat") * (F.col("_sh") - F.lit(1.0))
    change_cool = F.col("s_cool") * (F.col("_sc") - F.lit(1.0))
    # A class without heating or cooling changes nothing, so its other usages keep their ratios.
    delta = F.coalesce(change_heat, F.lit(0.0)) + F.coalesce(change_cool, F.lit(0.0))
    return (classes.join(weather.select(key, "date", "temperature", "hdd", "cdd"), key)
            .withColumn("_sh", F.least(safe_ratio("hdd", "base_hdd"), F.col("_cap")))
            .withColumn("_sc", F.least(safe_ratio("cdd", "base_cdd"), F.col("_cap")))
            .withColumn("_delta", delta)
            .select(key, "is_elec", "date", "temperature", "s_other", "_sh", "_sc", "_delta"))


def corrected_ratio() -> Column:
    """The rebalanced ratio of a row carrying its class-day scales."""
    r, u = F.col("ratio"), F.col("usage_id")
    return (F.when(u == config.USAGE_HEATING, r * F.col("_sh"))
            .when(u == config.USAGE_COOLING, r * F.col("_sc"))
            .otherwise(r - safe_ratio(r, "s_other") * F.col("_delta")))


def rebalance_ratios(ratios: DataFrame, weather: DataFrame, baselines: DataFrame, key: str,
                     margins: tuple[float, float] = config.MARGINS_ZONE_METERED) -> DataFrame:
    """Capped degree-day scaling of heating and cooling ratios that keeps each class total."""
    rows = ratios.select(key, "usage_id", "energy_id", "ratio").withColumn("is_elec", _is_elec())
    return (rows.join(class_day_scales(ratios, weather, baselines, key, margins), [key, "is_elec"])
            .withColumn("corrected_ratio", corrected_ratio())
            .select("date", key, *REBALANCED_COLUMNS_TAIL))


def rebalanced_emissions(ratios: DataFrame, weather: DataFrame, baselines: DataFrame,
                         daily_energy: DataFrame, factors: DataFrame, key: str,
                         margins: tuple[float, float],
                         pollutants=config.REPORTED_POLLUTANTS, keep: Sequence[str] = ()) -> DataFrame:
    """Daily energy x rebalanced ratio x factor per (date, key, pollutant, usage, energy).

    Ratios are joined to the factors per key first and the day-level work is reduced to the
    class-day scales and the day's energy; one join on (key, electric or not) then emits the
    final rows, so the (days x usages x pollutants) fan-out is produced last and never shuffled.
    Equal to apply_ratios over rebalance_ratios joined to the factors. `keep` may name the day's
    `temperature` to carry it along.
    """
    f = factors.select(key, "usage_id", "energy_id", "pollutant_id", "factor")
    if pollutants is not None:
        f = f.filter(F.col("pollutant_id").isin(list(pollutants)))
    coefficients = (ratios.select(key, "usage_id", "energy_id", "ratio").withColumn("is_elec", _is_elec())
                    .join(f, [key, "usage_id", "energy_id"]))
    energy = daily_energy.select("date", key, F.col("energy_mwh").cast("double").alias("energy_mwh"))
    days = class_day_scales(ratios, weather, baselines, key, margins).join(energy, ["date", key])
    consumption = F.col("energy_mwh") * corrected_ratio()
    return (days.join(coefficients, [key, "is_elec"])
            .withColumn("consumption_mwh", consumption)
            .withColumn("emission_kg", F.col("consumption_mwh") * F.col("factor"))
            .select("date", key, "pollutant_id", "usage_id", "energy_id", "consumption_mwh", "factor",
                    "emission_kg", *keep))


def apply_ratios(rebalanced: DataFrame, daily_energy: DataFrame, key: str = "zone_id") -> DataFrame:
    """Daily energy x corrected ratio, with the uncorrected figure beside it.

    Joined on (date, key) only, never on temperature.
    """
    energy = daily_energy.select("date", key, F.col("energy_mwh").cast("double").alias("energy_mwh"))
    return (rebalanced.join(energy, ["date", key])
            .withColumn("consumption_mwh", F.col("energy_mwh") * F.col("corrected_ratio"))
            .withColumn("uncorrected_mwh", F.col("energy_mwh") * F.col("ratio"))
            .select("date", key, "usage_id", "energy_id", "energy_mwh", "corrected_ratio",
                    "consumption_mwh", "uncorrected_mwh"))


def split_metered_load(daily_load: DataFrame, zone_base: DataFrame) -> DataFrame:
    """Base = least(zone base, metered energy); the rest is weather-driven."""
    energy = F.col("energy_mwh").cast("double")
    return (daily_load.join(zone_base, "zone_id")
            .select("date", "zone_id", energy.alias("energy_mwh"),
                    F.least(F.col("zone_base_mwh"), energy).alias("base_mwh"))
            .withColumn("thermal_mwh", F.col("energy_mwh") - F.col("base_mwh")))


def seasonal_allocation(split: DataFrame, ratios: DataFrame, weather: DataFrame,
                        baselines: DataFrame,
                        heating_factor: int = config.HEATING_SEASON_FACTOR,
                        cooling_factor: int = config.COOLING_SEASON_FACTOR) -> DataFrame:
    """Fixed usages from the base; heating and cooling from degree days and season lengths."""
    u = F.col("usage_id")
    energy_ratio = F.col("energy_mwh") * F.col("ratio")
    consumption = (F.when(u == config.USAGE_HEATING,
                          energy_ratio * safe_ratio("hdd", "base_hdd") * F.lit(float(heating_factor)))
                   .when(u == config.USAGE_COOLING,
                         energy_ratio * safe_ratio("cdd", "base_cdd") * F.lit(float(cooling_factor)))
                   .otherwise(F.col("base_mwh") * F.col("ratio")))
    return (split.join(weather.select("zone_id", "date", "hdd", "cdd"), ["zone_id", "date"])
            .join(baselines.select("zone_id", "base_hdd", "base_cdd"), "zone_id")
            .join(ratios.select("zone_id", "usage_id", "energy_id", "ratio"), "zone_id")
            .select("date", "zone_id", "usage_id", "energy_id", consumption.alias("consumption_mwh")))
