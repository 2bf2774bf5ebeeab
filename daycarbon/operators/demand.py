"""Electricity demand from temperature, its decomposition and its allocation to end uses.

The heavy side is the area-day series; coefficient tables grow only with the number of areas.
Curves come from a fixed-size code table: a single curve is read as parameters and evaluated as a
literal expression; per-weekday curves are joined on the weekday (never a cross join).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daycarbon import config
from daycarbon.functions import literal_piecewise_curve, piecewise_curve, safe_ratio, weekday_number

DEMAND_COLUMNS = ["date", "area_id", "temperature", "share", "demand_mwh"]
DECOMPOSED_COLUMNS = ["date", "area_id", "base_mwh", "temperature", "demand_mwh",
                      "hot_water_fixed_mwh", "hot_water_mwh", "heating_mwh", "cooling_mwh"]
CONSUMPTION_COLUMNS = ["date", "area_id", "base_mwh", "temperature", "heating_mwh", "cooling_mwh",
                       "usage_id", "usage_name", "energy_id", "ratio", "consumption_mwh"]


def curve_table(curves: DataFrame) -> DataFrame:
    """One row per (curve_name, weekday) of the curve table.

    No broadcast hint: Spark broadcasts the side when its measured size is under the threshold,
    and falls back to a shuffled join otherwise.
    """
    return curves.dropDuplicates(["curve_name", "weekday"])


def curve_parameters(curves: DataFrame, curve_name: str):
    """The coefficients of one curve (NULL weekday) of the fixed-size curve table.

    One row of a code table is read as parameters, so the curve becomes a literal expression
    evaluated inside generated code, with no join at all.
    """
    row = (curves.filter((F.col("curve_name") == curve_name) & F.col("weekday").isNull())
           .orderBy("lo", "hi").first())
    if row is None:
        raise ValueError(f"no demand curve named {curve_name!r} without weekday")
    return row


def regional_curve(curves: DataFrame, curve_name: str = config.CURVE_RESIDENTIAL) -> Column:
    """The region's daily demand as an expression of the column `temperature`."""
    c = curve_parameters(curves, curve_name)
    return literal_piecewise_curve("temperature", c["lo"], c["hi"], c["cold"], c["middle"], c["hot"])


def estimate_demand(daily: DataFrame, shares: DataFrame, curves: DataFrame,
                    curve_name: str = config.CURVE_RESIDENTIAL) -> DataFrame:
    """Daily demand = f(daily mean temperature) x area share, with one regional curve."""
    return (daily.join(shares.select("area_id", "share"), "area_id")
            .withColumn("demand_mwh", regional_curve(curves, curve_name) * F.col("share"))
            .select(*DEMAND_COLUMNS))


def estimate_demand_by_weekday(daily: DataFrame, shares: DataFrame, curves: DataFrame,
                               curve_name: str = config.CURVE_ALL_SECTORS) -> DataFrame:
    """As estimate_demand with one curve per weekday (0 = Sunday)."""
    curve = curve_table(curves).filter(F.col("curve_name") == curve_name).drop("curve_name")
    return (daily.join(shares.select("area_id", "share"), "area_id")
            .withColumn("weekday", weekday_number("date"))
            .join(curve, "weekday")
            .withColumn("demand_mwh", piecewise_curve("temperature") * F.col("share"))
            .select(*DEMAND_COLUMNS))


def estimated_base_load(history: DataFrame, low: float = config.HEATING_THRESHOLD,
                        high: float = config.COOLING_THRESHOLD) -> DataFrame:
    """Per area: minimum demand, mean demand on mild days, and their midpoint."""
    mild = F.col("temperature").between(low, high)
    return (history.groupBy("area_id")
            .agg(F.min("demand_mwh").alias("min_demand_mwh"),
                 F.avg(F.when(mild, F.col("demand_mwh"))).alias("mild_mean_mwh"))
            .withColumn("midpoint_mwh", (F.col("min_demand_mwh") + F.col("mild_mean_mwh")) / 2))


def hot_water_reference(fixed: DataFrame) -> DataFrame:
    """Daily electric hot water per area (usage 1, energy 8) of the fixed daily consumption."""
    return (fixed.filter((F.col("usage_id") == config.USAGE_HOT_WATER)
                         & (F.col("energy_id") == config.ENERGY_ELECTRICITY))
            .select("area_id", F.col("daily_mwh").alias("hot_water_fixed_mwh")))


def hot_water_demand(demand: DataFrame, fixed: DataFrame, mean_temp: DataFrame,
                     swing: float = config.HOT_WATER_SWING) -> DataFrame:
    """Hot water moved by up to +/- swing with the temperature anomaly Tm - T.

    X is the area's largest |Tm - T| / swing over the processed days, a window per area on the
    area-day table (bounded by the number of days), so each day stays within E(1 +/- swing).
    """
    w = Window.partitionBy("area_id")
    anomaly = F.col("temperature_mean") - F.col("temperature")
    return (demand.join(hot_water_reference(fixed), "area_id")
            .join(mean_temp.select("area_id", "temperature_mean"), "area_id")
            .withColumn("_x", F.max(F.abs(anomaly) / F.lit(swing)).over(w))
            .withColumn("hot_water_mwh",
                        F.col("hot_water_fixed_mwh") * (F.lit(1.0) + safe_ratio(anomaly, "_x")))
            .drop("_x"))


def decompose_demand(hot_water: DataFrame, base: DataFrame, clamp: bool = False) -> DataFrame:
    """Split demand into base, hot water, heating (T < 17) and cooling (T > 21).

    `base` has (area_id, base_mwh). Between the thresholds the residual is discarded. With
    `clamp`, negative heating or cooling becomes 0; without it, negative values are kept.
    """
    t = F.col("temperature")
    residual = F.col("demand_mwh") - F.col("base_mwh") - F.col("hot_water_mwh")
    if clamp:
        residual = F.greatest(residual, F.lit(0.0))
    return (hot_water.join(base.select("area_id", "base_mwh"), "area_id")
            .withColumn("heating_mwh", F.when(t < config.HEATING_THRESHOLD, residual).otherwise(F.lit(0.0)))
            .withColumn("cooling_mwh", F.when(t > config.COOLING_THRESHOLD, residual).otherwise(F.lit(0.0)))
            .select(*DECOMPOSED_COLUMNS))


def base_from_minimum(base_load: DataFrame, fixed: DataFrame) -> DataFrame:
    """Base load = minimum historical demand minus electric hot water."""
    return (base_load.join(hot_water_reference(fixed), "area_id")
            .select("area_id", (F.col("min_demand_mwh") - F.col("hot_water_fixed_mwh")).alias("base_mwh")))


def allocation_profile(usage_ratios: DataFrame, fixed: DataFrame, usage_labels: DataFrame) -> DataFrame:
    """Per area, the (usage, energy) pairs present in both usage ratios and fixed consumption,
    plus one added electric cooling row (ratio 1) per area.

    The profile grows with areas, not days, so adding the cooling row here avoids a union over
    the area-day fan-out.
    """
    pairs = (usage_ratios.select("area_id", "usage_id", "energy_id", "ratio")
             .join(fixed.select("area_id", "usage_id", "energy_id", "daily_mwh"),
                   ["area_id", "usage_id", "energy_id"])
             .withColumn("added", F.lit(False)))
    added = (pairs.select("area_id").distinct()
             .select("area_id",
                     F.lit(config.USAGE_COOLING).cast("bigint").alias("usage_id"),
                     F.lit(config.ENERGY_ELECTRICITY).cast("bigint").alias("energy_id"),
                     F.lit(1.0).alias("ratio"),
                     F.lit(None).cast("double").alias("daily_mwh"),
                     F.lit(True).alias("added")))
    names = usage_labels.dropDuplicates(["usage_id"])
    return pairs.unionByName(added).join(names, "usage_id", "left")


def consumption_expression(carve_share: float = config.COOLING_SHARE_OF_USAGE_34):
    """Consumption of one (area-day, usage, energy) row of the allocation.

    heating x ratio for usage 0, hot water x ratio for usage 1, cooling for usage 21 (and for the
    added row), the fixed daily value otherwise; then usage 34 loses its cooling share.
    """
    u = F.col("usage_id")
    consumption = (F.when(F.col("added"), F.col("cooling_mwh"))
                   .when(u == config.USAGE_HEATING, F.col("heating_mwh") * F.col("ratio"))
                   .when(u == config.USAGE_HOT_WATER, F.col("hot_water_mwh") * F.col("ratio"))
                   .when(u == config.USAGE_COOLING, F.col("cooling_mwh"))
                   .otherwise(F.col("daily_mwh")))
    return F.when(u == config.USAGE_SPECIFIC_ELECTRICITY,
                  consumption * F.lit(1.0 - carve_share)).otherwise(consumption)


def allocate_consumption(decomposed: DataFrame, profile: DataFrame,
                         carve_share: float = config.COOLING_SHARE_OF_USAGE_34) -> DataFrame:
    """Fan each area-day out to usage x energy consumption (see consumption_expression)."""
    return (decomposed.join(profile, "area_id")
            .withColumn("consumption_mwh", consumption_expression(carve_share))
            .select(*CONSUMPTION_COLUMNS))
