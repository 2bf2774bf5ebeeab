"""Daily weather, degree days, zone weather and area versions.

Raw readings are the largest inputs, and one station may hold a large part of them. Every
operator here reduces them with aggregations that combine on the map side (sums, counts, minima,
exact percentiles over value counts), so a hot station never sends its raw rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daycarbon import config
from daycarbon.functions import (
    cooling_degree_days,
    heating_degree_days,
    in_departments,
    safe_ratio,
    weekday_name,
    year_start,
)
from daycarbon.operators.inventory import distinct_members

DAILY_COLUMNS = ["area_id", "date", "weekday", "temperature", "hdd", "cdd"]


def with_degree_days(daily: DataFrame, temperature: str = "temperature") -> DataFrame:
    return (daily.withColumn("hdd", heating_degree_days(temperature))
            .withColumn("cdd", cooling_degree_days(temperature)))


def freshest_forecast(forecast: DataFrame) -> DataFrame:
    """All forecast rows at the smallest non-NULL horizon of their area and day.

    The minimum is per day, not per timestamp. One shuffle by (area, day); each window partition
    holds one area-day, so its size is bounded by hours x horizons.
    """
    w = Window.partitionBy("area_id", F.to_date("ts"))
    return (forecast.filter(F.col("horizon").isNotNull())
            .withColumn("_h", F.min("horizon").over(w))
            .filter(F.col("horizon") == F.col("_h"))
            .drop("_h"))


def forecast_sums(forecast: DataFrame) -> DataFrame:
    """Per area, day and horizon: sum and count of the non-NULL forecast temperatures."""
    return (forecast.filter(F.col("horizon").isNotNull())
            .groupBy("area_id", F.to_date("ts").alias("date"), "horizon")
            .agg(F.sum("temperature").alias("temperature_sum"), F.count("temperature").alias("temperature_n")))


def forecast_weather_from_sums(sums: DataFrame) -> DataFrame:
    """Daily weather of the freshest horizon from `forecast_sums`, which have a row per area, day and horizon."""
    freshest = (sums.groupBy("area_id", "date")
                .agg(F.min(F.struct("horizon", "temperature_sum", "temperature_n")).alias("f")))
    daily = freshest.select("area_id", "date", F.when(F.col("f.temperature_n") > 0, F.col("f.temperature_sum")
                                                      / F.col("f.temperature_n")).alias("temperature"))
    return with_degree_days(daily.withColumn("weekday", weekday_name("date"))).select(*DAILY_COLUMNS)


def daily_forecast_weather(forecast: DataFrame) -> DataFrame:
    """Daily mean forecast temperature at the freshest horizon, weekday name and degree days.

    Two aggregations instead of a window over raw rows: sums and counts per (area, day, horizon)
    combine on the map side, then the smallest horizon's partial sums are picked per (area, day).
    """
    return forecast_weather_from_sums(forecast_sums(forecast))


def daily_observed_weather(observed: DataFrame,
                           departments: Sequence[int] | None = config.REGION_DEPARTMENTS) -> DataFrame:
    """Daily mean observed temperature per area (all raw readings count), weekday and degree days."""
    if departments is not None:
        observed = observed.filter(in_departments("area_id", departments))
    daily = (observed.groupBy("area_id", F.to_date("ts").alias("date"))
             .agg(F.avg("temperature").alias("temperature")))
    return with_degree_days(daily.withColumn("weekday", weekday_name("date"))).select(*DAILY_COLUMNS)


def daily_reading_sums(observed: DataFrame,
                       departments: Sequence[int] = config.REGION_DEPARTMENTS) -> DataFrame:
    """Per area and day: sum and count of the non-NULL raw temperatures.

    One pass over the raw readings from which both the daily mean (`daily_weather_from_sums`) and
    the long-run mean of raw readings (`mean_temperature_from_sums`) follow exactly, since both
    are ratios of these sums. Every area-day with a reading has a row, even if all are NULL.
    """
    return (observed.filter(in_departments("area_id", departments))
            .groupBy("area_id", F.to_date("ts").alias("date"))
            .agg(F.sum("temperature").alias("temperature_sum"),
                 F.count("temperature").alias("temperature_n")))


def daily_weather_from_sums(sums: DataFrame) -> DataFrame:
    """`daily_observed_weather` from the area-day sums of `daily_reading_sums`."""
    daily = sums.select("area_id", "date",
                        F.try_divide(F.col("temperature_sum"),
                                     F.col("temperature_n").cast("double")).alias("temperature"))
    return with_degree_days(daily.withColumn("weekday", weekday_name("date"))).select(*DAILY_COLUMNS)


def mean_temperature_from_sums(sums: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """`mean_temperature` from the area-day sums: each raw reading still weighs one.

    The year range is applied inside the aggregation rather than as a filter, so the sums below
    stay the same sub-plan as the daily weather's and a plan using both shuffles them once.
    """
    in_range = F.col("date").between(date(first_year, 1, 1), date(last_year, 12, 31))
    return (sums.groupBy("area_id")
            .agg(F.sum(F.when(in_range, F.col("temperature_sum"))).alias("s"),
                 F.sum(F.when(in_range, F.col("temperature_n"))).alias("n"),
                 F.count_if(in_range).alias("days"))
            .filter(F.col("days") > 0)
            .select("area_id", F.try_divide(F.col("s"), F.col("n").cast("double")).alias("temperature_mean")))


def merge_weather(observed_daily: DataFrame, forecast_daily: DataFrame,
                  departments: Sequence[int] = config.REGION_DEPARTMENTS) -> DataFrame:
    """Distinct union of two daily series of the region; a day in both with other values repeats."""
    both = (observed_daily.select(*DAILY_COLUMNS)
            .unionByName(forecast_daily.select(*DAILY_COLUMNS)))
    return both.filter(in_departments("area_id", departments)).distinct()


def readings_between(observed: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Readings whose timestamp falls in the calendar years first_year..last_year.

    Written as a range on the raw timestamp so that the Parquet scan can skip row groups.
    """
    return observed.filter((F.col("ts") >= year_start(first_year))
                           & (F.col("ts") < year_start(last_year + 1)))


def mean_temperature(observed: DataFrame, first_year: int, last_year: int,
                     departments: Sequence[int] = config.REGION_DEPARTMENTS) -> DataFrame:
    """Mean of raw readings per area over calendar years first_year..last_year."""
    return (readings_between(observed, first_year, last_year)
            .filter(in_departments("area_id", departments))
            .groupBy("area_id").agg(F.avg("temperature").alias("temperature_mean")))


def mean_temperature_as_of(observed: DataFrame, as_of: date, n_years: int = 3) -> DataFrame:
    """Mean of raw readings over the `n_years` full calendar years before `as_of`."""
    return mean_temperature(observed, as_of.year - n_years, as_of.year - 1)


def mean_temperature_from_sums_as_of(sums: DataFrame, as_of: date, n_years: int = 3) -> DataFrame:
    """`mean_temperature_as_of` from the area-day sums of `daily_reading_sums`."""
    return mean_temperature_from_sums(sums, as_of.year - n_years, as_of.year - 1)


def population_weights(population: DataFrame, version: int = config.POPULATION_VERSION) -> DataFrame:
    """Population per area of one census version at the greatest year of the whole table.

    Repeated rows count once; an area with only NULL populations has no weight.
    """
    latest = population.agg(F.max("year")).scalar()
    return (population.filter((F.col("version_id") == version) & (F.col("year") == latest))
            .groupBy("area_id").agg(F.max("population").alias("weight"))
            .filter(F.col("weight").isNotNull()))


def zone_weather(daily: DataFrame, zone_membership: DataFrame, population: DataFrame) -> DataFrame:
    """Population-weighted daily temperature per zone, with degree days recomputed from it.

    Areas whose temperature is NULL still count in the weight total.
    """
    members = distinct_members(zone_membership).join(population_weights(population), "area_id")
    weighted = (daily.join(members, "area_id")
                .groupBy("zone_id", "date")
                .agg(F.sum(F.col("temperature") * F.col("weight")).alias("tw"),
                     F.sum("weight").alias("w")))
    return with_degree_days(weighted.select("zone_id", "date",
                                            safe_ratio("tw", F.col("w").cast("double")).alias("temperature")))


def zone_mean_weather(daily: DataFrame, zone_membership: DataFrame) -> DataFrame:
    """Daily temperature per zone as the plain mean of its member areas, with degree days recomputed from it."""
    mean = (daily.join(distinct_members(zone_membership), "area_id")
            .groupBy("zone_id", "date").agg(F.avg("temperature").alias("temperature")))
    return with_degree_days(mean)


def degree_day_baselines(readings: DataFrame, key: str, floor: float | None,
                         require_hot: bool, exact: bool = True,
                         accuracy: int = 10000) -> DataFrame:
    """Typical heating and cooling degree days from medians of cold and of hot raw readings.

    `percentile` is exact (linear interpolation) and aggregates value counts on the map side, so
    its state grows with the number of distinct temperatures of a key, not with its rows.
    """
    t = F.col("temperature")
    cold = F.when(t < config.HEATING_THRESHOLD, t)
    hot = F.when(t > config.COOLING_THRESHOLD, t)

    def median(c):
        if exact:
            return F.percentile(c, F.lit(0.5))
        return F.percentile_approx(c, F.lit(0.5), F.lit(accuracy))

    stats = (readings.groupBy(key)
             .agg(F.avg(cold).alias("cold_mean"), median(cold).alias("cold_median"),
                  F.avg(hot).alias("hot_mean"), median(hot).alias("hot_median"),
                  F.count(cold).alias("n_cold"), F.count(hot).alias("n_hot")))
    stats = stats.filter(F.col("n_cold") > 0)
    if require_hot:
        stats = stats.filter(F.col("n_hot") > 0)
    base_cdd = F.col("hot_median") - F.lit(config.COOLING_THRESHOLD)
    if floor is not None:
        base_cdd = F.greatest(base_cdd, F.lit(floor))
    return stats.select(
        key,
        F.col("cold_mean").cast("double").alias("cold_mean"),
        F.col("cold_median").cast("double").alias("cold_median"),
        F.col("hot_mean").cast("double").alias("hot_mean"),
        F.col("hot_median").cast("double").alias("hot_median"),
        (F.lit(config.HEATING_THRESHOLD) - F.col("cold_median")).cast("double").alias("base_hdd"),
        base_cdd.cast("double").alias("base_cdd"),
    )


def area_degree_day_baselines(observed: DataFrame, latest: int,
                              n_years: int = config.INVENTORY_YEARS, exact: bool = True,
                              departments: Sequence[int] = config.REGION_DEPARTMENTS) -> DataFrame:
    """Per-area baselines over the last inventory years; cooling baseline floored at 0.3."""
    readings = (readings_between(observed, latest - n_years + 1, latest)
                .filter(in_departments("area_id", departments)))
    return degree_day_baselines(readings, "area_id", config.AREA_CDD_FLOOR, require_hot=False,
                                exact=exact)


def zone_degree_day_baselines(observed: DataFrame, zone_membership: DataFrame,
                              as_of: date) -> DataFrame:
    """Per-zone baselines from member readings of the calendar year before `as_of`; no floor."""
    year = as_of.year - 1
    readings = readings_between(observed, year, year).join(distinct_members(zone_membership), "area_id")
    return degree_day_baselines(readings, "zone_id", None, require_hot=True)


def latest_area_version(history: DataFrame) -> DataFrame:
    """Rows at each area's greatest reference year; ties and exact repeats are kept."""
    w = Window.partitionBy("area_id")
    return (history.withColumn("_r", F.max("ref_year").over(w))
            .filter(F.col("ref_year") == F.col("_r")).drop("_r"))
