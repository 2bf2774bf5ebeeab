"""Comparisons with the inventory, error metrics and data-quality checks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daycarbon import config
from daycarbon.functions import department, safe_ratio, zone_from_label
from daycarbon.operators.inventory import distinct_members, energy_rows, in_scope
from daycarbon.operators.weather import forecast_sums


def compare_annual(model: DataFrame, inventory_side: DataFrame, keys: Sequence[str],
                   model_value: str, inventory_value: str, how: str = "left") -> DataFrame:
    """Yearly model total beside the inventory total and their ratio (NULL at zero)."""
    keys = list(keys)
    m = model.groupBy(*keys).agg(F.sum(model_value).alias("model_total"))
    i = inventory_side.groupBy(*keys).agg(F.sum(inventory_value).alias("inventory_total"))
    return (m.join(i, keys, how)
            .withColumn("ratio", safe_ratio("model_total", "inventory_total")))


def compare_annual_consumption(consumption: DataFrame, carved: DataFrame, usage_labels: DataFrame,
                               energy_labels: DataFrame) -> DataFrame:
    """Back-cast consumption per (area, year, usage, energy) against the carved inventory."""
    keys = ["area_id", "year", "usage_id", "energy_id"]
    model = consumption.withColumn("year", F.year("date"))
    cmp = compare_annual(model, carved, keys, "consumption_mwh", "consumption_mwh")
    return (cmp.join(usage_labels.dropDuplicates(["usage_id"]), "usage_id", "left")
            .join(energy_labels.dropDuplicates(["energy_id"]), "energy_id", "left")
            .select("area_id", "year", "usage_id", "usage_name", "energy_id", "energy_name",
                    "model_total", "inventory_total", "ratio"))


def compare_annual_emissions(emissions: DataFrame, inventory: DataFrame, zone_membership: DataFrame,
                             latest: int) -> DataFrame:
    """Yearly modelled zone emissions per pollutant against the inventory of member areas, all sectors.

    A year after the `latest` of the inventory is set against that one.
    """
    keys = ["zone_id", "pollutant_id", "inventory_year"]
    model = (emissions.groupBy("zone_id", "pollutant_id", F.year("date").alias("year"))
             .agg(F.sum("emission_kg").alias("model_total"))
             .withColumn("inventory_year", F.least("year", F.lit(latest))))
    inv = (in_scope(inventory).groupBy("area_id", "pollutant_id", F.col("year").alias("inventory_year"))
           .agg(F.sum("value").alias("value")).join(distinct_members(zone_membership), "area_id")
           .groupBy(*keys).agg(F.sum("value").alias("inventory_total")))
    return (model.join(inv, keys).withColumn("ratio", safe_ratio("model_total", "inventory_total"))
            .select("zone_id", "pollutant_id", "year", "inventory_year", "model_total", "inventory_total", "ratio"))


def compare_annual_seasonal(allocated: DataFrame, inventory: DataFrame, zone_membership: DataFrame,
                            usage_labels: DataFrame, energy_labels: DataFrame, latest: int) -> DataFrame:
    """Yearly zone consumption of the seasonal method against the inventory of member areas, all sectors."""
    keys = ["zone_id", "usage_id", "energy_id", "inventory_year"]
    model = (allocated.groupBy("zone_id", "usage_id", "energy_id", F.year("date").alias("year"))
             .agg(F.sum("consumption_mwh").alias("model_mwh"))
             .withColumn("inventory_year", F.least("year", F.lit(latest))))
    inv = (energy_rows(inventory, None, None, None)
           .groupBy("area_id", "usage_id", "energy_id", F.col("year").alias("inventory_year"))
           .agg(F.sum("value").alias("value")).join(distinct_members(zone_membership), "area_id")
           .groupBy(*keys).agg(F.sum("value").alias("inventory_mwh")))
    return (model.join(inv, keys).join(usage_labels.dropDuplicates(["usage_id"]), "usage_id")
            .join(energy_labels.dropDuplicates(["energy_id"]), "energy_id")
            .withColumn("ratio", safe_ratio("model_mwh", "inventory_mwh"))
            .select("zone_id", "year", "inventory_year", "usage_id", "usage_name", "energy_id", "energy_name",
                    "model_mwh", "inventory_mwh", "ratio"))


def validation_report(comparison: DataFrame) -> DataFrame:
    """Totals, ratio and errors of the yearly comparison per area, department and region, per usage and over all.

    Errors are over the single compared rows, so they do not follow from the totals; all levels come from
    one aggregation by grouping sets.
    """
    d = F.col("model_total") - F.col("inventory_total")
    places = ["department", "area_id"]
    levels = [["year", *places[:k], *usage] for k in range(3) for usage in ([], ["usage_id"])]
    columns = ["year", *places, "usage_id"]
    report = (comparison.withColumn("department", department("area_id"))
              .groupingSets([[F.col(c) for c in level] for level in levels], *columns)
              .agg(F.sum("model_total").alias("model"), F.sum("inventory_total").alias("inventory"),
                   F.sqrt(F.avg(d * d)).alias("rmse"), F.avg(F.abs(d)).alias("mae"), F.count(d).alias("n_matched"),
                   F.count(F.lit(1)).alias("n_rows"), F.grouping("department").alias("no_department"),
                   F.grouping("area_id").alias("no_area")))
    level = (F.when(F.col("no_area") == 0, "area").when(F.col("no_department") == 0, "department")
             .otherwise("region"))
    return report.select("year", level.alias("level"), F.coalesce("area_id", "department").alias("place_id"), "usage_id",
                         F.col("model").alias("model_total"), F.col("inventory").alias("inventory_total"),
                         safe_ratio("model", "inventory").alias("ratio"), "rmse", "mae", "n_matched", "n_rows")


def check_emission_balance(applied: DataFrame, factors: DataFrame, pollutants: Sequence[int] = config.REPORTED_POLLUTANTS,
                           tolerance: float = 1e-6) -> DataFrame:
    """Metered electricity that reaches the emissions per zone, day and pollutant, against the input.

    Which electric uses count is settled per zone and pollutant on the factors, before the join to the days.
    A pollutant without factors in a zone covers nothing.
    """
    electric = F.col("energy_id") == config.ENERGY_ELECTRICITY
    uses = (factors.filter(electric & F.col("pollutant_id").isin(list(pollutants)))
            .groupBy("zone_id", "usage_id", "pollutant_id").agg(F.count(F.lit(1)).alias("times")))
    covered = (applied.filter(electric).join(uses, ["zone_id", "usage_id"]).groupBy("date", "zone_id", "pollutant_id")
               .agg(F.sum(F.col("consumption_mwh") * F.col("times")).alias("covered_mwh")))
    days = (applied.groupBy("date", "zone_id").agg(F.max("energy_mwh").cast("double").alias("input_mwh"))
            .withColumn("pollutant_id", F.explode(F.array(*(F.lit(p).cast("bigint") for p in pollutants)))))
    limit = F.lit(tolerance) * F.greatest(F.lit(1.0), F.col("input_mwh"))
    return (days.join(covered, ["date", "zone_id", "pollutant_id"], "left")
            .withColumn("covered_mwh", F.coalesce("covered_mwh", F.lit(0.0)))
            .select("date", "zone_id", "pollutant_id", "input_mwh", "covered_mwh",
                    F.coalesce(F.abs(F.col("covered_mwh") - F.col("input_mwh")) <= limit, F.lit(False)).alias("ok")))


def forecast_accuracy(forecast: DataFrame, observed_daily: DataFrame, shares: DataFrame, demand: Column) -> DataFrame:
    """Errors of forecast temperatures, and of the demand estimated from them, per forecast lead.

    `demand` is the regional curve over a column `temperature`. Every area, day and lead that has both a
    forecast and an observed temperature weighs one.
    """
    sides = (forecast_sums(forecast).filter("temperature_n > 0")
             .select("area_id", "date", "horizon", (F.col("temperature_sum") / F.col("temperature_n")).alias("temperature"))
             .withColumn("f_demand", demand))
    observed = (observed_daily.select("area_id", "date", "temperature").filter("temperature is not null")
                .withColumn("o_demand", demand).withColumnRenamed("temperature", "observed"))
    pairs = sides.join(observed, ["area_id", "date"]).join(shares.select("area_id", "share"), "area_id")
    dt = F.col("temperature") - F.col("observed")
    dd = (F.col("f_demand") - F.col("o_demand")) * F.col("share")
    return (pairs.groupBy("horizon")
            .agg(F.count(F.lit(1)).alias("n_pairs"), F.avg(dt).alias("temperature_bias"),
                 F.avg(F.abs(dt)).alias("temperature_mae"), F.sqrt(F.avg(dt * dt)).alias("temperature_rmse"),
                 F.avg(F.abs(dd)).alias("demand_mae_mwh"), F.sum(dd).alias("s"),
                 F.sum(F.col("o_demand") * F.col("share")).alias("o"))
            .withColumn("demand_bias", safe_ratio("s", "o")).drop("s", "o"))


def metered_days(hourly: DataFrame) -> DataFrame:
    """Metered energy per zone and day: 24 times the mean hour, so that hours without readings don't lower it."""
    return (hourly.groupBy("zone_name", F.to_date("hour").alias("date"))
            .agg((F.lit(24.0) * F.avg("energy_mwh")).alias("metered_mwh"))
            .withColumn("zone_id", zone_from_label("zone_name").cast("bigint")))


def demand_backtest(metered: DataFrame, demand: DataFrame, shares: DataFrame, zone_membership: DataFrame) -> DataFrame:
    """Demand estimated from observed weather against metered load, per zone and month.

    `demand` has the temperature, share and estimated demand per area and day. Member areas without a
    temperature on a day are made up for by the others, in proportion to their shares.
    """
    members = distinct_members(zone_membership).join(
        shares.filter(F.col("share").isNotNull()).select("area_id", F.col("share").alias("own")), "area_id")
    whole = members.groupBy("zone_id").agg(F.sum("own").alias("whole"))
    estimated = (demand.filter(F.col("temperature").isNotNull()).join(members, "area_id").groupBy("zone_id", "date")
                 .agg(F.sum("demand_mwh").alias("d"), F.sum("share").alias("s")).join(whole, "zone_id")
                 .select("zone_id", "date", (F.col("whole") * safe_ratio("d", "s")).alias("estimated_mwh")))
    days = metered.join(estimated, ["zone_id", "date"]).dropna(subset=["metered_mwh", "estimated_mwh"])
    return (days.groupBy("zone_name", "zone_id", F.trunc("date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_days"), F.sum("metered_mwh").alias("metered"),
                 F.sum("estimated_mwh").alias("estimated"),
                 F.avg(F.abs(F.col("estimated_mwh") - F.col("metered_mwh"))).alias("mae_mwh"))
            .select("zone_name", "zone_id", "month", "n_days", F.col("metered").alias("metered_mwh"),
                    F.col("estimated").alias("estimated_mwh"), safe_ratio("estimated", "metered").alias("ratio"),
                    "mae_mwh"))


def export_coverage(areas: DataFrame, days: DataFrame, steps: dict[str, DataFrame], fixed: DataFrame,
                    exported: DataFrame) -> DataFrame:
    """Which areas the export leaves out, at which step, and how much of each area's energy use it lacks.

    `days` has the modelled days per area, `steps` the areas that each step of the model has rows for, in their
    order, and `exported` the areas, usages and energies of the export. An area that passes all steps and still
    isn't exported lacks a label. All of these grow with the areas, not with the days.
    """
    passed = None
    for name, frame in steps.items():
        part = frame.select("area_id", F.lit(name).alias("step"))
        passed = part if passed is None else passed.unionByName(part)
    passed = passed.groupBy("area_id").agg(F.collect_set("step").alias("passed"))
    uses = exported.select("area_id", "usage_id", "energy_id").distinct().withColumn("shown", F.lit(True))
    energy = (fixed.join(uses, ["area_id", "usage_id", "energy_id"], "left").groupBy("area_id")
              .agg(F.sum("daily_mwh").alias("daily_mwh"),
                   F.sum(F.when(F.col("shown").isNull(), F.col("daily_mwh"))).alias("missing_mwh")))
    missing = F.coalesce(*(F.when(~F.coalesce(F.array_contains("passed", name), F.lit(False)), F.lit(name))
                           for name in steps), F.lit("label"))
    n_days = F.coalesce("n_days", F.lit(0).cast("bigint"))
    return (areas.join(days.join(uses, "area_id", "left_semi"), "area_id", "left").join(passed, "area_id", "left")
            .join(energy, "area_id", "left")
            .select("area_id", n_days.alias("n_days"), F.when(n_days == 0, missing).alias("reason"),
                    F.coalesce("daily_mwh", F.lit(0.0)).alias("daily_mwh"),
                    F.coalesce("missing_mwh", F.lit(0.0)).alias("missing_mwh")))


def compare_day(consumption: DataFrame, carved: DataFrame, day: date, year: int,
                days_in_year: int = 365) -> DataFrame:
    """One model day against the inventory year / 365, per area, usage and energy; left join."""
    keys = ["area_id", "usage_id", "energy_id"]
    model = (consumption.filter(F.col("date") == F.lit(day))
             .groupBy(*keys).agg(F.sum("consumption_mwh").alias("model_mwh")))
    inv = (carved.filter(F.col("year") == year).groupBy(*keys)
           .agg((F.sum("consumption_mwh") / F.lit(float(days_in_year))).alias("inventory_mwh")))
    return (model.join(inv, keys, "left")
            .withColumn("ratio", safe_ratio("model_mwh", "inventory_mwh")))


def error_metrics(comparison: DataFrame) -> DataFrame:
    """RMSE and MAE over rows with both totals, with matched and total row counts."""
    d = F.col("model_total") - F.col("inventory_total")
    return comparison.agg(F.sqrt(F.avg(d * d)).alias("rmse"), F.avg(F.abs(d)).alias("mae"),
                          F.count(d).alias("n_matched"), F.count(F.lit(1)).alias("n_rows"))


def total_bias(comparison: DataFrame, key: str = "area_id") -> DataFrame:
    """Model and inventory totals and their ratio per key, smallest ratio first."""
    return (comparison.groupBy(key)
            .agg(F.sum("model_total").alias("model_total"),
                 F.sum("inventory_total").alias("inventory_total"))
            .withColumn("ratio", safe_ratio("model_total", "inventory_total"))
            .orderBy(F.col("ratio").asc_nulls_first(), key))


def reconcile_sources(daily_load: DataFrame, inventory: DataFrame, zone_membership: DataFrame,
                      load_year: int, inventory_year: int) -> DataFrame:
    """Yearly metered zone electricity beside the inventory electricity of member areas."""
    metered = (daily_load.filter(F.year("date") == load_year).filter(F.col("zone_id").isNotNull())
               .groupBy("zone_id").agg(F.sum(F.col("energy_mwh").cast("double")).alias("metered_mwh")))
    inv = (in_scope(inventory)
           .filter((F.col("year") == inventory_year)
                   & (F.col("pollutant_id") == config.POLLUTANT_ENERGY)
                   & (F.col("energy_id") == config.ENERGY_ELECTRICITY))
           .groupBy("area_id").agg(F.sum("value").alias("v"))
           .join(distinct_members(zone_membership), "area_id")
           .groupBy("zone_id").agg(F.sum("v").alias("inventory_mwh")))
    return (metered.join(inv, "zone_id")
            .withColumn("ratio", safe_ratio("metered_mwh", "inventory_mwh")))


def check_ratio_conservation(rebalanced: DataFrame, key: str = "zone_id",
                             tolerance: float = 1e-9) -> DataFrame:
    """Ratio sums before and after rebalancing per (date, key, electric or not)."""
    sums = (rebalanced.withColumn("is_electric", F.col("energy_id") == config.ENERGY_ELECTRICITY)
            .groupBy("date", key, "is_electric")
            .agg(F.sum("ratio").alias("sum_before"), F.sum("corrected_ratio").alias("sum_after")))
    limit = F.lit(tolerance) * F.greatest(F.lit(1.0), F.abs("sum_before"))
    ok = F.coalesce(F.abs(F.col("sum_after") - F.col("sum_before")) <= limit, F.lit(False))
    return sums.withColumn("ok", ok)


def check_energy_balance(applied: DataFrame, key: str = "zone_id", tolerance: float = 1e-6) -> DataFrame:
    """Electricity allocated to usages against the daily input, per (date, key)."""
    elec = F.col("energy_id") == config.ENERGY_ELECTRICITY
    sums = (applied.groupBy("date", key)
            .agg(F.max("energy_mwh").alias("input_mwh"),
                 F.sum(F.when(elec, F.col("consumption_mwh"))).alias("allocated_mwh")))
    limit = F.lit(tolerance) * F.greatest(F.lit(1.0), F.col("input_mwh"))
    ok = F.coalesce(F.abs(F.col("allocated_mwh") - F.col("input_mwh")) <= limit, F.lit(False))
    return sums.withColumn("ok", ok)


def factor_variability(factors: DataFrame) -> DataFrame:
    """Number of distinct positive factor values per pollutant, usage and energy, largest first."""
    return (factors.filter(F.col("factor") > 0)
            .groupBy("pollutant_id", "usage_id", "energy_id")
            .agg(F.count_distinct("factor").alias("n_factors"))
            .orderBy(F.col("n_factors").desc(), "pollutant_id", "usage_id", "energy_id"))


def usage_coverage(inventory: DataFrame) -> DataFrame:
    """Distinct (sector, usage) pairs of the in-scope inventory, any year or pollutant."""
    return in_scope(inventory).select("sector_id", "usage_id").distinct()


def check_foreign_keys(df: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL codes of `df` missing from their code tables, with row counts.

    `dims` maps a column to its code table (keyed by the same column). The codes of all columns
    are stacked by `inline` and counted in one aggregation, then anti-joined to the stacked codes.
    """
    columns = list(dims)
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("code")) for c in columns])))
    counts = (stacked.filter(F.col("code").isNotNull())
              .groupBy("column_name", "code").agg(F.count(F.lit(1)).alias("n_rows")))
    known = None
    for c, table in dims.items():
        part = table.select(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("code"))
        known = part if known is None else known.unionByName(part)
    return counts.join(known.distinct(), ["column_name", "code"], "left_anti")


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that occur on more than one row or have a NULL part, with their row counts."""
    keys = list(keys)
    any_null = None
    for k in keys:
        c = F.col(k).isNull()
        any_null = c if any_null is None else (any_null | c)
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
            .filter((F.col("n_rows") > 1) | any_null))


def assert_unique_key(df: DataFrame, keys: Sequence[str], what: str) -> None:
    """Fail when a key repeats or has a NULL part (a keyed table must not be written otherwise)."""
    bad = check_primary_key(df, keys).limit(1).collect()
    if bad:
        raise ValueError(f"{what}: key {list(keys)} repeats or is NULL, e.g. {bad[0].asDict()}")


def assert_codes_known(df: DataFrame, dims: dict[str, DataFrame], what: str) -> None:
    """Fail when a code of `df` is missing from its code table."""
    bad = check_foreign_keys(df, dims).limit(1).collect()
    if bad:
        raise ValueError(f"{what}: code missing from its label table, e.g. {bad[0].asDict()}")
