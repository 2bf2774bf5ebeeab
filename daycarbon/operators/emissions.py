"""Emissions from consumption and factors, the labelled export and its dictionaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daycarbon import config
from daycarbon.functions import department, safe_ratio
from daycarbon.operators.demand import consumption_expression

EMISSION_COLUMNS = ["date", "area_id", "base_mwh", "temperature", "pollutant_id", "usage_id",
                    "energy_id", "ratio", "consumption_mwh", "factor", "emission_kg"]
EXPORT_COLUMNS = ["date", "area_id", "area_name", "group_code", "group_name", "department",
                  "temperature", "pollutant_id", "pollutant_name", "usage_id", "usage_name",
                  "energy_id", "energy_name", "consumption_mwh", "emission_kg"]
ZONE_EXPORT_COLUMNS = ["variant", "date", "zone_id", "zone_name", *EXPORT_COLUMNS[EXPORT_COLUMNS.index("temperature"):]]


def reported_factors(factors: DataFrame,
                     pollutants: Sequence[int] | None = config.REPORTED_POLLUTANTS) -> DataFrame:
    """Factors of the reported pollutants only; the filter runs before the fan-out."""
    if pollutants is None:
        return factors
    return factors.filter(F.col("pollutant_id").isin(list(pollutants)))


def compute_emissions(consumption: DataFrame, factors: DataFrame,
                      keys: Sequence[str] = ("area_id",),
                      pollutants: Sequence[int] | None = config.REPORTED_POLLUTANTS) -> DataFrame:
    """Consumption x factor, inner join on (key, usage, energy); a NULL factor gives NULL."""
    join_keys = [*keys, "usage_id", "energy_id"]
    f = reported_factors(factors, pollutants).select(*join_keys, "pollutant_id", "factor")
    return (consumption.join(f, join_keys)
            .withColumn("emission_kg", F.col("consumption_mwh") * F.col("factor")))


def emissions_from_profile(decomposed: DataFrame, profile: DataFrame, factors: DataFrame,
                           pollutants: Sequence[int] | None = config.REPORTED_POLLUTANTS,
                           keep: Sequence[str] = (), keys: Sequence[str] = ("area_id",),
                           distinct: bool = False) -> DataFrame:
    """Daily emissions straight from the decomposition, fanning out last.

    The allocation profile is joined to the factors per area first (a table that grows with
    areas, not days); one join on area then emits the final rows. Equal to compute_emissions over
    allocate_consumption, without shuffling the consumption rows a second time. `keep` names further
    columns of the area-days to carry along, `keys` the columns that area-days and profile are joined on.

    With `distinct`, cooling rows that the export would show alike come once. They are told by the coefficients, so
    the rows stay in the order of the join and none is held to compare it. Each area-day must be there once.
    """
    f = reported_factors(factors, pollutants).select("area_id", "usage_id", "energy_id", "pollutant_id", "factor")
    if distinct:
        profile, f = without_own_cooling(profile), with_lower_factor(f)
    coefficients = profile.join(f, ["area_id", "usage_id", "energy_id"])
    emissions = (decomposed.join(coefficients, [*keys])
                 .withColumn("consumption_mwh", consumption_expression())
                 .withColumn("emission_kg", F.col("consumption_mwh") * F.col("factor")))
    if distinct:
        # A product grows with its factor, so equal emissions of a day stand side by side in the order of factors.
        is_cooling = F.col("usage_id") == config.USAGE_COOLING
        repeats = F.col("emission_kg").eqNullSafe(F.col("consumption_mwh") * F.col("lower_factor"))
        emissions = (emissions.filter(~(is_cooling & (F.col("place") > 1) & repeats))
                     # -0.0 becomes 0.0, as in distinct().
                     .withColumn("emission_kg", F.when(is_cooling, F.col("emission_kg") + F.lit(0.0))
                                 .otherwise(F.col("emission_kg"))))
    return emissions.select(*EMISSION_COLUMNS, *keep)


def without_own_cooling(profile: DataFrame) -> DataFrame:
    """The profile without an area's own electric cooling, whose consumption is that of the added row."""
    own = ((F.col("usage_id") == config.USAGE_COOLING) & (F.col("energy_id") == config.ENERGY_ELECTRICITY)
           & ~F.col("added"))
    return profile.filter(~own)


def with_lower_factor(factors: DataFrame) -> DataFrame:
    """Factors with their `place` among those of the same use and pollutant, and the one before (`lower_factor`)."""
    w = Window.partitionBy("area_id", "usage_id", "energy_id", "pollutant_id").orderBy("factor")
    return factors.withColumn("place", F.row_number().over(w)).withColumn("lower_factor", F.lag("factor").over(w))


def department_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Two results of `department_uses` side by side, with their ratio (NULL at zero)."""
    keys = ["department", "pollutant_id", "usage_id", "energy_id"]

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*keys, F.col("emission_kg").alias(f"{name}_kg"), F.col("n_areas").alias(f"{name}_areas"))

    none = F.lit(0).cast("bigint")
    return (side(before, "before").join(side(after, "after"), keys, "full")
            .select(*keys, "before_kg", "after_kg", safe_ratio("after_kg", "before_kg").alias("ratio"),
                    F.coalesce("before_areas", none).alias("before_areas"),
                    F.coalesce("after_areas", none).alias("after_areas")))


def department_uses(decomposed: DataFrame, profile: DataFrame, factors: DataFrame,
                    pollutants: Sequence[int] | None = config.REPORTED_POLLUTANTS) -> DataFrame:
    """Emissions of all days, and areas that have any, per department, pollutant, usage and energy.

    Consumption is linear in the parts of the demand, so these are summed over the days first and only
    one row per area fans out to usages and pollutants.
    """
    parts = ["heating_mwh", "hot_water_mwh", "cooling_mwh"]
    areas = decomposed.groupBy("area_id").agg(*(F.sum(p).alias(p) for p in parts), F.count(F.lit(1)).alias("n_days"))
    uses = (areas.join(profile, "area_id").withColumn("daily_mwh", F.col("daily_mwh") * F.col("n_days"))
            .withColumn("consumption_mwh", consumption_expression()))
    f = reported_factors(factors, pollutants).select("area_id", "usage_id", "energy_id", "pollutant_id", "factor")
    return (uses.join(f, ["area_id", "usage_id", "energy_id"])
            .groupBy(department("area_id").alias("department"), "pollutant_id", "usage_id", "energy_id")
            .agg(F.sum(F.col("consumption_mwh") * F.col("factor")).alias("emission_kg"),
                 F.count_distinct("area_id").alias("n_areas")))


def emission_keys(areas: DataFrame, profile: DataFrame, factors: DataFrame,
                  pollutants: Sequence[int] | None = config.REPORTED_POLLUTANTS) -> DataFrame:
    """Distinct (area_id, usage_id, energy_id, pollutant_id) of the emissions of `areas`, without their days."""
    keys = ["area_id", "usage_id", "energy_id"]
    return (profile.select(*keys).join(reported_factors(factors, pollutants).select(*keys, "pollutant_id"), keys)
            .join(areas.select("area_id"), "area_id", "left_semi").distinct())


def count_factors(used: DataFrame, factors: DataFrame,
                  pollutants: Sequence[int] = config.REPORTED_POLLUTANTS) -> DataFrame:
    """Rows of `used` (area_id, usage_id, energy_id, ...) for each pollutant that has not exactly one factor.

    `n_factors` 0 means that the energy gets no emissions of the pollutant, 2 or more that it counts that often.
    """
    keys = ["area_id", "usage_id", "energy_id", "pollutant_id"]
    known = (reported_factors(factors, pollutants).filter(F.col("factor").isNotNull())
             .groupBy(*keys).agg(F.count(F.lit(1)).alias("n_factors")))
    listed = F.array(*(F.lit(p).cast("bigint") for p in pollutants))
    return (used.withColumn("pollutant_id", F.explode(listed)).join(known, keys, "left")
            .withColumn("n_factors", F.coalesce("n_factors", F.lit(0).cast("bigint"))).filter("n_factors <> 1"))


def export_emissions(emissions: DataFrame, area_versions: DataFrame, usage_labels: DataFrame,
                     energy_labels: DataFrame, pollutant_labels: DataFrame,
                     other_usages: Sequence[int] = config.OTHER_USAGES, keep: Sequence[str] = (),
                     distinct: bool = False) -> DataFrame:
    """Labelled emissions for publication: names, department and grouping, distinct rows.

    Usages 34, 35 and 3 are shown as 'Autre' and usage 1 as 'Eau chaude'; ids stay, so rows are
    not merged. Rows can only coincide for cooling (the added cooling row and the all-sector
    cooling factors), because every other (date, area, usage, energy, pollutant) comes from keyed
    tables; so only cooling rows go through the distinct, and the area versions are made distinct
    before the join. The result equals a distinct over the whole export. `distinct` says that the
    emissions come without repeats already, as `emissions_from_profile` can make them.
    """
    cols = ["date", "area_id", "temperature", "pollutant_id", "usage_id", "energy_id",
            "consumption_mwh", "emission_kg", *keep]
    rows = emissions.select(*cols)
    if not distinct:
        is_cooling = F.col("usage_id") == config.USAGE_COOLING
        rows = rows.filter(~is_cooling).unionByName(rows.filter(is_cooling).distinct())
    return label_emissions(rows, area_versions, usage_labels, energy_labels, pollutant_labels,
                           other_usages).select(*EXPORT_COLUMNS, *keep)


def export_zone_emissions(emissions: DataFrame, zone_labels: DataFrame, usage_labels: DataFrame,
                          energy_labels: DataFrame, pollutant_labels: DataFrame) -> DataFrame:
    """Labelled zone emissions for publication; rows with an unknown code are dropped.

    A zone is named by the load feed: by the first of its labels in code point order, NULL if it has none.
    """
    names = (zone_labels.filter(F.col("zone_id").isNotNull())
             .groupBy("zone_id").agg(F.min("zone_label").alias("zone_name")))
    return (label_codes(emissions.join(names, "zone_id", "left"), usage_labels, energy_labels, pollutant_labels,
                        usage_join="inner").select(*ZONE_EXPORT_COLUMNS))


def label_emissions(rows: DataFrame, area_versions: DataFrame, usage_labels: DataFrame, energy_labels: DataFrame,
                    pollutant_labels: DataFrame, other_usages: Sequence[int] = config.OTHER_USAGES) -> DataFrame:
    """`rows` with the names of their area, pollutant, usage and energy as the export shows them."""
    versions = area_versions.select("area_id", "area_name", "group_code", "group_name").distinct()
    return (label_codes(rows.join(versions, "area_id"), usage_labels, energy_labels, pollutant_labels, other_usages)
            .withColumn("department", department("area_id")))


def label_codes(rows: DataFrame, usage_labels: DataFrame, energy_labels: DataFrame, pollutant_labels: DataFrame,
                other_usages: Sequence[int] = config.OTHER_USAGES, usage_join: str = "left") -> DataFrame:
    """`rows` with the published names of their pollutant, energy and usage.

    Rows with an unknown pollutant or energy are dropped, those with an unknown usage by an inner `usage_join`.
    """
    usage_name = (F.when(F.col("usage_id").isin(list(other_usages)), F.lit(config.OTHER_USAGE_LABEL))
                  .when(F.col("usage_id") == config.USAGE_HOT_WATER, F.lit(config.HOT_WATER_LABEL))
                  .otherwise(F.col("usage_name")))
    return (rows.join(pollutant_labels.dropDuplicates(["pollutant_id"]), "pollutant_id")
            .join(energy_labels.dropDuplicates(["energy_id"]), "energy_id")
            .join(usage_labels.dropDuplicates(["usage_id"]), "usage_id", usage_join)
            .withColumn("usage_name", usage_name))


def spread_over_days(totals: DataFrame, consumption: DataFrame) -> DataFrame:
    """Daily emissions that add up to the yearly `totals` (area, year, pollutant, usage, energy, total).

    The days of a year weigh as the modelled consumption of the same usage and energy. A total without any
    is spread evenly. The weights are made relative before the pollutants multiply the rows.
    """
    use = ["area_id", "year", "usage_id", "energy_id"]
    days = (consumption.groupBy("date", "area_id", "usage_id", "energy_id")
            .agg(F.coalesce(F.sum("consumption_mwh"), F.lit(0.0)).alias("weight")).withColumn("year", F.year("date"))
            .withColumn("whole", F.sum("weight").over(Window.partitionBy(*use))).filter("whole <> 0"))
    columns = ["date", "area_id", "pollutant_id", "usage_id", "energy_id", "emission_kg", "modelled"]
    modelled = (days.join(totals, use).withColumn("emission_kg", F.col("total") * F.col("weight") / F.col("whole"))
                .withColumn("modelled", F.lit(True)))
    first, last = F.make_date("year", F.lit(1), F.lit(1)), F.make_date("year", F.lit(12), F.lit(31))
    even = (totals.join(days.select(*use).distinct(), use, "left_anti")
            .withColumn("emission_kg", F.col("total") / (F.date_diff(last, first) + 1))
            .withColumn("date", F.explode(F.sequence(first, last))).withColumn("modelled", F.lit(False)))
    return modelled.select(*columns).unionByName(even.select(*columns))


def department_totals(export: DataFrame) -> DataFrame:
    """Daily emissions per department and pollutant.

    Tied versions of an area repeat its export rows under another name or grouping; they count once. Each
    version is summed by itself first, so that no task holds the rows of the export to compare them.
    """
    keys = ["date", "department", "pollutant_id", "pollutant_name"]
    versions = (export.groupBy(*keys, "area_id", "area_name", "group_code", "group_name")
                .agg(F.sum("emission_kg").alias("emission_kg")))
    areas = versions.groupBy(*keys, "area_id").agg(F.min("emission_kg").alias("emission_kg"))
    return areas.groupBy(*keys).agg(F.sum("emission_kg").alias("emission_kg")).select(*keys, "emission_kg")


def area_dictionary(export: DataFrame) -> DataFrame:
    """Distinct departments, groupings and areas of labelled rows, of the export or of its keys alone."""
    return export.select("department", "group_code", "group_name", "area_id", "area_name").distinct()


def category_dictionary(export: DataFrame) -> DataFrame:
    """Distinct pollutant, usage and energy codes of labelled rows with their labels."""
    return export.select("pollutant_id", "pollutant_name", "usage_id", "usage_name",
                         "energy_id", "energy_name").distinct()
