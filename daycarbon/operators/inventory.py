"""Coefficients derived from the annual inventory.

The inventory is a long fact table (area, year, sector, usage, energy, pollutant, unit, value)
where pollutant 131 rows hold final energy in MWh and the others hold kg. Every operator here
filters to the region and the accounting format in use, aggregates first (partial aggregation on
the map side, so a hot area never reaches one task as raw rows), and only then applies windows or
joins on the small aggregated result. Code tables carry no broadcast hint: Spark broadcasts them
when their measured size is under the threshold and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daycarbon import config
from daycarbon.functions import in_departments, positive_ratio, safe_ratio


def latest_year(inventory: DataFrame) -> int:
    """Greatest inventory year over the whole table, before any filter.

    Resolved once per run as a single scalar so that every later year filter is a literal that
    Parquet can use for row-group skipping (or partition pruning when the table is partitioned
    by year).
    """
    value = inventory.agg(F.max("year").alias("y")).first()["y"]
    if value is None:
        raise ValueError("the inventory is empty")
    return int(value)


def in_scope(inventory: DataFrame,
             departments: Sequence[int] = config.REGION_DEPARTMENTS,
             scope_flag: int = config.SCOPE2_FLAG) -> DataFrame:
    """Rows of the region in the accounting format in use."""
    return inventory.filter((F.col("scope2_flag") == scope_flag) & in_departments("area_id", departments))


def yearly_sums(inventory: DataFrame) -> DataFrame:
    """In-scope inventory summed per area, year, sector, usage, energy and pollutant, with the inventory's columns.

    Every coefficient is made of such sums, so operators give the same results on this small table.
    """
    return (in_scope(inventory)
            .groupBy("area_id", "year", "sector_id", "usage_id", "energy_id", "pollutant_id", "scope2_flag")
            .agg(F.sum("value").alias("value")))


def year_window(latest: int, n_years: int) -> tuple[int, int]:
    return latest - n_years + 1, latest


def energy_rows(inventory: DataFrame, first_year: int | None, last_year: int | None,
                sectors: Sequence[int] | None = (config.SECTOR_RESIDENTIAL,),
                electricity_only: bool = False) -> DataFrame:
    """In-scope final-energy rows (MWh) of some sectors (all when None) and years (all when None)."""
    cond = F.col("pollutant_id") == config.POLLUTANT_ENERGY
    if first_year is not None:
        cond = cond & F.col("year").between(first_year, last_year)
    if sectors is not None:
        cond = cond & F.col("sector_id").isin(list(sectors))
    if electricity_only:
        cond = cond & (F.col("energy_id") == config.ENERGY_ELECTRICITY)
    return in_scope(inventory).filter(cond)


def code_table(labels: DataFrame, key: str) -> DataFrame:
    """A code table with one row per code."""
    return labels.dropDuplicates([key])


def keep_known_codes(df: DataFrame, **labels: DataFrame) -> DataFrame:
    """Drop rows whose code is missing from its label table, e.g. usage_id=usage_labels."""
    for key, table in labels.items():
        df = df.join(table.select(key).distinct(), key, "left_semi")
    return df


def distinct_members(zone_membership: DataFrame) -> DataFrame:
    """Distinct (area_id, zone_id) pairs of the zone membership list."""
    return zone_membership.select("area_id", "zone_id").distinct()


# --- annual totals ----------------------------------------------------------------------------

def inventory_totals(inventory: DataFrame, sector_labels: DataFrame, usage_labels: DataFrame,
                     energy_labels: DataFrame, pollutant_labels: DataFrame) -> DataFrame:
    """Yearly totals per area, sector, usage, energy, pollutant and unit, with code names.

    Codes missing from a label table drop the row (inner joins to the unique code tables).
    """
    keys = ["area_id", "year", "sector_id", "usage_id", "energy_id", "pollutant_id", "unit_id"]
    totals = in_scope(inventory).groupBy(*keys).agg(F.sum("value").alias("value"))
    return (totals
            .join(code_table(sector_labels, "sector_id"), "sector_id")
            .join(code_table(usage_labels, "usage_id"), "usage_id")
            .join(code_table(energy_labels, "energy_id"), "energy_id")
            .join(code_table(pollutant_labels, "pollutant_id"), "pollutant_id")
            .select("area_id", "year", "sector_id", "sector_name", "usage_id", "usage_name",
                    "energy_id", "energy_name", "pollutant_id", "pollutant_name", "unit_id",
                    "value"))


def residential_totals(inventory: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Yearly residential totals of the reported pollutants per area, usage and energy; NULL totals are left out."""
    return (in_scope(inventory)
            .filter((F.col("sector_id") == config.SECTOR_RESIDENTIAL) & F.col("year").between(first_year, last_year)
                    & F.col("pollutant_id").isin(list(config.REPORTED_POLLUTANTS)))
            .groupBy("area_id", "year", "pollutant_id", "usage_id", "energy_id").agg(F.sum("value").alias("total"))
            .filter(F.col("total").isNotNull()))


# --- shares -------------------------------------------------------------------------------------

def _with_share(totals: DataFrame, value: str = "consumption_mwh") -> DataFrame:
    # The regional total is one scalar over the (small) aggregated table; a scalar subquery keeps
    # the plan lazy and avoids an unpartitioned window.
    total = totals.agg(F.sum(value)).scalar()
    return totals.withColumn("share", safe_ratio(F.col(value), total))


def consumption_shares(inventory: DataFrame, latest: int,
                       sectors: Sequence[int] | None = (config.SECTOR_RESIDENTIAL,),
                       n_years: int = config.INVENTORY_YEARS) -> DataFrame:
    """Each area's share of regional electricity over the last `n_years` inventory years."""
    first, last = year_window(latest, n_years)
    per_area = (energy_rows(inventory, first, last, sectors, electricity_only=True)
                .groupBy("area_id").agg(F.sum("value").alias("consumption_mwh")))
    return _with_share(per_area).select("area_id", "consumption_mwh", "share")


def department_shares(inventory: DataFrame, latest: int,
                      sectors: Sequence[int] | None = None) -> DataFrame:
    """Each department's share of regional electricity in the latest year (all sectors)."""
    per_dep = (energy_rows(inventory, latest, latest, sectors, electricity_only=True)
               .groupBy((F.col("area_id") / 1000).cast("bigint").alias("department"))
               .agg(F.sum("value").alias("consumption_mwh")))
    return _with_share(per_dep).select("department", "consumption_mwh", "share")


# --- consumption ratios ------------------------------------------------------------------------

def _pair_totals(inventory: DataFrame, latest: int, sectors: Sequence[int] | None,
                 keys: Sequence[str] = ("area_id",)) -> DataFrame:
    return (energy_rows(inventory, latest, latest, sectors)
            .groupBy(*keys, "usage_id", "energy_id")
            .agg(F.sum("value").alias("consumption_mwh")))


def _over_electricity_total(pairs: DataFrame, key: str) -> DataFrame:
    is_elec = F.col("energy_id") == config.ENERGY_ELECTRICITY
    w = Window.partitionBy(key)
    return (pairs
            .withColumn("elec_total_mwh", F.sum(F.when(is_elec, F.col("consumption_mwh"))).over(w))
            .withColumn("ratio", safe_ratio("consumption_mwh", "elec_total_mwh")))


def mix_ratios(inventory: DataFrame, latest: int, usage_labels: DataFrame,
               energy_labels: DataFrame,
               sectors: Sequence[int] | None = (config.SECTOR_RESIDENTIAL,)) -> DataFrame:
    """Consumption per usage and energy over the area's total electricity, latest year.

    The window runs on the aggregated (area, usage, energy) table, partitioned by area.
    """
    pairs = keep_known_codes(_pair_totals(inventory, latest, sectors),
                             usage_id=usage_labels, energy_id=energy_labels)
    return (_over_electricity_total(pairs, "area_id")
            .select("area_id", "usage_id", "energy_id", "consumption_mwh", "elec_total_mwh", "ratio"))


def zone_mix_ratios(inventory: DataFrame, latest: int, zone_membership: DataFrame,
                    sectors: Sequence[int] | None = None) -> DataFrame:
    """mix_ratios per metropolitan zone, as ratios of sums over member areas, all sectors."""
    per_zone = (_pair_totals(inventory, latest, sectors)
                .join(distinct_members(zone_membership), "area_id")
                .groupBy("zone_id", "usage_id", "energy_id")
                .agg(F.sum("consumption_mwh").alias("consumption_mwh")))
    return (_over_electricity_total(per_zone, "zone_id")
            .select("zone_id", "usage_id", "energy_id", "consumption_mwh", "elec_total_mwh", "ratio"))


def usage_ratios(inventory: DataFrame, latest: int, usage_labels: DataFrame,
                 energy_labels: DataFrame,
                 sectors: Sequence[int] | None = (config.SECTOR_RESIDENTIAL,)) -> DataFrame:
    """Consumption of each energy over the electricity of the same usage, latest year.

    A zero or negative electricity total gives a NULL ratio; a usage with no electricity row at
    all is dropped (as the original inner join did).
    """
    pairs = keep_known_codes(_pair_totals(inventory, latest, sectors),
                             usage_id=usage_labels, energy_id=energy_labels)
    is_elec = F.col("energy_id") == config.ENERGY_ELECTRICITY
    w = Window.partitionBy("area_id", "usage_id")
    ratios = (pairs
              .withColumn("consumption_elec_mwh", F.sum(F.when(is_elec, F.col("consumption_mwh"))).over(w))
              .withColumn("has_elec", F.max(is_elec).over(w))
              .filter("has_elec")
              .withColumn("ratio", positive_ratio("consumption_mwh", "consumption_elec_mwh")))
    return (ratios
            .join(code_table(usage_labels, "usage_id"), "usage_id")
            .join(code_table(energy_labels, "energy_id"), "energy_id")
            .select("area_id", "usage_id", "usage_name", "energy_id", "energy_name",
                    "consumption_mwh", "consumption_elec_mwh", "ratio"))


def fixed_daily_consumption(inventory: DataFrame, latest: int, usage_labels: DataFrame,
                            energy_labels: DataFrame,
                            sectors: Sequence[int] | None = (config.SECTOR_RESIDENTIAL,),
                            n_years: int = config.INVENTORY_YEARS,
                            days: int = config.INVENTORY_WINDOW_DAYS) -> DataFrame:
    """Average daily consumption per area, usage and energy over the last years (sum / 1461)."""
    first, last = year_window(latest, n_years)
    rows = keep_known_codes(energy_rows(inventory, first, last, sectors),
                            usage_id=usage_labels, energy_id=energy_labels)
    return (rows.groupBy("area_id", "usage_id", "energy_id")
            .agg((F.sum("value") / F.lit(float(days))).alias("daily_mwh")))


def inventory_base_load(inventory: DataFrame, latest: int,
                        excluded_usages: Sequence[int] = (config.USAGE_HEATING,
                                                          config.USAGE_HOT_WATER,
                                                          config.USAGE_COOLING),
                        sectors: Sequence[int] | None = (config.SECTOR_RESIDENTIAL,),
                        n_years: int = config.INVENTORY_YEARS,
                        days: int = config.INVENTORY_WINDOW_DAYS) -> DataFrame:
    """Daily electricity not driven by temperature per area: weather-free usages / days."""
    first, last = year_window(latest, n_years)
    return (energy_rows(inventory, first, last, sectors, electricity_only=True)
            .filter(~F.col("usage_id").isin(list(excluded_usages)))
            .groupBy("area_id")
            .agg((F.sum("value") / F.lit(float(days))).alias("base_mwh")))


def zone_base_load(inventory: DataFrame, latest: int, zone_membership: DataFrame,
                   excluded_usages: Sequence[int] = (config.USAGE_HEATING, config.USAGE_COOLING),
                   days: int = 365) -> DataFrame:
    """Daily weather-free electricity per zone, all sectors, latest year (sum / 365)."""
    per_area = (energy_rows(inventory, latest, latest, None, electricity_only=True)
                .filter(~F.col("usage_id").isin(list(excluded_usages)))
                .groupBy("area_id").agg(F.sum("value").alias("v")))
    return (per_area.join(distinct_members(zone_membership), "area_id")
            .groupBy("zone_id").agg((F.sum("v") / F.lit(float(days))).alias("zone_base_mwh")))


# --- emission factors --------------------------------------------------------------------------

FACTOR_COLUMNS = ["area_id", "pollutant_id", "pollutant_name", "usage_id", "energy_id",
                  "emission_kg", "consumption_mwh", "factor"]


def emission_factors(inventory: DataFrame, latest: int, pollutant_labels: DataFrame,
                     sectors: Sequence[int] | None = None) -> DataFrame:
    """kg per MWh by area, pollutant, usage and energy in the latest year.

    One aggregate gives every pollutant total; the energy total of the same (area, usage, energy)
    is spread to its pollutant rows by a window over that small aggregate. Groups without energy
    rows are dropped; a non-positive energy total gives a NULL factor. The energy pseudo-pollutant
    gets factor 1.
    """
    rows = in_scope(inventory).filter(F.col("year") == latest)
    if sectors is not None:
        rows = rows.filter(F.col("sector_id").isin(list(sectors)))
    rows = keep_known_codes(rows, pollutant_id=pollutant_labels)
    totals = (rows.groupBy("area_id", "pollutant_id", "usage_id", "energy_id")
              .agg(F.sum("value").alias("emission_kg")))
    return _over_energy_total(totals, ["area_id", "usage_id", "energy_id"], pollutant_labels)


def _over_energy_total(totals: DataFrame, group: Sequence[str], pollutant_labels: DataFrame) -> DataFrame:
    is_energy = F.col("pollutant_id") == config.POLLUTANT_ENERGY
    w = Window.partitionBy(*group)
    factors = (totals
               .withColumn("consumption_mwh", F.sum(F.when(is_energy, F.col("emission_kg"))).over(w))
               .withColumn("has_energy", F.max(is_energy).over(w))
               .filter("has_energy")
               .withColumn("factor", positive_ratio("emission_kg", "consumption_mwh")))
    return (factors.join(code_table(pollutant_labels, "pollutant_id"), "pollutant_id")
            .select(*FACTOR_COLUMNS))


def residential_factors(inventory: DataFrame, latest: int, pollutant_labels: DataFrame) -> DataFrame:
    """Residential factors completed, as a set, with the all-sector factors of cooling.

    Residential and other sectors are summed side by side. Where no other sector uses cooling, both factors
    then come from the very same sum, so they are equal to the last digit and count once.
    """
    keys = ["area_id", "pollutant_id", "usage_id", "energy_id"]
    residential = F.col("sector_id") == config.SECTOR_RESIDENTIAL
    totals = (keep_known_codes(in_scope(inventory).filter(F.col("year") == latest), pollutant_id=pollutant_labels)
              .groupBy(*keys).agg(F.sum(F.when(residential, F.col("value"))).alias("own"),
                                  F.sum(F.when(~residential, F.col("value"))).alias("other"),
                                  F.count_if(residential).alias("n_own")))
    sides = F.array(F.struct((F.col("n_own") > 0).alias("used"), F.lit(True).alias("only_residential"),
                             F.col("own").alias("emission_kg")),
                    F.struct((F.col("usage_id") == config.USAGE_COOLING).alias("used"), F.lit(False).alias("only_residential"),
                             F.coalesce(F.col("own") + F.col("other"), "own", "other").alias("emission_kg")))
    return _over_energy_total(totals.select(*keys, F.inline(sides)).filter("used"),
                              ["area_id", "usage_id", "energy_id", "only_residential"], pollutant_labels).distinct()


def zone_emission_factors(factors: DataFrame, zone_membership: DataFrame) -> DataFrame:
    """Zone factors as total kg over total MWh of member areas (not a mean of factors)."""
    return (factors.join(distinct_members(zone_membership), "area_id")
            .groupBy("zone_id", "pollutant_id", "usage_id", "energy_id")
            .agg(F.sum("emission_kg").alias("emission_kg"),
                 F.sum("consumption_mwh").alias("consumption_mwh"))
            .withColumn("factor", positive_ratio("emission_kg", "consumption_mwh")))


# --- inventory side of the comparisons ---------------------------------------------------------

def cooling_carve(inventory: DataFrame,
                  share: float = config.COOLING_SHARE_OF_USAGE_34,
                  usage: int = config.USAGE_SPECIFIC_ELECTRICITY,
                  sectors: Sequence[int] | None = (config.SECTOR_RESIDENTIAL,)) -> DataFrame:
    """Yearly residential consumption with the cooling part of usage 34 moved to electric cooling.

    Each usage-34 row is split in two by `inline`: the kept part stays, the carved part becomes a
    (usage 21, energy 8) row that a second aggregation sums per area and year, apart from any
    existing cooling row. Totals per (area, year) are unchanged.
    """
    rows = (energy_rows(inventory, None, None, sectors)
            .groupBy("area_id", "year", "usage_id", "energy_id")
            .agg(F.sum("value").alias("v")))
    is_carved = F.col("usage_id") == usage
    kept = F.struct(F.col("usage_id").alias("u"), F.col("energy_id").alias("e"), F.lit(False).alias("carved"),
                    F.when(is_carved, F.col("v") * F.lit(1.0 - share)).otherwise(F.col("v")).alias("mwh"))
    carved = F.struct(F.lit(config.USAGE_COOLING).cast("bigint").alias("u"),
                      F.lit(config.ENERGY_ELECTRICITY).cast("bigint").alias("e"),
                      F.lit(True).alias("carved"), (F.col("v") * F.lit(share)).alias("mwh"))
    parts = rows.select("area_id", "year",
                        F.inline(F.when(is_carved, F.array(kept, carved)).otherwise(F.array(kept))))
    return (parts.groupBy("area_id", "year", "u", "e", "carved")
            .agg(F.sum("mwh").alias("consumption_mwh"))
            .select("area_id", "year", F.col("u").alias("usage_id"), F.col("e").alias("energy_id"),
                    "consumption_mwh"))
