"""The daily job: forecast weather to labelled daily residential energy use and emissions.

Steps, each written as a table so that the next step starts from stored data (lineage is cut,
a lost executor only recomputes the current step, and every table can be inspected):
daily weather -> demand -> decomposition -> consumption by usage and energy -> emissions ->
export (partitioned by date) -> dictionaries. All tables of a run make up one version, which readers
see once the last one is written; a failed run leaves the previous version readable.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from daycarbon.operators import demand as D
from daycarbon.operators import emissions as E
from daycarbon.operators import weather as W
from daycarbon.operators.validation import assert_codes_known
from daycarbon.plans.coefficients import read_coefficients
from daycarbon.sources.sinks import current_version, new_version, write_ranged
from daycarbon.sources.tables import Tables

log = logging.getLogger(__name__)

Coefficients = dict[str, DataFrame]


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def decompose(demand: DataFrame, c: Coefficients) -> DataFrame:
    """Base, hot water, heating and cooling of each area-day from published coefficients."""
    base = D.base_from_minimum(D.estimated_base_load(c["historical_demand"]), c["fixed_daily_consumption"])
    return D.decompose_demand(D.hot_water_demand(demand, c["fixed_daily_consumption"], c["mean_temperature"]), base)


def allocation_profile(c: Coefficients, tables: Tables) -> DataFrame:
    return D.allocation_profile(c["usage_ratios"], c["fixed_daily_consumption"], tables.usage_labels)


def label(rows: DataFrame, tables: Tables, how=E.label_emissions, **options) -> DataFrame:
    return how(rows, W.latest_area_version(tables.municipalities), tables.usage_labels, tables.energy_labels,
               tables.pollutant_labels, **options)


def export_of_weather(weather: DataFrame, c: Coefficients, tables: Tables, keep: Sequence[str] = (),
                      n_tasks: int | None = None) -> DataFrame:
    """The labelled export rows of daily weather, without storing the steps between.

    `keep` names further columns of the weather that the rows shall carry. With `n_tasks`, the area-days are dealt
    out to so many tasks by area and year before they fan out, and each task makes the export rows of its own, area by
    area. They can be written by area without a sort. The weather must then have each area-day once.
    """
    days = decompose(D.estimate_demand(weather, c["consumption_shares"], tables.demand_curves), c)
    profile, keys = allocation_profile(c, tables), ["area_id"]
    if keep:
        days = days.join(weather.select("area_id", "date", *keep), ["area_id", "date"])
    if n_tasks:
        # The join has the year as a key too, so that it doesn't deal the rows out again. A merge join leaves them where
        # they are, ordered by area: Spark may otherwise send the days to the few tasks that hold the profile.
        year = F.coalesce(F.year("date"), F.lit(0)).alias("year")
        days = days.select("*", year).repartition(n_tasks, "area_id", "year").hint("merge")
        profile = profile.join(weather.select("area_id", year).distinct(), "area_id")
        keys = ["area_id", "year"]
    distinct = n_tasks is not None
    emissions = E.emissions_from_profile(days, profile, c["residential_factors"], keep=keep, keys=keys, distinct=distinct)
    return label(emissions, tables, E.export_emissions, keep=keep, distinct=distinct)


def check_keys(areas: DataFrame, profile: DataFrame, factors: DataFrame, tables: Tables) -> tuple[DataFrame, DataFrame]:
    """The keys that the emissions of `areas` have, and the energy use without exactly one factor.

    Both come from the profile and the factors, which grow with the areas and not with the days. A code
    that is missing from its label table fails the run; a missing factor is reported, as inventories have
    gaps that the job cannot mend.
    """
    keys = E.emission_keys(areas, profile, factors)
    assert_codes_known(keys, {"usage_id": tables.usage_labels, "energy_id": tables.energy_labels,
                              "pollutant_id": tables.pollutant_labels}, "emissions")
    used = profile.select("area_id", "usage_id", "energy_id").distinct().join(areas, "area_id", "left_semi")
    return keys, E.count_factors(used, factors)


def run_daily_emissions(tables: Tables, coefficient_root: str, root: str) -> dict[str, DataFrame]:
    """Run the daily job from published coefficients; returns the tables of the new version under `root`."""
    spark = tables.spark
    c = read_coefficients(spark, coefficient_root)
    profile = allocation_profile(c, tables)
    out: dict[str, DataFrame] = {}
    with new_version(spark, root) as version:
        def write(name: str, df: DataFrame) -> DataFrame:
            out[name] = _write(df, f"{version}/{name}")
            return out[name]

        weather = write("daily_weather", W.daily_forecast_weather(tables.forecast_readings))
        demand = write("demand", D.estimate_demand(weather, c["consumption_shares"], tables.demand_curves))
        decomposed = write("decomposition", decompose(demand, c))
        keys, faults = check_keys(decomposed.select("area_id").distinct(), profile, c["residential_factors"], tables)
        faulty = write("factor_faults", faults).count()
        if faulty:
            log.warning("%d uses of energy have no factor or several; see %s/factor_faults", faulty, version)
        write("consumption", D.allocate_consumption(decomposed, profile))
        written = Observation("emissions")
        write("emissions", E.emissions_from_profile(decomposed, profile, c["residential_factors"])
              .observe(written, F.count(F.lit(1)).alias("rows"), F.count("emission_kg").alias("valued")))
        log.info("emissions written: %s", written.get)
        write_ranged(label(out["emissions"], tables, E.export_emissions), f"{version}/export",
                     partition_by=("date",), sort_by=("area_id",))
        out["export"] = spark.read.parquet(f"{version}/export").select(*E.EXPORT_COLUMNS)
        labelled = label(keys, tables)
        write("area_dictionary", E.area_dictionary(labelled))
        write("category_dictionary", E.category_dictionary(labelled))
    return out


def read_daily(tables: Tables, root: str, name: str = "export") -> DataFrame:
    """A table of the newest complete run under `root`."""
    return tables.spark.read.parquet(f"{current_version(tables.spark, root)}/{name}")
