"""Coefficient refresh: rebuild and publish the tables the daily job reads.

Run when a new inventory version arrives. The raw inventory and the raw station readings are the large
inputs: each is read once and reduced to sums, from which all tables are built. The latest inventory year
is found on the way. Each table is replaced whole.
"""

from __future__ import annotations

from copy import copy

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from daycarbon.operators import demand as D
from daycarbon.operators import inventory as I
from daycarbon.operators import weather as W
from daycarbon.operators.validation import assert_codes_known
from daycarbon.plans.model import Model
from daycarbon.session import new_run_folder
from daycarbon.sources.sinks import publish_table
from daycarbon.sources.tables import Tables

COEFFICIENT_TABLES = ("usage_ratios", "emission_factors", "residential_factors", "mean_temperature",
                      "consumption_shares", "historical_demand", "fixed_daily_consumption")

DESCRIPTIONS = {
    "usage_ratios": "Residential consumption per energy over electricity of the same usage, latest year",
    "emission_factors": "kg per MWh by area, pollutant, usage and energy, all sectors, latest year",
    "residential_factors": "Residential emission factors completed with all-sector cooling factors",
    "mean_temperature": "Long-run mean temperature per area from raw readings",
    "consumption_shares": "Area share of regional residential electricity over four inventory years",
    "historical_demand": "Daily residential demand per area over the observed weather history",
    "fixed_daily_consumption": "Average daily residential consumption per area, usage and energy",
}


def summed_inventory(tables: Tables, path: str) -> tuple[DataFrame, int]:
    """Write the inventory's yearly sums to `path`; returns them and the latest year of the whole inventory."""
    seen = Observation("inventory")
    raw = tables.inventory.observe(seen, F.max("year").alias("latest"))
    I.yearly_sums(raw).write.mode("errorifexists").parquet(path)
    if seen.get["latest"] is None:
        raise ValueError("the inventory is empty")
    return tables.spark.read.parquet(path), int(seen.get["latest"])


def refresh_coefficients(model: Model, root: str) -> DataFrame:
    """Publish the seven coefficient tables under `root`; one row per table with its row count.

    The historical demand is built from the published shares, so no coefficient is computed twice.
    """
    t = model.t
    inputs = new_run_folder(t.spark, "coefficient_inputs")
    small = copy(t)
    small.inventory, latest = summed_inventory(t, f"{inputs}/inventory_sums")
    model = Model(small, model.dates)
    model.latest = latest
    written = {}

    def publish(name: str, frame: DataFrame) -> DataFrame:
        written[name] = publish_table(frame, f"{root}/{name}", comment=DESCRIPTIONS[name])
        return written[name]

    publish("usage_ratios", model.usage_ratios)
    publish("emission_factors", model.emission_factors)
    publish("residential_factors", model.residential_factors)
    W.daily_reading_sums(t.station_readings).write.mode("errorifexists").parquet(f"{inputs}/daily_reading_sums")
    sums = t.spark.read.parquet(f"{inputs}/daily_reading_sums")
    publish("mean_temperature", W.mean_temperature_from_sums_as_of(sums, model.dates.as_of))
    shares = publish("consumption_shares", model.consumption_shares)
    publish("historical_demand", D.estimate_demand(W.daily_weather_from_sums(sums), shares,
                                                   t.demand_curves))
    publish("fixed_daily_consumption", model.fixed_daily)
    labels = {"usage_id": model.t.usage_labels, "energy_id": model.t.energy_labels}
    assert_codes_known(written["usage_ratios"], labels, "usage_ratios")
    assert_codes_known(written["fixed_daily_consumption"], labels, "fixed_daily_consumption")
    counts = None
    for name, frame in written.items():
        c = frame.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def read_coefficients(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The published coefficient tables."""
    return {name: spark.read.parquet(f"{root}/{name}") for name in COEFFICIENT_TABLES}
