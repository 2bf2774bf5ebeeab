"""Typed access to the input tables of one data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from daycarbon.sources.schemas import TABLE_SCHEMAS


def read_source(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Typed scan of one input table (`<location>/<name>.parquet` or a folder of that name).

    The declared schema drives the read, so Catalyst prunes columns and pushes filters into the
    scan; a file whose columns do not match fails instead of being silently reinterpreted.
    """
    schema = TABLE_SCHEMAS[name]
    path = f"{location.rstrip('/')}/{name}.{fmt}" if fmt == "parquet" else f"{location}/{name}"
    return spark.read.schema(schema).format(fmt).load(path)


class Tables:
    """The raw inputs of one data folder, read lazily with their declared schemas."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def read(self, name: str) -> DataFrame:
        return read_source(self.spark, self.location, name)

    @cached_property
    def sector_labels(self) -> DataFrame:
        return self.read("sector_labels")

    @cached_property
    def usage_labels(self) -> DataFrame:
        return self.read("usage_labels")

    @cached_property
    def energy_labels(self) -> DataFrame:
        return self.read("energy_labels")

    @cached_property
    def pollutant_labels(self) -> DataFrame:
        return self.read("pollutant_labels")

    @cached_property
    def demand_curves(self) -> DataFrame:
        return self.read("demand_curves")

    @cached_property
    def municipalities(self) -> DataFrame:
        return self.read("municipalities")

    @cached_property
    def population_counts(self) -> DataFrame:
        return self.read("population_counts")

    @cached_property
    def zone_membership(self) -> DataFrame:
        return self.read("zone_membership")

    @cached_property
    def inventory(self) -> DataFrame:
        return self.read("emission_inventory")

    @cached_property
    def station_readings(self) -> DataFrame:
        return self.read("station_readings")

    @cached_property
    def forecast_readings(self) -> DataFrame:
        return self.read("forecast_readings")

    @cached_property
    def load_records(self) -> DataFrame:
        return self.read("load_records")

    @cached_property
    def load_pages(self) -> DataFrame:
        return self.read("load_pages")
