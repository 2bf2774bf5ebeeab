"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daycarbon.plans.model import Model
from daycarbon.session import new_run_folder
from daycarbon.sources.tables import Tables


def model(spark: SparkSession, base_path: str) -> Model:
    return Model(Tables(spark, base_path))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table that several branches of a job start from once, and read it back."""
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
