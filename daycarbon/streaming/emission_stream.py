"""Keep the daily emissions export current as forecast files land.

Of the forecasts only their sums per area, day and horizon are kept, each micro-batch in a partition of its own:
a replayed batch replaces its partition, so nothing is counted twice. All days of the areas that a batch touches
are then computed anew, since the swing of hot water depends on all days of an area, and replace the partitions of
these areas in the export. Other areas are neither read nor written.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daycarbon.operators import weather as W
from daycarbon.operators.emissions import EXPORT_COLUMNS
from daycarbon.plans.coefficients import read_coefficients
from daycarbon.plans.daily import export_of_weather
from daycarbon.sources.schemas import FORECAST_READINGS
from daycarbon.sources.tables import Tables
from daycarbon.streaming.load_stream import start_batches

SUMS = "area_id bigint, date date, horizon int, temperature_sum double, temperature_n bigint, batch string"
EXPORT = ("date date, area_id bigint, area_name string, group_code string, group_name string, department bigint, "
          "temperature double, pollutant_id bigint, pollutant_name string, usage_id bigint, usage_name string, "
          "energy_id bigint, energy_name string, consumption_mwh double, emission_kg double")


#: Years of an area that a task writes, on average.
AREA_YEARS = 4


def replace_partitions(df: DataFrame, path: str, column: str) -> None:
    """Write `df` in place of those partitions of the table that it has rows of."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path))


def merge_forecasts(forecasts: DataFrame, root: str, batch: str, tables: Tables, coefficient_root: str) -> None:
    """Add a batch of forecast readings and bring the export under `root` up to date."""
    spark = forecasts.sparkSession
    replace_partitions(W.forecast_sums(forecasts).withColumn("batch", F.lit(batch)), f"{root}/forecast_sums", "batch")
    sums = spark.read.schema(SUMS).parquet(f"{root}/forecast_sums")
    touched = sums.filter(F.col("batch") == batch).select("area_id").distinct()
    whole = (sums.join(touched, "area_id", "left_semi").groupBy("area_id", "date", "horizon")
             .agg(F.sum("temperature_sum").alias("temperature_sum"), F.sum("temperature_n").alias("temperature_n")))
    weather = W.forecast_weather_from_sums(whole).persist(StorageLevel.DISK_ONLY)
    try:
        area_years = weather.select("area_id", F.year("date")).distinct().count()
        export = export_of_weather(weather, read_coefficients(spark, coefficient_root), tables,
                                   n_tasks=max(1, area_years // AREA_YEARS))
        replace_partitions(export, f"{root}/export", "area_id")
    finally:
        weather.unpersist()


def start_forecast_stream(tables: Tables, source: str, root: str, checkpoint: str, coefficient_root: str,
                          max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps `root/export` current from forecast files landing in `source`."""
    stream = tables.spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger) \
        .schema(FORECAST_READINGS).parquet(source)
    return start_batches(stream, checkpoint, lambda batch, name: merge_forecasts(
        batch, root, name, tables, coefficient_root), available_now)


def read_stream_export(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(EXPORT).parquet(f"{root}/export").select(*EXPORT_COLUMNS)
