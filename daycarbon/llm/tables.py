"""Small helpers for intermediate tables."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from daycarbon.session import new_run_folder, shared_folder


#: Beginnings of Spark's paths whose storage Arrow knows by another name.
ARROW_NAMES = {"s3a://": "s3://", "s3n://": "s3://", "dbfs:/": "/dbfs/"}


def arrow_path(path: str) -> str:
    """Spark's `path` as Arrow names it."""
    for spark_name, name in ARROW_NAMES.items():
        if path.startswith(spark_name):
            return name + path.removeprefix(spark_name).lstrip("/")
    return path


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of `path` and the place in it, for tasks that write or read files of their own format.

    Local and mounted folders, hdfs, s3 (also s3a and s3n), gs, abfs and the dbfs mount work. Arrow takes credentials
    from the machine's environment, not from Spark's settings.
    """
    return fs.FileSystem.from_uri(arrow_path(path))


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write `df` once to the cluster's shared folder and read it back.

    Later steps then start from files that survive a lost executor, and nothing before them is
    computed twice.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_per_task(files: DataFrame) -> DataFrame:
    """Deal out a stored table with a row per file so that each file is read by a task of its own.

    The number of tasks is given, as Spark would otherwise put rows of so few bytes into one task.
    """
    return files.repartition(max(1, files.count()))


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage of a small table that a loop refines, in the shared checkpoint folder."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")
