"""Writing tables: whole replacement and versioned publication.

Plain Parquet has no transactions, so:
- `publish_table` replaces a table whole with sorted, described contents;
- `new_version` gives each run a folder of its own and appends a small pointer once the run has ended, so
  readers keep the previous version if a run fails half-way. Versions that no reader needs any more are
  listed by `retired_versions`; removing them is left to the storage's own clean-up.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINTER_SCHEMA = "version string, published_at bigint"


def _table_name(path: str) -> str:
    return "t_" + re.sub(r"[^0-9A-Za-z_]", "_", path.rstrip("/").split("/")[-1])[:80] + \
        "_" + uuid.uuid5(uuid.NAMESPACE_URL, path).hex[:8]


def publish_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  sort_by: Sequence[str] = (), comment: str | None = None,
                  table_name: str | None = None) -> DataFrame:
    """Replace the table at `path` with `df`, sorted within partitions, and describe it.

    The table is registered in the session catalog under `table_name` with `comment` as its
    description, and the written table is returned as read back.
    """
    spark = df.sparkSession
    out = df
    if partition_by:
        # Contiguous ranges per task: few files per partition, and a large partition is still
        # written by several tasks.
        out = out.repartitionByRange(*partition_by, *sort_by)
    if sort_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    name = table_name or _table_name(path)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet", description=comment)
    if partition_by:
        spark.catalog.recoverPartitions(name)
    return spark.read.parquet(path)


def table_comment(spark: SparkSession, table_name: str) -> str | None:
    return spark.catalog.getTable(table_name).description


def write_ranged(df: DataFrame, path: str, partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()) -> None:
    """Write a new table, each task a contiguous range of the partition and sort columns.

    A date is then written as a few large files, and a large date is still split over several tasks.
    """
    out = df.repartitionByRange(*partition_by, *sort_by) if partition_by else df
    if sort_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    out.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)


@contextmanager
def new_version(spark: SparkSession, root: str) -> Iterator[str]:
    """A fresh folder under `root` to write a version's tables to; readers see it once the block has ended.

    If the block fails, its folder is removed again and the previous version stays the current one.
    """
    version = f"{root}/versions/{uuid.uuid4().hex}"
    try:
        yield version
    except BaseException:
        folder = spark._jvm.org.apache.hadoop.fs.Path(version)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        raise
    # The pointer is appended as a new file, never overwritten: the previous pointer stays in
    # place until the new one is committed, so there is no moment without a readable version.
    spark.createDataFrame([(version, time.time_ns())], POINTER_SCHEMA).coalesce(1) \
        .write.mode("append").json(f"{root}/current")


def publish_versioned(df: DataFrame, root: str, partition_by: Sequence[str] = (),
                      sort_by: Sequence[str] = ()) -> str:
    """Write `df` as a new version of the table under `root`; returns the version's folder."""
    with new_version(df.sparkSession, root) as version:
        write_ranged(df, version, partition_by, sort_by)
    return version


def published_versions(spark: SparkSession, root: str) -> DataFrame:
    """(version, published_at) of all complete versions under `root`, the newest first."""
    return spark.read.schema(POINTER_SCHEMA).json(f"{root}/current") \
        .orderBy(F.col("published_at").desc(), F.col("version").desc())


def current_version(spark: SparkSession, root: str) -> str:
    return published_versions(spark, root).first()["version"]


def retired_versions(spark: SparkSession, root: str, keep: int = 2) -> DataFrame:
    """Folders of the versions older than the newest `keep`, which readers that started earlier may still use."""
    return published_versions(spark, root).offset(keep).select("version")


def read_versioned(spark: SparkSession, root: str) -> DataFrame:
    """The newest published version of a table written by `publish_versioned`."""
    return spark.read.parquet(current_version(spark, root))


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as err:  # a missing path raises an analysis error
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise


def finished_write(spark: SparkSession, folder: str) -> str | None:
    """The table directly below `folder` whose write ran to its end, if there is one."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return found[0].getPath().getParent().toString() if found else None


def restrict_to(df: DataFrame, touched: DataFrame, column: str) -> DataFrame:
    """Rows of `df` in the touched partitions.

    The list of partitions is usually small, and Spark broadcasts it when its measured size is
    under the threshold; a batch touching very many partitions falls back to a shuffled join.
    """
    return df.join(touched, column, "left_semi")
