"""Keep the load tables current from a stream of fetched feed records or landed feed pages.

The feed re-sends recent slots with revised values, sometimes more than two weeks late. Neither
streaming deduplication (keeps the first value) nor a windowed sum (counts every revision) fits,
so the state lives in the keyed readings table itself: each micro-batch is merged into it by
(zone_name, ts), the greater fetch time winning, and only the date partitions it touches are
rewritten. The merge is idempotent, so a batch replayed after a failure changes nothing, and the
stream's checkpoint makes a restart resume with the next unprocessed files. An unreadable page is
listed apart and does not stop the stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from daycarbon.plans import load_tables as LT
from daycarbon.sources.pages import page_records
from daycarbon.sources.schemas import LOAD_PAGE, LOAD_PAGES, LOAD_RECORDS


def read_record_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                       max_files_per_trigger: int = 1) -> DataFrame:
    """Landed feed records as a stream (flat Parquet records or JSON pages)."""
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "json":
        pages = (reader.schema(LOAD_PAGE).option("mode", "FAILFAST")
                 .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").json(source))
        return page_records(pages)
    return reader.schema(LOAD_RECORDS).parquet(source)


def merge_batch(spark: SparkSession, batch: DataFrame, root: str, with_totals: bool, name: str) -> dict[str, int]:
    """Merge one micro-batch of raw records into the readings table under `root`.

    `name` is the same when the batch is replayed, and no other batch's. With `with_totals`, the hourly
    and daily totals of the days the batch touched are recomputed from the merged readings and upserted.
    """
    incoming = LT.batch_readings(batch)
    staged, counts = LT.upsert_into_readings(spark, f"{root}/readings", incoming, f"{root}/staging", name)
    if with_totals:
        LT.refresh_touched_days(spark, staged, f"{root}/totals", f"{root}/staging")
    return counts


def start_batches(stream: DataFrame, checkpoint: str, merge: Callable[[DataFrame, str], object],
                  available_now: bool = True) -> StreamingQuery:
    """Hand each micro-batch to `merge`, with a name that a replay of the batch has too, and no other batch.

    `available_now` processes what has landed, in several micro-batches, then stops; without it
    the query polls every minute.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        # The query's id is kept in the checkpoint, so a new checkpoint never meets an old batch's name.
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        if not query:
            raise RuntimeError("the batch does not tell which stream it belongs to")
        merge(batch, f"{query}-{batch_id}")

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_load_stream(spark: SparkSession, source: str, root: str, checkpoint: str,
                      with_totals: bool = False, fmt: str = "parquet",
                      max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps `root/readings` (and optionally `root/totals`) current."""
    return start_batches(
        read_record_stream(spark, source, fmt, max_files_per_trigger), checkpoint,
        lambda batch, name: merge_batch(batch.sparkSession, batch, root, with_totals, name), available_now)


def start_page_stream(spark: SparkSession, source: str, root: str, checkpoint: str,
                      max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the stream that merges landed feed pages into `root/readings` and lists unreadable ones in
    `root/rejected_pages`."""
    pages = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).schema(LOAD_PAGES).parquet(source)
    return start_batches(pages, checkpoint, lambda batch, name: LT.merge_feed_pages(batch, root, name), available_now)


def read_stream_readings(spark: SparkSession, root: str) -> DataFrame:
    return LT.read_readings(spark, f"{root}/readings")


def read_stream_daily(spark: SparkSession, root: str) -> DataFrame:
    return LT.read_daily_load(spark, f"{root}/totals")
