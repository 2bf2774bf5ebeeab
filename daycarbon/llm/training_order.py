"""Write token sequences in training order, as binary shards of fixed-size records.

Documents are joined into sequences of equal length. A keyed permutation gives each sequence its slot in the
training order, so a trainer reads shards from front to back. As every record has the same size, the slot
alone tells the shard and byte at which a stopped run resumes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daycarbon.llm.permutation import permuted
from daycarbon.llm.tables import file_per_task, file_system, read, stored
from daycarbon.llm.tokens import binary_rows, slices, tokenizer, vocabulary
from daycarbon.session import new_run_folder

SEQUENCE = 2048
SHARD_SEQUENCES = 8192
END = 2
VOCABULARY = "word_bpe_49k.json"
ID_BYTES = 2


def _sequences(path: str, length: int, end: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        ids, starts, docs = np.zeros(0, np.uint16), np.zeros(0, np.int64), np.zeros(0, object)

        def rows(count: int) -> pa.RecordBatch:
            edges = np.arange(count + 1) * length
            first = np.searchsorted(starts, edges[:-1], "right") - 1
            last = np.searchsorted(starts, edges[1:], "left")
            held = last - first
            ends = np.cumsum(held)
            chosen = np.repeat(first - ends + held, held) + np.arange(ends[-1])
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(count, part)), pa.array(number + np.arange(count)),
                 pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), pa.array(docs[chosen], pa.int64())),
                 binary_rows(ids[:count * length], edges)], ["part", "number", "doc_ids", "tokens"])

        for batch in slices(batches, limit=4 << 20):
            new, at = tokenizer(path).encode(batch.column("text"), end)
            starts = np.concatenate([starts, at[:-1] + len(ids)])
            docs = np.concatenate([docs, np.array(batch.column("doc_id").to_pylist(), object)])
            ids = np.concatenate([ids, new.astype("<u2")])
            count = len(ids) // length
            if count:
                yield rows(count)
                number += count
                rest = max(0, int(np.searchsorted(starts, count * length, "right")) - 1)
                ids, starts, docs = ids[count * length:], starts[rest:] - count * length, docs[rest:]
                if not len(ids):
                    starts, docs = starts[:0], docs[:0]
        if len(ids):
            ids = np.concatenate([ids, np.full(length - len(ids), end, "<u2")])
            yield rows(1)
    return cut


def training_sequences(docs: DataFrame, vocabulary_path: str, length: int = SEQUENCE, key: int = 1,
                       shard_sequences: int = SHARD_SEQUENCES, end: int = END) -> DataFrame:
    """All tokens of `docs` (doc_id, text) in sequences of `length`, each with its place in training order.

    Returns slot, shard, position (in the shard), doc_ids (documents with tokens in it) and tokens (16-bit
    little-endian). Every document ends with the token `end`, also one that is NULL or empty; the last
    sequence of each task is filled up with it. An empty table gives no sequence.
    """
    cut = stored(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
                 .mapInArrow(_sequences(vocabulary_path, length, end),
                             "part bigint, number bigint, doc_ids array<bigint>, tokens binary"),
                 "token-sequences", "zstd")
    # One row per task: a running sum over these numbers all sequences without gaps. Stored, the table has a
    # known size, so Spark joins it without a shuffle of the tokens.
    before = stored(cut.groupBy("part").agg(F.count("*").alias("rows")).withColumn(
        "before", F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).select("part", "before"), "sequence-starts")
    return cut.join(before, "part") \
        .withColumn("slot", permuted(F.col("before") + F.col("number"), cut.count(), key)) \
        .select("slot", F.floor(F.col("slot") / shard_sequences).cast("bigint").alias("shard"),
                (F.col("slot") % shard_sequences).alias("position"), "doc_ids", "tokens")


def write_shards(sequences: DataFrame, folder: str) -> DataFrame:
    """Write each shard's sequences in order to one file; returns shard, path and number of sequences.

    A file gets its name once it is complete. A task that runs again writes the same bytes under the same
    name, so lost executors leave no partial shard.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = file_system(folder)
        system.create_dir(base, recursive=True)
        done, shard, out, draft, count = [], None, None, "", 0

        def finish() -> None:
            if out is not None:
                out.close()
                system.move(draft, f"{base}/{shard:08d}.bin")
                done.append((shard, f"{folder}/{shard:08d}.bin", count))

        for batch in batches:
            for own, tokens in zip(batch.column("shard").to_pylist(), batch.column("tokens")):
                if own != shard:
                    finish()
                    shard, count, draft = own, 0, f"{base}/{uuid.uuid4().hex}.part"
                    out = system.open_output_stream(draft, compression=None)
                out.write(tokens.as_buffer())
                count += 1
        finish()
        columns = list(zip(*done)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()),
                                          pa.array(columns[2], pa.int64())], ["shard", "path", "sequences"])

    return stored(sequences.repartitionByRange("shard").sortWithinPartitions("slot").select("shard", "tokens")
                  .mapInArrow(write, "shard bigint, path string, sequences bigint"), "shard-paths")


def read_sequences(path: str, length: int = SEQUENCE, position: int = 0) -> Iterator[bytes]:
    """Sequences of a shard from `position` on."""
    system, place = file_system(path)
    stride = length * ID_BYTES
    with system.open_input_file(place) as file:
        file.seek(position * stride)
        while record := file.read(stride):
            if len(record) != stride:
                raise ValueError(f"{path} ends inside a sequence")
            yield record


def read_shards(shards: DataFrame, length: int = SEQUENCE) -> DataFrame:
    """(shard, position, tokens) of all sequences in the given shards."""
    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, path in zip(batch.column("shard").to_pylist(), batch.column("path").to_pylist()):
                rows, first = [], 0
                for record in read_sequences(path, length):
                    rows.append(record)
                    if len(rows) == 1000:
                        yield _records(shard, first, rows)
                        rows, first = [], first + len(rows)
                yield _records(shard, first, rows)

    return file_per_task(shards.select("shard", "path")) \
        .mapInArrow(load, "shard bigint, position bigint, tokens binary")


def _records(shard: int, first: int, rows: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([shard] * len(rows), pa.int64()), pa.array(range(first, first + len(rows)), pa.int64()),
         pa.array(rows, pa.binary())], ["shard", "position", "tokens"])


def ordered_training_shards(spark, folder: str) -> DataFrame:
    """Write the `documents` as training shards; returns what each slot of the written files holds."""
    sequences = training_sequences(read(spark, folder, "documents"), vocabulary(VOCABULARY))
    shards = write_shards(sequences, new_run_folder(spark, "training-shards"))
    # Stored first: a plan that starts from a few file names looks small enough to broadcast, and is not.
    written = stored(read_shards(shards).select("shard", "position", F.crc32("tokens").alias("ids_crc32")),
                     "written-sequences")
    return sequences.select("slot", "shard", "position", "doc_ids").join(written, ["shard", "position"], "left") \
        .select("slot", "shard", "position", "ids_crc32", "doc_ids")
