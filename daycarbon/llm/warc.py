"""Web archives (WARC 1.1): one gzip member per record, written and read back in sequence.

A page whose payload equals that of a page with a smaller id is written as a revisit of it, without the
payload. Reading checks the framing and digests of every record.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daycarbon.llm.tables import file_per_task, file_system, read, stored
from daycarbon.session import new_run_folder

#: A new archive begins once one has this many bytes, which bounds what a reading task has to redo.
ARCHIVE_BYTES = 256 << 20
CHUNK = 1 << 18
DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
          "payload_digest string, payload string")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str) -> int | None:
    number = record_id.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """One archive record as a gzip member."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _record_id(page_id),
              "WARC-Date": DATE}
    if url is not None:
        # A line end inside a field would break the framing.
        fields["WARC-Target-URI"] = url.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A")
    if revisit:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": _record_id(refers_to)}
    fields |= {"WARC-Payload-Digest": f"sha1:{digest(payload)}", "WARC-Block-Digest": f"sha1:{digest(block)}",
               "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def members(stream: BinaryIO) -> Iterator[bytes]:
    """The contents of each gzip member of a stream, reading a chunk at a time."""
    rest = stream.read(CHUNK)
    while rest:
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            if not rest:
                raise ValueError("the archive ends inside a record")
            parts.append(unpacker.decompress(rest))
            rest = unpacker.unused_data or (b"" if unpacker.eof else stream.read(CHUNK))
        yield b"".join(parts)
        rest = rest or stream.read(CHUNK)


def parse(member: bytes) -> dict:
    """A record's columns; ValueError if its framing or a digest is wrong."""
    head, _, body = member.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    size = int(fields["Content-Length"])
    block = body[:size]
    if version != "WARC/1.1" or len(block) != size or body[size:] != b"\r\n\r\n":
        raise ValueError(f"record {fields.get('WARC-Record-ID')} is framed wrongly")
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    claimed = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if f"sha1:{digest(block)}" != fields["WARC-Block-Digest"] or not revisit and digest(payload) != claimed:
        raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
    url = fields.get("WARC-Target-URI")
    return {"page_id": _page_id(fields["WARC-Record-ID"]),
            "url": url and url.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%"),
            "record_type": fields["WARC-Type"],
            "refers_to": _page_id(fields["WARC-Refers-To"]) if revisit else None,
            "payload_bytes": int(http.decode().rsplit("Content-Length: ", 1)[1]), "payload_digest": claimed,
            "payload": None if revisit else payload.decode()}


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of `pages` (page_id, url, html) to archives in `folder`; returns their paths.

    A NULL html has an empty payload. Of equal payloads the smallest page_id holds the response; rows that
    repeat this id are responses too. A NULL page_id comes after all others. Each attempt of a task writes
    files of its own, and only those of finished tasks are in the result, so a lost executor leaves no
    half-written archive behind in it. An empty table gives no archive.
    """
    source = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")) \
        .withColumn("payload", F.sha1(F.encode("html", "UTF-8")))
    first = source.groupBy("payload").agg(F.min("page_id").alias("first_id"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = file_system(folder)
        system.create_dir(base, recursive=True)
        paths, out = [], None
        for batch in batches:
            for page_id, url, html, first_id in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    paths.append(f"{uuid.uuid4().hex}.warc.gz")
                    out = system.open_output_stream(f"{base}/{paths[-1]}", compression=None)
                out.write(record(page_id, url, html.encode(), first_id, page_id != first_id))
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{p}" for p in paths], pa.string())], ["path"])

    return stored(source.join(first, "payload").select("page_id", "url", "html", "first_id")
                  .mapInArrow(write, "path string"), "archive-paths")


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives at `path`, checked. A revisit has no payload of its own (NULL)."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("payload", pa.string())])

    def parse_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, place = file_system(path)
                with system.open_input_stream(place, compression=None) as stream:
                    rows, size = [], 0
                    for member in members(stream):
                        rows.append(parse(member))
                        size += len(member)
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return file_per_task(archives).mapInArrow(parse_all, RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all `pages` and read the records back."""
    archives = write_archives(read(spark, folder, "pages"), new_run_folder(spark, "archives"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
