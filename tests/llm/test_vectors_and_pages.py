"""Near-duplicate embeddings against comparing all pairs, and archives read back."""

import io
import math

import numpy as np
import pyarrow as pa
import pytest

from daycarbon.llm import similar_vectors, warc
from daycarbon.llm.tables import arrow_path


def test_similar_vectors_equal_comparing_all_pairs(spark):
    random = np.random.default_rng(1)
    centres = random.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + random.normal(size=16) * 0.1).tolist()) for i in range(400)]
    rows += [(400, rows[5][1]), (400, rows[5][1]), (401, None), (402, [0.0] * 16), (403, [math.nan] + [1.0] * 15),
             (404, [None] + [1.0] * 15), (405, [1.0]), (406, [])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = similar_vectors.similar_vector_groups(table).collect()
    good = np.array([i for i, (_, v) in enumerate(rows) if i < 402])
    units = np.array([rows[i][1] for i in good])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    links = units @ units.T >= 0.9
    want = sorted((rows[i][0], int(links[k].sum()) - 1) for k, i in enumerate(good)) + [(i, 0) for i in range(401, 407)]
    found = sorted((r["id"], r["n_links"]) for r in got)
    assert len(found) == len(want)
    assert sum(a == b for a, b in zip(found, want)) >= 0.99 * len(want)
    assert similar_vectors.similar_vector_groups(table.limit(0)).count() == 0


def test_each_length_is_compared_by_itself(spark):
    rows = [(9, [1.0, 2.0, 3.0]), (4, [1.0, 2.0, 3.0]), (5, [2.0, 4.0, 6.1]), (6, [3.0, -1.0, 0.0]), (1, [2.0]), (3, [5.0]),
            (2, [-1.0]), (7, [2.0, 0.0]), (8, None)]
    got = similar_vectors.similar_vector_groups(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    assert sorted(map(tuple, got.collect())) == [(1, 1, 1), (2, 0, 2), (3, 1, 1), (4, 2, 4), (5, 2, 4), (6, 0, 6), (7, 0, 7),
                                                 (8, 0, 8), (9, 2, 4)]


def test_rare_partners_are_found(spark):
    """Few vectors have a partner, and that one is only just similar enough."""
    random = np.random.default_rng(2)
    rows = random.normal(size=(9000, 32))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    aside = random.normal(size=(60, 32))
    aside -= (aside * rows[:60]).sum(axis=1, keepdims=True) * rows[:60]
    rows[60:120] = 0.91 * rows[:60] + math.sqrt(1 - 0.91 ** 2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(len(rows)), "embedding": rows.tolist()}))
    got = similar_vectors.similar_vector_groups(table).where("n_links > 0").collect()
    assert {r["id"] for r in got} <= set(range(120)) and len(got) >= 118


def test_archives_round_trip(spark, tmp_path):
    # Made-up pages: equal payloads, an address with a line end, NULLs and an empty page.
    rows = [(1, "http://a/%\r\nX: y", "<p>é</p>\r\n\r\n"), (2, None, "<p>é</p>\r\n\r\n"), (3, "u", None), (4, "u", ""),
            (None, "v", "z" * 700_000)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    back = {r["page_id"]: r for r in warc.read_archives(warc.write_archives(pages, str(tmp_path / "w"))).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in back.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("revisit", 3), None: ("response", None)}
    assert (back[1]["url"], back[1]["payload"], back[2]["payload_bytes"]) == (rows[0][1], rows[0][2], 13)
    assert back[None]["payload"] == rows[4][2]
    assert warc.read_archives(warc.write_archives(pages.limit(0), str(tmp_path / "none"))).count() == 0


def test_damaged_records_are_refused():
    whole = warc.record(1, "u", b"payload", None, False)
    (member,) = warc.members(io.BytesIO(whole))
    assert warc.parse(member)["payload"] == "payload"
    with pytest.raises(ValueError, match="digest"):
        warc.parse(member.replace(b"payload\r\n", b"Payload\r\n"))
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.members(io.BytesIO(whole[:-9])))


def test_digests_are_base32_sha1():
    assert warc.digest(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


@pytest.mark.parametrize("path, name", [("s3a://bucket/a", "s3://bucket/a"), ("dbfs:/tmp/a", "/dbfs/tmp/a"),
                                        ("hdfs://host/a", "hdfs://host/a"), ("/shared/a", "/shared/a")])
def test_paths_as_arrow_names_them(path, name):
    assert arrow_path(path) == name
