"""Table writers: replacement, comments, versions and partition merges."""

import datetime as dt
import json
import shutil

import pytest

from daycarbon.plans import load_tables as LT
from daycarbon.sources.pages import feed_readings, read_load_pages, split_feed_pages
from daycarbon.sources.sinks import publish_table, publish_versioned, read_versioned, table_comment


def test_publish_replaces_whole_and_keeps_comment(spark, tmp_path):
    target = str(tmp_path / "t")
    old = spark.createDataFrame([(1, 2020), (2, 2021), (3, 2022)], "a int, year int")
    new = spark.createDataFrame([(9, 2021)], "a int, year int")
    publish_table(old, target, partition_by=("year",), sort_by=("a",), comment="first", table_name="t_pub")
    back = publish_table(new, target, partition_by=("year",), sort_by=("a",), comment="second", table_name="t_pub")
    assert [tuple(r) for r in back.collect()] == [(9, 2021)]
    assert table_comment(spark, "t_pub") == "second"


def test_failed_version_leaves_previous_readable(spark, tmp_path):
    root = str(tmp_path / "export")
    publish_versioned(spark.createDataFrame([(1,)], "a int"), root)
    bad = spark.createDataFrame([(0,)], "a int").selectExpr("1 / a AS a")
    with pytest.raises(Exception):
        publish_versioned(bad, root)
    assert [r["a"] for r in read_versioned(spark, root).collect()] == [1]


def _records(rows):
    return rows


def test_partition_merge_touches_only_batch_days(spark, tmp_path):
    schema = ("fetched_at timestamp_ntz, date_text string, time_text string, slot_text string, zone_label string, "
              "group_code string, load_mw double, nature string, production_mw double, exchange_mw double")
    f1, f2 = dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 6)
    first = spark.createDataFrame([(f1, "2024-01-01", "00:00", "s1", "M Azur", "1", 10.0, "n", None, None),
                                   (f1, "2024-01-02", "00:00", "s2", "M Azur", "1", 20.0, "n", None, None)], schema)
    second = spark.createDataFrame([(f2, "2024-01-02", "00:00", "s2", "M Azur", "1", 25.0, "n", None, None),
                                    (f1, "2024-01-02", "00:00", "s2", "M Azur", "1", 21.0, "n", None, None)], schema)
    target, staging = str(tmp_path / "readings"), str(tmp_path / "staging")
    _, c1 = LT.upsert_into_readings(spark, target, LT.batch_readings(first), staging)
    _, c2 = LT.upsert_into_readings(spark, target, LT.batch_readings(second), staging)
    _, c3 = LT.upsert_into_readings(spark, target, LT.batch_readings(second), staging)
    late = spark.createDataFrame([(f1, "2024-01-02", "00:00", "s2", "M Azur", "1", 99.0, "n", None, None)], schema)
    _, c4 = LT.upsert_into_readings(spark, target, LT.batch_readings(late), staging)
    assert c1["insert"] == 2 and c2["update"] == 1 and c3["update"] == 0 and c4["update"] == 0
    got = sorted((r["date"].day, r["load_mw"]) for r in LT.read_readings(spark, target).collect())
    assert got == [(1, 10), (2, 25)]


def test_json_pages_fail_fast_on_a_bad_page(spark, tmp_path):
    good = {"results": [{"fetched_at": "2024-01-01T10:00:00", "date_text": "2024-01-01", "time_text": "00:00",
                         "slot_text": "2024-01-01T00:00:00+01:00", "zone_label": "M Azur", "group_code": "1",
                         "load_mw": 5.0, "nature": "n", "production_mw": None, "exchange_mw": None},
                        {"fetched_at": "2024-01-01T10:00:00", "date_text": "2024-01-01", "time_text": "00:00",
                         "slot_text": "2024-01-01T00:00:00+01:00", "zone_label": "Other", "group_code": "2",
                         "load_mw": 7.0, "nature": "n", "production_mw": None, "exchange_mw": None}]}
    pages = tmp_path / "pages"
    pages.mkdir()
    (pages / "p1.json").write_text(json.dumps(good) + "\n")
    rows = read_load_pages(spark, str(pages)).collect()
    assert [r["zone_label"] for r in rows] == ["M Azur"]
    # A truncated page, made up for this test.
    (pages / "p2.json").write_text('{"results": [{"fetched_at": "2024-01-01T1\n')
    with pytest.raises(Exception):
        read_load_pages(spark, str(pages)).collect()


def test_a_page_without_results_stops_the_job(spark, tmp_path):
    # An error answer, made up for this test.
    (tmp_path / "page.json").write_text('{"error_code": "TooManyRequests"}\n')
    with pytest.raises(Exception, match="no results"):
        read_load_pages(spark, str(tmp_path)).collect()


def test_feed_pages_give_the_latest_load_and_set_bad_pages_aside(spark):
    def page(load, instant="2023-10-29T02:00:00+01:00"):
        return json.dumps({"results": [{"code_insee_epci": "7", "libelle_metropole": "M Azur", "date": "2023-10-29",
                                        "heures": "02:00", "date_heure": instant, "consommation": load}]})

    # Pages made up for this test, among them broken ones.
    early, late = dt.datetime(2023, 10, 29, 5), dt.datetime(2023, 10, 29, 6)
    rows = [(1, early, page(9)), (2, late, page(5)), (3, late, page(8, "2023-10-29T02:00:00+02:00")),
            (4, late, page(3)[:-2]), (5, late, None), (6, late, '{"error": 1}'), (7, late, "<html>"), (2, late, page(5))]
    readable, bad = split_feed_pages(spark.createDataFrame(rows, "page_id bigint, fetched_at timestamp_ntz, body string"))
    assert sorted(r["page_id"] for r in bad.collect()) == [4, 5, 6, 7]
    (row,) = feed_readings(readable).collect()
    assert (row["load_mw"], row["group_code"], row["ts"]) == (5, 7, dt.datetime(2023, 10, 29, 2))


def test_an_empty_first_batch_leaves_a_table_that_later_batches_extend(spark, tmp_path):
    schema = "zone_name string, ts timestamp_ntz, date date, time string, group_code int, load_mw int, fetched_at timestamp_ntz"
    moment = dt.datetime(2024, 1, 1)
    row = ("M Azur", moment, moment.date(), "00:00", 1, 5, moment)
    target, staging = str(tmp_path / "readings"), str(tmp_path / "staging")
    LT.upsert_into_readings(spark, target, spark.createDataFrame([], schema), staging)
    assert LT.read_readings(spark, target).count() == 0
    with pytest.raises(Exception):
        LT.upsert_into_readings(spark, target, spark.createDataFrame([row, row[:5] + (6, moment)], schema), staging)
    assert LT.read_readings(spark, target).count() == 0
    _, counts = LT.upsert_into_readings(spark, target, spark.createDataFrame([row], schema), staging)
    assert counts["insert"] == 1 and LT.read_readings(spark, target).count() == 1


def test_a_replayed_batch_restores_days_that_a_crash_took_away(spark, tmp_path):
    schema = "zone_name string, ts timestamp_ntz, date date, time string, group_code int, load_mw int, fetched_at timestamp_ntz"

    def readings(*slots):
        return spark.createDataFrame([("M Azur", ts, ts.date(), f"{ts:%H:%M}", 1, load, ts) for ts, load in slots], schema)

    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 0, 15)
    target, staging = str(tmp_path / "readings"), str(tmp_path / "staging")
    LT.upsert_into_readings(spark, target, readings((early, 5)), staging, "stream-0")
    LT.upsert_into_readings(spark, target, readings((late, 6)), staging, "stream-1")
    # As after a crash between removing the day's old files and moving in the new ones.
    shutil.rmtree(tmp_path / "readings" / "date=2024-01-01")
    _, counts = LT.upsert_into_readings(spark, target, readings((late, 6)), staging, "stream-1")
    assert sorted(r["load_mw"] for r in LT.read_readings(spark, target).collect()) == [5, 6]
    assert counts == {"insert": 1, "update": 0, "keep": 1}


def test_newest_version_wins_and_older_pointers_remain(spark, tmp_path):
    root = str(tmp_path / "versions")
    first = publish_versioned(spark.createDataFrame([(1,)], "a int"), root)
    second = publish_versioned(spark.createDataFrame([(2,)], "a int"), root)
    assert first != second
    assert [r["a"] for r in read_versioned(spark, root).collect()] == [2]
    pointers = {r["version"] for r in spark.read.json(f"{root}/current").collect()}
    assert pointers == {first, second}
