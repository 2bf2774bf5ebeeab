"""Landed feed pages: what counts as readable, and merging them in any order. All pages are made up."""

import datetime as dt
import itertools
import json

from daycarbon.plans import load_tables as LT
from daycarbon.sources.pages import feed_readings, split_feed_pages

PAGES = "page_id bigint, fetched_at timestamp_ntz, body string"
EARLY, LATE = dt.datetime(2023, 10, 29, 5), dt.datetime(2023, 10, 29, 6)


def entry(load, instant="2023-10-29T02:00:00+01:00", **other):
    return {"code_insee_epci": "7", "libelle_metropole": "M Azur", "date": "2023-10-29", "heures": "02:00",
            "date_heure": instant, "consommation": load} | other


def page(*entries):
    return json.dumps({"results": list(entries)})


def test_only_one_complete_json_text_is_readable(spark):
    bad = [page(entry(1)) + " x", page(entry(1)) + "]", page(entry(1)) + "}", page(entry(1)) + "," + page(entry(1)),
           page(entry(1))[:-1], "", " ", None, "[]", "{}", '{"results": 5}', '{"results": null}', "<html>"]
    good = [page(), "\n " + page(entry(1)) + " \n", '{"results": [5, null, {}], "total_count": 0}']
    rows = [(i, LATE, body) for i, body in enumerate(good + bad)]
    readable, unreadable = split_feed_pages(spark.createDataFrame(rows, PAGES))
    assert sorted(r["page_id"] for r in readable.collect()) == [0, 1, 2]
    assert unreadable.count() == len(bad)


def test_other_entries_do_not_spoil_a_page(spark):
    body = page(7, None, "text", [], entry(5.9), entry(6, heures="25:99"), entry(None, heures="03:00"), entry("x", heures="04:00"),
                entry(8, heures="05:00", code_insee_epci=12), entry(9, libelle_metropole="Other"), entry(9, date=None))
    got = feed_readings(spark.createDataFrame([(1, LATE, body)], PAGES)).collect()
    assert sorted((r["time"], r["load_mw"], r["group_code"]) for r in got) == [("02:00", 5, 7), ("05:00", 8, 12)]


def test_the_order_of_batches_does_not_matter(spark, tmp_path):
    summer = "2023-10-29T02:00:00+02:00"
    batches = [[(1, EARLY, page(entry(9)))], [(2, LATE, page(entry(5))), (3, LATE, "<html>")],
               [(4, LATE, page(entry(8, summer))), (3, LATE, "<html>")]]
    for k, order in enumerate(itertools.permutations(batches)):
        root = str(tmp_path / str(k))
        # The last batch is replayed, then the first pages land once more.
        for name, rows in ((0, order[0]), (1, order[1]), (2, order[2]), (2, order[2]), (3, order[0]))[:5 if k % 5 == 0 else 3]:
            LT.merge_feed_pages(spark.createDataFrame(rows, PAGES), root, f"batch-{name}")
        assert [r["load_mw"] for r in LT.read_readings(spark, f"{root}/readings").collect()] == [5]
        assert [r["page_id"] for r in LT.read_rejected_pages(spark, root).collect()] == [3]
