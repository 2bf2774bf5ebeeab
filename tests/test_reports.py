"""Reports on revisions, forecasts and the fit to the inventory, on worked cases and against plain SQL."""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from compare import compare
from daycarbon.operators import emissions as E
from daycarbon.operators import load as L
from daycarbon.operators import validation as V

DAY = dt.date(2024, 1, 2)


def test_revisions_of_a_day(spark):
    def fetched(day, slot, load, zone="M Azur"):
        return dt.datetime(2024, 1, day), "2024-01-02", slot, zone, load

    rows = [fetched(2, "a", 10.9), fetched(3, "a", 10.2), fetched(4, "a", 14.0), fetched(9, "a", 12.0), fetched(9, "a", 12.0),
            fetched(2, "b", None), fetched(5, "b", 7.0), fetched(6, "b", None), fetched(7, "b", 7.0),
            fetched(2, "c", 1.0, "M Calanques"), fetched(2, "d", None, "M Rade Varoise"), fetched(2, "e", 1.0, "Other")]
    records = spark.createDataFrame(rows, "fetched_at timestamp_ntz, date_text string, slot_text string, zone_label string, load_mw double")
    got = {r["zone_name"]: tuple(r)[2:] for r in L.revision_profile(records).collect()}
    assert got == {"M Azur": (6100, 2, 1, 2, 3.0, 4, 0.5, 7), "M Calanques": (13000, 1, 0, 0, None, None, 0.0, None)}


def test_forecast_errors_by_lead(spark):
    moment = dt.datetime(2024, 1, 2)
    rows = [(1, moment, 10.0, 0), (1, moment, 14.0, 0), (1, moment, 9.0, 3), (2, moment, 5.0, 3), (1, moment, None, 5),
            (1, moment, 99.0, None), (3, moment, 1.0, 0), (4, moment, 1.0, 0)]
    forecast = spark.createDataFrame(rows, "area_id bigint, ts timestamp_ntz, temperature double, horizon int")
    observed = spark.createDataFrame([(1, DAY, 11.0), (2, DAY, 8.0), (3, DAY, None), (4, DAY, 1.0)], "area_id bigint, date date, temperature double")
    shares = spark.createDataFrame([(1, 0.5), (2, 0.25), (3, 0.25)], "area_id bigint, share double")
    got = {r["horizon"]: tuple(r)[1:] for r in V.forecast_accuracy(forecast, observed, shares, 100 - F.col("temperature")).collect()}
    assert got[0] == pytest.approx((1, 1.0, 1.0, 1.0, 0.5, -0.5 / 44.5))
    assert got[3] == pytest.approx((2, -2.5, 2.5, 6.5 ** 0.5, 0.875, 1.75 / 67.5)) and len(got) == 2


def test_days_add_up_to_the_yearly_total(spark):
    use = "area_id bigint, year int, pollutant_id bigint, usage_id bigint, energy_id bigint, total double"
    totals = spark.createDataFrame([(1, 2024, 38, 0, 8, 30.0), (1, 2024, 131, 0, 8, 3.0), (1, 2024, 38, 1, 8, 366.0),
                                    (1, 2023, 38, 0, 8, 365.0)], use)
    days = [(DAY, 1, 0, 8, 1.0), (DAY, 1, 0, 8, 1.0), (dt.date(2024, 1, 3), 1, 0, 8, 4.0), (dt.date(2024, 1, 4), 1, 0, 8, None),
            (DAY, 1, 1, 8, 0.0), (DAY, 2, 0, 8, 5.0)]
    consumption = spark.createDataFrame(days, "date date, area_id bigint, usage_id bigint, energy_id bigint, consumption_mwh double")
    got = E.spread_over_days(totals, consumption)
    first = {(r["date"].day, r["pollutant_id"]): r["emission_kg"] for r in got.where("modelled").collect()}
    assert first == pytest.approx({(2, 38): 10, (3, 38): 20, (4, 38): 0, (2, 131): 1, (3, 131): 2, (4, 131): 0})
    rest = got.where("not modelled").groupBy(F.year("date").alias("y"), "usage_id").agg(F.count("*"), F.sum("emission_kg")).collect()
    assert sorted(map(tuple, rest)) == [(2023, 0, 365, 365.0), (2024, 1, 366, 366.0)]


def test_fit_at_every_level(spark):
    rows = [(a, y, u, e, m, i) for a, y, u, e, m, i in [
        (6001, 2020, 0, 8, 10.0, 12.0), (6001, 2020, 0, 1, 5.0, None), (6002, 2020, 0, 8, 0.0, 4.0), (6002, 2020, 1, 8, None, 3.0),
        (13001, 2020, 0, 8, 7.0, 0.0), (13001, 2021, 1, 8, 7.0, 7.5), (13002, 2021, 1, 8, None, None)]]
    names = "area_id bigint, year int, usage_id bigint, energy_id bigint, model_total double, inventory_total double"
    comparison = spark.createDataFrame(rows, names)
    con = duckdb.connect()
    con.register("c", comparison.toArrow())
    places = {"area": "area_id", "department": "area_id // 1000", "region": "NULL::BIGINT"}
    want = con.execute(" UNION ALL ".join(f"""
        SELECT year, '{level}' AS level, {place} AS place_id, {usage} AS usage_id, sum(model_total) AS model_total,
          sum(inventory_total) AS inventory_total, sum(model_total) / nullif(sum(inventory_total), 0) AS ratio,
          sqrt(avg((model_total - inventory_total) ** 2)) AS rmse, avg(abs(model_total - inventory_total)) AS mae,
          count(model_total - inventory_total) AS n_matched, count(*) AS n_rows FROM c GROUP BY ALL"""
        for level, place in places.items() for usage in ("usage_id", "NULL::BIGINT"))).df()
    assert compare(V.validation_report(comparison), want) == []


def test_electricity_without_factors_is_lost(spark):
    applied = spark.createDataFrame([(DAY, 1, 0, 8, 10, 6.0), (DAY, 1, 1, 8, 10, 4.0), (DAY, 1, 0, 1, 10, 9.0)],
                                    "date date, zone_id bigint, usage_id bigint, energy_id bigint, energy_mwh int, consumption_mwh double")
    factors = spark.createDataFrame([(1, 131, 0, 8), (1, 131, 1, 8), (1, 38, 0, 8), (1, 38, 0, 1)],
                                    "zone_id bigint, pollutant_id bigint, usage_id bigint, energy_id bigint")
    got = {r["pollutant_id"]: (r["input_mwh"], r["covered_mwh"], r["ok"]) for r in V.check_emission_balance(applied, factors, (131, 38, 3)).collect()}
    assert got == {131: (10.0, 10.0, True), 38: (10.0, 6.0, False), 3: (10.0, 0.0, False)}
