"""Small hand-worked cases for each operator, with rows built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from daycarbon.operators import demand as D
from daycarbon.operators import emissions as E
from daycarbon.operators import inventory as I
from daycarbon.operators import load as L
from daycarbon.operators import rebalance as R
from daycarbon.operators import validation as V
from daycarbon.operators import weather as W


def ts(text):
    return dt.datetime.fromisoformat(text)


def test_freshest_forecast_and_daily_mean(spark):
    rows = [(1, ts("2024-01-01 00:00"), 10.0, 0), (1, ts("2024-01-01 01:00"), 14.0, 0),
            (1, ts("2024-01-01 02:00"), 30.0, 1), (1, ts("2024-01-01 03:00"), None, 0),
            (1, ts("2024-01-01 04:00"), 50.0, None),
            (2, ts("2024-01-02 00:00"), 17.0, 2), (3, ts("2024-01-03 00:00"), 21.0, 1),
            (4, ts("2024-01-04 00:00"), None, 0)]
    f = spark.createDataFrame(rows, "area_id bigint, ts timestamp_ntz, temperature double, horizon int")
    fresh = W.freshest_forecast(f)
    assert sorted(r["temperature"] or -1 for r in fresh.filter("area_id = 1").collect()) == [-1, 10.0, 14.0]
    daily = {r["area_id"]: r for r in W.daily_forecast_weather(f).collect()}
    assert daily[1]["temperature"] == 12.0 and daily[1]["hdd"] == 5.0 and daily[1]["cdd"] == 0.0
    assert daily[1]["weekday"] == "Lundi"
    assert (daily[2]["hdd"], daily[2]["cdd"]) == (0.0, 0.0)
    assert (daily[3]["hdd"], daily[3]["cdd"]) == (0.0, 0.0)
    assert daily[4]["temperature"] is None and (daily[4]["hdd"], daily[4]["cdd"]) == (0.0, 0.0)


def test_degree_day_baselines(spark):
    temps = [5.0, 10.0, 12.0, 16.0, 21.1, 21.3, None, 18.0]
    r = spark.createDataFrame([(13001, 1, t) for t in temps], "area_id bigint, zone_id bigint, temperature double")
    area = W.degree_day_baselines(r, "area_id", 0.3, require_hot=False).first()
    assert area["cold_mean"] == pytest.approx(10.75) and area["cold_median"] == pytest.approx(11.0)
    assert area["base_hdd"] == pytest.approx(6.0) and area["base_cdd"] == pytest.approx(0.3)
    zone = W.degree_day_baselines(r, "zone_id", None, require_hot=True).first()
    assert zone["base_cdd"] == pytest.approx(0.2)
    only_cold = spark.createDataFrame([(1, 1, 5.0)], "area_id bigint, zone_id bigint, temperature double")
    assert W.degree_day_baselines(only_cold, "area_id", 0.3, require_hot=False).first()["base_cdd"] == 0.3
    assert W.degree_day_baselines(only_cold, "zone_id", None, require_hot=True).count() == 0


def _decomposition(spark, clamp):
    days = [(dt.date(2024, 1, d), 1, t, dem) for d, (t, dem) in
            enumerate([(5.0, 100.0), (10.0, 40.5), (19.0, 42.0), (25.0, 60.0)], start=1)]
    demand = spark.createDataFrame(days, "date date, area_id bigint, temperature double, demand_mwh double")
    fixed = spark.createDataFrame([(1, 1, 8, 10.0)], "area_id bigint, usage_id bigint, energy_id bigint, daily_mwh double")
    mean_t = spark.createDataFrame([(1, 15.0)], "area_id bigint, temperature_mean double")
    base_load = spark.createDataFrame([(1, 40.0)], "area_id bigint, min_demand_mwh double")
    hw = D.hot_water_demand(demand, fixed, mean_t)
    return D.decompose_demand(hw, D.base_from_minimum(base_load, fixed), clamp=clamp), fixed


def test_decomposition(spark):
    out, _ = _decomposition(spark, clamp=False)
    got = {r["temperature"]: r for r in out.collect()}
    expected = {5.0: (12.8, 57.2, 0.0), 10.0: (11.4, -0.9, 0.0), 19.0: (8.88, 0.0, 0.0), 25.0: (7.2, 0.0, 22.8)}
    for t, (hw, heat, cool) in expected.items():
        assert got[t]["base_mwh"] == pytest.approx(30.0)
        assert got[t]["hot_water_mwh"] == pytest.approx(hw)
        assert got[t]["heating_mwh"] == pytest.approx(heat, abs=1e-9)
        assert got[t]["cooling_mwh"] == pytest.approx(cool, abs=1e-9)
    clamped, _ = _decomposition(spark, clamp=True)
    assert {r["temperature"]: r["heating_mwh"] for r in clamped.collect()}[10.0] == 0.0


def test_allocation_and_emissions(spark):
    decomposed, _ = _decomposition(spark, clamp=False)
    first_day = decomposed.filter(F.col("temperature") == 5.0)
    ratios = spark.createDataFrame([(1, 0, 8, 1.0), (1, 0, 1, 2.0), (1, 1, 8, 1.0), (1, 34, 8, 1.0)],
                                   "area_id bigint, usage_id bigint, energy_id bigint, ratio double")
    fixed = spark.createDataFrame([(1, 0, 8, 0.0), (1, 0, 1, 0.0), (1, 1, 8, 10.0), (1, 34, 8, 20.0)],
                                  "area_id bigint, usage_id bigint, energy_id bigint, daily_mwh double")
    labels = spark.createDataFrame([(0, "Chauffage"), (1, "Eau chaude sanitaire"), (21, "Climatisation"),
                                    (34, "Specifique")], "usage_id bigint, usage_name string")
    out = D.allocate_consumption(first_day, D.allocation_profile(ratios, fixed, labels))
    got = {(r["usage_id"], r["energy_id"]): r["consumption_mwh"] for r in out.collect()}
    assert got[(0, 8)] == pytest.approx(57.2) and got[(0, 1)] == pytest.approx(114.4)
    assert got[(1, 8)] == pytest.approx(12.8) and got[(34, 8)] == pytest.approx(18.4126)
    assert got[(21, 8)] == 0.0
    factors = spark.createDataFrame([(1, 38, 0, 1, 0.25)],
                                    "area_id bigint, pollutant_id bigint, usage_id bigint, energy_id bigint, factor double")
    em = E.compute_emissions(out, factors)
    assert em.first()["emission_kg"] == pytest.approx(28.6)


def test_rebalancing_keeps_totals(spark):
    ratios = spark.createDataFrame([(1, 0, 8, 0.4), (1, 21, 8, 0.1), (1, 34, 8, 0.3), (1, 35, 8, 0.2)],
                                   "zone_id bigint, usage_id bigint, energy_id bigint, ratio double")
    weather = spark.createDataFrame([(1, dt.date(2024, 1, d), 10.0, hdd, 0.0) for d, hdd in ((1, 0.0), (2, 6.0), (3, 12.0))],
                                    "zone_id bigint, date date, temperature double, hdd double, cdd double")
    base = spark.createDataFrame([(1, 4.0, 2.0)], "zone_id bigint, base_hdd double, base_cdd double")
    out = R.rebalance_ratios(ratios, weather, base, "zone_id", (0.1, 0.1))
    got = {(r["date"].day, r["usage_id"]): r["corrected_ratio"] for r in out.collect()}
    expected = {1: (0.0, 0.0, 0.6, 0.4), 2: (0.6, 0.0, 0.24, 0.16), 3: (0.76, 0.0, 0.144, 0.096)}
    for day, values in expected.items():
        for usage, value in zip((0, 21, 34, 35), values):
            assert got[(day, usage)] == pytest.approx(value, abs=1e-12)
    checks = V.check_ratio_conservation(out).collect()
    assert all(r["ok"] for r in checks)


def test_rebalancing_keeps_ratios_of_classes_without_heating_or_cooling(spark):
    ratios = spark.createDataFrame([(1, 0, 8, 0.5), (1, 34, 8, 0.5), (1, 3, 2, 0.3), (1, 5, 2, 0.1)],
                                   "zone_id bigint, usage_id bigint, energy_id bigint, ratio double")
    weather = spark.createDataFrame([(1, dt.date(2024, 1, 1), 10.0, 6.0, 0.0)],
                                    "zone_id bigint, date date, temperature double, hdd double, cdd double")
    base = spark.createDataFrame([(1, 4.0, 2.0)], "zone_id bigint, base_hdd double, base_cdd double")
    out = R.rebalance_ratios(ratios, weather, base, "zone_id", (0.1, 0.1))
    got = {(r["usage_id"], r["energy_id"]): r["corrected_ratio"] for r in out.collect()}
    assert got[(3, 2)] == pytest.approx(0.3) and got[(5, 2)] == pytest.approx(0.1)
    assert all(r["ok"] for r in V.check_ratio_conservation(out).collect())


def test_factors_and_zone_factors(spark):
    inv = spark.createDataFrame(
        [(6001, 2022, 3, 0, 8, 38, 2, 1, 10.0), (6001, 2022, 3, 0, 8, 131, 1, 1, 5.0),
         (6002, 2022, 3, 0, 8, 38, 2, 1, 30.0), (6002, 2022, 3, 0, 8, 131, 1, 1, 45.0),
         (6003, 2022, 3, 0, 8, 38, 2, 1, 7.0), (6003, 2022, 3, 0, 8, 131, 1, 1, 0.0),
         (6004, 2022, 3, 0, 8, 38, 2, 1, 7.0)],
        "area_id bigint, year int, sector_id bigint, usage_id bigint, energy_id bigint, pollutant_id bigint, "
        "unit_id int, scope2_flag int, value double")
    labels = spark.createDataFrame([(38, "PM10"), (131, "conso")], "pollutant_id bigint, pollutant_name string")
    f = I.emission_factors(inv, 2022, labels)
    got = {(r["area_id"], r["pollutant_id"]): r["factor"] for r in f.collect()}
    assert got[(6001, 38)] == pytest.approx(2.0) and got[(6002, 38)] == pytest.approx(2 / 3)
    assert got[(6003, 38)] is None and (6004, 38) not in got
    assert got[(6001, 131)] == pytest.approx(1.0)
    members = spark.createDataFrame([(6001, 6100), (6002, 6100), (6002, 6100)], "area_id bigint, zone_id bigint")
    z = I.zone_emission_factors(f, members).filter("pollutant_id = 38").first()
    assert z["factor"] == pytest.approx(0.8)


def test_daily_load_gaps(spark):
    day = dt.datetime(2024, 1, 1)
    slots = [day + dt.timedelta(minutes=15 * i) for i in range(96)]
    kept = [s for s in slots if not (s.hour == 5 and s.minute > 0)]
    assert len(kept) == 93
    readings = spark.createDataFrame([("Z Azur", s, 101) for s in kept], "zone_name string, ts timestamp_ntz, load_mw int")
    readings = readings.withColumn("date", F.to_date("ts"))
    daily = L.daily_load_from_hourly(L.hourly_load(readings)).first()
    assert daily["energy_mwh"] == 2424 and daily["missing_pct"] == 0.0 and daily["zone_id"] == 6100
    records = spark.createDataFrame(
        [(day, s.strftime("%Y-%m-%d"), s.strftime("%H:%M"), s.isoformat(), "Z Azur", "1", 101.0) for s in kept],
        "fetched_at timestamp_ntz, date_text string, time_text string, slot_text string, zone_label string, "
        "group_code string, load_mw double")
    from_readings = L.daily_load_from_readings(records).first()
    assert from_readings["energy_mwh"] == 2348
    assert from_readings["missing_pct"] == 3.12  # 3.125 rounded half to even
    completeness = L.load_completeness(readings).first()
    assert completeness["missing_pct"] == 3.13  # 3.125 rounded half away from zero


def test_upsert_marks_and_replays(spark):
    schema = "zone_name string, ts timestamp_ntz, load_mw int"
    t0 = dt.datetime(2024, 1, 1)
    current = spark.createDataFrame([("z", t0, 100), ("z", t0 + dt.timedelta(minutes=15), 110)], schema)
    incoming = spark.createDataFrame([("z", t0, 100), ("z", t0 + dt.timedelta(minutes=15), 115),
                                      ("z", t0 + dt.timedelta(minutes=30), 120)], schema)
    merged = L.upsert_readings(current, incoming)
    got = sorted((r["ts"].minute, r["load_mw"], r["action"]) for r in merged.collect())
    assert got == [(0, 100, "keep"), (15, 115, "update"), (30, 120, "insert")]
    again = L.upsert_readings(merged.select("zone_name", "ts", "load_mw"), incoming)
    assert {r["action"] for r in again.collect()} == {"keep"}


def test_metrics_and_bias(spark):
    cmp = spark.createDataFrame([(1, 10.0, 12.0), (1, 20.0, 16.0), (2, 30.0, None)],
                                "area_id bigint, model_total double, inventory_total double")
    m = V.error_metrics(cmp).first()
    assert m["rmse"] == pytest.approx(math.sqrt(10)) and m["mae"] == pytest.approx(3.0)
    assert (m["n_matched"], m["n_rows"]) == (2, 3)
    total = cmp.agg(F.sum("model_total"), F.sum("inventory_total")).first()
    assert total[0] / total[1] == pytest.approx(60 / 28)
    bias = V.total_bias(cmp).collect()
    assert bias[0]["area_id"] == 2 and bias[0]["ratio"] is None


def test_cooling_carve_keeps_totals(spark):
    inv = spark.createDataFrame(
        [(6001, 2020, 3, 34, 8, 131, 1, 1, 100.0), (6001, 2020, 3, 34, 1, 131, 1, 1, 50.0),
         (6001, 2020, 3, 21, 8, 131, 1, 1, 5.0), (6001, 2020, 3, 0, 8, 131, 1, 1, 7.0)],
        "area_id bigint, year int, sector_id bigint, usage_id bigint, energy_id bigint, pollutant_id bigint, "
        "unit_id int, scope2_flag int, value double")
    out = I.cooling_carve(inv).collect()
    assert sum(r["consumption_mwh"] for r in out) == pytest.approx(162.0)
    cooling = sorted(r["consumption_mwh"] for r in out if r["usage_id"] == 21)
    assert cooling == pytest.approx([5.0, 150 * 0.07937])


def test_foreign_and_primary_keys(spark):
    df = spark.createDataFrame([(1, 3, 99), (2, 3, 99), (3, 4, 0), (None, 3, 0)], "area_id bigint, sector_id bigint, usage_id bigint")
    sectors = spark.createDataFrame([(3,)], "sector_id bigint")
    usages = spark.createDataFrame([(0,)], "usage_id bigint")
    fk = sorted((r["column_name"], r["code"], r["n_rows"]) for r in
                V.check_foreign_keys(df, {"sector_id": sectors, "usage_id": usages}).collect())
    assert fk == [("sector_id", 4, 1), ("usage_id", 99, 2)]
    pk = V.check_primary_key(df.unionByName(df.filter("area_id = 1")), ["area_id"]).collect()
    assert sorted(((r["area_id"] or 0), r["n_rows"]) for r in pk) == [(0, 1), (1, 2)]
