"""Laws of the operators on generated inputs."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from daycarbon.operators import inventory as I
from daycarbon.operators import load as L
from daycarbon.operators import rebalance as R

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
ratio = st.floats(min_value=0.01, max_value=5.0, allow_nan=False)


@SETTINGS
@given(heat=ratio, cool=ratio, others=st.lists(ratio, min_size=1, max_size=4),
       hdd=st.floats(0, 20), cdd=st.floats(0, 10), base_hdd=st.floats(0.5, 10), base_cdd=st.floats(0.5, 5))
def test_rebalancing_keeps_the_sum_when_others_exist(spark, heat, cool, others, hdd, cdd, base_hdd, base_cdd):
    rows = [(1, 0, 8, heat), (1, 21, 8, cool)] + [(1, 100 + i, 8, r) for i, r in enumerate(others)]
    ratios = spark.createDataFrame(rows, "zone_id bigint, usage_id bigint, energy_id bigint, ratio double")
    weather = spark.createDataFrame([(1, dt.date(2024, 1, 1), 10.0, hdd, cdd)],
                                    "zone_id bigint, date date, temperature double, hdd double, cdd double")
    base = spark.createDataFrame([(1, base_hdd, base_cdd)], "zone_id bigint, base_hdd double, base_cdd double")
    out = R.rebalance_ratios(ratios, weather, base, "zone_id", (0.1, 0.1)).collect()
    assert sum(r["corrected_ratio"] for r in out) == pytest.approx(sum(r["ratio"] for r in out), rel=1e-9)


inventory_rows = st.lists(st.tuples(st.sampled_from([4001, 6001, 13001, 30001]), st.sampled_from([2020, 2021, 2022]),
                                    st.sampled_from([0, 1, 21, 34, 35]), st.sampled_from([1, 8]),
                                    st.floats(0, 1000, allow_nan=False)), min_size=1, max_size=30)


@SETTINGS
@given(rows=inventory_rows)
def test_shares_sum_to_one_and_carve_keeps_totals(spark, rows):
    full = [(a, y, 3, u, e, 131, 1, 1, v) for a, y, u, e, v in rows]
    inv = spark.createDataFrame(full, "area_id bigint, year int, sector_id bigint, usage_id bigint, energy_id bigint, "
                                      "pollutant_id bigint, unit_id int, scope2_flag int, value double")
    shares = I.consumption_shares(inv, 2022).collect()
    total = sum(r["consumption_mwh"] for r in shares)
    if shares and total > 0:
        assert sum(r["share"] for r in shares) == pytest.approx(1.0)
    carved = I.cooling_carve(inv).collect()
    in_region = sum(v for a, y, u, e, v in rows if a // 1000 != 30)
    assert sum(r["consumption_mwh"] for r in carved) == pytest.approx(in_region, abs=1e-6)


@SETTINGS
@given(values=st.lists(st.tuples(st.integers(0, 5), st.integers(0, 3), st.integers(1, 200)), min_size=1, max_size=20))
def test_upsert_is_idempotent(spark, values):
    t0 = dt.datetime(2024, 1, 1)
    rows = [("z", t0 + dt.timedelta(minutes=15 * k), v) for k, _, v in values]
    df = spark.createDataFrame(rows, "zone_name string, ts timestamp_ntz, load_mw int").dropDuplicates(["zone_name", "ts"])
    once = L.upsert_readings(df.limit(0), df)
    twice = L.upsert_readings(once.select("zone_name", "ts", "load_mw"), df)
    assert {r["action"] for r in twice.collect()} == {"keep"}
    assert sorted(tuple(r) for r in twice.select("zone_name", "ts", "load_mw").collect()) == \
        sorted(tuple(r) for r in df.collect())
