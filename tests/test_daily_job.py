"""The daily job: versions under one target, key checks, one inventory scan, and forecasts in batches."""

from pathlib import Path

import pytest

from compare import compare_frames, spark_result
from daycarbon.jobs import demand
from daycarbon.operators import emissions as E
from daycarbon.plans import daily
from daycarbon.operators import weather as W
from daycarbon.plans.coefficients import read_coefficients, refresh_coefficients, summed_inventory
from daycarbon.plans.model import Model
from daycarbon.sources.sinks import published_versions, retired_versions
from daycarbon.sources.tables import Tables
from daycarbon.streaming.emission_stream import merge_forecasts, read_stream_export


@pytest.fixture(scope="module")
def small(spark, data_dir, tmp_path_factory):
    """Tables, and coefficients published from them."""
    tables = Tables(spark, str(data_dir / "sf0.001"))
    root = str(tmp_path_factory.mktemp("coefficients") / "tables")
    refresh_coefficients(Model(tables), root).collect()
    return tables, root


def test_a_failed_run_leaves_the_last_version(spark, small, tmp_path, monkeypatch):
    tables, coefficients = small
    target = str(tmp_path / "daily")
    rows = demand.daily_emissions(spark, tables.location, target, coefficients).count()
    demand.daily_emissions(spark, tables.location, target, coefficients)
    versions = [r["version"] for r in published_versions(spark, target).collect()]

    def fail(*_):
        raise RuntimeError("no dictionary")

    monkeypatch.setattr(E, "category_dictionary", fail)
    with pytest.raises(RuntimeError, match="no dictionary"):
        daily.run_daily_emissions(tables, coefficients, target)
    assert daily.read_daily(tables, target).count() == rows > 0
    assert len(versions) == 2 and {p.name for p in (Path(target) / "versions").iterdir()} == {Path(v).name for v in versions}
    assert [r["version"] for r in retired_versions(spark, target, keep=1).collect()] == versions[1:]


def test_a_missing_factor_is_reported(spark):
    profile = spark.createDataFrame([(1, 0, 8), (1, 1, 8), (2, 0, 8)], "area_id bigint, usage_id bigint, energy_id bigint")
    factors = spark.createDataFrame([(1, 0, 8, 38, 0.5), (1, 0, 8, 38, 0.6), (1, 1, 8, 38, None), (1, 1, 8, 131, 1.0),
                                     (1, 0, 8, 131, 1.0)],
                                    "area_id bigint, usage_id bigint, energy_id bigint, pollutant_id bigint, factor double")
    areas = spark.createDataFrame([(1,)], "area_id bigint")
    used = profile.join(areas, "area_id", "left_semi")
    got = E.count_factors(used, factors, (38, 131)).select("usage_id", "pollutant_id", "n_factors").collect()
    assert sorted(map(tuple, got)) == [(0, 38, 2), (1, 38, 0)]


def counted_inventory(tables):
    """The same tables, and the number of inventory rows read through them so far."""
    read = tables.spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    counted = Tables(tables.spark, tables.location)
    counted.inventory = tables.inventory.mapInArrow(count, tables.inventory.schema)
    return counted, read


def test_the_back_cast_reads_the_inventory_once(spark, small, monkeypatch):
    tables, _ = small
    counted, read = counted_inventory(tables)
    monkeypatch.setattr(demand, "model", lambda *_: Model(counted))
    assert not demand.backcast_emissions(spark, tables.location).isEmpty()
    assert read.value == tables.inventory.count()


def test_the_inventory_is_read_once(spark, small, tmp_path):
    tables, _ = small
    counted, read = counted_inventory(tables)
    refresh_coefficients(Model(counted), str(tmp_path / "coefficients")).collect()
    assert read.value == tables.inventory.count()
    _, latest = summed_inventory(tables, str(tmp_path / "sums"))
    assert latest == Model(tables).latest


def test_forecasts_in_batches_give_the_whole_export(spark, small, tmp_path):
    tables, coefficients = small
    forecast, root = tables.forecast_readings, str(tmp_path / "stream")
    # A later batch brings fresher forecasts of one area only, and is replayed.
    fresh = "area_id = 13050 and horizon <= 1"
    batches = [forecast.where(f"not ({fresh}) or horizon is null"), forecast.where(fresh)]
    for name in (0, 1, 1):
        merge_forecasts(batches[name], root, f"batch-{name}", tables, coefficients)
    want = spark_result(demand.export_emissions(spark, tables.location))
    assert compare_frames(spark_result(read_stream_export(spark, root)), want) == []


def test_several_tasks_write_the_export_of_a_batch(spark, small, tmp_path):
    tables, coefficients = small
    merge_forecasts(tables.forecast_readings, str(tmp_path), "batch", tables, coefficients)
    written = {(p.parent.name, p.name.split("-")[1]) for p in (tmp_path / "export").glob("area_id=*/part-*")}
    areas, tasks = ({w[i] for w in written} for i in (0, 1))
    assert len(areas) >= 8 and len(tasks) >= len(areas) // 4


def test_the_export_of_a_batch_comes_in_the_order_it_is_written_in(spark, small):
    tables, coefficients = small
    weather = W.daily_forecast_weather(tables.forecast_readings)
    export = daily.export_of_weather(weather, read_coefficients(spark, coefficients), tables, n_tasks=2)
    assert export.collect()
    # The plan as it ran. The writer sorts only what isn't in the order of the partitions.
    ran = export._jdf.queryExecution().executedPlan().executedPlan().plan()
    assert "area_id" in ran.outputOrdering().toString()


def test_repeated_cooling_rows_are_told_by_their_factors(spark):
    parts = "base_mwh double, temperature double, heating_mwh double, hot_water_mwh double, cooling_mwh double"
    days = spark.createDataFrame([(f"2024-07-0{i}", 13001, 1.0, 25.0, 0.0, 1.0, cooling)
                                  for i, cooling in enumerate([0.0, 2.0, -3.0, None], 1)], f"date string, area_id bigint, {parts}")
    profile = spark.createDataFrame([(13001, 21, 8, 0.5, 9.0, False), (13001, 21, 8, 1.0, None, True),
                                     (13001, 21, 1, 0.5, 9.0, False), (13001, 2, 8, 0.5, 9.0, False)],
                                    "area_id bigint, usage_id bigint, energy_id bigint, ratio double, daily_mwh double, added boolean")
    factors = spark.createDataFrame([(13001, 21, 8, 38, 0.7), (13001, 21, 8, 38, 0.5), (13001, 21, 8, 38, 0.5),
                                     (13001, 21, 8, 131, 1.0), (13001, 21, 1, 38, None), (13001, 21, 1, 38, 0.0),
                                     (13001, 21, 1, 38, 0.3), (13001, 2, 8, 38, 0.5), (13001, 2, 8, 38, 0.5)],
                                    "area_id bigint, usage_id bigint, energy_id bigint, pollutant_id bigint, factor double")
    labels = [spark.createDataFrame([(i, str(i)) for i in ids], f"{name}_id bigint, {name}_name string")
              for name, ids in (("usage", (2, 21)), ("energy", (1, 8)), ("pollutant", (38, 131)))]
    areas = spark.createDataFrame([(13001, "A", "1", "x"), (13001, "B", "1", "x")],
                                  "area_id bigint, area_name string, group_code string, group_name string")
    got, want = ([str(r) for r in E.export_emissions(E.emissions_from_profile(days, profile, factors, distinct=distinct),
                                                     areas, *labels, distinct=distinct).collect()]
                 for distinct in (True, False))
    assert sorted(got) == sorted(want) and len(set(got)) < len(got)
