"""Shape of the physical plans: pushed filters, pruned columns, no Python UDF, no cartesian product."""

from daycarbon.jobs import demand, inventory, weather


def plan_text(df):
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_mean_temperature_pushes_the_time_range_into_the_scan(spark, data_dir):
    plan = plan_text(weather.mean_temperature(spark, str(data_dir / "sf0.001")))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(ts" in plan
    assert "ReadSchema: struct<area_id:bigint,ts:timestamp_ntz,temperature:double>" in plan


def test_region_filter_reaches_the_scan_as_ranges(spark, data_dir):
    plan = plan_text(inventory.consumption_shares(spark, str(data_dir / "sf0.001")))
    assert "GreaterThanOrEqual(area_id,4000)" in plan and "LessThanOrEqual(area_id,6999)" in plan


def test_every_weather_scan_of_the_back_cast_has_a_time_range(spark, data_dir):
    plan = plan_text(demand.decompose_demand_clamped(spark, str(data_dir / "sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "temperature:double" in line]
    assert scans and all("GreaterThanOrEqual(ts" in s and "LessThan(ts" in s for s in scans)


def test_inventory_scan_reads_only_needed_columns(spark, data_dir):
    plan = plan_text(inventory.consumption_shares(spark, str(data_dir / "sf0.001")))
    assert "unit_id" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "EqualTo(pollutant_id,131)" in plan


def test_flagship_plan_has_no_python_udf_and_no_cartesian_product(spark, data_dir):
    df = demand.export_emissions(spark, str(data_dir / "sf0.001"))
    plan = plan_text(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_small_code_tables_are_broadcast_by_measured_size_without_hints(spark, data_dir):
    # The label joins carry no hint; Spark's size threshold alone picks the broadcast here.
    df = demand.export_emissions(spark, str(data_dir / "sf0.001"))
    assert "BroadcastHashJoin" in plan_text(df)
    assert "strategy=broadcast" not in df._jdf.queryExecution().analyzed().toString()
