"""The coefficient refresh publishes tables equal to the queries of the same name."""

import pytest

from compare import compare_frames, spark_result
from daycarbon.jobs import _common, demand, inventory, weather
from daycarbon.plans.coefficients import COEFFICIENT_TABLES, read_coefficients, refresh_coefficients

QUERIES = {
    "usage_ratios": inventory.usage_ratios,
    "emission_factors": inventory.emission_factors,
    "residential_factors": inventory.residential_factors,
    "mean_temperature": weather.mean_temperature,
    "consumption_shares": inventory.consumption_shares,
    "historical_demand": demand.historical_demand,
    "fixed_daily_consumption": inventory.fixed_daily_consumption,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_published_coefficients_equal_their_queries(spark, data_dir, tmp_path, folder):
    location = str(data_dir / folder)
    counts = refresh_coefficients(_common.model(spark, location), str(tmp_path / "coefficients"))
    counts = {r["table_name"]: r["row_count"] for r in counts.collect()}
    assert set(counts) == set(COEFFICIENT_TABLES) == set(QUERIES)
    published = read_coefficients(spark, str(tmp_path / "coefficients"))
    for name, query in QUERIES.items():
        expected = spark_result(query(spark, location))
        got = spark_result(published[name].select(*expected.columns))
        assert counts[name] == len(expected), name
        assert compare_frames(got, expected) == [], name
