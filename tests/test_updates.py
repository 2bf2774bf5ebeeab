"""The continuous series, inventory updates and gaps of the export, against the SQL of the tables they rest on."""

import pytest

from compare import SQL_DIR
from daycarbon.plans.recent import continuous_weather

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])

# One temperature per area and day of the window, observed before forecast.
SERIES_WEATHER = """
WITH o AS (SELECT area_id, CAST(ts AS DATE) AS date, AVG(temperature) AS t FROM raw_station_readings
           WHERE area_id // 1000 IN (4, 5, 6, 13, 83, 84) GROUP BY ALL),
f AS (SELECT area_id, date, AVG(temperature) AS t FROM (
        SELECT *, CAST(ts AS DATE) AS date, MIN(horizon) OVER (PARTITION BY area_id, CAST(ts AS DATE)) AS h
        FROM raw_forecast_readings WHERE horizon IS NOT NULL) x WHERE horizon = h GROUP BY ALL)
SELECT area_id, CAST(date AS TIMESTAMP) AS ts, COALESCE(o.t, f.t) AS temperature, 0 AS horizon, o.t IS NOT NULL AS observed
FROM o FULL JOIN f USING (area_id, date) WHERE date BETWEEN DATE '2023-07-01' AND DATE '2024-01-04'"""


def sql(name):
    return (SQL_DIR / f"{name}.sql").read_text()


def test_a_missing_observation_is_forecast(spark):
    schema = "area_id bigint, date string, temperature double"
    observed = spark.createDataFrame([(1, "d1", 5.0), (1, "d2", None), (1, "d3", None)], schema)
    forecast = spark.createDataFrame([(1, "d1", 6.0), (1, "d2", 7.0), (2, "d1", 8.0)], schema)
    got = sorted(map(tuple, continuous_weather(observed, forecast).collect()))
    assert got == [(1, "d1", 5.0, True), (1, "d2", 7.0, False), (1, "d3", None, False), (2, "d1", 8.0, False)]
