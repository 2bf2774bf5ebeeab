-- freshest_forecast
WITH fmin AS (
  SELECT area_id, CAST(ts AS DATE) AS d, MIN(horizon) AS h FROM forecast_readings WHERE horizon IS NOT NULL GROUP BY ALL
),
fresh AS (
  SELECT f.area_id, f.ts, f.temperature, f.horizon FROM forecast_readings f
  JOIN fmin m ON f.area_id = m.area_id AND CAST(f.ts AS DATE) = m.d AND f.horizon = m.h
)
SELECT * FROM fresh
