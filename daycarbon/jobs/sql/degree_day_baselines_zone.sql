-- degree_day_baselines_zone
WITH mem AS (
  SELECT DISTINCT area_id, zone_id FROM zone_membership
),
zbr AS (
  SELECT m.zone_id, s.temperature FROM station_readings s JOIN mem m USING (area_id)
  WHERE s.ts >= TIMESTAMP '2023-01-01 00:00:00' AND s.ts < TIMESTAMP '2024-01-01 00:00:00'
),
zbase AS (
  SELECT zone_id, AVG(temperature) FILTER (WHERE temperature < 17) AS cold_mean, quantile_cont(temperature, 0.5) FILTER (WHERE temperature < 17) AS cold_median,
    AVG(temperature) FILTER (WHERE temperature > 21) AS hot_mean, quantile_cont(temperature, 0.5) FILTER (WHERE temperature > 21) AS hot_median,
    17 - quantile_cont(temperature, 0.5) FILTER (WHERE temperature < 17) AS base_hdd, quantile_cont(temperature, 0.5) FILTER (WHERE temperature > 21) - 21 AS base_cdd
  FROM zbr GROUP BY zone_id HAVING count(*) FILTER (WHERE temperature < 17) > 0 AND count(*) FILTER (WHERE temperature > 21) > 0
)
SELECT * FROM zbase
