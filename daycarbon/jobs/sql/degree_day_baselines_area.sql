-- degree_day_baselines_area
WITH lat AS (
  SELECT max(year) AS l FROM emission_inventory
),
abr AS (
  SELECT area_id, temperature FROM station_readings WHERE area_id // 1000 IN (4, 5, 6, 13, 83, 84) AND year(ts) BETWEEN (SELECT l FROM lat) - 3 AND (SELECT l FROM lat)
),
abase AS (
  SELECT area_id, AVG(temperature) FILTER (WHERE temperature < 17) AS cold_mean, quantile_cont(temperature, 0.5) FILTER (WHERE temperature < 17) AS cold_median,
    AVG(temperature) FILTER (WHERE temperature > 21) AS hot_mean, quantile_cont(temperature, 0.5) FILTER (WHERE temperature > 21) AS hot_median,
    17 - quantile_cont(temperature, 0.5) FILTER (WHERE temperature < 17) AS base_hdd, GREATEST(quantile_cont(temperature, 0.5) FILTER (WHERE temperature > 21) - 21, 0.3) AS base_cdd
  FROM abr GROUP BY area_id HAVING count(*) FILTER (WHERE temperature < 17) > 0
)
SELECT * FROM abase
