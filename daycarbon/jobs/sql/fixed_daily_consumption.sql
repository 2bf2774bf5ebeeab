-- fixed_daily_consumption
WITH lat AS (
  SELECT max(year) AS l FROM emission_inventory
),
inv AS (
  SELECT * FROM emission_inventory WHERE scope2_flag = 1 AND area_id // 1000 IN (4, 5, 6, 13, 83, 84)
),
fixed AS (
  SELECT area_id, usage_id, energy_id, SUM(value) / 1461.0 AS daily_mwh FROM inv
  WHERE pollutant_id = 131 AND sector_id = 3 AND year BETWEEN (SELECT l FROM lat) - 3 AND (SELECT l FROM lat) AND usage_id IN (SELECT usage_id FROM usage_labels) AND energy_id IN (SELECT energy_id FROM energy_labels)
  GROUP BY ALL
)
SELECT * FROM fixed
