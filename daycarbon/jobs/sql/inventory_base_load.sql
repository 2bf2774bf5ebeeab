-- inventory_base_load
WITH inv AS (
  SELECT * FROM emission_inventory WHERE scope2_flag = 1 AND area_id // 1000 IN (4, 5, 6, 13, 83, 84)
),
lat AS (
  SELECT max(year) AS l FROM emission_inventory
),
ibase AS (
  SELECT area_id, SUM(value) / 1461.0 AS base_mwh FROM inv
  WHERE pollutant_id = 131 AND energy_id = 8 AND sector_id = 3 AND year BETWEEN (SELECT l FROM lat) - 3 AND (SELECT l FROM lat) AND usage_id NOT IN (0, 1, 21)
  GROUP BY area_id
)
SELECT * FROM ibase
