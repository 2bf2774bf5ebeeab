-- consumption_shares
WITH lat AS (
  SELECT max(year) AS l FROM emission_inventory
),
inv AS (
  SELECT * FROM emission_inventory WHERE scope2_flag = 1 AND area_id // 1000 IN (4, 5, 6, 13, 83, 84)
),
shares AS (
  SELECT area_id, consumption_mwh, consumption_mwh / NULLIF(SUM(consumption_mwh) OVER (), 0) AS share
  FROM (SELECT area_id, SUM(value) AS consumption_mwh FROM inv
        WHERE pollutant_id = 131 AND energy_id = 8 AND sector_id = 3 AND year BETWEEN (SELECT l FROM lat) - 3 AND (SELECT l FROM lat)
        GROUP BY area_id) a
)
SELECT * FROM shares
