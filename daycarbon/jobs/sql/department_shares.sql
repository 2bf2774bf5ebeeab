-- department_shares
WITH inv AS (
  SELECT * FROM emission_inventory WHERE scope2_flag = 1 AND area_id // 1000 IN (4, 5, 6, 13, 83, 84)
),
lat AS (
  SELECT max(year) AS l FROM emission_inventory
)
SELECT department, consumption_mwh, consumption_mwh / NULLIF(SUM(consumption_mwh) OVER (), 0) AS share
FROM (SELECT area_id // 1000 AS department, SUM(value) AS consumption_mwh FROM inv
      WHERE pollutant_id = 131 AND energy_id = 8 AND year = (SELECT l FROM lat) GROUP BY ALL) d
