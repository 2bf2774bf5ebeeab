-- inventory_cooling_carve
WITH inv AS (
  SELECT * FROM emission_inventory WHERE scope2_flag = 1 AND area_id // 1000 IN (4, 5, 6, 13, 83, 84)
),
cb AS (
  SELECT area_id, year, usage_id, energy_id, SUM(value) AS v FROM inv WHERE pollutant_id = 131 AND sector_id = 3 GROUP BY ALL
),
carve AS (
  SELECT area_id, year, usage_id, energy_id, CASE WHEN usage_id = 34 THEN v * 0.92063 ELSE v END AS consumption_mwh FROM cb
  UNION ALL
  SELECT area_id, year, 21, 8, SUM(v) * 0.07937 FROM cb WHERE usage_id = 34 GROUP BY area_id, year
)
SELECT * FROM carve
