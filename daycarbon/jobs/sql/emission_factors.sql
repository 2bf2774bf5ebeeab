-- emission_factors
WITH lat AS (
  SELECT max(year) AS l FROM emission_inventory
),
inv AS (
  SELECT * FROM emission_inventory WHERE scope2_flag = 1 AND area_id // 1000 IN (4, 5, 6, 13, 83, 84)
),
fr AS (
  SELECT * FROM inv WHERE year = (SELECT l FROM lat)  AND pollutant_id IN (SELECT pollutant_id FROM pollutant_labels)
),
fk AS (
  SELECT area_id, pollutant_id, usage_id, energy_id, SUM(value) AS kg FROM fr GROUP BY ALL
),
fc AS (
  SELECT area_id, usage_id, energy_id, SUM(value) AS mwh FROM fr WHERE pollutant_id = 131 GROUP BY ALL
),
factors AS (
  SELECT k.area_id, k.pollutant_id, p.pollutant_name, k.usage_id, k.energy_id, k.kg AS emission_kg,
    c.mwh AS consumption_mwh, CASE WHEN c.mwh > 0 THEN k.kg / c.mwh END AS factor
  FROM fk k JOIN fc c USING (area_id, usage_id, energy_id) JOIN pollutant_labels p USING (pollutant_id)
)
SELECT * FROM factors
