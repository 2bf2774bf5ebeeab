-- mix_ratios
WITH inv AS (
  SELECT * FROM emission_inventory WHERE scope2_flag = 1 AND area_id // 1000 IN (4, 5, 6, 13, 83, 84)
),
lat AS (
  SELECT max(year) AS l FROM emission_inventory
)
SELECT p.area_id, p.usage_id, p.energy_id, p.c AS consumption_mwh, t.et AS elec_total_mwh, p.c / NULLIF(t.et, 0) AS ratio
FROM (SELECT area_id, usage_id, energy_id, SUM(value) AS c FROM inv
      WHERE pollutant_id = 131 AND sector_id = 3 AND year = (SELECT l FROM lat) AND usage_id IN (SELECT usage_id FROM usage_labels) AND energy_id IN (SELECT energy_id FROM energy_labels) GROUP BY ALL) p
LEFT JOIN (SELECT area_id, SUM(c) AS et FROM (SELECT area_id, energy_id, usage_id, SUM(value) AS c FROM inv
      WHERE pollutant_id = 131 AND sector_id = 3 AND year = (SELECT l FROM lat) AND usage_id IN (SELECT usage_id FROM usage_labels) AND energy_id IN (SELECT energy_id FROM energy_labels) GROUP BY ALL) q
      WHERE energy_id = 8 GROUP BY area_id) t USING (area_id)
