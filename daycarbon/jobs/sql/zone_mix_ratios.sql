-- zone_mix_ratios
WITH inv AS (
  SELECT * FROM emission_inventory WHERE scope2_flag = 1 AND area_id // 1000 IN (4, 5, 6, 13, 83, 84)
),
mem AS (
  SELECT DISTINCT area_id, zone_id FROM zone_membership
),
lat AS (
  SELECT max(year) AS l FROM emission_inventory
),
zp AS (
  SELECT m.zone_id, i.usage_id, i.energy_id, SUM(i.value) AS c FROM inv i JOIN mem m USING (area_id)
  WHERE i.pollutant_id = 131 AND i.year = (SELECT l FROM lat) GROUP BY ALL
),
zmix AS (
  SELECT zp.zone_id, zp.usage_id, zp.energy_id, zp.c AS consumption_mwh, t.et AS elec_total_mwh, zp.c / NULLIF(t.et, 0) AS ratio
  FROM zp LEFT JOIN (SELECT zone_id, SUM(c) AS et FROM zp WHERE energy_id = 8 GROUP BY zone_id) t USING (zone_id)
)
SELECT * FROM zmix
