-- usage_ratios
WITH lat AS (
  SELECT max(year) AS l FROM emission_inventory
),
inv AS (
  SELECT * FROM emission_inventory WHERE scope2_flag = 1 AND area_id // 1000 IN (4, 5, 6, 13, 83, 84)
),
up AS (
  SELECT area_id, usage_id, energy_id, SUM(value) AS c FROM inv
  WHERE pollutant_id = 131 AND sector_id = 3 AND year = (SELECT l FROM lat) AND usage_id IN (SELECT usage_id FROM usage_labels) AND energy_id IN (SELECT energy_id FROM energy_labels) GROUP BY ALL
),
ue AS (
  SELECT area_id, usage_id, SUM(c) AS ce FROM up WHERE energy_id = 8 GROUP BY ALL
),
uratio AS (
  SELECT up.area_id, up.usage_id, u.usage_name, up.energy_id, e.energy_name, up.c AS consumption_mwh,
    ue.ce AS consumption_elec_mwh, CASE WHEN ue.ce > 0 THEN up.c / ue.ce END AS ratio
  FROM up JOIN ue USING (area_id, usage_id) JOIN usage_labels u USING (usage_id) JOIN energy_labels e USING (energy_id)
)
SELECT * FROM uratio
