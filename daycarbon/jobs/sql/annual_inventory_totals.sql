-- annual_inventory_totals
WITH inv AS (
  SELECT * FROM emission_inventory WHERE scope2_flag = 1 AND area_id // 1000 IN (4, 5, 6, 13, 83, 84)
)
SELECT i.area_id, i.year, i.sector_id, s.sector_name, i.usage_id, u.usage_name, i.energy_id, e.energy_name,
  i.pollutant_id, p.pollutant_name, i.unit_id, SUM(i.value) AS value
FROM inv i JOIN sector_labels s USING (sector_id) JOIN usage_labels u USING (usage_id)
JOIN energy_labels e USING (energy_id) JOIN pollutant_labels p USING (pollutant_id)
GROUP BY ALL
