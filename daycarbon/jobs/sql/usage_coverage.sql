-- usage_coverage
WITH inv AS (
  SELECT * FROM emission_inventory WHERE scope2_flag = 1 AND area_id // 1000 IN (4, 5, 6, 13, 83, 84)
)
SELECT DISTINCT sector_id, usage_id FROM inv
