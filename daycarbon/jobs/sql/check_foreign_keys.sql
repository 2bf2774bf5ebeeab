-- check_foreign_keys
SELECT 'sector_id' AS column_name, sector_id AS code, COUNT(*) AS n_rows FROM emission_inventory
  WHERE sector_id IS NOT NULL AND sector_id NOT IN (SELECT sector_id FROM sector_labels) GROUP BY ALL
UNION ALL SELECT 'usage_id', usage_id, COUNT(*) FROM emission_inventory
  WHERE usage_id IS NOT NULL AND usage_id NOT IN (SELECT usage_id FROM usage_labels) GROUP BY ALL
UNION ALL SELECT 'energy_id', energy_id, COUNT(*) FROM emission_inventory
  WHERE energy_id IS NOT NULL AND energy_id NOT IN (SELECT energy_id FROM energy_labels) GROUP BY ALL
UNION ALL SELECT 'pollutant_id', pollutant_id, COUNT(*) FROM emission_inventory
  WHERE pollutant_id IS NOT NULL AND pollutant_id NOT IN (SELECT pollutant_id FROM pollutant_labels) GROUP BY ALL
