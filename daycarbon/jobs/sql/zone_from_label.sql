-- zone_from_label
SELECT DISTINCT zone_label, CAST(CASE WHEN contains(zone_label, 'Azur') THEN 6100 WHEN contains(zone_label, 'Calanques') THEN 13000 WHEN contains(zone_label, 'Rade Varoise') THEN 83100 END AS BIGINT) AS zone_id FROM load_records
