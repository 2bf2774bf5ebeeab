-- daily_load_from_readings
SELECT CAST(date_text AS DATE) AS date, zone_label AS zone_name, CAST(CASE WHEN contains(zone_label, 'Azur') THEN 6100 WHEN contains(zone_label, 'Calanques') THEN 13000 WHEN contains(zone_label, 'Rade Varoise') THEN 83100 END AS BIGINT) AS zone_id,
  CASE WHEN COUNT(load_mw) > 0 THEN CAST(trunc(SUM(load_mw) / 4) AS INTEGER) END AS energy_mwh,
  round_even(100 - 100.0 * COUNT(load_mw) / 96.0, 2) AS missing_pct
FROM (SELECT *, row_number() OVER (PARTITION BY zone_label, slot_text ORDER BY fetched_at DESC, load_mw DESC NULLS LAST) AS rn
      FROM load_records WHERE (contains(zone_label, 'Azur') OR contains(zone_label, 'Calanques') OR contains(zone_label, 'Rade Varoise'))) r
WHERE rn = 1 GROUP BY ALL
