-- ingest_load_readings
WITH cl AS (
  SELECT fetched_at, strptime(date_text || ' ' || time_text, '%Y-%m-%d %H:%M') AS ts, time_text AS time,
    zone_label AS zone_name, TRY_CAST(group_code AS INTEGER) AS group_code, CAST(trunc(load_mw) AS INTEGER) AS load_mw
  FROM load_records WHERE load_mw IS NOT NULL
),
readings AS (
  SELECT zone_name, ts, CAST(ts AS DATE) AS date, time, group_code, load_mw FROM (
    SELECT *, row_number() OVER (PARTITION BY zone_name, ts ORDER BY fetched_at DESC, load_mw DESC, group_code DESC, time DESC) AS rn
    FROM cl WHERE (contains(zone_name, 'Azur') OR contains(zone_name, 'Calanques') OR contains(zone_name, 'Rade Varoise'))) r WHERE rn = 1
)
SELECT * FROM readings
