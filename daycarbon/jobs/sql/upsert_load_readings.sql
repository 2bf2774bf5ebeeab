-- upsert_load_readings
WITH lrc AS (
  SELECT * FROM load_records WHERE fetched_at < TIMESTAMP '2024-01-01 00:00:00'
),
cl_c AS (
  SELECT fetched_at, strptime(date_text || ' ' || time_text, '%Y-%m-%d %H:%M') AS ts, time_text AS time,
    zone_label AS zone_name, TRY_CAST(group_code AS INTEGER) AS group_code, CAST(trunc(load_mw) AS INTEGER) AS load_mw
  FROM lrc WHERE load_mw IS NOT NULL
),
readings_c AS (
  SELECT zone_name, ts, CAST(ts AS DATE) AS date, time, group_code, load_mw FROM (
    SELECT *, row_number() OVER (PARTITION BY zone_name, ts ORDER BY fetched_at DESC, load_mw DESC, group_code DESC, time DESC) AS rn
    FROM cl_c WHERE (contains(zone_name, 'Azur') OR contains(zone_name, 'Calanques') OR contains(zone_name, 'Rade Varoise'))) r WHERE rn = 1
),
lri AS (
  SELECT * FROM load_records WHERE fetched_at >= TIMESTAMP '2024-01-01 00:00:00'
),
cl_i AS (
  SELECT fetched_at, strptime(date_text || ' ' || time_text, '%Y-%m-%d %H:%M') AS ts, time_text AS time,
    zone_label AS zone_name, TRY_CAST(group_code AS INTEGER) AS group_code, CAST(trunc(load_mw) AS INTEGER) AS load_mw
  FROM lri WHERE load_mw IS NOT NULL
),
readings_i AS (
  SELECT zone_name, ts, CAST(ts AS DATE) AS date, time, group_code, load_mw FROM (
    SELECT *, row_number() OVER (PARTITION BY zone_name, ts ORDER BY fetched_at DESC, load_mw DESC, group_code DESC, time DESC) AS rn
    FROM cl_i WHERE (contains(zone_name, 'Azur') OR contains(zone_name, 'Calanques') OR contains(zone_name, 'Rade Varoise'))) r WHERE rn = 1
)
SELECT COALESCE(i.zone_name, c.zone_name) AS zone_name, COALESCE(i.ts, c.ts) AS ts,
  CASE WHEN i.zone_name IS NOT NULL THEN i.load_mw ELSE c.load_mw END AS load_mw,
  CASE WHEN c.zone_name IS NULL THEN 'insert'
       WHEN i.zone_name IS NOT NULL AND i.load_mw IS DISTINCT FROM c.load_mw THEN 'update' ELSE 'keep' END AS action
FROM readings_c c FULL JOIN readings_i i ON c.zone_name = i.zone_name AND c.ts = i.ts
