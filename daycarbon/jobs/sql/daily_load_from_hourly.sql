-- daily_load_from_hourly
WITH cl AS (
  SELECT fetched_at, strptime(date_text || ' ' || time_text, '%Y-%m-%d %H:%M') AS ts, time_text AS time,
    zone_label AS zone_name, TRY_CAST(group_code AS INTEGER) AS group_code, CAST(trunc(load_mw) AS INTEGER) AS load_mw
  FROM load_records WHERE load_mw IS NOT NULL
),
readings AS (
  SELECT zone_name, ts, CAST(ts AS DATE) AS date, time, group_code, load_mw FROM (
    SELECT *, row_number() OVER (PARTITION BY zone_name, ts ORDER BY fetched_at DESC, load_mw DESC, group_code DESC, time DESC) AS rn
    FROM cl WHERE (contains(zone_name, 'Azur') OR contains(zone_name, 'Calanques') OR contains(zone_name, 'Rade Varoise'))) r WHERE rn = 1
),
hourly AS (
  SELECT zone_name, date_trunc('hour', ts) AS hour, AVG(CAST(load_mw AS DOUBLE)) AS energy_mwh, COUNT(*) AS n_readings
  FROM readings GROUP BY ALL
),
dlh AS (
  SELECT CAST(hour AS DATE) AS date, zone_name, CAST(CASE WHEN contains(zone_name, 'Azur') THEN 6100 WHEN contains(zone_name, 'Calanques') THEN 13000 WHEN contains(zone_name, 'Rade Varoise') THEN 83100 END AS BIGINT) AS zone_id,
    CAST(round(SUM(energy_mwh)) AS INTEGER) AS energy_mwh,
    round(100 - CAST(COUNT(*) FILTER (WHERE energy_mwh > 0) AS DOUBLE) / 0.24, 2) AS missing_pct
  FROM hourly GROUP BY ALL
)
SELECT * FROM dlh
