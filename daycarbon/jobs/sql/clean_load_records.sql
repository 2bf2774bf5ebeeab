-- clean_load_records
WITH cl AS (
  SELECT fetched_at, strptime(date_text || ' ' || time_text, '%Y-%m-%d %H:%M') AS ts, time_text AS time,
    zone_label AS zone_name, TRY_CAST(group_code AS INTEGER) AS group_code, CAST(trunc(load_mw) AS INTEGER) AS load_mw
  FROM load_records WHERE load_mw IS NOT NULL
)
SELECT fetched_at, ts, CAST(ts AS DATE) AS date, time, zone_name, group_code, load_mw FROM cl
