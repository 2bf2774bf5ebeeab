-- demand_backtest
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
inv AS (
  SELECT * FROM emission_inventory WHERE scope2_flag = 1 AND area_id // 1000 IN (4, 5, 6, 13, 83, 84)
),
lat AS (
  SELECT max(year) AS l FROM emission_inventory
),
wshares AS (
  SELECT area_id, c / NULLIF(SUM(c) OVER (), 0) AS share FROM (SELECT area_id, SUM(value) AS c FROM inv
  WHERE pollutant_id = 131 AND energy_id = 8 AND year = (SELECT l FROM lat) GROUP BY area_id) a
),
cw AS (
  SELECT DISTINCT * FROM demand_curves WHERE curve_name = 'all_sectors'
),
metered AS (
  SELECT zone_name, CAST(hour AS DATE) AS date, 24 * AVG(energy_mwh) AS metered,
    CASE WHEN contains(zone_name, 'Azur') THEN 6100 WHEN contains(zone_name, 'Calanques') THEN 13000 ELSE 83100 END AS zone_id
  FROM hourly GROUP BY ALL
),
members AS (
  SELECT DISTINCT zone_id, area_id, share FROM zone_membership JOIN wshares USING (area_id) WHERE share IS NOT NULL
),
weather AS (
  SELECT area_id, CAST(ts AS DATE) AS date, AVG(temperature) AS temperature FROM station_readings
  GROUP BY ALL HAVING AVG(temperature) IS NOT NULL
),
estimated AS (
  SELECT m.zone_id, d.date, (SELECT SUM(share) FROM members o WHERE o.zone_id = m.zone_id)
    * SUM((CASE WHEN d.temperature < cw.lo THEN cw.cold[1] + cw.cold[2] * d.temperature WHEN d.temperature <= cw.hi THEN list_sum(list_transform(range(len(cw.middle)), lambda i: cw.middle[i + 1] * pow(d.temperature, i))) WHEN d.temperature > cw.hi THEN cw.hot[1] + cw.hot[2] * d.temperature END) * m.share) / NULLIF(SUM(m.share), 0) AS estimated
  FROM weather d JOIN members m USING (area_id) JOIN cw ON cw.weekday = dayofweek(d.date) GROUP BY m.zone_id, d.date
)
SELECT zone_name, zone_id, CAST(date_trunc('month', date) AS DATE) AS month, COUNT(*) AS n_days, SUM(metered) AS metered_mwh,
  SUM(estimated) AS estimated_mwh, SUM(estimated) / NULLIF(SUM(metered), 0) AS ratio, AVG(ABS(estimated - metered)) AS mae_mwh
FROM metered JOIN estimated USING (zone_id, date) WHERE estimated IS NOT NULL GROUP BY ALL
