-- apply_ratios
WITH inv AS (
  SELECT * FROM emission_inventory WHERE scope2_flag = 1 AND area_id // 1000 IN (4, 5, 6, 13, 83, 84)
),
mem AS (
  SELECT DISTINCT area_id, zone_id FROM zone_membership
),
lat AS (
  SELECT max(year) AS l FROM emission_inventory
),
zp AS (
  SELECT m.zone_id, i.usage_id, i.energy_id, SUM(i.value) AS c FROM inv i JOIN mem m USING (area_id)
  WHERE i.pollutant_id = 131 AND i.year = (SELECT l FROM lat) GROUP BY ALL
),
zmix AS (
  SELECT zp.zone_id, zp.usage_id, zp.energy_id, zp.c AS consumption_mwh, t.et AS elec_total_mwh, zp.c / NULLIF(t.et, 0) AS ratio
  FROM zp LEFT JOIN (SELECT zone_id, SUM(c) AS et FROM zp WHERE energy_id = 8 GROUP BY zone_id) t USING (zone_id)
),
fmin AS (
  SELECT area_id, CAST(ts AS DATE) AS d, MIN(horizon) AS h FROM forecast_readings WHERE horizon IS NOT NULL GROUP BY ALL
),
fresh AS (
  SELECT f.area_id, f.ts, f.temperature, f.horizon FROM forecast_readings f
  JOIN fmin m ON f.area_id = m.area_id AND CAST(f.ts AS DATE) = m.d AND f.horizon = m.h
),
fdaily AS (
  SELECT area_id, date, ['Dimanche', 'Lundi', 'Mardi', 'Mercredi', 'Jeudi', 'Vendredi', 'Samedi'][dayofweek(date) + 1] AS weekday, t AS temperature, CASE WHEN t < 17 THEN 17 - t ELSE 0.0 END AS hdd, CASE WHEN t > 21 THEN t - 21 ELSE 0.0 END AS cdd
  FROM (SELECT area_id, CAST(ts AS DATE) AS date, AVG(temperature) AS t FROM fresh GROUP BY ALL) x
),
pw AS (
  SELECT area_id, MAX(population) AS weight FROM population_counts
  WHERE version_id = 16 AND year = (SELECT max(year) FROM population_counts)
  GROUP BY area_id HAVING MAX(population) IS NOT NULL
),
zfw AS (
  SELECT zone_id, date, temperature, CASE WHEN temperature < 17 THEN 17 - temperature ELSE 0.0 END AS hdd, CASE WHEN temperature > 21 THEN temperature - 21 ELSE 0.0 END AS cdd FROM (
    SELECT m.zone_id, d.date, SUM(d.temperature * w.weight) / NULLIF(SUM(w.weight), 0) AS temperature
    FROM fdaily d JOIN mem m USING (area_id) JOIN pw w USING (area_id) GROUP BY ALL) z
),
zbr AS (
  SELECT m.zone_id, s.temperature FROM station_readings s JOIN mem m USING (area_id)
  WHERE s.ts >= TIMESTAMP '2023-01-01 00:00:00' AND s.ts < TIMESTAMP '2024-01-01 00:00:00'
),
zbase AS (
  SELECT zone_id, AVG(temperature) FILTER (WHERE temperature < 17) AS cold_mean, quantile_cont(temperature, 0.5) FILTER (WHERE temperature < 17) AS cold_median,
    AVG(temperature) FILTER (WHERE temperature > 21) AS hot_mean, quantile_cont(temperature, 0.5) FILTER (WHERE temperature > 21) AS hot_median,
    17 - quantile_cont(temperature, 0.5) FILTER (WHERE temperature < 17) AS base_hdd, quantile_cont(temperature, 0.5) FILTER (WHERE temperature > 21) - 21 AS base_cdd
  FROM zbr GROUP BY zone_id HAVING count(*) FILTER (WHERE temperature < 17) > 0 AND count(*) FILTER (WHERE temperature > 21) > 0
),
rebal0 AS (
  SELECT x.date, r.zone_id, r.usage_id, r.energy_id, r.ratio, x.temperature, x.hdd, x.cdd, b.base_hdd, b.base_cdd,
    (r.energy_id = 8) AS el
  FROM zmix r JOIN zfw x USING (zone_id) JOIN zbase b USING (zone_id)
),
rebal1 AS (
  SELECT q.*, s.o, s.o / NULLIF(s.s, 0) + 1 - CASE WHEN q.el THEN 0.1 ELSE 0.1 END AS cap
  FROM rebal0 q JOIN (SELECT date, zone_id, el, SUM(CASE WHEN usage_id IN (0, 21) THEN ratio END) AS s,
                             SUM(CASE WHEN usage_id NOT IN (0, 21) THEN ratio END) AS o
                       FROM rebal0 GROUP BY ALL) s USING (date, zone_id, el)
),
rebal2 AS (
  SELECT *, CASE WHEN usage_id = 0 THEN ratio * LEAST(hdd / NULLIF(base_hdd, 0), cap)
    WHEN usage_id = 21 THEN ratio * LEAST(cdd / NULLIF(base_cdd, 0), cap) END AS r1 FROM rebal1
),
rebal AS (
  SELECT q.date, q.zone_id, q.usage_id, q.energy_id, q.ratio, q.temperature,
    CASE WHEN q.usage_id IN (0, 21) THEN q.r1 ELSE q.ratio - (q.ratio / NULLIF(q.o, 0)) * COALESCE(d.delta, 0) END AS corrected_ratio
  FROM rebal2 q LEFT JOIN (SELECT date, zone_id, el, SUM(r1 - ratio) AS delta FROM rebal2 WHERE usage_id IN (0, 21) GROUP BY ALL) d
    USING (date, zone_id, el)
),
cl AS (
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
),
applied AS (
  SELECT r.date, r.zone_id, r.usage_id, r.energy_id, CAST(l.energy_mwh AS DOUBLE) AS energy_mwh, r.corrected_ratio,
    l.energy_mwh * r.corrected_ratio AS consumption_mwh, l.energy_mwh * r.ratio AS uncorrected_mwh
  FROM rebal r JOIN dlh l USING (date, zone_id)
)
SELECT * FROM applied
