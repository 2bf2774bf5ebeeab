-- rebalanced_zone_emissions_estimated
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
wshares AS (
  SELECT area_id, c / NULLIF(SUM(c) OVER (), 0) AS share FROM (SELECT area_id, SUM(value) AS c FROM inv
  WHERE pollutant_id = 131 AND energy_id = 8 AND year = (SELECT l FROM lat) GROUP BY area_id) a
),
cw AS (
  SELECT DISTINCT * FROM demand_curves WHERE curve_name = 'all_sectors'
),
wdemand AS (
  SELECT d.date, d.area_id, d.temperature, s.share, (CASE WHEN d.temperature < cw.lo THEN cw.cold[1] + cw.cold[2] * d.temperature WHEN d.temperature <= cw.hi THEN list_sum(list_transform(range(len(cw.middle)), lambda i: cw.middle[i + 1] * pow(d.temperature, i))) WHEN d.temperature > cw.hi THEN cw.hot[1] + cw.hot[2] * d.temperature END) * s.share AS demand_mwh
  FROM fdaily d JOIN wshares s USING (area_id) JOIN cw ON cw.weekday = dayofweek(d.date)
),
pw AS (
  SELECT area_id, MAX(population) AS weight FROM population_counts
  WHERE version_id = 16 AND year = (SELECT max(year) FROM population_counts)
  GROUP BY area_id HAVING MAX(population) IS NOT NULL
),
zdemand AS (
  SELECT m.zone_id, d.date, SUM(d.demand_mwh) AS demand_mwh, SUM(d.share) AS share,
    SUM(d.temperature * w.weight) / NULLIF(SUM(w.weight), 0) AS temperature
  FROM wdemand d JOIN mem m USING (area_id) LEFT JOIN pw w USING (area_id) GROUP BY ALL
),
zdw AS (
  SELECT zone_id, date, temperature, CASE WHEN temperature < 17 THEN 17 - temperature ELSE 0.0 END AS hdd, CASE WHEN temperature > 21 THEN temperature - 21 ELSE 0.0 END AS cdd FROM zdemand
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
rebale0 AS (
  SELECT x.date, r.zone_id, r.usage_id, r.energy_id, r.ratio, x.temperature, x.hdd, x.cdd, b.base_hdd, b.base_cdd,
    (r.energy_id = 8) AS el
  FROM zmix r JOIN zdw x USING (zone_id) JOIN zbase b USING (zone_id)
),
rebale1 AS (
  SELECT q.*, s.o, s.o / NULLIF(s.s, 0) + 1 - CASE WHEN q.el THEN 0.01 ELSE 0.1 END AS cap
  FROM rebale0 q JOIN (SELECT date, zone_id, el, SUM(CASE WHEN usage_id IN (0, 21) THEN ratio END) AS s,
                             SUM(CASE WHEN usage_id NOT IN (0, 21) THEN ratio END) AS o
                       FROM rebale0 GROUP BY ALL) s USING (date, zone_id, el)
),
rebale2 AS (
  SELECT *, CASE WHEN usage_id = 0 THEN ratio * LEAST(hdd / NULLIF(base_hdd, 0), cap)
    WHEN usage_id = 21 THEN ratio * LEAST(cdd / NULLIF(base_cdd, 0), cap) END AS r1 FROM rebale1
),
rebale AS (
  SELECT q.date, q.zone_id, q.usage_id, q.energy_id, q.ratio, q.temperature,
    CASE WHEN q.usage_id IN (0, 21) THEN q.r1 ELSE q.ratio - (q.ratio / NULLIF(q.o, 0)) * COALESCE(d.delta, 0) END AS corrected_ratio
  FROM rebale2 q LEFT JOIN (SELECT date, zone_id, el, SUM(r1 - ratio) AS delta FROM rebale2 WHERE usage_id IN (0, 21) GROUP BY ALL) d
    USING (date, zone_id, el)
),
appliede AS (
  SELECT r.date, r.zone_id, r.usage_id, r.energy_id, z.demand_mwh * r.corrected_ratio AS consumption_mwh
  FROM rebale r JOIN zdemand z USING (date, zone_id)
),
fr AS (
  SELECT * FROM inv WHERE year = (SELECT l FROM lat)  AND pollutant_id IN (SELECT pollutant_id FROM pollutant_labels)
),
fk AS (
  SELECT area_id, pollutant_id, usage_id, energy_id, SUM(value) AS kg FROM fr GROUP BY ALL
),
fc AS (
  SELECT area_id, usage_id, energy_id, SUM(value) AS mwh FROM fr WHERE pollutant_id = 131 GROUP BY ALL
),
factors AS (
  SELECT k.area_id, k.pollutant_id, p.pollutant_name, k.usage_id, k.energy_id, k.kg AS emission_kg,
    c.mwh AS consumption_mwh, CASE WHEN c.mwh > 0 THEN k.kg / c.mwh END AS factor
  FROM fk k JOIN fc c USING (area_id, usage_id, energy_id) JOIN pollutant_labels p USING (pollutant_id)
),
zfactors AS (
  SELECT m.zone_id, f.pollutant_id, f.usage_id, f.energy_id, SUM(f.emission_kg) AS emission_kg,
    SUM(f.consumption_mwh) AS consumption_mwh,
    CASE WHEN SUM(f.consumption_mwh) > 0 THEN SUM(f.emission_kg) / SUM(f.consumption_mwh) END AS factor
  FROM factors f JOIN mem m USING (area_id) GROUP BY ALL
),
zeme AS (
  SELECT a.date, a.zone_id, f.pollutant_id, a.usage_id, a.energy_id, a.consumption_mwh, f.factor,
    a.consumption_mwh * f.factor AS emission_kg
  FROM appliede a JOIN zfactors f USING (zone_id, usage_id, energy_id) WHERE f.pollutant_id IN (3, 4, 11, 16, 36, 38, 48, 65, 108, 111, 121, 122, 123, 124, 128, 131, 187)
)
SELECT * FROM zeme
