-- rebalanced_area_emissions
WITH inv AS (
  SELECT * FROM emission_inventory WHERE scope2_flag = 1 AND area_id // 1000 IN (4, 5, 6, 13, 83, 84)
),
lat AS (
  SELECT max(year) AS l FROM emission_inventory
),
amix AS (
  SELECT p.area_id, p.usage_id, p.energy_id, p.c / NULLIF(t.et, 0) AS ratio
  FROM (SELECT area_id, usage_id, energy_id, SUM(value) AS c FROM inv
        WHERE pollutant_id = 131 AND sector_id IN (3, 4) AND year = (SELECT l FROM lat) AND usage_id IN (SELECT usage_id FROM usage_labels) AND energy_id IN (SELECT energy_id FROM energy_labels) GROUP BY ALL) p
  LEFT JOIN (SELECT area_id, SUM(value) AS et FROM inv
        WHERE pollutant_id = 131 AND sector_id IN (3, 4) AND year = (SELECT l FROM lat) AND usage_id IN (SELECT usage_id FROM usage_labels) AND energy_id IN (SELECT energy_id FROM energy_labels) AND energy_id = 8 GROUP BY area_id) t
  USING (area_id)
),
odaily AS (
  SELECT area_id, date, ['Dimanche', 'Lundi', 'Mardi', 'Mercredi', 'Jeudi', 'Vendredi', 'Samedi'][dayofweek(date) + 1] AS weekday, t AS temperature, CASE WHEN t < 17 THEN 17 - t ELSE 0.0 END AS hdd, CASE WHEN t > 21 THEN t - 21 ELSE 0.0 END AS cdd
  FROM (SELECT area_id, CAST(ts AS DATE) AS date, AVG(temperature) AS t FROM station_readings WHERE area_id // 1000 IN (4, 5, 6, 13, 83, 84) GROUP BY ALL) x
),
abr AS (
  SELECT area_id, temperature FROM station_readings WHERE area_id // 1000 IN (4, 5, 6, 13, 83, 84) AND year(ts) BETWEEN (SELECT l FROM lat) - 3 AND (SELECT l FROM lat)
),
abase AS (
  SELECT area_id, AVG(temperature) FILTER (WHERE temperature < 17) AS cold_mean, quantile_cont(temperature, 0.5) FILTER (WHERE temperature < 17) AS cold_median,
    AVG(temperature) FILTER (WHERE temperature > 21) AS hot_mean, quantile_cont(temperature, 0.5) FILTER (WHERE temperature > 21) AS hot_median,
    17 - quantile_cont(temperature, 0.5) FILTER (WHERE temperature < 17) AS base_hdd, GREATEST(quantile_cont(temperature, 0.5) FILTER (WHERE temperature > 21) - 21, 0.3) AS base_cdd
  FROM abr GROUP BY area_id HAVING count(*) FILTER (WHERE temperature < 17) > 0
),
rebala0 AS (
  SELECT x.date, r.area_id, r.usage_id, r.energy_id, r.ratio, x.temperature, x.hdd, x.cdd, b.base_hdd, b.base_cdd,
    (r.energy_id = 8) AS el
  FROM amix r JOIN odaily x USING (area_id) JOIN abase b USING (area_id)
),
rebala1 AS (
  SELECT q.*, s.o, s.o / NULLIF(s.s, 0) + 1 - CASE WHEN q.el THEN 0.01 ELSE 0.01 END AS cap
  FROM rebala0 q JOIN (SELECT date, area_id, el, SUM(CASE WHEN usage_id IN (0, 21) THEN ratio END) AS s,
                             SUM(CASE WHEN usage_id NOT IN (0, 21) THEN ratio END) AS o
                       FROM rebala0 GROUP BY ALL) s USING (date, area_id, el)
),
rebala2 AS (
  SELECT *, CASE WHEN usage_id = 0 THEN ratio * LEAST(hdd / NULLIF(base_hdd, 0), cap)
    WHEN usage_id = 21 THEN ratio * LEAST(cdd / NULLIF(base_cdd, 0), cap) END AS r1 FROM rebala1
),
rebala AS (
  SELECT q.date, q.area_id, q.usage_id, q.energy_id, q.ratio, q.temperature,
    CASE WHEN q.usage_id IN (0, 21) THEN q.r1 ELSE q.ratio - (q.ratio / NULLIF(q.o, 0)) * COALESCE(d.delta, 0) END AS corrected_ratio
  FROM rebala2 q LEFT JOIN (SELECT date, area_id, el, SUM(r1 - ratio) AS delta FROM rebala2 WHERE usage_id IN (0, 21) GROUP BY ALL) d
    USING (date, area_id, el)
),
a34 AS (
  SELECT area_id, c / NULLIF(SUM(c) OVER (), 0) AS share FROM (SELECT area_id, SUM(value) AS c FROM inv
  WHERE pollutant_id = 131 AND energy_id = 8 AND sector_id IN (3, 4) AND year = (SELECT l FROM lat) GROUP BY area_id) a
),
cv34 AS (
  SELECT * FROM demand_curves WHERE curve_name = 'residential_tertiary' AND weekday IS NULL LIMIT 1
),
ademand AS (
  SELECT d.date, d.area_id, (CASE WHEN d.temperature < cv34.lo THEN cv34.cold[1] + cv34.cold[2] * d.temperature WHEN d.temperature <= cv34.hi THEN list_sum(list_transform(range(len(cv34.middle)), lambda i: cv34.middle[i + 1] * pow(d.temperature, i))) WHEN d.temperature > cv34.hi THEN cv34.hot[1] + cv34.hot[2] * d.temperature END) * s.share AS demand_mwh
  FROM odaily d JOIN a34 s USING (area_id) CROSS JOIN cv34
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
)
SELECT a.date, a.area_id, f.pollutant_id, a.usage_id, a.energy_id,
  d.demand_mwh * a.corrected_ratio AS consumption_mwh, f.factor, d.demand_mwh * a.corrected_ratio * f.factor AS emission_kg
FROM rebala a JOIN ademand d USING (date, area_id) JOIN factors f USING (area_id, usage_id, energy_id)
WHERE f.pollutant_id IN (3, 4, 11, 16, 36, 38, 48, 65, 108, 111, 121, 122, 123, 124, 128, 131, 187)
