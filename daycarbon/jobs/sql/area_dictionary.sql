-- area_dictionary
WITH fmin AS (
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
lat AS (
  SELECT max(year) AS l FROM emission_inventory
),
inv AS (
  SELECT * FROM emission_inventory WHERE scope2_flag = 1 AND area_id // 1000 IN (4, 5, 6, 13, 83, 84)
),
shares AS (
  SELECT area_id, consumption_mwh, consumption_mwh / NULLIF(SUM(consumption_mwh) OVER (), 0) AS share
  FROM (SELECT area_id, SUM(value) AS consumption_mwh FROM inv
        WHERE pollutant_id = 131 AND energy_id = 8 AND sector_id = 3 AND year BETWEEN (SELECT l FROM lat) - 3 AND (SELECT l FROM lat)
        GROUP BY area_id) a
),
cv AS (
  SELECT * FROM demand_curves WHERE curve_name = 'residential' AND weekday IS NULL LIMIT 1
),
edemand AS (
  SELECT d.date, d.area_id, d.temperature, s.share, (CASE WHEN d.temperature < cv.lo THEN cv.cold[1] + cv.cold[2] * d.temperature WHEN d.temperature <= cv.hi THEN list_sum(list_transform(range(len(cv.middle)), lambda i: cv.middle[i + 1] * pow(d.temperature, i))) WHEN d.temperature > cv.hi THEN cv.hot[1] + cv.hot[2] * d.temperature END) * s.share AS demand_mwh
  FROM fdaily d JOIN shares s USING (area_id) CROSS JOIN cv
),
fixed AS (
  SELECT area_id, usage_id, energy_id, SUM(value) / 1461.0 AS daily_mwh FROM inv
  WHERE pollutant_id = 131 AND sector_id = 3 AND year BETWEEN (SELECT l FROM lat) - 3 AND (SELECT l FROM lat) AND usage_id IN (SELECT usage_id FROM usage_labels) AND energy_id IN (SELECT energy_id FROM energy_labels)
  GROUP BY ALL
),
ew AS (
  SELECT area_id, daily_mwh AS e FROM fixed WHERE usage_id = 1 AND energy_id = 8
),
mtemp AS (
  SELECT area_id, AVG(temperature) AS temperature_mean FROM station_readings
  WHERE area_id // 1000 IN (4, 5, 6, 13, 83, 84) AND ts >= TIMESTAMP '2021-01-01 00:00:00' AND ts < TIMESTAMP '2024-01-01 00:00:00' GROUP BY area_id
),
hotwx AS (
  SELECT d.area_id, MAX(abs(m.temperature_mean - d.temperature) / 0.28) AS x
  FROM edemand d JOIN ew USING (area_id) JOIN mtemp m USING (area_id) GROUP BY d.area_id
),
hotw AS (
  SELECT d.date, d.area_id, d.temperature, d.demand_mwh, ew.e AS hot_water_fixed_mwh,
    ew.e * (1 + (m.temperature_mean - d.temperature) / NULLIF(x.x, 0)) AS hot_water_mwh
  FROM edemand d JOIN ew USING (area_id) JOIN mtemp m USING (area_id) JOIN hotwx x USING (area_id)
),
odaily AS (
  SELECT area_id, date, ['Dimanche', 'Lundi', 'Mardi', 'Mercredi', 'Jeudi', 'Vendredi', 'Samedi'][dayofweek(date) + 1] AS weekday, t AS temperature, CASE WHEN t < 17 THEN 17 - t ELSE 0.0 END AS hdd, CASE WHEN t > 21 THEN t - 21 ELSE 0.0 END AS cdd
  FROM (SELECT area_id, CAST(ts AS DATE) AS date, AVG(temperature) AS t FROM station_readings WHERE area_id // 1000 IN (4, 5, 6, 13, 83, 84) GROUP BY ALL) x
),
hdemand AS (
  SELECT d.date, d.area_id, d.temperature, s.share, (CASE WHEN d.temperature < cv.lo THEN cv.cold[1] + cv.cold[2] * d.temperature WHEN d.temperature <= cv.hi THEN list_sum(list_transform(range(len(cv.middle)), lambda i: cv.middle[i + 1] * pow(d.temperature, i))) WHEN d.temperature > cv.hi THEN cv.hot[1] + cv.hot[2] * d.temperature END) * s.share AS demand_mwh
  FROM odaily d JOIN shares s USING (area_id) CROSS JOIN cv
),
bl AS (
  SELECT area_id, MIN(demand_mwh) AS min_demand_mwh,
    AVG(CASE WHEN temperature BETWEEN 17 AND 21 THEN demand_mwh END) AS mild_mean_mwh
  FROM hdemand GROUP BY area_id
),
decomp AS (
  SELECT h.date, h.area_id, b.min_demand_mwh - h.hot_water_fixed_mwh AS base_mwh, h.temperature, h.demand_mwh,
    h.hot_water_fixed_mwh, h.hot_water_mwh,
    CASE WHEN h.temperature < 17 THEN h.demand_mwh - (b.min_demand_mwh - h.hot_water_fixed_mwh) - h.hot_water_mwh ELSE 0.0 END AS heating_mwh,
    CASE WHEN h.temperature > 21 THEN h.demand_mwh - (b.min_demand_mwh - h.hot_water_fixed_mwh) - h.hot_water_mwh ELSE 0.0 END AS cooling_mwh
  FROM hotw h JOIN bl b USING (area_id)
),
up AS (
  SELECT area_id, usage_id, energy_id, SUM(value) AS c FROM inv
  WHERE pollutant_id = 131 AND sector_id = 3 AND year = (SELECT l FROM lat) AND usage_id IN (SELECT usage_id FROM usage_labels) AND energy_id IN (SELECT energy_id FROM energy_labels) GROUP BY ALL
),
ue AS (
  SELECT area_id, usage_id, SUM(c) AS ce FROM up WHERE energy_id = 8 GROUP BY ALL
),
uratio AS (
  SELECT up.area_id, up.usage_id, u.usage_name, up.energy_id, e.energy_name, up.c AS consumption_mwh,
    ue.ce AS consumption_elec_mwh, CASE WHEN ue.ce > 0 THEN up.c / ue.ce END AS ratio
  FROM up JOIN ue USING (area_id, usage_id) JOIN usage_labels u USING (usage_id) JOIN energy_labels e USING (energy_id)
),
pairs AS (
  SELECT r.area_id, r.usage_id, r.usage_name, r.energy_id, r.ratio, f.daily_mwh
  FROM uratio r JOIN fixed f USING (area_id, usage_id, energy_id)
),
alloc AS (
  SELECT d.date, d.area_id, d.base_mwh, d.temperature, d.heating_mwh, d.cooling_mwh, p.usage_id, p.usage_name,
    p.energy_id, p.ratio, CASE p.usage_id WHEN 0 THEN d.heating_mwh * p.ratio WHEN 1 THEN d.hot_water_mwh * p.ratio
      WHEN 21 THEN d.cooling_mwh ELSE p.daily_mwh END AS c
  FROM decomp d JOIN pairs p USING (area_id)
),
cons AS (
  SELECT date, area_id, base_mwh, temperature, heating_mwh, cooling_mwh, usage_id, usage_name, energy_id, ratio,
    CASE WHEN usage_id = 34 THEN c * (1 - 0.07937) ELSE c END AS consumption_mwh
  FROM (SELECT date, area_id, base_mwh, temperature, heating_mwh, cooling_mwh, usage_id, usage_name, energy_id, ratio, c FROM alloc
        UNION ALL
        SELECT DISTINCT date, area_id, base_mwh, temperature, heating_mwh, cooling_mwh, CAST(21 AS BIGINT),
          (SELECT usage_name FROM usage_labels WHERE usage_id = 21), CAST(8 AS BIGINT), 1.0, cooling_mwh FROM alloc) w
),
rfr AS (
  SELECT * FROM inv WHERE year = (SELECT l FROM lat) AND sector_id = 3 AND pollutant_id IN (SELECT pollutant_id FROM pollutant_labels)
),
rfk AS (
  SELECT area_id, pollutant_id, usage_id, energy_id, SUM(value) AS kg FROM rfr GROUP BY ALL
),
rfc AS (
  SELECT area_id, usage_id, energy_id, SUM(value) AS mwh FROM rfr WHERE pollutant_id = 131 GROUP BY ALL
),
rfactors AS (
  SELECT k.area_id, k.pollutant_id, p.pollutant_name, k.usage_id, k.energy_id, k.kg AS emission_kg,
    c.mwh AS consumption_mwh, CASE WHEN c.mwh > 0 THEN k.kg / c.mwh END AS factor
  FROM rfk k JOIN rfc c USING (area_id, usage_id, energy_id) JOIN pollutant_labels p USING (pollutant_id)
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
resfactors AS (
  SELECT * FROM rfactors UNION SELECT * FROM factors WHERE usage_id = 21
),
emis AS (
  SELECT c.date, c.area_id, c.base_mwh, c.temperature, f.pollutant_id, c.usage_id, c.energy_id, c.ratio,
    c.consumption_mwh, f.factor, c.consumption_mwh * f.factor AS emission_kg
  FROM cons c JOIN resfactors f USING (area_id, usage_id, energy_id) WHERE f.pollutant_id IN (3, 4, 11, 16, 36, 38, 48, 65, 108, 111, 121, 122, 123, 124, 128, 131, 187)
),
lav AS (
  SELECT m.* FROM municipalities m JOIN (SELECT area_id, max(ref_year) AS r FROM municipalities GROUP BY area_id) x
  ON m.area_id = x.area_id AND m.ref_year = x.r
),
export AS (
  SELECT DISTINCT e.date, e.area_id, a.area_name, a.group_code, a.group_name, e.area_id // 1000 AS department,
    e.temperature, e.pollutant_id, p.pollutant_name, e.usage_id,
    CASE WHEN e.usage_id IN (34, 35, 3) THEN 'Autre' WHEN e.usage_id = 1 THEN 'Eau chaude' ELSE u.usage_name END AS usage_name,
    e.energy_id, n.energy_name, e.consumption_mwh, e.emission_kg
  FROM emis e JOIN lav a USING (area_id) JOIN pollutant_labels p USING (pollutant_id) JOIN energy_labels n USING (energy_id)
  LEFT JOIN usage_labels u USING (usage_id)
)
SELECT DISTINCT department, group_code, group_name, area_id, area_name FROM export
