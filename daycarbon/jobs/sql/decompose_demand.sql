-- decompose_demand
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
)
SELECT * FROM decomp
