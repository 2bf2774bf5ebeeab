-- compare_annual_consumption
WITH odaily AS (
  SELECT area_id, date, ['Dimanche', 'Lundi', 'Mardi', 'Mercredi', 'Jeudi', 'Vendredi', 'Samedi'][dayofweek(date) + 1] AS weekday, t AS temperature, CASE WHEN t < 17 THEN 17 - t ELSE 0.0 END AS hdd, CASE WHEN t > 21 THEN t - 21 ELSE 0.0 END AS cdd
  FROM (SELECT area_id, CAST(ts AS DATE) AS date, AVG(temperature) AS t FROM station_readings WHERE area_id // 1000 IN (4, 5, 6, 13, 83, 84) GROUP BY ALL) x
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
hdemand AS (
  SELECT d.date, d.area_id, d.temperature, s.share, (CASE WHEN d.temperature < cv.lo THEN cv.cold[1] + cv.cold[2] * d.temperature WHEN d.temperature <= cv.hi THEN list_sum(list_transform(range(len(cv.middle)), lambda i: cv.middle[i + 1] * pow(d.temperature, i))) WHEN d.temperature > cv.hi THEN cv.hot[1] + cv.hot[2] * d.temperature END) * s.share AS demand_mwh
  FROM odaily d JOIN shares s USING (area_id) CROSS JOIN cv
),
bdays AS (
  SELECT * FROM hdemand WHERE year(date) BETWEEN (SELECT l FROM lat) - 3 AND (SELECT l FROM lat) AND area_id IN (SELECT area_id FROM hdemand WHERE year(date) BETWEEN (SELECT l FROM lat) - 3 AND (SELECT l FROM lat) AND temperature BETWEEN 17 AND 21)
),
fixed AS (
  SELECT area_id, usage_id, energy_id, SUM(value) / 1461.0 AS daily_mwh FROM inv
  WHERE pollutant_id = 131 AND sector_id = 3 AND year BETWEEN (SELECT l FROM lat) - 3 AND (SELECT l FROM lat) AND usage_id IN (SELECT usage_id FROM usage_labels) AND energy_id IN (SELECT energy_id FROM energy_labels)
  GROUP BY ALL
),
ew AS (
  SELECT area_id, daily_mwh AS e FROM fixed WHERE usage_id = 1 AND energy_id = 8
),
bmt AS (
  SELECT area_id, AVG(temperature) AS temperature_mean FROM station_readings
  WHERE area_id // 1000 IN (4, 5, 6, 13, 83, 84) AND year(ts) BETWEEN (SELECT l FROM lat) - 3 AND (SELECT l FROM lat) GROUP BY area_id
),
bhotwx AS (
  SELECT d.area_id, MAX(abs(m.temperature_mean - d.temperature) / 0.28) AS x
  FROM bdays d JOIN ew USING (area_id) JOIN bmt m USING (area_id) GROUP BY d.area_id
),
bhotw AS (
  SELECT d.date, d.area_id, d.temperature, d.demand_mwh, ew.e AS hot_water_fixed_mwh,
    ew.e * (1 + (m.temperature_mean - d.temperature) / NULLIF(x.x, 0)) AS hot_water_mwh
  FROM bdays d JOIN ew USING (area_id) JOIN bmt m USING (area_id) JOIN bhotwx x USING (area_id)
),
ibase AS (
  SELECT area_id, SUM(value) / 1461.0 AS base_mwh FROM inv
  WHERE pollutant_id = 131 AND energy_id = 8 AND sector_id = 3 AND year BETWEEN (SELECT l FROM lat) - 3 AND (SELECT l FROM lat) AND usage_id NOT IN (0, 1, 21)
  GROUP BY area_id
),
bdecomp AS (
  SELECT h.date, h.area_id, b.base_mwh, h.temperature, h.demand_mwh, h.hot_water_fixed_mwh, h.hot_water_mwh,
    CASE WHEN h.temperature < 17 THEN GREATEST(h.demand_mwh - b.base_mwh - h.hot_water_mwh, 0.0) ELSE 0.0 END AS heating_mwh,
    CASE WHEN h.temperature > 21 THEN GREATEST(h.demand_mwh - b.base_mwh - h.hot_water_mwh, 0.0) ELSE 0.0 END AS cooling_mwh
  FROM bhotw h JOIN ibase b USING (area_id)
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
balloc AS (
  SELECT d.date, d.area_id, d.base_mwh, d.temperature, d.heating_mwh, d.cooling_mwh, p.usage_id, p.usage_name,
    p.energy_id, p.ratio, CASE p.usage_id WHEN 0 THEN d.heating_mwh * p.ratio WHEN 1 THEN d.hot_water_mwh * p.ratio
      WHEN 21 THEN d.cooling_mwh ELSE p.daily_mwh END AS c
  FROM bdecomp d JOIN pairs p USING (area_id)
),
bcons AS (
  SELECT date, area_id, base_mwh, temperature, heating_mwh, cooling_mwh, usage_id, usage_name, energy_id, ratio,
    CASE WHEN usage_id = 34 THEN c * (1 - 0.07937) ELSE c END AS consumption_mwh
  FROM (SELECT date, area_id, base_mwh, temperature, heating_mwh, cooling_mwh, usage_id, usage_name, energy_id, ratio, c FROM balloc
        UNION ALL
        SELECT DISTINCT date, area_id, base_mwh, temperature, heating_mwh, cooling_mwh, CAST(21 AS BIGINT),
          (SELECT usage_name FROM usage_labels WHERE usage_id = 21), CAST(8 AS BIGINT), 1.0, cooling_mwh FROM balloc) w
),
cb AS (
  SELECT area_id, year, usage_id, energy_id, SUM(value) AS v FROM inv WHERE pollutant_id = 131 AND sector_id = 3 GROUP BY ALL
),
carve AS (
  SELECT area_id, year, usage_id, energy_id, CASE WHEN usage_id = 34 THEN v * 0.92063 ELSE v END AS consumption_mwh FROM cb
  UNION ALL
  SELECT area_id, year, 21, 8, SUM(v) * 0.07937 FROM cb WHERE usage_id = 34 GROUP BY area_id, year
),
cmp AS (
  SELECT m.area_id, m.year, m.usage_id, u.usage_name, m.energy_id, e.energy_name, m.model_total, i.inventory_total,
    m.model_total / NULLIF(i.inventory_total, 0) AS ratio
  FROM (SELECT area_id, CAST(year(date) AS INTEGER) AS year, usage_id, energy_id, SUM(consumption_mwh) AS model_total FROM bcons GROUP BY ALL) m
  LEFT JOIN (SELECT area_id, year, usage_id, energy_id, SUM(consumption_mwh) AS inventory_total FROM carve GROUP BY ALL) i
    USING (area_id, year, usage_id, energy_id)
  LEFT JOIN usage_labels u USING (usage_id) LEFT JOIN energy_labels e USING (energy_id)
)
SELECT * FROM cmp
