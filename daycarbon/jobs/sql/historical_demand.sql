-- historical_demand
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
)
SELECT * FROM hdemand
