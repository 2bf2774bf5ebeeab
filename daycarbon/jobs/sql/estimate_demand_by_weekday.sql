-- estimate_demand_by_weekday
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
wdemand AS (
  SELECT d.date, d.area_id, d.temperature, s.share, (CASE WHEN d.temperature < cw.lo THEN cw.cold[1] + cw.cold[2] * d.temperature WHEN d.temperature <= cw.hi THEN list_sum(list_transform(range(len(cw.middle)), lambda i: cw.middle[i + 1] * pow(d.temperature, i))) WHEN d.temperature > cw.hi THEN cw.hot[1] + cw.hot[2] * d.temperature END) * s.share AS demand_mwh
  FROM fdaily d JOIN wshares s USING (area_id) JOIN cw ON cw.weekday = dayofweek(d.date)
)
SELECT * FROM wdemand
