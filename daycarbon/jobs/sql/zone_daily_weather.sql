-- zone_daily_weather
WITH odaily AS (
  SELECT area_id, date, ['Dimanche', 'Lundi', 'Mardi', 'Mercredi', 'Jeudi', 'Vendredi', 'Samedi'][dayofweek(date) + 1] AS weekday, t AS temperature, CASE WHEN t < 17 THEN 17 - t ELSE 0.0 END AS hdd, CASE WHEN t > 21 THEN t - 21 ELSE 0.0 END AS cdd
  FROM (SELECT area_id, CAST(ts AS DATE) AS date, AVG(temperature) AS t FROM station_readings WHERE area_id // 1000 IN (4, 5, 6, 13, 83, 84) GROUP BY ALL) x
),
mem AS (
  SELECT DISTINCT area_id, zone_id FROM zone_membership
),
pw AS (
  SELECT area_id, MAX(population) AS weight FROM population_counts
  WHERE version_id = 16 AND year = (SELECT max(year) FROM population_counts)
  GROUP BY area_id HAVING MAX(population) IS NOT NULL
),
zow AS (
  SELECT zone_id, date, temperature, CASE WHEN temperature < 17 THEN 17 - temperature ELSE 0.0 END AS hdd, CASE WHEN temperature > 21 THEN temperature - 21 ELSE 0.0 END AS cdd FROM (
    SELECT m.zone_id, d.date, SUM(d.temperature * w.weight) / NULLIF(SUM(w.weight), 0) AS temperature
    FROM odaily d JOIN mem m USING (area_id) JOIN pw w USING (area_id) GROUP BY ALL) z
)
SELECT * FROM zow
