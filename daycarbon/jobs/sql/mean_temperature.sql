-- mean_temperature
WITH mtemp AS (
  SELECT area_id, AVG(temperature) AS temperature_mean FROM station_readings
  WHERE area_id // 1000 IN (4, 5, 6, 13, 83, 84) AND ts >= TIMESTAMP '2021-01-01 00:00:00' AND ts < TIMESTAMP '2024-01-01 00:00:00' GROUP BY area_id
)
SELECT * FROM mtemp
