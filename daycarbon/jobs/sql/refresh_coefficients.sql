-- refresh_coefficients: one row per published coefficient table with its row count;
-- each count is taken over the reference SQL of the table's own query.
SELECT 'usage_ratios' AS table_name, COUNT(*) AS row_count FROM (
-- usage_ratios
WITH lat AS (
  SELECT max(year) AS l FROM emission_inventory
),
inv AS (
  SELECT * FROM emission_inventory WHERE scope2_flag = 1 AND area_id // 1000 IN (4, 5, 6, 13, 83, 84)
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
)
SELECT * FROM uratio
) t_usage_ratios
UNION ALL
SELECT 'emission_factors' AS table_name, COUNT(*) AS row_count FROM (
-- emission_factors
WITH lat AS (
  SELECT max(year) AS l FROM emission_inventory
),
inv AS (
  SELECT * FROM emission_inventory WHERE scope2_flag = 1 AND area_id // 1000 IN (4, 5, 6, 13, 83, 84)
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
SELECT * FROM factors
) t_emission_factors
UNION ALL
SELECT 'residential_factors' AS table_name, COUNT(*) AS row_count FROM (
-- residential_factors
WITH lat AS (
  SELECT max(year) AS l FROM emission_inventory
),
inv AS (
  SELECT * FROM emission_inventory WHERE scope2_flag = 1 AND area_id // 1000 IN (4, 5, 6, 13, 83, 84)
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
)
SELECT * FROM resfactors
) t_residential_factors
UNION ALL
SELECT 'mean_temperature' AS table_name, COUNT(*) AS row_count FROM (
-- mean_temperature
WITH mtemp AS (
  SELECT area_id, AVG(temperature) AS temperature_mean FROM station_readings
  WHERE area_id // 1000 IN (4, 5, 6, 13, 83, 84) AND ts >= TIMESTAMP '2021-01-01 00:00:00' AND ts < TIMESTAMP '2024-01-01 00:00:00' GROUP BY area_id
)
SELECT * FROM mtemp
) t_mean_temperature
UNION ALL
SELECT 'consumption_shares' AS table_name, COUNT(*) AS row_count FROM (
-- consumption_shares
WITH lat AS (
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
)
SELECT * FROM shares
) t_consumption_shares
UNION ALL
SELECT 'historical_demand' AS table_name, COUNT(*) AS row_count FROM (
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
) t_historical_demand
UNION ALL
SELECT 'fixed_daily_consumption' AS table_name, COUNT(*) AS row_count FROM (
-- fixed_daily_consumption
WITH lat AS (
  SELECT max(year) AS l FROM emission_inventory
),
inv AS (
  SELECT * FROM emission_inventory WHERE scope2_flag = 1 AND area_id // 1000 IN (4, 5, 6, 13, 83, 84)
),
fixed AS (
  SELECT area_id, usage_id, energy_id, SUM(value) / 1461.0 AS daily_mwh FROM inv
  WHERE pollutant_id = 131 AND sector_id = 3 AND year BETWEEN (SELECT l FROM lat) - 3 AND (SELECT l FROM lat) AND usage_id IN (SELECT usage_id FROM usage_labels) AND energy_id IN (SELECT energy_id FROM energy_labels)
  GROUP BY ALL
)
SELECT * FROM fixed
) t_fixed_daily_consumption
