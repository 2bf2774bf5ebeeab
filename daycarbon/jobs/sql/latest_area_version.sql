-- latest_area_version
WITH lav AS (
  SELECT m.* FROM municipalities m JOIN (SELECT area_id, max(ref_year) AS r FROM municipalities GROUP BY area_id) x
  ON m.area_id = x.area_id AND m.ref_year = x.r
)
SELECT * FROM lav
