-- check_primary_key
SELECT area_id, ref_year, COUNT(*) AS n_rows FROM municipalities GROUP BY ALL
HAVING COUNT(*) > 1 OR area_id IS NULL OR ref_year IS NULL
