-- rating_changes: reference SQL (DuckDB) over the stored tables.
WITH p AS (
  SELECT hospital_pk, record_date, quality_rating,
    lag(record_date) OVER (PARTITION BY hospital_pk ORDER BY record_date) AS previous_date,
    lag(quality_rating) OVER (PARTITION BY hospital_pk ORDER BY record_date) AS previous_rating
  FROM hospital_quality
)
SELECT hospital_pk, record_date, previous_date, previous_rating, quality_rating
FROM p WHERE previous_date IS NOT NULL AND quality_rating IS DISTINCT FROM previous_rating
