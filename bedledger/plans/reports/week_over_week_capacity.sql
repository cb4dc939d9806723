-- week_over_week_capacity: reference SQL (DuckDB) over the stored tables.
WITH p AS (
  SELECT hospital_pk, collection_week, all_adult_hospital_beds_7_day_avg AS adult_beds,
    lag(collection_week) OVER (PARTITION BY hospital_pk ORDER BY collection_week) AS previous_week,
    lag(all_adult_hospital_beds_7_day_avg) OVER (PARTITION BY hospital_pk ORDER BY collection_week) AS previous_adult_beds
  FROM hospital_beds
)
SELECT hospital_pk, collection_week, previous_week, adult_beds, previous_adult_beds,
  CAST(adult_beds - previous_adult_beds AS DECIMAL(19,6)) AS change
FROM p WHERE previous_week IS NOT NULL
