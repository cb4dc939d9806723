-- reporting_gaps: reference SQL (DuckDB) over the stored tables.
SELECT hospital_pk, min(collection_week) AS first_week, max(collection_week) AS last_week,
  count(*) AS n_reported,
  CAST((max(collection_week) - min(collection_week)) // 7 + 1 - count(*) AS BIGINT) AS n_missing
FROM hospital_beds GROUP BY hospital_pk
