-- reporting_rate_by_state_week: reference SQL (DuckDB) over the stored tables.
WITH reporters AS (
  SELECT h.hospital_pk, h.state FROM hospitals h
  WHERE EXISTS (SELECT 1 FROM hospital_beds b WHERE b.hospital_pk = h.hospital_pk)
),
per_state AS (SELECT state, count(*) AS n_hospitals FROM reporters GROUP BY state),
weeks AS (SELECT DISTINCT collection_week FROM hospital_beds),
rep AS (
  SELECT b.collection_week, r.state, count(*) AS n
  FROM hospital_beds b JOIN reporters r ON r.hospital_pk = b.hospital_pk
  GROUP BY b.collection_week, r.state
)
SELECT w.collection_week, s.state, s.n_hospitals, coalesce(rep.n, 0) AS n_reporting,
  CAST(coalesce(rep.n, 0) AS DOUBLE) / s.n_hospitals AS rate
FROM weeks w CROSS JOIN per_state s
LEFT JOIN rep ON rep.collection_week = w.collection_week AND rep.state IS NOT DISTINCT FROM s.state
