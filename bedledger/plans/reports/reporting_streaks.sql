WITH RECURSIVE weeks AS (SELECT DISTINCT hospital_pk, collection_week AS w FROM hospital_beds),
runs AS (
  SELECT hospital_pk, w, 1 AS n FROM weeks a
  WHERE NOT EXISTS (SELECT 1 FROM weeks b WHERE b.hospital_pk = a.hospital_pk AND b.w = a.w - 7)
  UNION ALL
  SELECT a.hospital_pk, a.w, r.n + 1 FROM runs r JOIN weeks a ON a.hospital_pk = r.hospital_pk AND a.w = r.w + 7
),
hospital AS (
  SELECT hospital_pk, max(n) AS longest_run, max(w) AS last_reported, arg_max(n, w) AS last_run
  FROM runs GROUP BY hospital_pk
)
SELECT hospital_pk, longest_run,
       CASE WHEN last_reported = (SELECT max(w) FROM weeks) THEN last_run ELSE 0 END AS current_run,
       last_reported, last_run
FROM hospital
