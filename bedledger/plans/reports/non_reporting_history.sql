-- non_reporting_history: reference SQL (DuckDB) over the stored tables.
WITH weeks AS (SELECT DISTINCT collection_week AS w FROM hospital_beds),
last AS (
  SELECT h.hospital_pk, weeks.w,
    (SELECT max(b.collection_week) FROM hospital_beds b WHERE b.hospital_pk = h.hospital_pk AND b.collection_week < weeks.w) AS last_reported
  FROM hospitals h, weeks
  WHERE NOT EXISTS (SELECT 1 FROM hospital_beds b WHERE b.hospital_pk = h.hospital_pk AND b.collection_week = weeks.w)
)
SELECT hospital_pk, w AS collection_week, last_reported,
  CAST((w - last_reported) // 7 - 1 AS INTEGER) AS weeks_silent
FROM last WHERE last_reported IS NOT NULL
