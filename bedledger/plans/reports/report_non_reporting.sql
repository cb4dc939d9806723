-- report_non_reporting: reference SQL (DuckDB) over the stored tables, report date 2021-03-05.
WITH last AS (
  SELECT hospital_pk, max(collection_week) AS last_reported,
    bool_or(collection_week = DATE '2021-03-05') AS reported
  FROM hospital_beds GROUP BY hospital_pk
)
SELECT h.hospital_name, l.last_reported
FROM last l JOIN hospitals h ON h.hospital_pk = l.hospital_pk
WHERE NOT l.reported
ORDER BY l.last_reported DESC, h.hospital_name ASC NULLS LAST
