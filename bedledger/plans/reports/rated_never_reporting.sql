-- rated_never_reporting: reference SQL (DuckDB) over the stored tables.
SELECT h.hospital_pk, h.hospital_name, h.hospital_type, count(*) AS n_ratings,
  max(q.record_date) AS latest_record_date
FROM hospitals h JOIN hospital_quality q ON q.hospital_pk = h.hospital_pk
WHERE NOT EXISTS (SELECT 1 FROM hospital_beds b WHERE b.hospital_pk = h.hospital_pk)
GROUP BY h.hospital_pk, h.hospital_name, h.hospital_type
