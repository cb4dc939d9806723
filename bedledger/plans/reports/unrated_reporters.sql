-- unrated_reporters: reference SQL (DuckDB) over the stored tables, report date 2021-03-05.
SELECT h.hospital_pk, h.hospital_name, h.hospital_type,
  EXISTS (SELECT 1 FROM hospital_quality q WHERE q.hospital_pk = h.hospital_pk AND q.record_date > DATE '2021-03-05') AS has_later_rating
FROM hospitals h
WHERE EXISTS (SELECT 1 FROM hospital_beds b WHERE b.hospital_pk = h.hospital_pk AND b.collection_week = DATE '2021-03-05')
  AND NOT EXISTS (SELECT 1 FROM hospital_quality q WHERE q.hospital_pk = h.hospital_pk AND q.record_date <= DATE '2021-03-05')
