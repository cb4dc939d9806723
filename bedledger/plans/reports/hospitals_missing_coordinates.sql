-- hospitals_missing_coordinates: reference SQL (DuckDB) over the stored tables.
SELECT h.hospital_pk, h.hospital_name, h.city, h.state,
  count(b.hospital_pk) > 0 AS has_bed_rows, count(b.hospital_pk) AS n_bed_rows
FROM hospitals h LEFT JOIN hospital_beds b ON b.hospital_pk = h.hospital_pk
WHERE h.lat IS NULL OR h.long IS NULL
GROUP BY h.hospital_pk, h.hospital_name, h.city, h.state
