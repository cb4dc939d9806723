-- beds_by_hospital_type_week: reference SQL (DuckDB) over the stored tables.
SELECT b.collection_week, h.hospital_type, count(*) AS n_rows,
  sum(b.all_adult_hospital_beds_7_day_avg) AS adult_beds, sum(b.all_adult_hospital_inpatient_bed_occupied_7_day_avg) AS adult_occupied
FROM hospital_beds b JOIN hospitals h ON h.hospital_pk = b.hospital_pk
GROUP BY b.collection_week, h.hospital_type
