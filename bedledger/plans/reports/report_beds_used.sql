-- report_beds_used: reference SQL (DuckDB) over the stored tables.
SELECT b.collection_week,
  sum(b.all_adult_hospital_inpatient_bed_occupied_7_day_avg) + sum(b.all_pediatric_inpatient_bed_occupied_7_day_avg) AS beds_used,
  sum(b.inpatient_beds_used_covid_7_day_avg) AS covid_beds_used
FROM hospital_beds b JOIN hospitals h ON h.hospital_pk = b.hospital_pk
GROUP BY b.collection_week
ORDER BY b.collection_week
