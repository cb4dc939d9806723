-- report_beds_by_quality: reference SQL (DuckDB) over the stored tables, report date 2021-03-05.
WITH rating_in_force AS (
  SELECT hospital_pk, arg_max_null(quality_rating, record_date) AS quality_rating
  FROM hospital_quality WHERE record_date <= DATE '2021-03-05' GROUP BY hospital_pk
)
SELECT CAST(b.all_adult_hospital_inpatient_bed_occupied_7_day_avg + b.all_pediatric_inpatient_bed_occupied_7_day_avg AS DOUBLE) / NULLIF(CAST(b.all_adult_hospital_inpatient_bed_occupied_7_day_avg + b.all_pediatric_inpatient_bed_occupied_7_day_avg + b.all_adult_hospital_beds_7_day_avg + b.all_pediatric_inpatient_beds_7_day_avg AS DOUBLE), 0) AS beds_in_use, r.quality_rating, b.hospital_pk
FROM hospital_beds b
JOIN hospitals h ON h.hospital_pk = b.hospital_pk
JOIN rating_in_force r ON r.hospital_pk = b.hospital_pk
WHERE b.collection_week = DATE '2021-03-05' AND coalesce(b.all_adult_hospital_beds_7_day_avg, 0) > 0
