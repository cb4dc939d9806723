-- report_bed_summary: reference SQL (DuckDB) over the stored tables, report date 2021-03-05.
SELECT collection_week,
  CAST(round(sum(all_adult_hospital_beds_7_day_avg)) AS BIGINT) AS adult_beds_available,
  CAST(round(sum(all_pediatric_inpatient_beds_7_day_avg)) AS BIGINT) AS pediatric_beds_available,
  CAST(round(sum(all_adult_hospital_inpatient_bed_occupied_7_day_avg)) AS BIGINT) AS adult_beds_used,
  CAST(round(sum(all_pediatric_inpatient_bed_occupied_7_day_avg)) AS BIGINT) AS pediatric_beds_used,
  CAST(round(sum(inpatient_beds_used_covid_7_day_avg)) AS BIGINT) AS covid_beds_used
FROM hospital_beds
WHERE collection_week BETWEEN DATE '2021-03-05' - INTERVAL 21 DAY AND DATE '2021-03-05'
GROUP BY collection_week
ORDER BY collection_week DESC
