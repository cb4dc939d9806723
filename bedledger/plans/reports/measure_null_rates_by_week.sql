-- measure_null_rates_by_week: reference SQL (DuckDB) over the stored tables.
SELECT collection_week, 'all_adult_hospital_beds_7_day_avg' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE all_adult_hospital_beds_7_day_avg IS NULL) AS n_null,
  CAST(count(*) FILTER (WHERE all_adult_hospital_beds_7_day_avg IS NULL) AS DOUBLE) / count(*) AS null_share
FROM hospital_beds GROUP BY collection_week
UNION ALL
SELECT collection_week, 'all_pediatric_inpatient_beds_7_day_avg' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE all_pediatric_inpatient_beds_7_day_avg IS NULL) AS n_null,
  CAST(count(*) FILTER (WHERE all_pediatric_inpatient_beds_7_day_avg IS NULL) AS DOUBLE) / count(*) AS null_share
FROM hospital_beds GROUP BY collection_week
UNION ALL
SELECT collection_week, 'all_adult_hospital_inpatient_bed_occupied_7_day_avg' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE all_adult_hospital_inpatient_bed_occupied_7_day_avg IS NULL) AS n_null,
  CAST(count(*) FILTER (WHERE all_adult_hospital_inpatient_bed_occupied_7_day_avg IS NULL) AS DOUBLE) / count(*) AS null_share
FROM hospital_beds GROUP BY collection_week
UNION ALL
SELECT collection_week, 'all_pediatric_inpatient_bed_occupied_7_day_avg' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE all_pediatric_inpatient_bed_occupied_7_day_avg IS NULL) AS n_null,
  CAST(count(*) FILTER (WHERE all_pediatric_inpatient_bed_occupied_7_day_avg IS NULL) AS DOUBLE) / count(*) AS null_share
FROM hospital_beds GROUP BY collection_week
UNION ALL
SELECT collection_week, 'total_icu_beds_7_day_avg' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE total_icu_beds_7_day_avg IS NULL) AS n_null,
  CAST(count(*) FILTER (WHERE total_icu_beds_7_day_avg IS NULL) AS DOUBLE) / count(*) AS null_share
FROM hospital_beds GROUP BY collection_week
UNION ALL
SELECT collection_week, 'icu_beds_used_7_day_avg' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE icu_beds_used_7_day_avg IS NULL) AS n_null,
  CAST(count(*) FILTER (WHERE icu_beds_used_7_day_avg IS NULL) AS DOUBLE) / count(*) AS null_share
FROM hospital_beds GROUP BY collection_week
UNION ALL
SELECT collection_week, 'inpatient_beds_used_covid_7_day_avg' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE inpatient_beds_used_covid_7_day_avg IS NULL) AS n_null,
  CAST(count(*) FILTER (WHERE inpatient_beds_used_covid_7_day_avg IS NULL) AS DOUBLE) / count(*) AS null_share
FROM hospital_beds GROUP BY collection_week
UNION ALL
SELECT collection_week, 'staffed_icu_adult_patients_confirmed_covid_7_day_avg' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE staffed_icu_adult_patients_confirmed_covid_7_day_avg IS NULL) AS n_null,
  CAST(count(*) FILTER (WHERE staffed_icu_adult_patients_confirmed_covid_7_day_avg IS NULL) AS DOUBLE) / count(*) AS null_share
FROM hospital_beds GROUP BY collection_week
