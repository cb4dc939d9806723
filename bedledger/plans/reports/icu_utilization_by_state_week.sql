-- icu_utilization_by_state_week: reference SQL (DuckDB) over the stored tables.
WITH g AS (
  SELECT b.collection_week, h.state, sum(b.total_icu_beds_7_day_avg) AS icu_beds, sum(b.icu_beds_used_7_day_avg) AS icu_used, sum(b.staffed_icu_adult_patients_confirmed_covid_7_day_avg) AS icu_covid
  FROM hospital_beds b JOIN hospitals h ON h.hospital_pk = b.hospital_pk
  GROUP BY b.collection_week, h.state
)
SELECT collection_week, state, icu_beds, icu_used, icu_covid,
  CASE WHEN icu_beds <> 0 THEN CAST(icu_used AS DOUBLE) / CAST(icu_beds AS DOUBLE) END AS icu_utilization
FROM g
