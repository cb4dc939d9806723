-- covid_share_by_state_week: reference SQL (DuckDB) over the stored tables.
WITH g AS (
  SELECT b.collection_week, h.state, sum(b.inpatient_beds_used_covid_7_day_avg) AS covid, sum(b.all_adult_hospital_inpatient_bed_occupied_7_day_avg) + sum(b.all_pediatric_inpatient_bed_occupied_7_day_avg) AS occupied
  FROM hospital_beds b JOIN hospitals h ON h.hospital_pk = b.hospital_pk
  GROUP BY b.collection_week, h.state
)
SELECT collection_week, state, covid, occupied,
  CASE WHEN occupied <> 0 THEN CAST(covid AS DOUBLE) / CAST(occupied AS DOUBLE) END AS covid_share
FROM g
