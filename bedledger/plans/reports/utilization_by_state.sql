-- utilization_by_state: reference SQL (DuckDB) over the stored tables.
WITH g AS (
  SELECT b.collection_week, h.state,
    sum(b.all_adult_hospital_inpatient_bed_occupied_7_day_avg) + sum(b.all_pediatric_inpatient_bed_occupied_7_day_avg) AS occ,
    sum(b.all_adult_hospital_beds_7_day_avg) + sum(b.all_pediatric_inpatient_beds_7_day_avg) AS beds,
    count(*) AS n
  FROM hospital_beds b JOIN hospitals h ON h.hospital_pk = b.hospital_pk
  GROUP BY b.collection_week, h.state
)
SELECT collection_week, state, CAST(occ AS DOUBLE) / CAST(occ + beds AS DOUBLE) AS utilization, n AS n_hospitals
FROM g WHERE occ + beds > 0
