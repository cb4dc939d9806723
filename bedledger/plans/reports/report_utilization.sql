-- report_utilization: reference SQL (DuckDB) over the stored tables.
WITH g AS (
  SELECT b.collection_week, h.state, h.city, sum(h.lat)::DOUBLE / count(h.lat) AS lat, sum(h.long)::DOUBLE / count(h.long) AS long,
    sum(b.all_adult_hospital_inpatient_bed_occupied_7_day_avg) + sum(b.all_pediatric_inpatient_bed_occupied_7_day_avg) AS occ,
    sum(b.all_adult_hospital_beds_7_day_avg) + sum(b.all_pediatric_inpatient_beds_7_day_avg) AS beds,
    count(*) AS n
  FROM hospital_beds b JOIN hospitals h ON h.hospital_pk = b.hospital_pk
  GROUP BY b.collection_week, h.state, h.city
)
SELECT collection_week, state, city, lat, long,
  CAST(occ AS DOUBLE) / CAST(occ + beds AS DOUBLE) AS utilization,
  city || ', ' || state AS addr,
  pow(CAST(occ AS DOUBLE) / CAST(occ + beds AS DOUBLE), 3) AS size
FROM g WHERE occ + beds > 0
ORDER BY collection_week
