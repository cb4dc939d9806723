-- beds_by_quality_over_time: reference SQL (DuckDB) over the stored tables.
WITH v AS (
  SELECT b.hospital_pk, b.collection_week,
    CAST(b.all_adult_hospital_inpatient_bed_occupied_7_day_avg + b.all_pediatric_inpatient_bed_occupied_7_day_avg AS DOUBLE) / NULLIF(CAST(b.all_adult_hospital_inpatient_bed_occupied_7_day_avg + b.all_pediatric_inpatient_bed_occupied_7_day_avg + b.all_adult_hospital_beds_7_day_avg + b.all_pediatric_inpatient_beds_7_day_avg AS DOUBLE), 0) AS beds_in_use,
    (SELECT arg_max_null(q.quality_rating, q.record_date) FROM hospital_quality q
      WHERE q.hospital_pk = b.hospital_pk AND q.record_date <= b.collection_week) AS quality_rating,
    EXISTS (SELECT 1 FROM hospital_quality q
      WHERE q.hospital_pk = b.hospital_pk AND q.record_date <= b.collection_week) AS rated
  FROM hospital_beds b JOIN hospitals h ON h.hospital_pk = b.hospital_pk
  WHERE coalesce(b.all_adult_hospital_beds_7_day_avg, 0) > 0
)
SELECT collection_week, quality_rating, count(*) AS n_hospitals, count(beds_in_use) AS n_with_ratio,
  avg(beds_in_use) AS mean_beds_in_use
FROM v WHERE rated
GROUP BY collection_week, quality_rating
