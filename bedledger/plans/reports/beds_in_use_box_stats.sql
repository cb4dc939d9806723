-- beds_in_use_box_stats: reference SQL (DuckDB) over the stored tables, report date 2021-03-05.
WITH rating_in_force AS (
  SELECT hospital_pk, arg_max_null(quality_rating, record_date) AS quality_rating
  FROM hospital_quality WHERE record_date <= DATE '2021-03-05' GROUP BY hospital_pk
),
v AS (
  SELECT CAST(b.all_adult_hospital_inpatient_bed_occupied_7_day_avg + b.all_pediatric_inpatient_bed_occupied_7_day_avg AS DOUBLE) / NULLIF(CAST(b.all_adult_hospital_inpatient_bed_occupied_7_day_avg + b.all_pediatric_inpatient_bed_occupied_7_day_avg + b.all_adult_hospital_beds_7_day_avg + b.all_pediatric_inpatient_beds_7_day_avg AS DOUBLE), 0) AS x, r.quality_rating
  FROM hospital_beds b
  JOIN hospitals h ON h.hospital_pk = b.hospital_pk
  JOIN rating_in_force r ON r.hospital_pk = b.hospital_pk
  WHERE b.collection_week = DATE '2021-03-05' AND coalesce(b.all_adult_hospital_beds_7_day_avg, 0) > 0
),
q AS (
  SELECT quality_rating, count(*) AS n,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
  FROM v WHERE x IS NOT NULL GROUP BY quality_rating
)
SELECT q.quality_rating, q.n, q.q1, q.median, q.q3,
  min(v.x) FILTER (WHERE v.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
  max(v.x) FILTER (WHERE v.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
  count(*) FILTER (WHERE v.x < q.q1 - 1.5 * (q.q3 - q.q1) OR v.x > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN v ON v.quality_rating IS NOT DISTINCT FROM q.quality_rating AND v.x IS NOT NULL
GROUP BY q.quality_rating, q.n, q.q1, q.median, q.q3
