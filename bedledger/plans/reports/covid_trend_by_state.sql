-- covid_trend_by_state: reference SQL (DuckDB) over the stored tables.
WITH t AS (
  SELECT h.state, b.collection_week, sum(b.inpatient_beds_used_covid_7_day_avg) AS covid
  FROM hospital_beds b JOIN hospitals h ON h.hospital_pk = b.hospital_pk
  GROUP BY h.state, b.collection_week
)
SELECT t.state, t.collection_week, t.covid,
  p.collection_week AS previous_week,
  p.covid AS previous_covid,
  t.covid - p.covid AS change,
  CASE WHEN p.covid <> 0 THEN CAST(t.covid - p.covid AS DOUBLE) / CAST(p.covid AS DOUBLE) END AS change_share
FROM t LEFT JOIN t AS p
  ON p.collection_week = t.collection_week - INTERVAL 7 DAY AND p.state IS NOT DISTINCT FROM t.state
