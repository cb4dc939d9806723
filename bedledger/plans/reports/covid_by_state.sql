-- covid_by_state: reference SQL (DuckDB) over the stored tables, report date 2021-03-05.
SELECT h.state, sum(h.lat)::DOUBLE / count(h.lat) AS lat, sum(h.long)::DOUBLE / count(h.long) AS long,
  sum(b.inpatient_beds_used_covid_7_day_avg) AS covid_cases, count(*) AS n_hospitals
FROM hospital_beds b JOIN hospitals h ON h.hospital_pk = b.hospital_pk
WHERE b.collection_week = DATE '2021-03-05' AND b.inpatient_beds_used_covid_7_day_avg IS NOT NULL
GROUP BY h.state
