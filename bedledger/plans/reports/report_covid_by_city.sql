-- report_covid_by_city: reference SQL (DuckDB) over the stored tables, report date 2021-03-05.
WITH g AS (
  SELECT sum(h.lat)::DOUBLE / count(h.lat) AS lat, sum(h.long)::DOUBLE / count(h.long) AS long,
    h.city, h.state, sum(b.inpatient_beds_used_covid_7_day_avg) AS covid_cases
  FROM hospital_beds b JOIN hospitals h ON h.hospital_pk = b.hospital_pk
  WHERE b.collection_week = DATE '2021-03-05' AND b.inpatient_beds_used_covid_7_day_avg IS NOT NULL
  GROUP BY h.state, h.city
)
SELECT lat, long, city, state, covid_cases,
  city || ', ' || state || '<br>COVID Cases: ' || CAST(CAST(covid_cases AS DOUBLE) AS VARCHAR) AS label,
  sqrt(CAST(covid_cases AS DOUBLE)) * 1.5 AS size
FROM g
