-- top_covid_cities: reference SQL (DuckDB) over the stored tables, report date 2021-03-05.
WITH g AS (
  SELECT h.state, h.city, sum(b.inpatient_beds_used_covid_7_day_avg) AS covid_cases
  FROM hospital_beds b JOIN hospitals h ON h.hospital_pk = b.hospital_pk
  WHERE b.collection_week = DATE '2021-03-05' AND b.inpatient_beds_used_covid_7_day_avg IS NOT NULL
  GROUP BY h.state, h.city
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY covid_cases DESC, state ASC NULLS LAST, city ASC NULLS LAST) AS INTEGER) AS rank,
    state, city, covid_cases FROM g
)
SELECT * FROM r WHERE rank <= 10 ORDER BY rank
