-- latest_rating_as_of: reference SQL (DuckDB) over the stored tables, report date 2021-03-05.
SELECT hospital_pk, max(record_date) AS record_date,
  arg_max_null(quality_rating, record_date) AS quality_rating
FROM hospital_quality WHERE record_date <= DATE '2021-03-05'
GROUP BY hospital_pk
