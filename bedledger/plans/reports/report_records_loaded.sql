-- report_records_loaded: reference SQL (DuckDB) over the stored tables, report date 2021-03-05.
SELECT collection_week, count(*) AS records_loaded
FROM hospital_beds
WHERE collection_week <= DATE '2021-03-05'
GROUP BY collection_week
ORDER BY collection_week
