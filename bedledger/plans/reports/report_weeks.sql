-- report_weeks: reference SQL (DuckDB) over the stored tables.
SELECT DISTINCT collection_week FROM hospital_beds ORDER BY collection_week DESC
