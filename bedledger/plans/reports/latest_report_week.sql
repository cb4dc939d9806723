-- latest_report_week: reference SQL (DuckDB) over the stored tables.
SELECT max(collection_week) AS latest_week FROM hospital_beds
