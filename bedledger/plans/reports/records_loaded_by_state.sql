-- records_loaded_by_state: reference SQL (DuckDB) over the stored tables.
SELECT b.collection_week, h.state, count(*) AS records_loaded
FROM hospital_beds b JOIN hospitals h ON h.hospital_pk = b.hospital_pk
GROUP BY b.collection_week, h.state
