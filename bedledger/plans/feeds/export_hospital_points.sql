-- export_hospital_points: reference SQL (DuckDB) over the landed feeds and stored tables.
SELECT hospital_pk,
  CASE WHEN lat IS NULL OR long IS NULL THEN 'NA'
       ELSE 'POINT (' || CAST(CAST(long AS DOUBLE) AS VARCHAR) || ' ' || CAST(CAST(lat AS DOUBLE) AS VARCHAR) || ')' END
    AS geocoded_hospital_address
FROM hospitals
