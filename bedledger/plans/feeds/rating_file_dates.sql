-- rating_file_dates: reference SQL (DuckDB) over the landed feeds and stored tables.
WITH rat_raw AS (
  SELECT DISTINCT source_file, received_at, line_no, record_date, facility_id, facility_name, address, city, state, zip_code, county_name, hospital_type, hospital_ownership, emergency_services, hospital_overall_rating
  FROM rating_feed
),
rat_clean AS (
  SELECT source_file, received_at, line_no,
    CASE WHEN record_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', 'Not Available') THEN NULL ELSE record_date END AS record_date,
    CASE WHEN facility_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', 'Not Available') THEN NULL ELSE facility_id END AS hospital_pk,
    CASE WHEN facility_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', 'Not Available') THEN NULL ELSE facility_name END AS hospital_name,
    CASE WHEN address IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', 'Not Available') THEN NULL ELSE address END AS address,
    CASE WHEN city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', 'Not Available') THEN NULL ELSE city END AS city,
    CASE WHEN state IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', 'Not Available') THEN NULL ELSE state END AS state,
    CASE WHEN zip_code IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', 'Not Available') THEN NULL ELSE zip_code END AS zip,
    CASE WHEN county_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', 'Not Available') THEN NULL ELSE county_name END AS county,
    CASE WHEN hospital_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', 'Not Available') THEN NULL ELSE hospital_type END AS hospital_type,
    CASE WHEN hospital_ownership IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', 'Not Available') THEN NULL ELSE hospital_ownership END AS hospital_owner,
    CASE WHEN emergency_services IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', 'Not Available') THEN NULL ELSE emergency_services END AS ems_provided,
    CASE WHEN hospital_overall_rating IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', 'Not Available') THEN NULL ELSE hospital_overall_rating END AS quality_rating
  FROM rat_raw
),
rat_parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(record_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(record_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(record_date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(record_date, '%Y/%m/%d') AS DATE) WHEN regexp_full_match(record_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(record_date, '%m/%d/%Y') AS DATE) END AS p_date,
    CASE WHEN regexp_full_match(zip, '[0-9]+') THEN TRY_CAST(zip AS INTEGER) END AS p_zip,
    CASE WHEN lower(ems_provided) IN ('yes', 'y', 'true') THEN true WHEN lower(ems_provided) IN ('no', 'n', 'false') THEN false END AS p_ems,
    CASE WHEN regexp_full_match(quality_rating, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(quality_rating AS DECIMAL(38,18))) AS INTEGER) END AS p_rating
  FROM rat_clean
),
rat AS (
  SELECT source_file, received_at, line_no, p_date AS record_date, hospital_pk, hospital_name, address, city, state,
    p_zip AS zip, county, hospital_type, hospital_owner, p_ems AS ems_provided, p_rating AS quality_rating,
    list_sort(list_filter([
      CASE WHEN record_date IS NOT NULL AND p_date IS NULL THEN 'record_date' END,
      CASE WHEN zip IS NOT NULL AND p_zip IS NULL THEN 'zip' END,
      CASE WHEN ems_provided IS NOT NULL AND p_ems IS NULL THEN 'ems_provided' END,
      CASE WHEN quality_rating IS NOT NULL AND p_rating IS NULL THEN 'quality_rating' END
    ], lambda x: x IS NOT NULL)) AS type_errors
  FROM rat_parsed
),
texts AS (
  SELECT DISTINCT source_file, line_no, CASE WHEN record_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', 'Not Available') THEN NULL ELSE record_date END AS t
  FROM rating_feed
),
per_file AS (
  SELECT source_file, count(*) AS n_lines, min(t) AS date_text,
    count(DISTINCT t) + CASE WHEN count(*) FILTER (WHERE t IS NULL) > 0 THEN 1 ELSE 0 END AS n_texts
  FROM texts GROUP BY source_file
),
rated AS (SELECT source_file, count(quality_rating) AS n_rated FROM rat GROUP BY source_file),
typed AS (SELECT *, CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(date_text, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(date_text, '%Y/%m/%d') AS DATE) WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(date_text, '%m/%d/%Y') AS DATE) END AS d FROM per_file)
SELECT t.source_file, t.date_text, t.d AS record_date, t.n_lines, coalesce(r.n_rated, 0) AS n_rated,
  CASE WHEN t.n_texts > 1 THEN 'mixed'
       WHEN t.date_text IS NOT NULL AND t.d IS NULL THEN 'type_error'
       WHEN t.d > DATE '2024-01-01' THEN 'future'
       ELSE 'ok' END AS status
FROM typed t LEFT JOIN rated r ON r.source_file = t.source_file
