-- capacity_line_violations: reference SQL (DuckDB) over the landed feeds and stored tables.
WITH cap_raw AS (
  SELECT DISTINCT source_file, received_at, line_no, hospital_pk, collection_week, state, hospital_name, address, city, fips_code, geocoded_hospital_address, zip, all_adult_hospital_beds_7_day_avg, all_pediatric_inpatient_beds_7_day_avg, all_adult_hospital_inpatient_bed_occupied_7_day_avg, all_pediatric_inpatient_bed_occupied_7_day_avg, total_icu_beds_7_day_avg, icu_beds_used_7_day_avg, inpatient_beds_used_covid_7_day_avg, staffed_icu_adult_patients_confirmed_covid_7_day_avg
  FROM capacity_feed
),
cap_clean AS (
  SELECT source_file, received_at, line_no,
    CASE WHEN hospital_pk IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', '-999999') THEN NULL ELSE hospital_pk END AS hospital_pk,
    CASE WHEN collection_week IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', '-999999') THEN NULL ELSE collection_week END AS collection_week,
    CASE WHEN state IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', '-999999') THEN NULL ELSE state END AS state,
    CASE WHEN hospital_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', '-999999') THEN NULL ELSE hospital_name END AS hospital_name,
    CASE WHEN address IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', '-999999') THEN NULL ELSE address END AS address,
    CASE WHEN city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', '-999999') THEN NULL ELSE city END AS city,
    CASE WHEN fips_code IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', '-999999') THEN NULL ELSE fips_code END AS fips_code,
    CASE WHEN geocoded_hospital_address IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', '-999999') THEN NULL ELSE geocoded_hospital_address END AS geocoded_hospital_address,
    CASE WHEN zip IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', '-999999') OR (regexp_full_match(zip, '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(zip AS DECIMAL(18,6)) = -999999) THEN NULL ELSE zip END AS zip,
    CASE WHEN all_adult_hospital_beds_7_day_avg IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', '-999999') OR (regexp_full_match(all_adult_hospital_beds_7_day_avg, '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(all_adult_hospital_beds_7_day_avg AS DECIMAL(18,6)) = -999999) THEN NULL ELSE all_adult_hospital_beds_7_day_avg END AS all_adult_hospital_beds_7_day_avg,
    CASE WHEN all_pediatric_inpatient_beds_7_day_avg IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', '-999999') OR (regexp_full_match(all_pediatric_inpatient_beds_7_day_avg, '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(all_pediatric_inpatient_beds_7_day_avg AS DECIMAL(18,6)) = -999999) THEN NULL ELSE all_pediatric_inpatient_beds_7_day_avg END AS all_pediatric_inpatient_beds_7_day_avg,
    CASE WHEN all_adult_hospital_inpatient_bed_occupied_7_day_avg IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', '-999999') OR (regexp_full_match(all_adult_hospital_inpatient_bed_occupied_7_day_avg, '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(all_adult_hospital_inpatient_bed_occupied_7_day_avg AS DECIMAL(18,6)) = -999999) THEN NULL ELSE all_adult_hospital_inpatient_bed_occupied_7_day_avg END AS all_adult_hospital_inpatient_bed_occupied_7_day_avg,
    CASE WHEN all_pediatric_inpatient_bed_occupied_7_day_avg IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', '-999999') OR (regexp_full_match(all_pediatric_inpatient_bed_occupied_7_day_avg, '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(all_pediatric_inpatient_bed_occupied_7_day_avg AS DECIMAL(18,6)) = -999999) THEN NULL ELSE all_pediatric_inpatient_bed_occupied_7_day_avg END AS all_pediatric_inpatient_bed_occupied_7_day_avg,
    CASE WHEN total_icu_beds_7_day_avg IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', '-999999') OR (regexp_full_match(total_icu_beds_7_day_avg, '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(total_icu_beds_7_day_avg AS DECIMAL(18,6)) = -999999) THEN NULL ELSE total_icu_beds_7_day_avg END AS total_icu_beds_7_day_avg,
    CASE WHEN icu_beds_used_7_day_avg IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', '-999999') OR (regexp_full_match(icu_beds_used_7_day_avg, '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(icu_beds_used_7_day_avg AS DECIMAL(18,6)) = -999999) THEN NULL ELSE icu_beds_used_7_day_avg END AS icu_beds_used_7_day_avg,
    CASE WHEN inpatient_beds_used_covid_7_day_avg IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', '-999999') OR (regexp_full_match(inpatient_beds_used_covid_7_day_avg, '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(inpatient_beds_used_covid_7_day_avg AS DECIMAL(18,6)) = -999999) THEN NULL ELSE inpatient_beds_used_covid_7_day_avg END AS inpatient_beds_used_covid_7_day_avg,
    CASE WHEN staffed_icu_adult_patients_confirmed_covid_7_day_avg IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null', '-999999') OR (regexp_full_match(staffed_icu_adult_patients_confirmed_covid_7_day_avg, '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(staffed_icu_adult_patients_confirmed_covid_7_day_avg AS DECIMAL(18,6)) = -999999) THEN NULL ELSE staffed_icu_adult_patients_confirmed_covid_7_day_avg END AS staffed_icu_adult_patients_confirmed_covid_7_day_avg
  FROM cap_raw
),
cap_parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(collection_week, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(collection_week, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(collection_week, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(collection_week, '%Y/%m/%d') AS DATE) WHEN regexp_full_match(collection_week, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(collection_week, '%m/%d/%Y') AS DATE) END AS p_week,
    CASE WHEN regexp_full_match(zip, '[0-9]+') THEN TRY_CAST(zip AS INTEGER) END AS p_zip,
    CASE WHEN regexp_full_match(geocoded_hospital_address, 'POINT \(([+-]?[0-9]+(?:\.[0-9]+)?) ([+-]?[0-9]+(?:\.[0-9]+)?)\)') THEN TRY_CAST(regexp_extract(geocoded_hospital_address, 'POINT \(([+-]?[0-9]+(?:\.[0-9]+)?) ([+-]?[0-9]+(?:\.[0-9]+)?)\)', 1) AS DECIMAL(18,6)) END AS p_long,
    CASE WHEN regexp_full_match(geocoded_hospital_address, 'POINT \(([+-]?[0-9]+(?:\.[0-9]+)?) ([+-]?[0-9]+(?:\.[0-9]+)?)\)') THEN TRY_CAST(regexp_extract(geocoded_hospital_address, 'POINT \(([+-]?[0-9]+(?:\.[0-9]+)?) ([+-]?[0-9]+(?:\.[0-9]+)?)\)', 2) AS DECIMAL(18,6)) END AS p_lat,
    CASE WHEN regexp_full_match(all_adult_hospital_beds_7_day_avg, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(all_adult_hospital_beds_7_day_avg AS DECIMAL(18,6)) END AS p_all_adult_hospital_beds_7_day_avg,
    CASE WHEN regexp_full_match(all_pediatric_inpatient_beds_7_day_avg, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(all_pediatric_inpatient_beds_7_day_avg AS DECIMAL(18,6)) END AS p_all_pediatric_inpatient_beds_7_day_avg,
    CASE WHEN regexp_full_match(all_adult_hospital_inpatient_bed_occupied_7_day_avg, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(all_adult_hospital_inpatient_bed_occupied_7_day_avg AS DECIMAL(18,6)) END AS p_all_adult_hospital_inpatient_bed_occupied_7_day_avg,
    CASE WHEN regexp_full_match(all_pediatric_inpatient_bed_occupied_7_day_avg, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(all_pediatric_inpatient_bed_occupied_7_day_avg AS DECIMAL(18,6)) END AS p_all_pediatric_inpatient_bed_occupied_7_day_avg,
    CASE WHEN regexp_full_match(total_icu_beds_7_day_avg, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(total_icu_beds_7_day_avg AS DECIMAL(18,6)) END AS p_total_icu_beds_7_day_avg,
    CASE WHEN regexp_full_match(icu_beds_used_7_day_avg, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(icu_beds_used_7_day_avg AS DECIMAL(18,6)) END AS p_icu_beds_used_7_day_avg,
    CASE WHEN regexp_full_match(inpatient_beds_used_covid_7_day_avg, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(inpatient_beds_used_covid_7_day_avg AS DECIMAL(18,6)) END AS p_inpatient_beds_used_covid_7_day_avg,
    CASE WHEN regexp_full_match(staffed_icu_adult_patients_confirmed_covid_7_day_avg, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(staffed_icu_adult_patients_confirmed_covid_7_day_avg AS DECIMAL(18,6)) END AS p_staffed_icu_adult_patients_confirmed_covid_7_day_avg
  FROM cap_clean
),
cap AS (
  SELECT source_file, received_at, line_no, hospital_pk, p_week AS collection_week, state, hospital_name, address, city,
    p_zip AS zip, fips_code, p_lat AS lat, p_long AS long,
    p_all_adult_hospital_beds_7_day_avg AS all_adult_hospital_beds_7_day_avg, p_all_pediatric_inpatient_beds_7_day_avg AS all_pediatric_inpatient_beds_7_day_avg, p_all_adult_hospital_inpatient_bed_occupied_7_day_avg AS all_adult_hospital_inpatient_bed_occupied_7_day_avg, p_all_pediatric_inpatient_bed_occupied_7_day_avg AS all_pediatric_inpatient_bed_occupied_7_day_avg, p_total_icu_beds_7_day_avg AS total_icu_beds_7_day_avg, p_icu_beds_used_7_day_avg AS icu_beds_used_7_day_avg, p_inpatient_beds_used_covid_7_day_avg AS inpatient_beds_used_covid_7_day_avg, p_staffed_icu_adult_patients_confirmed_covid_7_day_avg AS staffed_icu_adult_patients_confirmed_covid_7_day_avg,
    list_sort(list_filter([
      CASE WHEN collection_week IS NOT NULL AND p_week IS NULL THEN 'collection_week' END,
      CASE WHEN zip IS NOT NULL AND p_zip IS NULL THEN 'zip' END,
      CASE WHEN geocoded_hospital_address IS NOT NULL AND (p_lat IS NULL OR p_long IS NULL) THEN 'geocoded_hospital_address' END,
      CASE WHEN all_adult_hospital_beds_7_day_avg IS NOT NULL AND p_all_adult_hospital_beds_7_day_avg IS NULL THEN 'all_adult_hospital_beds_7_day_avg' END,
      CASE WHEN all_pediatric_inpatient_beds_7_day_avg IS NOT NULL AND p_all_pediatric_inpatient_beds_7_day_avg IS NULL THEN 'all_pediatric_inpatient_beds_7_day_avg' END,
      CASE WHEN all_adult_hospital_inpatient_bed_occupied_7_day_avg IS NOT NULL AND p_all_adult_hospital_inpatient_bed_occupied_7_day_avg IS NULL THEN 'all_adult_hospital_inpatient_bed_occupied_7_day_avg' END,
      CASE WHEN all_pediatric_inpatient_bed_occupied_7_day_avg IS NOT NULL AND p_all_pediatric_inpatient_bed_occupied_7_day_avg IS NULL THEN 'all_pediatric_inpatient_bed_occupied_7_day_avg' END,
      CASE WHEN total_icu_beds_7_day_avg IS NOT NULL AND p_total_icu_beds_7_day_avg IS NULL THEN 'total_icu_beds_7_day_avg' END,
      CASE WHEN icu_beds_used_7_day_avg IS NOT NULL AND p_icu_beds_used_7_day_avg IS NULL THEN 'icu_beds_used_7_day_avg' END,
      CASE WHEN inpatient_beds_used_covid_7_day_avg IS NOT NULL AND p_inpatient_beds_used_covid_7_day_avg IS NULL THEN 'inpatient_beds_used_covid_7_day_avg' END,
      CASE WHEN staffed_icu_adult_patients_confirmed_covid_7_day_avg IS NOT NULL AND p_staffed_icu_adult_patients_confirmed_covid_7_day_avg IS NULL THEN 'staffed_icu_adult_patients_confirmed_covid_7_day_avg' END
    ], lambda x: x IS NOT NULL)) AS type_errors
  FROM cap_parsed
),
gate AS (
  SELECT source_file, count(*) AS n_lines,
    count(DISTINCT collection_week) + CASE WHEN count(*) FILTER (WHERE collection_week IS NULL) > 0 THEN 1 ELSE 0 END AS n_weeks,
    count(DISTINCT collection_week) = 1 AND count(*) FILTER (WHERE collection_week IS NULL) = 0 AS passes,
    min(collection_week) AS file_week, min(received_at) AS received_at
  FROM cap GROUP BY source_file
),
v AS (
  SELECT c.source_file, c.line_no, c.hospital_pk, list_sort(list_distinct(list_filter(list_concat([CASE WHEN c.hospital_pk IS NULL THEN 'null_key' END], list_transform(c.type_errors, lambda e: 'type:' || e), [CASE WHEN c.zip IS NULL AND NOT list_contains(c.type_errors, 'zip') THEN 'missing_zip' END], [CASE WHEN c.collection_week IS NULL AND NOT list_contains(c.type_errors, 'collection_week') THEN 'null_week' END], [CASE WHEN c.collection_week > DATE '2024-01-01' THEN 'future_week' END], [CASE WHEN c.all_adult_hospital_beds_7_day_avg < 0 THEN 'negative:all_adult_hospital_beds_7_day_avg' END, CASE WHEN c.all_pediatric_inpatient_beds_7_day_avg < 0 THEN 'negative:all_pediatric_inpatient_beds_7_day_avg' END, CASE WHEN c.all_adult_hospital_inpatient_bed_occupied_7_day_avg < 0 THEN 'negative:all_adult_hospital_inpatient_bed_occupied_7_day_avg' END, CASE WHEN c.all_pediatric_inpatient_bed_occupied_7_day_avg < 0 THEN 'negative:all_pediatric_inpatient_bed_occupied_7_day_avg' END, CASE WHEN c.total_icu_beds_7_day_avg < 0 THEN 'negative:total_icu_beds_7_day_avg' END, CASE WHEN c.icu_beds_used_7_day_avg < 0 THEN 'negative:icu_beds_used_7_day_avg' END, CASE WHEN c.inpatient_beds_used_covid_7_day_avg < 0 THEN 'negative:inpatient_beds_used_covid_7_day_avg' END, CASE WHEN c.staffed_icu_adult_patients_confirmed_covid_7_day_avg < 0 THEN 'negative:staffed_icu_adult_patients_confirmed_covid_7_day_avg' END], [CASE WHEN NOT g.passes THEN 'mixed_file' END]), lambda x: x IS NOT NULL))) AS reasons
  FROM cap c JOIN gate g ON g.source_file = c.source_file
)
SELECT * FROM v WHERE len(reasons) > 0
