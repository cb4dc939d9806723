-- sentinel_counts_by_file: reference SQL (DuckDB) over the landed feeds and stored tables.
WITH lines AS (
  SELECT DISTINCT source_file, line_no, all_adult_hospital_beds_7_day_avg, all_pediatric_inpatient_beds_7_day_avg, all_adult_hospital_inpatient_bed_occupied_7_day_avg, all_pediatric_inpatient_bed_occupied_7_day_avg, total_icu_beds_7_day_avg, icu_beds_used_7_day_avg, inpatient_beds_used_covid_7_day_avg, staffed_icu_adult_patients_confirmed_covid_7_day_avg FROM capacity_feed
),
long AS (
  UNPIVOT lines ON all_adult_hospital_beds_7_day_avg, all_pediatric_inpatient_beds_7_day_avg, all_adult_hospital_inpatient_bed_occupied_7_day_avg, all_pediatric_inpatient_bed_occupied_7_day_avg, total_icu_beds_7_day_avg, icu_beds_used_7_day_avg, inpatient_beds_used_covid_7_day_avg, staffed_icu_adult_patients_confirmed_covid_7_day_avg INTO NAME column_name VALUE v
),
per_file AS (SELECT source_file, count(*) AS n_lines FROM lines GROUP BY source_file)
SELECT l.source_file, l.column_name, count(*) AS n_suppressed, p.n_lines
FROM long l JOIN per_file p ON p.source_file = l.source_file
WHERE l.v = '-999999' OR (regexp_full_match(l.v, '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(l.v AS DECIMAL(18,6)) = -999999)
GROUP BY l.source_file, l.column_name, p.n_lines
