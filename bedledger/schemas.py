"""Schemas of the stored tables and the column groups each feed owns.

Three tables make up the warehouse:

* ``hospitals`` - one row per facility, overwritten in place (type-1 dimension);
* ``hospital_beds`` - one row per facility and collection week;
* ``hospital_quality`` - one row per facility and rating snapshot date.

Measures and coordinates are ``decimal(18,6)`` so that sums are exact and do
not depend on how rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import types as T

MEASURE_TYPE = T.DecimalType(18, 6)
SUM_TYPE = T.DecimalType(38, 6)

# The eight bed measures of the weekly capacity file, in file order.
ADULT_BEDS = "all_adult_hospital_beds_7_day_avg"
PED_BEDS = "all_pediatric_inpatient_beds_7_day_avg"
ADULT_OCC = "all_adult_hospital_inpatient_bed_occupied_7_day_avg"
PED_OCC = "all_pediatric_inpatient_bed_occupied_7_day_avg"
ICU_BEDS = "total_icu_beds_7_day_avg"
ICU_USED = "icu_beds_used_7_day_avg"
COVID = "inpatient_beds_used_covid_7_day_avg"
ICU_COVID = "staffed_icu_adult_patients_confirmed_covid_7_day_avg"

MEASURES = (ADULT_BEDS, PED_BEDS, ADULT_OCC, PED_OCC, ICU_BEDS, ICU_USED, COVID, ICU_COVID)

HOSPITALS_SCHEMA = T.StructType(
    [
        T.StructField("hospital_pk", T.StringType(), False),
        T.StructField("hospital_name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("zip", T.IntegerType()),
        T.StructField("county", T.StringType()),
        T.StructField("fips_code", T.StringType()),
        T.StructField("lat", MEASURE_TYPE),
        T.StructField("long", MEASURE_TYPE),
        T.StructField("hospital_type", T.StringType()),
        T.StructField("hospital_owner", T.StringType()),
        T.StructField("ems_provided", T.BooleanType()),
    ]
)

BEDS_SCHEMA = T.StructType(
    [
        T.StructField("hospital_pk", T.StringType(), False),
        T.StructField("collection_week", T.DateType(), False),
    ]
    + [T.StructField(m, MEASURE_TYPE) for m in MEASURES]
)

QUALITY_SCHEMA = T.StructType(
    [
        T.StructField("hospital_pk", T.StringType(), False),
        T.StructField("record_date", T.DateType(), False),
        T.StructField("quality_rating", T.IntegerType()),
    ]
)

TABLE_SCHEMAS = {
    "hospitals": HOSPITALS_SCHEMA,
    "hospital_beds": BEDS_SCHEMA,
    "hospital_quality": QUALITY_SCHEMA,
}

HOSPITAL_KEY = ("hospital_pk",)
BEDS_KEY = ("hospital_pk", "collection_week")
QUALITY_KEY = ("hospital_pk", "record_date")

# Dimension columns written by each feed. The shared five take the value of
# whichever feed loaded last; the rest belong to one feed only.
SHARED_HOSPITAL_COLUMNS = ("hospital_name", "address", "city", "state", "zip")
CAPACITY_HOSPITAL_COLUMNS = SHARED_HOSPITAL_COLUMNS + ("fips_code", "lat", "long")
RATING_HOSPITAL_COLUMNS = SHARED_HOSPITAL_COLUMNS + (
    "county",
    "hospital_owner",
    "hospital_type",
    "ems_provided",
)
HOSPITAL_COLUMNS = tuple(f.name for f in HOSPITALS_SCHEMA.fields)

# Bookkeeping columns every landed feed line carries.
LINE_COLUMNS = ("source_file", "received_at", "line_no")
