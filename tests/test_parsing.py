"""Parsing, formatting and CSV landing on small rows built here, odd ones
included (all values below are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bedledger.functions.formatting import float_text, point_text
from bedledger.functions.parsing import (
    capacity_number_text,
    parse_date,
    parse_decimal,
    parse_lat,
    parse_long,
    parse_rating,
    parse_yes_no,
    parse_zip,
)
from bedledger.sources.feeds import MissingColumnsError, read_capacity_csv, read_rating_csv, typed_capacity_feed

HEADER = (
    "hospital_pk,state,hospital_name,address,city,zip,fips_code,geocoded_hospital_address,collection_week,"
    "all_adult_hospital_beds_7_day_avg,all_pediatric_inpatient_beds_7_day_avg,"
    "all_adult_hospital_inpatient_bed_occupied_7_day_avg,all_pediatric_inpatient_bed_occupied_7_day_avg,"
    "total_icu_beds_7_day_avg,icu_beds_used_7_day_avg,inpatient_beds_used_covid_7_day_avg,"
    "staffed_icu_adult_patients_confirmed_covid_7_day_avg"
)


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2021-10-01", dt.date(2021, 10, 1)),
        ("2021/1/1", dt.date(2021, 1, 1)),
        ("10/1/2021", dt.date(2021, 10, 1)),
        ("2021-7-1", dt.date(2021, 7, 1)),
        ("2022-07-01 00:00:00", None),
        ("2021-13-01", None),
        ("01.10.2021", None),
    ],
)
def test_parse_date(spark, text, expected):
    assert one(spark, parse_date, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("12.5", Decimal("12.5")), ("-3", Decimal("-3")), ("0.0000005", Decimal("0.000001")), ("12,5", None),
     ("TBD", None), ("1O4.2", None), ("..", None), ("7.0.1", None), ("5.", None), (".5", None)],
)
def test_parse_decimal(spark, text, expected):
    assert one(spark, parse_decimal, text) == expected


@pytest.mark.parametrize("text", ["-999999", "-999999.0", "-999999.00", "NA", "", "n/a", "NULL", "nan"])
def test_capacity_number_tokens_are_null(spark, text):
    assert one(spark, capacity_number_text, text) is None


def test_zip_and_points(spark):
    assert one(spark, parse_zip, "02115") == 2115
    assert one(spark, parse_zip, "15213-1234") is None
    assert one(spark, parse_long, "POINT (-80.5 40.1)") == Decimal("-80.5")
    assert one(spark, parse_lat, "POINT (-80.5 40.1)") == Decimal("40.1")
    for bad in ("POINT (-81.2)", "POINT EMPTY", "(-80.5, 40.1)", "-79.9"):
        assert one(spark, parse_lat, bad) is None


@pytest.mark.parametrize(
    "text, expected",
    [("Yes", True), ("y", True), ("TRUE", True), ("no", False), ("N", False), ("Maybe", None), ("on", None)],
)
def test_yes_no(spark, text, expected):
    assert one(spark, parse_yes_no, text) is expected


@pytest.mark.parametrize("text, expected", [("3.5", 4), ("2.5", 3), ("7", 7), ("4.0", 4), ("3.4999999", 3), ("x", None)])
def test_rating(spark, text, expected):
    assert one(spark, parse_rating, text) == expected


@settings(max_examples=60, deadline=None)
@given(st.floats(allow_nan=False, allow_infinity=False, width=64))
def test_float_text_matches_shortest_round_trip(spark, x):
    got = one(spark, float_text, x, "double")
    assert float(got) == x
    assert got == repr(x) or float(got) == float(repr(x))


@pytest.mark.parametrize("x", [16.0, -80.5, 12345678.0, 0.0001, 1e-05, 1.5e16, 1e16, 123456789012345.6, 0.5])
def test_float_text_layout(spark, x):
    assert one(spark, float_text, x, "double") == repr(x)


def test_point_text_round_trips(spark):
    df = spark.createDataFrame(
        [(Decimal("-80.000000"), Decimal("40.500000")), (None, Decimal("1.000000")), (Decimal("2.000000"), None)],
        "long decimal(18,6), lat decimal(18,6)",
    )
    texts = [r[0] for r in df.select(point_text(F.col("long"), F.col("lat"))).collect()]
    assert texts == ["POINT (-80.0 40.5)", "NA", "NA"]


def test_csv_landing_by_header_name(spark, tmp_path):
    # Made-up lines: shuffled columns, an extra column, a quoted comma,
    # doubled quotes and a line break inside quotes.
    cols = HEADER.split(",")
    shuffled = list(reversed(cols)) + ["hospital_subtype"]
    rows = [
        dict(zip(cols, ["010001", "PA", 'ALPHA "NORTH"', "1 MAIN ST", "PITTSBURGH", "15213", "42003",
                        "POINT (-80.0 40.0)", "2022-10-14", "100", "20", "60", "10", "12", "8", "5.5", "1"])),
        dict(zip(cols, ["010002", "PA", "BETA", "2 OAK AVE, SUITE 3\nREAR", "PITTSBURGH", "15219", "42003",
                        "NA", "2022-10-14", "50.5", "-999999", "30", "-999999", "6", "4", "2", "0"])),
    ]

    def quote(v):
        return '"' + v.replace('"', '""') + '"'

    lines = [",".join(shuffled)] + [",".join(quote(r.get(c, "x")) for c in shuffled) for r in rows]
    path = tmp_path / "capacity_20221014.csv"
    path.write_text("\n".join(lines) + "\n")
    landed = read_capacity_csv(spark, str(path))
    typed = {r["hospital_pk"]: r for r in typed_capacity_feed(landed).collect()}
    assert typed["010001"]["hospital_name"] == 'ALPHA "NORTH"'
    assert typed["010002"]["address"] == "2 OAK AVE, SUITE 3\nREAR"
    assert typed["010002"]["all_pediatric_inpatient_beds_7_day_avg"] is None
    assert typed["010002"]["lat"] is None and typed["010002"]["type_errors"] == []
    assert typed["010001"]["long"] == Decimal("-80.0")
    assert sorted(r["line_no"] for r in typed.values()) == [1, 2]


def test_missing_header_is_an_error(spark, tmp_path):
    path = tmp_path / "capacity_bad.csv"
    path.write_text(HEADER.replace(",zip", "") + "\n")
    with pytest.raises(MissingColumnsError):
        typed_capacity_feed(read_capacity_csv(spark, str(path)))


def test_csv_line_numbers_follow_file_order_across_splits(spark, tmp_path):
    # Made-up files large enough to be read in many small splits.
    for name, n in (("a.csv", 3000), ("b.csv", 1700)):
        rows = "\n".join(f"{i},{name}-{i}" for i in range(1, n + 1))
        (tmp_path / name).write_text("expected,text\n" + rows + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        landed = read_capacity_csv(spark, str(tmp_path), multiline=False)
        assert landed.rdd.getNumPartitions() > 4
        got = [(r["source_file"], int(r["expected"]), r["line_no"]) for r in landed.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(got) == 4700
    assert all(expected == line_no for _, expected, line_no in got)
    assert sorted({f for f, _, _ in got}) == ["a.csv", "b.csv"]


@pytest.mark.parametrize("text", ["1000000000000", "12.5\n", "-1e5", "TBD"])
def test_unreadable_measures_are_type_errors_not_missing(spark, text):
    kept = one(spark, capacity_number_text, text)
    assert kept == text and one(spark, parse_decimal, kept) is None


def test_only_the_exact_sentinel_is_missing(spark):
    assert one(spark, capacity_number_text, "-999999.0000001") == "-999999.0000001"
    assert one(spark, parse_zip, "15213\n") is None and one(spark, parse_zip, "1234567890123") is None


def test_small_coordinates_read_back(spark):
    points = [(Decimal("0.000012"), Decimal("-0.000100")), (Decimal("-0.000001"), Decimal("0.000000")), (Decimal("-80.123456"), Decimal("40.000000"))]
    df = spark.createDataFrame(points, "long decimal(18,6), lat decimal(18,6)").withColumn("text", point_text(F.col("long"), F.col("lat")))
    for row in df.select("long", "lat", parse_long(F.col("text")), parse_lat(F.col("text"))).collect():
        assert (row[0], row[1]) == (row[2], row[3])


def test_csv_files_with_other_column_orders_load_in_one_read(spark, tmp_path):
    # Made-up files: the same columns in two orders, one column in the second only.
    (tmp_path / "a.csv").write_text("hospital_pk,city\n1,ERIE\n2,YORK\n")
    (tmp_path / "b 2.csv").write_text("city,extra,hospital_pk\nREADING,x,3\n")
    rows = read_capacity_csv(spark, str(tmp_path)).collect()
    assert sorted((r["hospital_pk"], r["city"], r["extra"], r["line_no"]) for r in rows) == [("1", "ERIE", None, 1), ("2", "YORK", None, 2), ("3", "READING", "x", 1)]


def test_a_needed_column_that_one_file_lacks_is_an_error(spark, tmp_path):
    # Made-up files: the second would load its city as missing.
    (tmp_path / "a.csv").write_text("hospital_pk,city\n1,ERIE\n")
    (tmp_path / "b.csv").write_text("hospital_pk,extra\n2,x\n")
    with pytest.raises(MissingColumnsError, match="b.csv lacks .*city"):
        read_capacity_csv(spark, str(tmp_path))
    (tmp_path / "ratings").mkdir()
    (tmp_path / "ratings" / "c.csv").write_text("Facility ID,ZIP Code\n1,15213\n")
    (tmp_path / "ratings" / "d.csv").write_text("Facility ID\n2\n")
    with pytest.raises(MissingColumnsError, match="d.csv lacks .*zip_code"):
        read_rating_csv(spark, str(tmp_path / "ratings"))
