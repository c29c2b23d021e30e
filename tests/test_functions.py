"""Column functions: cell cleaning, strict dates, birth-date reordering, ages, countries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedwright.functions import (
    age_years,
    clean_cell,
    country_name,
    country_table,
    days_since,
    dob_as_yyyymmdd,
    parse_yyyymmdd,
    rtrim_spaces,
    strip_whitespace,
)


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_cell_unquotes_then_nulls(spark):
    values = ['"a|b"', '"say ""hi"""', '"NA"', "NA", "None", "", "nan ", '"', '""', " x "]
    assert one_col(spark, values, clean_cell) == ["a|b", 'say "hi"', None, None, None, None, "nan ", '"', None, " x "]


def test_parse_dates_strict(spark):
    values = ["20240229", "20230229", "2024022", "20240101 ", "2024-01-01", "15000101", "abcdefgh", None, "20231131"]
    got = one_col(spark, values, parse_yyyymmdd)
    assert got == [dt.date(2024, 2, 29), None, None, None, None, dt.date(1500, 1, 1), None, None, None]


def test_birth_dates_reordered_by_position(spark):
    values = ["25121957", "25121957xx", "2512195", "INVALID_DOB", "29022023", "29022024"]
    got = one_col(spark, values, lambda c: parse_yyyymmdd(dob_as_yyyymmdd(c)))
    assert got == [dt.date(1957, 12, 25), dt.date(1957, 12, 25), None, None, None, dt.date(2024, 2, 29)]


def test_age_floors_and_goes_negative(spark):
    df = spark.createDataFrame(
        [(dt.date(2000, 7, 2),), (dt.date(2000, 6, 25),), (dt.date(2027, 1, 1),), (None,)], "dob date"
    )
    ages = [r[0] for r in df.select(age_years(F.col("dob"), "2026-07-01")).collect()]
    # 9494 days / 365 = 26.01 -> 26 (leap days ignored, so it rises before the birthday)
    assert ages == [26, 26, -1, None]
    days = [r[0] for r in df.select(days_since(F.col("dob"), dt.date(2026, 7, 1))).collect()]
    assert days[2] == -184 and days[3] is None


def test_trimming_rules(spark):
    assert one_col(spark, ["AU  ", " AU", "\tAU\t ", "     "], rtrim_spaces) == ["AU", " AU", "\tAU\t", ""]
    assert one_col(spark, [" \tCAN\t ", "IND ", "usa"], strip_whitespace) == ["CAN", "IND", "usa"]


def test_country_lookup_is_exact_after_stripping(spark):
    codes = ["USA", " USA\t", "usa", "NYC", None, "     ", "ZAF"]
    assert one_col(spark, codes, country_name) == [
        "United_States", "United_States", "Unknown Country", "Unknown Country", "Unknown Country",
        "Unknown Country", "South_Africa",
    ]
    assert one_col(spark, codes, country_table) == [
        "table_united_states", "table_united_states", None, None, None, None, "table_south_africa",
    ]
