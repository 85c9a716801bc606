"""Column expressions on NULL, blank, padded and non-ASCII values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.functions import (
    apply_discount,
    fold_key,
    next_daily_run,
    normalize_code,
    normalize_int_key,
    trim_text,
    utc_date,
    widen_to_double,
)


def test_trim_removes_spaces_only(spark):
    df = spark.createDataFrame([(" ca ",), ("\tca\t",), ("   ",), (None,)], "s string")
    got = [r[0] for r in df.select(trim_text("s")).collect()]
    assert got == ["ca", "\tca\t", "", None]


def test_normalize_code_upper_cases_by_unicode_rules(spark):
    df = spark.createDataFrame([(" shipped ",), ("straße",), ("\tnew",), (None,)], "s string")
    got = [r[0] for r in df.select(normalize_code("s")).collect()]
    assert got == ["SHIPPED", "STRASSE", "\tNEW", None]


def test_widen_float_to_double_is_exact(spark):
    df = spark.createDataFrame([(19.99,), (float("nan"),), (None,)], "a float")
    got = [r[0] for r in df.select(widen_to_double("a")).collect()]
    assert got[0] == 19.989999771118164
    assert got[1] != got[1]
    assert got[2] is None


def test_normalize_int_key_from_text(spark):
    df = spark.createDataFrame([(" 7 ",), ("x",), ("1.5",), (None,)], "k string")
    got = [r[0] for r in df.select(normalize_int_key("k")).collect()]
    assert got == [7, None, None, None]


def test_discount_is_absolute_with_no_floor(spark):
    rows = [(100.0, 20.0), (50.0, 50.0), (10.0, 30.0), (10.0, -5.0), (None, 1.0), (1.0, None)]
    df = spark.createDataFrame(rows, "p double, d double")
    got = [r[0] for r in df.select(apply_discount("p", "d")).collect()]
    assert got == [80.0, 0.0, -20.0, 15.0, None, None]


def test_fold_key_collapses_white_space_and_case(spark):
    df = spark.createDataFrame([("  Acme\t  Corp ",), ("ÉCOLE",), ("   ",), (None,)], "s string")
    got = [r[0] for r in df.select(fold_key("s")).collect()]
    assert got == ["acme corp", "école", "", None]


def test_next_daily_run_and_utc_date(spark):
    utc = dt.timezone.utc
    times = [
        dt.datetime(2026, 1, 1, 5, 59, tzinfo=utc),
        dt.datetime(2026, 1, 1, 6, 0, tzinfo=utc),
        dt.datetime(2026, 1, 1, 6, 0, 1, tzinfo=utc),
        dt.datetime(2026, 1, 1, 23, 59, tzinfo=utc),
    ]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp")
    out = df.select(
        F.date_format(next_daily_run("t"), "yyyy-MM-dd HH:mm:ss").alias("run"),
        F.date_format(utc_date("t"), "yyyy-MM-dd").alias("day"),
    ).collect()
    assert [r.run for r in out] == [
        "2026-01-01 06:00:00",
        "2026-01-01 06:00:00",
        "2026-01-02 06:00:00",
        "2026-01-02 06:00:00",
    ]
    assert {r.day for r in out} == {"2026-01-01"}
