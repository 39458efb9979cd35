"""Parsing of activity dates and hour text, and weekday names."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from wearlytics.functions.datetimes import (
    date_text_form,
    hour_text_form,
    parse_date_text,
    parse_hour_text,
    weekday_name,
)
from wearlytics.operators.cleaning import clean_hourly_steps

HOURS = [
    ("2025-03-04 07:00:00", dt.datetime(2025, 3, 4, 7), "ymd"),
    ("2025-3-4 7:0:0", dt.datetime(2025, 3, 4, 7), "ymd"),
    ("  2025-03-04 07:00:00\t", dt.datetime(2025, 3, 4, 7), "ymd"),
    ("2025-03-09 02:00:00", dt.datetime(2025, 3, 9, 2), "ymd"),  # daylight-saving gap in New York
    ("3/4/2025 12:00:00 AM", dt.datetime(2025, 3, 4, 0), "mdy"),
    ("3/4/2025 12:30:00 pm", dt.datetime(2025, 3, 4, 12, 30), "mdy"),
    ("3/4/2025 1:05:09 PM", dt.datetime(2025, 3, 4, 13, 5, 9), "mdy"),
    ("3/4/2025 11:00:00 AM", dt.datetime(2025, 3, 4, 11), "mdy"),
    (" \t3/4/2025 12:00:00 aM\r\n", dt.datetime(2025, 3, 4, 0), "mdy"),
    ("\x0b2025-03-04 07:00:00\f", dt.datetime(2025, 3, 4, 7), "ymd"),
    ("\xa02025-03-04 07:00:00", None, "invalid"),  # a no-break space is not white space here
    ("3/4/2025 0:00:00 AM", None, "invalid"),
    ("3/4/2025 13:00:00 PM", None, "invalid"),
    ("2025-03-04 24:00:00", None, "invalid"),
    ("2025-03-04 07:60:00", None, "invalid"),
    ("2025-03-04 07:00:60", None, "invalid"),
    ("2025-02-30 00:00:00", None, "invalid"),
    ("2025-03-04T07:00:00Z", None, "invalid"),
    ("12/03/2025 07:00", None, "invalid"),
    ("2025-03-04 7 AM", None, "invalid"),
    ("25-03-04 07:00:00", None, "invalid"),
    ("", None, "invalid"),
    ("n/a", None, "invalid"),
    (None, None, "missing"),
]

DATES = [
    ("2025-03-05", dt.date(2025, 3, 5), "ymd"),
    ("2025-3-5", dt.date(2025, 3, 5), "ymd"),
    ("  2025-03-05 ", dt.date(2025, 3, 5), "ymd"),
    ("3/16/2025", dt.date(2025, 3, 16), "mdy"),
    ("03/06/2025", dt.date(2025, 3, 6), "mdy"),
    ("31/03/2025", None, "invalid"),
    ("2025/03/07", None, "invalid"),
    ("2025-02-29", None, "invalid"),
    ("2024-02-29", dt.date(2024, 2, 29), "ymd"),
    ("2025-03-05 00:00:00", None, "invalid"),
    ("NULL", None, "invalid"),
    ("", None, "invalid"),
    (None, None, "missing"),
]


def test_hour_text(spark):
    df = spark.createDataFrame([(h,) for h, _, _ in HOURS], "h string")
    out = df.select("h", parse_hour_text("h").alias("t")).withColumn("form", hour_text_form("h", "t"))
    got = {r["h"]: (r["t"], r["form"]) for r in out.collect()}
    for text, want, form in HOURS:
        assert got[text] == (want, form), text


def test_hour_text_is_rearranged_once_and_not_stripped(spark):
    parsed = spark.createDataFrame([("3/4/2025 1:00:00 PM",)], "h string").select(parse_hour_text("h").alias("t"))
    plan = parsed._jdf.queryExecution().optimizedPlan().expressions().toString()
    assert plan.count("regexp_replace") == 1 and "trim(" not in plan


def test_date_text(spark):
    df = spark.createDataFrame([(d,) for d, _, _ in DATES], "d string")
    out = df.select("d", parse_date_text("d").alias("t")).withColumn("form", date_text_form("d", "t"))
    got = {r["d"]: (r["t"], r["form"]) for r in out.collect()}
    for text, want, form in DATES:
        assert got[text] == (want, form), text


def test_strict_hours_fail_on_unreadable_text(spark):
    df = spark.createDataFrame([(1, "2025-03-04 07:00:00", 5), (2, "x", 3)], "Id long, ActivityHour string, StepTotal int")
    with pytest.raises(PySparkException):
        clean_hourly_steps(df, strict=True).collect()
    ok = spark.createDataFrame([(1, "2025-03-04 07:00:00", 5), (2, None, 3)], "Id long, ActivityHour string, StepTotal int")
    assert clean_hourly_steps(ok, strict=True).count() == 2


def test_weekday_names(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 1),), (dt.date(2024, 1, 7),), (None,)], "d date"
    )
    got = [r[0] for r in df.select(weekday_name(F.col("d"), missing=" ")).collect()]
    assert got == ["Monday", "Sunday", " "]
