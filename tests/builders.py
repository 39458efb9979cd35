"""Small clean and raw tables built by the tests. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from wearlytics.schemas import ACTIVITY_COLUMNS, HOURLY_COLUMNS, SLEEP_COLUMNS, struct_of

ACTIVITY_CLEAN_DDL = (
    "Id long, Date date, TotalSteps int, VeryActiveMinutes int, FairlyActiveMinutes int, "
    "LightlyActiveMinutes int, SedentaryMinutes int, Calories int"
)
SLEEP_CLEAN_DDL = "Id long, Date date, TotalSleepRecords int, TotalMinutesAsleep int, TotalTimeInBed int"


def day(n: int) -> dt.date:
    """Day n of March 2025."""
    return dt.date(2025, 3, n)


def activity(spark, rows):
    """rows: (Id, day number or None, steps, calories, minutes worn or None)."""
    out = []
    for i, d, steps, cal, worn in rows:
        date = day(d) if d is not None else None
        if worn is None:
            parts = (0, 0, 0, None)
        else:
            parts = (0, 0, 0, worn)
        out.append((i, date, steps, *parts, cal))
    return spark.createDataFrame(out, ACTIVITY_CLEAN_DDL)


def sleep(spark, rows):
    """rows: (Id, day number or None, minutes asleep)."""
    return spark.createDataFrame(
        [(i, day(d) if d is not None else None, 1, m, m) for i, d, m in rows], SLEEP_CLEAN_DDL
    )


def raw_activity(spark, rows):
    return spark.createDataFrame(rows, struct_of(ACTIVITY_COLUMNS))


def raw_hourly(spark, rows):
    return spark.createDataFrame(rows, struct_of(HOURLY_COLUMNS))


def raw_sleep(spark, rows):
    return spark.createDataFrame(rows, struct_of(SLEEP_COLUMNS))
