"""Tiers, levels and trends over a few users, with results worked out by hand."""

from __future__ import annotations

import pytest

from tests.builders import activity, day, sleep
from wearlytics.operators import cleaning, trends
from wearlytics.operators import activity as act


@pytest.fixture(scope="module")
def tables(spark):
    # User 1: 10 nights (low), 2: 11 nights (moderate), 3: 21 rows on one night (high), 4: no sleep.
    nights = [(1, d, 400) for d in range(1, 11)] + [(2, d, 500) for d in range(1, 12)] + [(3, 1, 300)] * 21
    days = [(1, 1, 4000, 100, 700), (1, 2, 5000, 100, 1440), (2, 1, 7499, 100, 720), (3, 1, 9000, 100, 0),
            (3, 1, 8000, 100, 1440), (4, 1, 20000, 100, 1440), (2, None, 1, 1, 1440)]
    return activity(spark, days), sleep(spark, nights)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_joined_rows_multiply(tables):
    joined = act.activity_with_sleep(*tables)
    assert joined.columns.count("Id") == 1 and joined.groupBy("Id").count().sort("Id").collect() == [(1, 2), (2, 1), (3, 42)]


def test_streaks(spark):
    a = activity(spark, [(1, d, steps, 0, 0) for d, steps in
                         [(1, 9000), (2, 8000), (2, 10), (3, 7999), (5, 8000), (6, 9000), (8, None), (None, 9000)]] + [(2, 1, 5, 0, 0)])
    assert sorted(map(tuple, trends.step_goal_streaks(a).collect())) == [(1, 6, 4, 2, day(1)), (2, 1, 0, 0, None)]
    assert trends.step_goal_streaks(a.limit(0)).count() == 0
    assert trends.usage_retention(a.limit(0)).count() == 0


def test_retention_leaves_out_late_starters(spark):
    a = activity(spark, [(1, 1, 1, 0, 0), (1, 1, 2, 0, 0), (1, 3, 1, 0, 0), (2, 2, 1, 0, 0), (3, 3, None, 0, 0)])
    assert rows(trends.usage_retention(a)) == [(0, 3, 3, 100.0), (1, 2, 0, 0.0), (2, 1, 1, 100.0)]


def test_profile_takes_any_column_name(spark):
    odd = spark.createDataFrame([(None, "x"), (1, " ")], "`it's` int, `a.b` string")
    assert rows(cleaning.profile_missing({"t": odd})) == [("t", "a.b", 2, 1, 50.0), ("t", "it's", 2, 1, 50.0)]
