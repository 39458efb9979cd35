"""Analysis rules on small hand-built tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tests.builders import activity, sleep
from wearlytics.operators import activity as act
from wearlytics.operators import findings


def test_means_use_only_matched_days(spark):
    a = activity(spark, [(1, 1, 1000, 2000, 1440), (1, 2, 20000, 3000, 1440), (1, None, 5, 5, 5)])
    s = sleep(spark, [(1, 1, 400), (1, 3, 500)])
    rows = act.user_activity_level(a, s).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["mean_daily_steps"], r["mean_daily_sleep"], r["classifications"]) == (1000.0, 400.0, "sedentary")


def test_repeated_rows_multiply_pairs(spark):
    # Two activity rows and three sleep rows on one user-day make six pairs.
    a = activity(spark, [(1, 1, 100, 10, 1440), (1, 1, 300, 30, 1440)])
    s = sleep(spark, [(1, 1, 60), (1, 1, 60), (1, 1, 90)])
    assert act.steps_sleep_pairs(a, s).count() == 6
    r = act.user_daily_means(a, s).collect()[0]
    assert r["mean_daily_steps"] == 200.0
    assert r["mean_daily_sleep"] == 70.0


def test_level_share_rounds_half_away_from_zero(spark):
    # Eight users split 1 and 7: 12.5 % rounds to 13 and 87.5 % to 88.
    rows_a, rows_s = [], []
    for i in range(8):
        rows_a.append((i, 1, 1000 if i == 0 else 20000, 1, 1440))
        rows_s.append((i, 1, 400))
    share = act.activity_level_share(activity(spark, rows_a), sleep(spark, rows_s))
    got = {r["classifications"]: (r["total"], r["percentage"]) for r in share.collect()}
    assert got == {"sedentary": (1, 13.0), "very active": (7, 88.0)}


def test_findings(spark):
    s = sleep(spark, [(1, 1, 400), (1, 2, 600), (2, 1, 300), (2, 2, None), (3, 1, None)])
    r = findings.short_sleep_share(s).collect()[0]
    assert (r["users"], r["below"]) == (2, 1) and r["pct"] == 50.0
    e = findings.everyday_wear_share(s).collect()[0]
    assert (e["users"], e["everyday"]) == (3, 2)
    a = activity(spark, [(1, 1, 9000, 1, 1), (2, 1, 7000, 1, 1), (2, None, None, 1, 1)])
    g = findings.below_step_goal_share(a).collect()[0]
    assert (g["users"], g["below"], g["pct"]) == (2, 1, 50.0)
    prof = {r["Id"]: r for r in findings.user_profile_summary(a, s).collect()}
    assert set(prof) == {1, 2, 3}
    assert prof[3]["classifications"] is None and prof[3]["usage_type"] == "Low Use"
    assert prof[1]["everyday_wear"] is True and prof[3]["everyday_wear"] is False


def _tasks(df):
    """How many tasks made rows of ``df``."""
    return df.select(F.spark_partition_id()).distinct().count()


def _busy_day(spark):
    """One user-day with 5,000 activity rows, all in one partition, and three sleep rows."""
    a = activity(spark, [(1, 3, n, 2000, None) for n in range(5000)]).coalesce(1)
    return a, sleep(spark, [(1, 3, 400), (1, 3, 410), (1, 3, None)])


def test_several_tasks_join_the_rows_of_one_busy_day(spark):
    joined = act.activity_with_sleep(*_busy_day(spark))
    assert joined.count() == joined.distinct().count() == 15_000
    assert _tasks(joined) > 1


def test_several_tasks_pair_the_steps_and_sleep_of_one_busy_day(spark):
    pairs = act.steps_sleep_pairs(*_busy_day(spark))
    assert pairs.count() == pairs.distinct().count() == 15_000
    assert _tasks(pairs) > 1
