"""Approximate distinct counts and quantiles against exact brute force, and k-means segments."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from tests.builders import activity, sleep
from wearlytics.operators import approx, cleaning
from wearlytics.schemas import RAW_ACTIVITY
from wearlytics.sources.exports import raw_table, raw_tables


def test_distinct_users_estimate(spark, data_dir):
    for folder in ("sf0.001", "sf0.01"):
        tables = raw_tables(spark, os.path.join(data_dir, folder))
        exact = {r["table_name"]: r["users"] for r in cleaning.count_distinct_users(tables).collect()}
        est = {r["table_name"]: r["users_estimate"] for r in approx.approx_distinct_users(tables).collect()}
        for t, n in exact.items():
            if n < 100:
                assert est[t] == n
            assert abs(est[t] - n) <= 0.05 * n


def test_step_quantiles_within_rank_tolerance(spark, data_dir):
    act = cleaning.clean_daily_activity(raw_table(spark, os.path.join(data_dir, "odd"), RAW_ACTIVITY))
    values = sorted(r[0] for r in act.select("TotalSteps").where(F.col("TotalSteps").isNotNull()).collect())
    n = len(values)
    rows = approx.approx_daily_steps_quantiles(act).orderBy("q").collect()
    assert [r["q"] for r in rows] == [0.1, 0.25, 0.5, 0.75, 0.9]
    prev = None
    for r in rows:
        v = r["steps"]
        assert v in values
        lo = values.index(v) + 1
        hi = n - values[::-1].index(v)
        target = r["q"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
        assert prev is None or v >= prev
        prev = v
