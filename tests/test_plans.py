"""Physical plans: no Python in the hot path, no Cartesian products, pruned scans."""

from __future__ import annotations

import os
import tempfile

import pytest
from wearlytics.plans import queries as q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffled_rows(df) -> list[int]:
    """Rows that each shuffle of ``df`` wrote, the last shuffle first."""
    df.collect()
    found, plans = [], [df._jdf.queryExecution().executedPlan()]
    while plans:
        p = plans.pop()
        kind = p.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            plans.append(p.executedPlan())
        elif kind.endswith("QueryStageExec"):
            plans.append(p.plan())
        else:
            if kind == "ShuffleExchangeExec":
                found.append(p.metrics().apply("shuffleRecordsWritten").value())
            plans += [p.children().apply(i) for i in range(p.children().size())]
    return found


def test_scans_read_only_needed_columns(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = _plan(q.activity_level_share(spark, os.path.join(data_dir, "sf0.001")))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    # Activity is read for the key, date and steps only; distances and calories are pruned.
    assert "TotalDistance" not in plan
    assert "FileScan parquet [Id#" in plan
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    activity = [line for line in scans if "ActivityDate" in line]
    assert len(activity) == 1
    assert "Calories" not in activity[0].split("]")[0]


def test_activity_level_share_joins_once(spark, data_dir):
    plan = _plan(q.activity_level_share(spark, os.path.join(data_dir, "sf0.001")))
    joins = plan.count("SortMergeJoin") + plan.count("BroadcastHashJoin") + plan.count("ShuffledHashJoin")
    assert joins == 1
