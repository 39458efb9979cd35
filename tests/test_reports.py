"""The usage report, its restatement, set-aside rows and forecasts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from tests.builders import raw_activity, raw_hourly, raw_sleep
from tests.compare import assert_same_rows, spark_rows
from wearlytics.operators import forecasts
from wearlytics.plans import checks
from wearlytics.plans import queries as q
from wearlytics.schemas import RAW_ACTIVITY, RAW_HOURLY, RAW_SLEEP, RAW_TABLES
from wearlytics.sources.exports import raw_tables


def _run(name: str) -> str:
    return tempfile.mkdtemp(prefix=f"{name}-") + "/run"


def _activity_row(user, day, steps, minutes=(0, 0, 0, 600), **other):
    return (user, day, steps, other.get("distance", 1.0), *[0.0] * 6, *minutes, other.get("calories", 100))


def _exports(spark, activity=(), hourly=(), sleep=()):
    return {
        RAW_ACTIVITY: raw_activity(spark, list(activity)),
        RAW_HOURLY: raw_hourly(spark, list(hourly)),
        RAW_SLEEP: raw_sleep(spark, list(sleep)),
    }


def test_failing_rows_are_set_aside_with_all_their_rules(spark):
    good, bad = _activity_row(1, "2025-03-03", 5), _activity_row(2, "n/a", -5, (1000, 400, 41, 0))
    night = dt.datetime(2025, 3, 3)
    raw = _exports(
        spark,
        [good, good, bad, _activity_row(3, "2025-03-03", None, (None, 1440, 1, 0)), _activity_row(4, "3/4/2025", 1, distance=-0.5)],
        [(1, "2025-03-03 01:00:00", 5), (1, None, 5), (1, "2025-03-03 01:00:00", -1)],
        [(1, night, 1, 1500, 1441), (1, night, 1, None, 1440), (1, None, -1, 5, None)],
    )
    out = _run("validate")
    report = {(r.table_name, r.rule): (r.rows, r.failed) for r in checks.validate_exports(spark, raw, out).collect()}
    assert report == {
        (RAW_ACTIVITY, "no_date"): (5, 1), (RAW_ACTIVITY, "negative"): (5, 2), (RAW_ACTIVITY, "over_a_day"): (5, 1),
        (RAW_ACTIVITY, "any"): (5, 2),
        (RAW_HOURLY, "no_date"): (3, 1), (RAW_HOURLY, "negative"): (3, 1), (RAW_HOURLY, "any"): (3, 2),
        (RAW_SLEEP, "no_date"): (3, 1), (RAW_SLEEP, "negative"): (3, 1), (RAW_SLEEP, "over_a_day"): (3, 1),
        (RAW_SLEEP, "asleep_over_in_bed"): (3, 1), (RAW_SLEEP, "any"): (3, 2),
    }
    aside = {r.Id: r.broken_rules for r in checks.quarantined_rows(spark, out, RAW_ACTIVITY).collect()}
    assert aside == {2: "no_date,negative,over_a_day", 4: "negative"}
    for table in RAW_TABLES:
        kept, aside = checks.passing_rows(spark, out, table), checks.quarantined_rows(spark, out, table)
        assert_same_rows(spark_rows(kept.unionByName(aside.drop("broken_rules"))), spark_rows(raw[table]))
    empty = checks.validate_exports(spark, _exports(spark), _run("validate"))
    assert {tuple(r)[2:] for r in empty.collect()} == {(0, 0)} and empty.count() == 12


def test_shared_accounts_are_set_apart(spark, data_dir):
    raw = raw_tables(spark, os.path.join(data_dir, "odd"))
    out = _run("shared")
    report = checks.split_shared_accounts(spark, raw, out).collect()
    shared = {r.Id for r in report if r.shared}
    assert shared
    for table, column in ((RAW_ACTIVITY, "activity_rows"), (RAW_HOURLY, "hourly_rows"), (RAW_SLEEP, "sleep_rows")):
        apart, others = (checks.account_rows(spark, out, table, s) for s in (True, False))
        assert {r.Id for r in apart.select("Id").distinct().collect()} <= shared
        assert not {r.Id for r in others.select("Id").distinct().collect()} & shared
        assert sum(getattr(r, column) for r in report) == raw[table].count()
        assert_same_rows(spark_rows(apart.unionByName(others)), spark_rows(raw[table]))


def _beats_the_overall_share(rows, outcome: str, most: float) -> None:
    truth = [float(r[outcome]) for r in rows]
    share = sum(truth) / len(truth)
    squares = sum((r.probability - t) ** 2 for r, t in zip(rows, truth))
    assert squares <= most * sum((share - t) ** 2 for t in truth)


def test_forecasts_beat_the_overall_share_and_keep_their_model(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    _beats_the_overall_share(q.forecast_week_wear(spark, folder).collect(), "wore", 0.9)
    _beats_the_overall_share(q.forecast_step_goal(spark, folder).collect(), "reached", 0.5)


def test_the_test_week_plays_no_part_in_the_forecast(spark):
    ddl = "Id long, Date date"
    start = dt.date(2025, 3, 1)
    days = lambda user, span: [(user, start + dt.timedelta(days=d)) for d in span]
    known = days(1, range(21)) + days(2, range(0, 14, 3)) + days(3, range(3)) + [(4, None)]
    results = []
    for week in (days(1, range(21, 28)), days(2, range(21, 28)) + days(5, [27])):
        folder = _run("wear")
        rows = forecasts.forecast_week_wear(spark.createDataFrame(known + week, ddl), folder).collect()
        results.append({r.Id: r.probability for r in rows})
        assert {r.Id: r.wore for r in rows} == {i: i == week[0][0] for i in (1, 2, 3)}
        # The stored model scores another table.
        users = forecasts.wear_history(forecasts.worn_dates(spark.createDataFrame(known, ddl)), start + dt.timedelta(days=20))
        assert {r.Id: r.probability for r in forecasts.with_chance(users, f"{folder}/model").collect()} == results[-1]
    assert results[0] == results[1]
    assert forecasts.forecast_week_wear(spark.createDataFrame([], ddl), _run("wear")).collect() == []
    hours = spark.createDataFrame([], "Id long, Date_time timestamp_ntz, StepTotal int")
    assert forecasts.forecast_step_goal(hours, _run("goal")).collect() == []
