"""How device usage develops: retention after the first day, and runs of days that meet the step goal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from wearlytics.functions.labels import STEP_GOAL
from wearlytics.operators.cleaning import CLEAN_ACTIVITY_CTE


def usage_retention(activity: DataFrame) -> DataFrame:
    """Per day since a user's first: users who could still be active then, and those who are.

    Users whose first day is too late to have reached a day number within the
    table do not count for it. Users are counted by first day before anything
    else, so the later steps see one row per calendar day.
    """
    days = activity.where("Date IS NOT NULL").select("Id", "Date").distinct()
    since = F.date_diff("Date", F.min("Date").over(W.partitionBy("Id")))
    active = days.select(since.alias("day_number")).groupBy("day_number").agg(F.count(F.lit(1)).alias("active"))
    firsts = days.groupBy("Id").agg(F.min("Date").alias("first")).groupBy("first").agg(F.count(F.lit(1)).alias("users"))
    last = days.agg(F.max("Date")).scalar()
    eligible = (
        firsts.select("users", F.explode(F.sequence(F.lit(0), F.date_diff(last, "first"))).alias("day_number"))
        .groupBy("day_number")
        .agg(F.sum("users").alias("eligible"))
    )
    counted = F.coalesce("active", F.lit(0).cast("long"))
    return eligible.join(active, "day_number", "left").select(
        "day_number", "eligible", counted.alias("active"), (counted * 100.0 / F.col("eligible")).cast("double").alias("pct")
    )


USAGE_RETENTION_SQL = f"""
WITH {CLEAN_ACTIVITY_CTE},
d AS (SELECT DISTINCT Id, Date FROM daily_activity WHERE Date IS NOT NULL),
f AS (SELECT Id, MIN(Date) AS first FROM d GROUP BY Id),
n AS (SELECT CAST(UNNEST(range(0, (SELECT MAX(Date) - MIN(Date) + 1 FROM d))) AS INTEGER) AS day_number)
SELECT day_number, COUNT(*)::BIGINT AS eligible, COUNT(d.Id)::BIGINT AS active,
  COUNT(d.Id) * 100.0::DOUBLE / COUNT(*) AS pct
FROM n JOIN f ON f.first + n.day_number <= (SELECT MAX(Date) FROM d)
LEFT JOIN d ON d.Id = f.Id AND d.Date = f.first + n.day_number
GROUP BY day_number
"""


def step_goal_streaks(activity: DataFrame, goal: int = STEP_GOAL) -> DataFrame:
    """Per user: days, days meeting the goal, and the longest run of consecutive ones with its first date.

    A day meets the goal if any of its rows does. Rows are reduced to one per
    user-day first, so a user with very many rows costs no more than others.
    """
    met = F.max(F.coalesce(F.col("TotalSteps") >= goal, F.lit(False)))
    days = activity.where("Date IS NOT NULL").groupBy("Id", "Date").agg(met.alias("met"))
    # Within a run, date and rank grow together, so their difference names the run.
    rank = F.row_number().over(W.partitionBy("Id", "met").orderBy("Date"))
    runs = days.withColumn("run", F.date_sub("Date", rank))
    runs = runs.groupBy("Id", "met", "run").agg(F.count(F.lit(1)).alias("n"), F.min("Date").alias("start"))
    best = F.max(F.when(F.col("met"), F.struct("n", (-F.unix_date("start")).alias("early"), "start")))
    return runs.groupBy("Id").agg(
        F.sum("n").alias("days"),
        F.sum(F.when(F.col("met"), F.col("n")).otherwise(0)).alias("goal_days"),
        F.coalesce(best["n"], F.lit(0).cast("long")).alias("longest_streak"),
        best["start"].alias("streak_start"),
    )
