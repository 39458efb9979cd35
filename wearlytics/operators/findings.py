"""Headline findings: short sleepers, users below the step goal and everyday
wearers, alone, together in one row, and per user for reporting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearlytics.functions.labels import STEP_GOAL, usage_tier
from wearlytics.functions.measures import percentage
from wearlytics.operators.activity import user_activity_level
from wearlytics.operators.cleaning import CLEAN_ACTIVITY_CTE, CLEAN_SLEEP_CTE
from wearlytics.operators.usage import usage_tiers

SHORT_SLEEP_MINUTES = 480  # eight hours


def _share_below(per_user_mean: DataFrame, limit: float) -> DataFrame:
    return per_user_mean.agg(
        F.count("__mean").alias("users"),
        F.count_if(F.col("__mean") < F.lit(limit)).alias("below"),
    ).withColumn("pct", percentage(F.col("below"), F.col("users")))


def short_sleep_share(sleep: DataFrame, minutes: float = SHORT_SLEEP_MINUTES) -> DataFrame:
    """Users with a mean sleep, those under ``minutes``, and their unrounded percentage."""
    means = sleep.groupBy("Id").agg(F.avg("TotalMinutesAsleep").alias("__mean"))
    return _share_below(means, minutes)


def below_step_goal_share(activity: DataFrame, goal: float = STEP_GOAL) -> DataFrame:
    """Users with a mean of daily steps, those under ``goal``, and their unrounded percentage."""
    means = activity.groupBy("Id").agg(F.avg("TotalSteps").alias("__mean"))
    return _share_below(means, goal)


def _share_below_sql(cte: str, table: str, col: str, limit: int) -> str:
    return f"""
WITH {cte},
m AS (SELECT Id, CAST(SUM({col}) AS DOUBLE) / NULLIF(COUNT({col}), 0) AS mean FROM {table} GROUP BY Id)
SELECT COUNT(mean)::BIGINT AS users, COUNT(*) FILTER (WHERE mean < {limit})::BIGINT AS below,
  CAST(COUNT(*) FILTER (WHERE mean < {limit}) * 100 AS DOUBLE) / NULLIF(COUNT(mean), 0) AS pct
FROM m
"""


SHORT_SLEEP_SHARE_SQL = _share_below_sql(CLEAN_SLEEP_CTE, "dailysleep_records", "TotalMinutesAsleep", SHORT_SLEEP_MINUTES)
BELOW_STEP_GOAL_SHARE_SQL = _share_below_sql(CLEAN_ACTIVITY_CTE, "daily_activity", "TotalSteps", STEP_GOAL)


def period_days(sleep: DataFrame) -> Column:
    """Days from the first to the last non-null sleep date, as a scalar subquery."""
    return sleep.agg(
        (F.datediff(F.max("Date"), F.min("Date")) + 1).alias("days")
    ).scalar()


def nights_per_user(sleep: DataFrame) -> DataFrame:
    """Distinct non-null nights logged per user (0 when all of a user's dates are NULL)."""
    per_night = sleep.groupBy("Id", "Date").agg(F.count(F.lit(1)).alias("__n"))
    return per_night.groupBy("Id").agg(F.count("Date").alias("nights"))


def everyday_wear_share(sleep: DataFrame) -> DataFrame:
    """Users, users with sleep on every day of the covered period, and their percentage."""
    days = period_days(sleep)
    return (
        nights_per_user(sleep)
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.count_if(F.col("nights") == days).alias("everyday"),
        )
        .withColumn("pct", percentage(F.col("everyday"), F.col("users")))
    )


_EVERYDAY_CTE = f"""{CLEAN_SLEEP_CTE},
period AS (SELECT datediff('day', MIN(Date), MAX(Date)) + 1 AS days FROM dailysleep_records),
nights AS (SELECT Id, COUNT(DISTINCT Date) AS nights FROM dailysleep_records GROUP BY Id)"""

EVERYDAY_WEAR_SHARE_SQL = f"""
WITH {_EVERYDAY_CTE}
SELECT COUNT(*)::BIGINT AS users,
  COUNT(*) FILTER (WHERE nights = (SELECT days FROM period))::BIGINT AS everyday,
  CAST(COUNT(*) FILTER (WHERE nights = (SELECT days FROM period)) * 100 AS DOUBLE) / NULLIF(COUNT(*), 0) AS pct
FROM nights
"""


def findings_summary(spark: SparkSession, activity: DataFrame, sleep: DataFrame) -> DataFrame:
    """The three headline percentages in one row, each a scalar subquery over the tables."""
    return spark.range(1).select(
        short_sleep_share(sleep).select("pct").scalar().alias("short_sleep_pct"),
        below_step_goal_share(activity).select("pct").scalar().alias("below_step_goal_pct"),
        everyday_wear_share(sleep).select("pct").scalar().alias("everyday_wear_pct"),
    )


FINDINGS_SUMMARY_SQL = f"""
SELECT (SELECT pct FROM ({SHORT_SLEEP_SHARE_SQL})) AS short_sleep_pct,
       (SELECT pct FROM ({BELOW_STEP_GOAL_SHARE_SQL})) AS below_step_goal_pct,
       (SELECT pct FROM ({EVERYDAY_WEAR_SHARE_SQL})) AS everyday_wear_pct
"""


def user_profile_summary(activity: DataFrame, sleep: DataFrame) -> DataFrame:
    """One row per user in either table: level, tier, means and the three finding flags.

    Every input is first reduced to one row per user, so the joins are between
    per-user tables of unique keys.
    """
    steps = activity.groupBy("Id").agg(F.avg("TotalSteps").alias("mean_steps"))
    per_night = sleep.groupBy("Id", "Date").agg(
        F.count(F.lit(1)).alias("__rows"),
        F.sum("TotalMinutesAsleep").alias("__asleep"),
        F.count("TotalMinutesAsleep").alias("__asleep_n"),
    )
    nights = per_night.groupBy("Id").agg(
        F.sum("__rows").alias("no_of_days"),
        F.count("Date").alias("nights"),
        F.try_divide(F.sum("__asleep").cast("double"), F.sum("__asleep_n").cast("double")).alias("mean_sleep"),
    )
    levels = user_activity_level(activity, sleep).select(
        F.col("dailyactivityid").alias("Id"), "classifications"
    )
    days = period_days(sleep)
    joined = steps.join(nights, "Id", "full_outer").join(levels, "Id", "left")
    return joined.select(
        "Id",
        "classifications",
        F.when(F.col("no_of_days").isNotNull(), usage_tier(F.col("no_of_days"))).alias("usage_type"),
        "mean_steps",
        "mean_sleep",
        (F.col("mean_steps") < STEP_GOAL).alias("below_step_goal"),
        (F.col("mean_sleep") < SHORT_SLEEP_MINUTES).alias("short_sleep"),
        F.coalesce(F.col("nights") == days, F.lit(False)).alias("everyday_wear"),
    )


def tier_level_crosstab(activity: DataFrame, sleep: DataFrame) -> DataFrame:
    """Users per (usage tier, activity level) among users that have both."""
    tiers = usage_tiers(sleep).select("Id", "usage_type")
    levels = user_activity_level(activity, sleep).select(
        F.col("dailyactivityid").alias("Id"), "classifications"
    )
    return (
        tiers.join(levels, "Id", "inner")
        .groupBy("usage_type", "classifications")
        .agg(F.count(F.lit(1)).alias("users"))
    )


