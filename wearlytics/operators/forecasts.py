"""Forecasts per user: who will wear the device next week, and who will reach today's step goal.

Both are logistic regressions on a few measures of a user's own history. The last
week of the table is kept for testing: a model learns from earlier days only, is
stored, and can score later exports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearlytics.functions.labels import STEP_GOAL
from wearlytics.sources.tables import write_table

WEEK = 7


def fit_chance(examples: DataFrame, features: list[str], label: str, path: str) -> None:
    """Learn the chance that ``label`` is true and store the model in the new folder ``path``.

    Two neutral examples, one for each outcome, keep the model defined where a
    table has few users or only one outcome.
    """
    neutral = examples.sparkSession.createDataFrame([(0.0,), (1.0,)], "label double")
    rows = examples.select(F.col(label).cast("double").alias("label"), *features)
    rows = rows.unionByName(neutral.select("label", *[F.lit(0.0).alias(f) for f in features]))
    stages = [
        VectorAssembler(inputCols=features, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(regParam=1e-4),
    ]
    Pipeline(stages=stages).fit(rows).save(path)


def with_chance(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` with the ``probability`` that the model stored in ``path`` gives them."""
    scored = PipelineModel.load(path).transform(rows)
    return scored.withColumn("probability", vector_to_array("probability")[1]).select(*rows.columns, "probability")


# ---------------------------------------------------------------- wear in the coming week

WEAR_FEATURES = ["gap", "last_week", "rate", "idle_chance"]


def worn_dates(activity: DataFrame) -> DataFrame:
    """Each user's distinct activity dates as an array: one entry per calendar day at most."""
    return activity.where(F.col("Date").isNotNull()).groupBy("Id").agg(F.collect_set("Date").alias("dates"))


def wear_history(users: DataFrame, until: dt.date) -> DataFrame:
    """What is known at the end of ``until`` about every user seen by then, and ``wore``: worn in the week after.

    ``gap`` is the days since the device was last worn, ``last_week`` the days worn
    in the last seven, ``rate`` the share of days worn since the first, and
    ``idle_chance`` how likely a week without wear is at that rate.
    """
    now = F.lit(until)
    rows = users.select(
        "Id",
        F.filter("dates", lambda d: d <= now).alias("seen"),
        F.exists("dates", lambda d: (d > now) & (d <= F.date_add(now, WEEK))).alias("wore"),
    ).where(F.size("seen") > 0)
    rate = F.size("seen") / (F.datediff(now, F.array_min("seen")) + 1)
    return rows.select(
        "Id",
        F.size("seen").cast("long").alias("days_before"),
        "wore",
        F.datediff(now, F.array_max("seen")).cast("double").alias("gap"),
        F.size(F.filter("seen", lambda d: d > F.date_sub(now, WEEK))).cast("double").alias("last_week"),
        rate.alias("rate"),
        F.pow(1 - rate, F.lit(float(WEEK))).alias("idle_chance"),
    )


def forecast_week_wear(activity: DataFrame, folder: str) -> DataFrame:
    """Every user's chance to wear the device in the last week of the table, and whether they did.

    The model learns how the week before that followed from the days before it,
    and stays in ``folder``/model. ``activity`` is clean daily activity; rows without
    a date count nowhere.
    """
    spark = activity.sparkSession
    users = spark.read.parquet(write_table(worn_dates(activity), f"{folder}/worn_dates"))
    last = users.agg(F.max(F.array_max("dates"))).first()[0] or dt.date(1970, 1, 31)
    start = last - dt.timedelta(days=WEEK)
    fit_chance(wear_history(users, start - dt.timedelta(days=WEEK)), WEAR_FEATURES, "wore", f"{folder}/model")
    return with_chance(wear_history(users, start), f"{folder}/model").select("Id", "days_before", "wore", "probability")


# ---------------------------------------------------------------- step goal at noon

NOON_FEATURES = ["missing", "usual", "margin", "morning_hours"]
# A user's own afternoons count from the first one; the mean of all users weighs as much as this many.
PRIOR_DAYS = 2
NOON = 12


def half_days(hourly: DataFrame) -> DataFrame:
    """Per user and date: rows and steps before noon, and steps of the whole day."""
    morning = F.hour("Date_time") < NOON
    steps = F.coalesce("StepTotal", F.lit(0))
    days = hourly.groupBy("Id", F.to_date("Date_time").alias("Date")).agg(
        F.count_if(morning).alias("morning_rows"),
        F.sum(F.when(morning, steps).otherwise(0)).alias("steps_by_noon"),
        F.sum(steps).alias("steps"),
    )
    return days.where(F.col("Date").isNotNull())


def noon_history(days: DataFrame, past: DataFrame, goal: int = STEP_GOAL) -> DataFrame:
    """What is known at noon of each of ``days`` that is short of the goal, and ``reached``: whether it was met.

    ``past`` has the days that users are known by; a day among them is left out of
    its own history. ``missing`` is the steps still to go, ``usual`` the user's mean
    steps after noon and ``margin`` the part of the way that this covers.
    """
    after = F.col("steps") - F.col("steps_by_noon")
    users = past.groupBy("Id").agg(F.sum(after).alias("after_sum"), F.count(F.lit(1)).alias("past_days"))
    everyone = past.agg(F.coalesce(F.percentile_approx(after, 0.5), F.lit(0))).scalar()
    own = days.join(past.select("Id", "Date", F.lit(1).alias("known")), ["Id", "Date"], "left").join(users, "Id", "left")
    is_known = F.coalesce("known", F.lit(0))
    total = F.coalesce("after_sum", F.lit(0)) - is_known * after + PRIOR_DAYS * everyone
    usual = total / (F.coalesce("past_days", F.lit(0)) - is_known + PRIOR_DAYS)
    missing = goal - F.col("steps_by_noon")
    return (
        own.where((F.col("morning_rows") > 0) & (missing > 0))
        .withColumn("usual", F.least(usual, F.lit(3.0 * goal)))
        .select(
            "Id",
            "Date",
            "steps_by_noon",
            (F.col("steps") >= goal).alias("reached"),
            missing.cast("double").alias("missing"),
            "usual",
            F.log((F.greatest("usual", F.lit(0.0)) + 100) / (missing + 100)).alias("margin"),
            F.least("morning_rows", F.lit(NOON)).cast("double").alias("morning_hours"),
        )
    )


def forecast_step_goal(hourly: DataFrame, folder: str) -> DataFrame:
    """The chance, at noon, that a day of the table's last week reaches the step goal, and whether it did.

    One row per user and date with rows before noon that are still short of the
    goal. The model learns from the days before that week and stays in
    ``folder``/model. ``hourly`` is clean hourly steps; unknown counts add nothing
    and rows without a time count nowhere.
    """
    spark = hourly.sparkSession
    days = spark.read.parquet(write_table(half_days(hourly), f"{folder}/half_days"))
    last = days.agg(F.max("Date")).first()[0] or dt.date(1970, 1, 31)
    start = F.lit(last - dt.timedelta(days=WEEK))
    past = days.where(F.col("Date") <= start)
    fit_chance(noon_history(past, past), NOON_FEATURES, "reached", f"{folder}/model")
    scored = with_chance(noon_history(days.where(F.col("Date") > start), past), f"{folder}/model")
    return scored.select("Id", "Date", "steps_by_noon", "reached", "probability")
