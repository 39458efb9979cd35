"""How active users are: daily means on matched days, activity levels and
relations between steps, sleep and calories.

A "pair" is an activity row and a sleep row of the same user on the same
non-null day. Repeated rows on either side multiply the pairs. Rather than
materialising the pairs, each side is first summed per user-day; a user-day
with ``a`` activity rows and ``s`` sleep rows then contributes its activity
sums ``s`` times and its sleep sums ``a`` times. The join runs between two
tables with one row per user-day, so a user with thousands of rows per day
(a shared demo account, say) costs no more in the join than any other, and
the exact integer sums give the same means as averaging the pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearlytics.functions.datetimes import weekday_name
from wearlytics.functions.labels import activity_level, activity_level_gapfree
from wearlytics.functions.measures import round_percent, share_of_total
from wearlytics.functions.stats import EXACT, least_squares, moment_sums, pearson_r
from wearlytics.operators.cleaning import CLEAN_ACTIVITY_CTE, CLEAN_SLEEP_CTE
from wearlytics.operators.relational import expand_rows, join_spread

# ---------------------------------------------------------------- matched days


def _activity_day_sums(activity: DataFrame) -> DataFrame:
    return (
        activity.where(F.col("Date").isNotNull())
        .groupBy("Id", "Date")
        .agg(
            F.count(F.lit(1)).alias("a_rows"),
            F.sum("TotalSteps").alias("steps_sum"),
            F.count("TotalSteps").alias("steps_n"),
            F.sum("Calories").alias("cal_sum"),
            F.count("Calories").alias("cal_n"),
        )
    )


def _sleep_day_sums(sleep: DataFrame) -> DataFrame:
    return (
        sleep.where(F.col("Date").isNotNull())
        .groupBy("Id", "Date")
        .agg(
            F.count(F.lit(1)).alias("s_rows"),
            F.sum("TotalMinutesAsleep").alias("sleep_sum"),
            F.count("TotalMinutesAsleep").alias("sleep_n"),
        )
    )


def matched_days(activity: DataFrame, sleep: DataFrame) -> DataFrame:
    """One row per user-day present on both sides, with each side's row count and sums."""
    return _activity_day_sums(activity).join(_sleep_day_sums(sleep), ["Id", "Date"], "inner")


def _x(c: str) -> Column:
    return F.col(c).cast(EXACT)


def _pair_mean(num: Column, den: Column) -> Column:
    total = F.sum(den)
    return F.when(total > 0, F.sum(num).cast("double") / total.cast("double"))


def _pair_means(days: DataFrame, key: Column) -> DataFrame:
    return days.groupBy(key).agg(
        _pair_mean(_x("steps_sum") * _x("s_rows"), _x("steps_n") * _x("s_rows")).alias("mean_daily_steps"),
        _pair_mean(_x("cal_sum") * _x("s_rows"), _x("cal_n") * _x("s_rows")).alias("mean_daily_calories"),
        _pair_mean(_x("sleep_sum") * _x("a_rows"), _x("sleep_n") * _x("a_rows")).alias("mean_daily_sleep"),
    )


# ---------------------------------------------------------------- per user


def user_daily_means(activity: DataFrame, sleep: DataFrame) -> DataFrame:
    """Each user's mean steps, calories and sleep over matched user-day pairs."""
    return means_from_days(matched_days(activity, sleep))


def means_from_days(days: DataFrame) -> DataFrame:
    """``user_daily_means`` from per-user-day sums shaped like ``matched_days``."""
    return _pair_means(days, F.col("Id").alias("dailyactivityid"))


_PAIRS_CTE = f"""{CLEAN_ACTIVITY_CTE}, {CLEAN_SLEEP_CTE},
pairs AS (SELECT a.Id, a.Date, a.TotalSteps, a.Calories, s.TotalMinutesAsleep
          FROM daily_activity a JOIN dailysleep_records s ON a.Id = s.Id AND a.Date = s.Date)"""

USER_DAILY_MEANS_SQL = f"""
WITH {_PAIRS_CTE}
SELECT Id AS dailyactivityid,
  CAST(SUM(TotalSteps) AS DOUBLE) / NULLIF(COUNT(TotalSteps), 0) AS mean_daily_steps,
  CAST(SUM(Calories) AS DOUBLE) / NULLIF(COUNT(Calories), 0) AS mean_daily_calories,
  CAST(SUM(TotalMinutesAsleep) AS DOUBLE) / NULLIF(COUNT(TotalMinutesAsleep), 0) AS mean_daily_sleep
FROM pairs GROUP BY Id
"""


def user_activity_level(activity: DataFrame, sleep: DataFrame, gapfree: bool = False) -> DataFrame:
    """``user_daily_means`` plus ``classifications`` by mean daily steps.

    The default bands have gaps (a mean strictly between 7499 and 7500, above
    9999, or NULL is 'very active'); ``gapfree`` uses half-open bands and
    leaves a NULL mean unlabelled.
    """
    return _with_level(user_daily_means(activity, sleep), gapfree)


def _with_level(means: DataFrame, gapfree: bool) -> DataFrame:
    label = activity_level_gapfree if gapfree else activity_level
    return means.withColumn("classifications", label(F.col("mean_daily_steps")))


def activity_level_share(activity: DataFrame, sleep: DataFrame, gapfree: bool = False) -> DataFrame:
    """Users per activity level and their percentage, rounded half away from zero.

    Levels with no users give no row; with ``gapfree``, users without a mean
    are left out of both the count and the total.
    """
    return level_share_from_days(matched_days(activity, sleep), gapfree)


def level_share_from_days(days: DataFrame, gapfree: bool = False) -> DataFrame:
    """``activity_level_share`` from per-user-day sums shaped like ``matched_days``."""
    levels = _with_level(means_from_days(days), gapfree).where(F.col("classifications").isNotNull())
    counts = levels.groupBy("classifications").agg(F.count(F.lit(1)).alias("total"))
    return share_of_total(counts, "total", "percentage").withColumn(
        "percentage", round_percent(F.col("percentage"))
    )


_GAPFREE_SQL = """CASE WHEN mean_daily_steps < 5000 THEN 'sedentary'
  WHEN mean_daily_steps < 7500 THEN 'lightly active'
  WHEN mean_daily_steps < 10000 THEN 'fairly active'
  WHEN mean_daily_steps >= 10000 THEN 'very active' END"""

ACTIVITY_LEVEL_SHARE_GAPFREE_SQL = f"""
WITH levels AS (SELECT {_GAPFREE_SQL} AS classifications FROM ({USER_DAILY_MEANS_SQL})),
counts AS (SELECT classifications, COUNT(*)::BIGINT AS total FROM levels
           WHERE classifications IS NOT NULL GROUP BY classifications)
SELECT classifications, total, round(CAST(total * 100 AS DOUBLE) / SUM(total) OVER (), 0) AS percentage
FROM counts
"""

# ---------------------------------------------------------------- weekdays


def weekday_profile(activity: DataFrame, sleep: DataFrame) -> DataFrame:
    """Mean steps and minutes asleep per weekday over matched pairs (busy users weigh more)."""
    means = _pair_means(matched_days(activity, sleep), weekday_name(F.col("Date")).alias("weeknames"))
    return means.select(
        "weeknames",
        F.col("mean_daily_steps").alias("avg_steps"),
        F.col("mean_daily_sleep").alias("avg_minutes_asleep"),
    )


WEEKDAY_PROFILE_SQL = f"""
WITH {_PAIRS_CTE}
SELECT CASE isodow(Date) WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday' WHEN 3 THEN 'Wednesday'
         WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday' WHEN 6 THEN 'Saturday' ELSE 'Sunday' END AS weeknames,
  CAST(SUM(TotalSteps) AS DOUBLE) / NULLIF(COUNT(TotalSteps), 0) AS avg_steps,
  CAST(SUM(TotalMinutesAsleep) AS DOUBLE) / NULLIF(COUNT(TotalMinutesAsleep), 0) AS avg_minutes_asleep
FROM pairs GROUP BY 1
"""

# ---------------------------------------------------------------- pairs


def _value_counts(df: DataFrame, value: str, out: str) -> DataFrame:
    return (
        df.where(F.col("Date").isNotNull())
        .groupBy("Id", "Date", F.col(value).alias(out))
        .agg(F.count(F.lit(1)).alias(f"{out}__n"))
    )


def steps_sleep_pairs(activity: DataFrame, sleep: DataFrame) -> DataFrame:
    """One (totalsteps, totalminutesasleep) point per matched pair, repeats kept.

    Equal values are counted per user-day on each side before the join, so
    the join meets one row per distinct value; the product of the two counts
    is then expanded back into rows, spread over the cluster.
    """
    a = _value_counts(activity, "TotalSteps", "totalsteps")
    s = _value_counts(sleep, "TotalMinutesAsleep", "totalminutesasleep")
    # Null values must match too, so the join is on the key only.
    joined = join_spread(a, s, ["Id", "Date"]).select(
        "totalsteps",
        "totalminutesasleep",
        (F.col("totalsteps__n") * F.col("totalminutesasleep__n")).alias("__k"),
    )
    return expand_rows(joined, "__k")


STEPS_SLEEP_PAIRS_SQL = f"""
WITH {_PAIRS_CTE}
SELECT TotalSteps AS totalsteps, TotalMinutesAsleep AS totalminutesasleep FROM pairs
"""


def steps_calories_pairs(activity: DataFrame) -> DataFrame:
    """One (totalsteps, calories) point per clean activity row."""
    return activity.select(F.col("TotalSteps").alias("totalsteps"), F.col("Calories").alias("calories"))


STEPS_CALORIES_PAIRS_SQL = f"""
WITH {CLEAN_ACTIVITY_CTE}
SELECT TotalSteps AS totalsteps, Calories AS calories FROM daily_activity
"""

# ---------------------------------------------------------------- statistics


def _steps_sleep_moments(activity: DataFrame, sleep: DataFrame) -> DataFrame:
    """Moment sums of (steps, sleep) over matched pairs, from per-day sums."""
    a = (
        activity.where(F.col("Date").isNotNull() & F.col("TotalSteps").isNotNull())
        .groupBy("Id", "Date")
        .agg(
            F.count(F.lit(1)).cast(EXACT).alias("ax_n"),
            F.sum(_x("TotalSteps")).alias("ax"),
            F.sum(_x("TotalSteps") * _x("TotalSteps")).alias("axx"),
        )
    )
    s = (
        sleep.where(F.col("Date").isNotNull() & F.col("TotalMinutesAsleep").isNotNull())
        .groupBy("Id", "Date")
        .agg(
            F.count(F.lit(1)).cast(EXACT).alias("sy_n"),
            F.sum(_x("TotalMinutesAsleep")).alias("sy"),
            F.sum(_x("TotalMinutesAsleep") * _x("TotalMinutesAsleep")).alias("syy"),
        )
    )
    zero = F.lit(0).cast(EXACT)
    return a.join(s, ["Id", "Date"], "inner").agg(
        F.coalesce(F.sum(F.col("ax_n") * F.col("sy_n")), zero).alias("n"),
        F.coalesce(F.sum(F.col("ax") * F.col("sy_n")), zero).alias("sx"),
        F.coalesce(F.sum(F.col("sy") * F.col("ax_n")), zero).alias("sy"),
        F.coalesce(F.sum(F.col("axx") * F.col("sy_n")), zero).alias("sxx"),
        F.coalesce(F.sum(F.col("syy") * F.col("ax_n")), zero).alias("syy"),
        F.coalesce(F.sum(F.col("ax") * F.col("sy")), zero).alias("sxy"),
    )


def _steps_calories_moments(activity: DataFrame) -> DataFrame:
    return activity.agg(*moment_sums(F.col("TotalSteps"), F.col("Calories")))


def metric_correlations(activity: DataFrame, sleep: DataFrame) -> DataFrame:
    """Pearson r of steps with sleep (matched pairs) and of steps with calories (activity rows)."""
    def row(name: str, m: DataFrame) -> DataFrame:
        return m.select(F.lit(name).alias("pair"), F.col("n").cast("long").alias("n"), pearson_r().alias("r"))

    return row("steps_sleep", _steps_sleep_moments(activity, sleep)).unionByName(
        row("steps_calories", _steps_calories_moments(activity))
    )


def _moments_sql(source: str, x: str, y: str) -> str:
    return f"""SELECT COUNT(*)::HUGEINT AS n, SUM({x}::HUGEINT) AS sx, SUM({y}::HUGEINT) AS sy,
      SUM({x}::HUGEINT * {x}) AS sxx, SUM({y}::HUGEINT * {y}) AS syy, SUM({x}::HUGEINT * {y}) AS sxy
    FROM {source} WHERE {x} IS NOT NULL AND {y} IS NOT NULL"""


_SPREADS_SQL = """CAST(n * sxy - sx * sy AS DOUBLE) AS cxy, CAST(n * sxx - sx * sx AS DOUBLE) AS cxx,
  CAST(n * syy - sy * sy AS DOUBLE) AS cyy, n"""

METRIC_CORRELATIONS_SQL = f"""
WITH {_PAIRS_CTE},
ss AS (SELECT {_SPREADS_SQL}, sx, sy FROM ({_moments_sql('pairs', 'TotalSteps', 'TotalMinutesAsleep')})),
sc AS (SELECT {_SPREADS_SQL}, sx, sy FROM ({_moments_sql('daily_activity', 'TotalSteps', 'Calories')}))
SELECT 'steps_sleep' AS pair, CAST(n AS BIGINT) AS n,
  CASE WHEN cxx > 0 AND cyy > 0 THEN cxy / sqrt(cxx) / sqrt(cyy) END AS r FROM ss
UNION ALL
SELECT 'steps_calories', CAST(n AS BIGINT), CASE WHEN cxx > 0 AND cyy > 0 THEN cxy / sqrt(cxx) / sqrt(cyy) END FROM sc
"""


def _regression(m: DataFrame) -> DataFrame:
    return m.select(F.col("n").cast("long").alias("n"), *least_squares())


def steps_sleep_regression(activity: DataFrame, sleep: DataFrame) -> DataFrame:
    """Least-squares line of minutes asleep against daily steps over matched pairs."""
    return _regression(_steps_sleep_moments(activity, sleep))


def steps_calories_regression(activity: DataFrame) -> DataFrame:
    """Least-squares line of calories against daily steps over activity rows."""
    return _regression(_steps_calories_moments(activity))


def _regression_sql(moments: str, prefix: str) -> str:
    return f"""
WITH {prefix}
m AS (SELECT {_SPREADS_SQL}, sx, sy FROM ({moments}))
SELECT CAST(n AS BIGINT) AS n,
  CASE WHEN cxx > 0 THEN cxy / cxx END AS slope,
  CASE WHEN cxx > 0 THEN (CAST(sy AS DOUBLE) - (cxy / cxx) * CAST(sx AS DOUBLE)) / CAST(n AS DOUBLE) END AS intercept,
  CASE WHEN cxx > 0 AND cyy > 0 THEN (cxy / cxx) * (cxy / cyy) END AS r2
FROM m
"""


STEPS_SLEEP_REGRESSION_SQL = _regression_sql(
    _moments_sql("pairs", "TotalSteps", "TotalMinutesAsleep"), f"{_PAIRS_CTE},"
)
STEPS_CALORIES_REGRESSION_SQL = _regression_sql(
    _moments_sql("daily_activity", "TotalSteps", "Calories"), f"{CLEAN_ACTIVITY_CTE},"
)


def activity_with_sleep(activity: DataFrame, sleep: DataFrame) -> DataFrame:
    """Every activity row with every sleep row of the same user and date: m x n rows for a repeated user-day."""
    return join_spread(activity, sleep, ["Id", "Date"])


ACTIVITY_WITH_SLEEP_SQL = f"""
WITH {CLEAN_ACTIVITY_CTE}, {CLEAN_SLEEP_CTE}
SELECT a.*, s.TotalSleepRecords, s.TotalMinutesAsleep, s.TotalTimeInBed
FROM daily_activity a JOIN dailysleep_records s ON a.Id = s.Id AND a.Date = s.Date
"""
