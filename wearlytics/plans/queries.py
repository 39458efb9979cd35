"""One function per registered query: ``(spark, source_dir) -> DataFrame``.

``source_dir`` holds the raw exports as ``dailyactivity_merged.parquet``,
``hourlysteps_merged.parquet`` and ``sleepday_merged.parquet``. Each function
reads what it needs, cleans it as the cleaning job does, and returns the
lazy result; nothing is collected. Queries that write (the cleaning run, the
export) put their files in a new folder under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearlytics.operators import activity as act
from wearlytics.operators import approx, cleaning, findings, forecasts, trends
from wearlytics.plans import checks, maintenance, reports
from wearlytics.plans import cleaning as cleaning_job
from wearlytics.schemas import (
    DAILY_ACTIVITY,
    DAILY_SLEEP,
    HOURLY_QUARANTINE,
    HOURLY_STEPS,
    RAW_ACTIVITY,
    RAW_HOURLY,
    RAW_SLEEP,
    RAW_TABLES,
)
from wearlytics.session import run_dir
from wearlytics.sources.exports import raw_table, raw_tables, read_export
from wearlytics.sources.tables import publish_tables, write_table


def _activity(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.clean_daily_activity(raw_table(spark, d, RAW_ACTIVITY))


def _hourly(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.clean_hourly_steps(raw_table(spark, d, RAW_HOURLY))


def _sleep(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.clean_sleep_records(raw_table(spark, d, RAW_SLEEP))


def _raw_sleep(spark: SparkSession, d: str) -> DataFrame:
    return raw_table(spark, d, RAW_SLEEP)


# ---------------------------------------------------------------- loading and cleaning


def load_tracker_exports(spark: SparkSession, d: str) -> DataFrame:
    paths = {t: f"{d}/{t}.parquet" for t in RAW_TABLES}
    return cleaning_job.load_tracker_exports(spark, paths, run_dir(spark, "load_tracker_exports"))


def _published(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Write the tables, publish them once all are complete, and return the first as written."""
    run = run_dir(spark, "tables")
    written = {name: write_table(df, f"{run}/{name}") for name, df in tables.items()}
    publish_tables(spark, written)
    return spark.read.parquet(next(iter(written.values())))


def clean_daily_activity(spark: SparkSession, d: str) -> DataFrame:
    """The clean activity table, stored as ``daily_activity``."""
    return _published(spark, {DAILY_ACTIVITY: _activity(spark, d)})


def clean_hourly_steps(spark: SparkSession, d: str) -> DataFrame:
    """The clean hourly table, stored as ``hourly_steps`` beside its quarantine."""
    quarantine = cleaning.hourly_quarantine(raw_table(spark, d, RAW_HOURLY))
    return _published(spark, {HOURLY_STEPS: _hourly(spark, d), HOURLY_QUARANTINE: quarantine})


def clean_sleep_records(spark: SparkSession, d: str) -> DataFrame:
    """The clean sleep table, stored as ``dailysleep_records``."""
    return _published(spark, {DAILY_SLEEP: _sleep(spark, d)})


def upsert_daily_activity(spark: SparkSession, d: str) -> DataFrame:
    """Store ``daily_activity``, then merge a later export into it; rows of either without a date are quarantined."""
    clean_daily_activity(spark, d)
    current = spark.table(DAILY_ACTIVITY)
    later = cleaning.clean_daily_activity(read_export(spark, f"{d}/dailyactivity_later.parquet", RAW_ACTIVITY))
    undated = current.unionByName(later, allowMissingColumns=True).where("Date IS NULL")
    merged = maintenance.upsert_daily_activity(current, later)
    return _published(spark, {DAILY_ACTIVITY: merged, "daily_activity_quarantine": undated})


def activity_with_sleep(spark: SparkSession, d: str) -> DataFrame:
    return act.activity_with_sleep(_activity(spark, d), _sleep(spark, d))


def usage_retention(spark: SparkSession, d: str) -> DataFrame:
    return trends.usage_retention(_activity(spark, d))


def step_goal_streaks(spark: SparkSession, d: str) -> DataFrame:
    return trends.step_goal_streaks(_activity(spark, d))


def hourly_quarantine_report(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.hourly_quarantine_report(raw_table(spark, d, RAW_HOURLY))


def clean_tables(spark: SparkSession, d: str) -> DataFrame:
    return cleaning_job.clean_tables(spark, raw_tables(spark, d), run_dir(spark, "clean_tables"))


def count_distinct_users(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.count_distinct_users(raw_tables(spark, d))


def find_duplicates(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.find_duplicates(_raw_sleep(spark, d))


def surplus_duplicates(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.surplus_duplicates(_raw_sleep(spark, d))


def number_duplicate_rows(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.number_duplicates(_raw_sleep(spark, d))


def verify_no_duplicates(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.verify_no_duplicates(_raw_sleep(spark, d))


def inspect_users(spark: SparkSession, d: str) -> DataFrame:
    """Sleep rows of every user with an exact repeated row, ordered by time in bed."""
    raw = _raw_sleep(spark, d)
    return cleaning.inspect_users(raw, cleaning.users_with_duplicates(raw))


def profile_missing(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.profile_missing(raw_tables(spark, d))


def standardize_datetimes(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.standardize_datetimes(raw_table(spark, d, RAW_HOURLY))


def standardize_activity_dates(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.standardize_activity_dates(raw_table(spark, d, RAW_ACTIVITY))


def duplicate_activity_keys(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.duplicate_activity_keys(_activity(spark, d))


def join_coverage_report(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.join_coverage_report(_activity(spark, d), _sleep(spark, d))


def export_hourly_by_date(spark: SparkSession, d: str) -> DataFrame:
    out = f"{run_dir(spark, 'export_hourly_by_date')}/hourly_steps_by_date"
    return maintenance.export_hourly_by_date(spark, _hourly(spark, d), out)


def validate_exports(spark: SparkSession, d: str) -> DataFrame:
    return checks.validate_exports(spark, raw_tables(spark, d), run_dir(spark, "validate_exports"))


def split_shared_accounts(spark: SparkSession, d: str) -> DataFrame:
    return checks.split_shared_accounts(spark, raw_tables(spark, d), run_dir(spark, "split_shared_accounts"))


# ---------------------------------------------------------------- reports and forecasts


def publish_usage_report(spark: SparkSession, d: str) -> DataFrame:
    return reports.publish_usage_report(spark, raw_tables(spark, d), run_dir(spark, "usage_report"))


def restate_usage_report(spark: SparkSession, d: str) -> DataFrame:
    """The report's figures before and after the later exports in the folder."""
    activity = read_export(spark, f"{d}/dailyactivity_later.parquet", RAW_ACTIVITY)
    sleep = read_export(spark, f"{d}/sleepday_batches.parquet", RAW_SLEEP)
    return reports.restate_usage_report(spark, raw_tables(spark, d), activity, sleep, run_dir(spark, "restated_report"))


def forecast_week_wear(spark: SparkSession, d: str) -> DataFrame:
    return forecasts.forecast_week_wear(_activity(spark, d), run_dir(spark, "week_wear"))


def forecast_step_goal(spark: SparkSession, d: str) -> DataFrame:
    return forecasts.forecast_step_goal(_hourly(spark, d), run_dir(spark, "step_goal"))


# ---------------------------------------------------------------- activity


def user_daily_means(spark: SparkSession, d: str) -> DataFrame:
    return act.user_daily_means(_activity(spark, d), _sleep(spark, d))


def user_activity_level(spark: SparkSession, d: str) -> DataFrame:
    return act.user_activity_level(_activity(spark, d), _sleep(spark, d))


def activity_level_share(spark: SparkSession, d: str) -> DataFrame:
    return act.activity_level_share(_activity(spark, d), _sleep(spark, d))


def activity_level_share_gapfree(spark: SparkSession, d: str) -> DataFrame:
    return act.activity_level_share(_activity(spark, d), _sleep(spark, d), gapfree=True)


def weekday_profile(spark: SparkSession, d: str) -> DataFrame:
    return act.weekday_profile(_activity(spark, d), _sleep(spark, d))


def steps_sleep_pairs(spark: SparkSession, d: str) -> DataFrame:
    return act.steps_sleep_pairs(_activity(spark, d), _sleep(spark, d))


def steps_calories_pairs(spark: SparkSession, d: str) -> DataFrame:
    return act.steps_calories_pairs(_activity(spark, d))


def metric_correlations(spark: SparkSession, d: str) -> DataFrame:
    return act.metric_correlations(_activity(spark, d), _sleep(spark, d))


def steps_sleep_regression(spark: SparkSession, d: str) -> DataFrame:
    return act.steps_sleep_regression(_activity(spark, d), _sleep(spark, d))


def steps_calories_regression(spark: SparkSession, d: str) -> DataFrame:
    return act.steps_calories_regression(_activity(spark, d))


# ---------------------------------------------------------------- hourly


# ---------------------------------------------------------------- usage and wear


# ---------------------------------------------------------------- findings


def short_sleep_share(spark: SparkSession, d: str) -> DataFrame:
    return findings.short_sleep_share(_sleep(spark, d))


def below_step_goal_share(spark: SparkSession, d: str) -> DataFrame:
    return findings.below_step_goal_share(_activity(spark, d))


def everyday_wear_share(spark: SparkSession, d: str) -> DataFrame:
    return findings.everyday_wear_share(_sleep(spark, d))


def findings_summary(spark: SparkSession, d: str) -> DataFrame:
    return findings.findings_summary(spark, _activity(spark, d), _sleep(spark, d))


def user_profile_summary(spark: SparkSession, d: str) -> DataFrame:
    return findings.user_profile_summary(_activity(spark, d), _sleep(spark, d))


def tier_level_crosstab(spark: SparkSession, d: str) -> DataFrame:
    return findings.tier_level_crosstab(_activity(spark, d), _sleep(spark, d))


# ---------------------------------------------------------------- estimates


def approx_distinct_users(spark: SparkSession, d: str) -> DataFrame:
    return approx.approx_distinct_users(raw_tables(spark, d))


def approx_daily_steps_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return approx.approx_daily_steps_quantiles(_activity(spark, d))


# ---------------------------------------------------------------- streaming
# Each drains the export files present in ``d`` through the streaming job
# (as a scheduled run would) and returns the table or result it keeps.
