"""The usage report: all its summary tables from one run, and what later exports change in them."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearlytics.operators import activity as act
from wearlytics.operators import findings, usage
from wearlytics.operators.cleaning import clean_daily_activity, clean_hourly_steps, clean_sleep_records
from wearlytics.operators.hourly import time_of_day_profile
from wearlytics.plans.maintenance import upsert_daily_activity
from wearlytics.schemas import DAILY_ACTIVITY, DAILY_SLEEP, RAW_ACTIVITY, RAW_HOURLY, RAW_SLEEP, SLEEP_KEY
from wearlytics.sources.tables import publish_tables, write_table

Summary = Callable[[DataFrame, DataFrame], DataFrame]

# Summaries of clean activity and clean sleep, with the column that names their rows.
SUMMARIES: dict[str, tuple[str | None, Summary]] = {
    "activity_level_share": ("classifications", act.activity_level_share),
    "weekday_profile": ("weeknames", act.weekday_profile),
    "metric_correlations": ("pair", act.metric_correlations),
    "usage_tier_share": ("usage_type", lambda a, s: usage.usage_tier_share(s)),
    "wear_band_share": ("minute_grouping", usage.wear_band_share),
    "wear_band_share_high": ("minute_grouping", lambda a, s: usage.wear_band_share(a, s, "High Use")),
    "wear_band_share_moderate": ("minute_grouping", lambda a, s: usage.wear_band_share(a, s, "Moderate Use")),
    "wear_band_share_low": ("minute_grouping", lambda a, s: usage.wear_band_share(a, s, "Low Use")),
    "findings_summary": (None, lambda a, s: findings.findings_summary(a.sparkSession, a, s)),
}
PROFILE = "time_of_day_profile"
RESTATED = (
    "activity_level_share",
    "weekday_profile",
    "metric_correlations",
    "usage_tier_share",
    "wear_band_share",
    "findings_summary",
)


def long_form(report: str, key: str | None, table: DataFrame) -> DataFrame:
    """One row per row of a summary and column beside its key: report, label, measure and value; NULLs are kept."""
    values = [
        F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in table.columns if c != key
    ]
    label = F.lit("all") if key is None else F.col(key)
    return table.select(F.lit(report).alias("report"), label.alias("label"), F.explode(F.array(*values)).alias("v")).select(
        "report", "label", "v.measure", "v.value"
    )


def publish_usage_report(spark: SparkSession, raw: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Work out every summary table, publish them together and return all their figures in long form.

    The raw exports are cleaned once and written to ``out_dir``, then each summary is
    written there. Only when all are complete do the catalog tables of their names
    show them, in place of those of an earlier run; a run that stops publishes
    nothing.
    """
    clean = {DAILY_ACTIVITY: clean_daily_activity(raw[RAW_ACTIVITY]), DAILY_SLEEP: clean_sleep_records(raw[RAW_SLEEP])}
    activity, sleep = (spark.read.parquet(write_table(df, f"{out_dir}/{name}")) for name, df in clean.items())
    tables = {name: summary(activity, sleep) for name, (_, summary) in SUMMARIES.items()}
    tables[PROFILE] = time_of_day_profile(clean_hourly_steps(raw[RAW_HOURLY]))
    written = {name: write_table(df, f"{out_dir}/{name}") for name, df in tables.items()}
    publish_tables(spark, written)
    keys = {name: key for name, (key, _) in SUMMARIES.items()} | {PROFILE: "time_of_day"}
    parts = [long_form(name, keys[name], spark.read.schema(tables[name].schema).parquet(written[name])) for name in tables]
    return reduce(DataFrame.unionByName, parts)


def restate_usage_report(
    spark: SparkSession,
    raw: Mapping[str, DataFrame],
    later_activity: DataFrame,
    later_sleep: DataFrame,
    out_dir: str,
) -> DataFrame:
    """The figures of the report's period before and after later exports of activity and sleep are merged in.

    The period ends on the last activity date of the first exports; later days
    count nowhere, rows without a date do as in the report. Before and after, each
    user-day has one activity row and each exact sleep row counts once. Figures
    that do not change are returned too; a figure that one version lacks is NULL.
    """
    first = clean_daily_activity(raw[RAW_ACTIVITY])
    later = clean_daily_activity(later_activity)
    end = first.agg(F.max("Date")).first()[0]
    in_period = F.col("Date").isNull() | (F.col("Date") <= F.lit(end))
    all_sleep = raw[RAW_SLEEP].select(*SLEEP_KEY).unionByName(later_sleep.select(*SLEEP_KEY))
    versions = {
        "before": (upsert_daily_activity(first, later.limit(0)), clean_sleep_records(raw[RAW_SLEEP])),
        "after": (upsert_daily_activity(first, later), clean_sleep_records(all_sleep)),
    }
    figures = []
    for version, tables in versions.items():
        names = (DAILY_ACTIVITY, DAILY_SLEEP)
        paths = [write_table(t.where(in_period), f"{out_dir}/{version}/{n}") for n, t in zip(names, tables)]
        activity, sleep = map(spark.read.parquet, paths)
        for name in RESTATED:
            key, summary = SUMMARIES[name]
            figures.append(long_form(name, key, summary(activity, sleep)).withColumn("version", F.lit(version)))
    both = reduce(DataFrame.unionByName, figures).groupBy("report", "label", "measure")
    return both.agg(*[F.max(F.when(F.col("version") == v, F.col("value"))).alias(v) for v in versions])
