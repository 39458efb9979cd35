"""Setting rows aside before anything is analysed: impossible values, and accounts that several devices share.

Each export is read and judged once and written once, partitioned by the verdict.
A verdict is the name of a folder, so the files inside hold the raw rows as they
came, and the counts that are reported come from what was written.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearlytics.functions.datetimes import parse_date_text, parse_hour_text
from wearlytics.functions.labels import MINUTES_PER_DAY
from wearlytics.functions.measures import sum_columns
from wearlytics.operators.cleaning import SQL_ACTIVITY_DATE, SQL_HOUR, clean_hourly_steps
from wearlytics.schemas import MINUTE_COLUMNS, RAW_ACTIVITY, RAW_COLUMNS, RAW_HOURLY, RAW_SLEEP, RAW_TABLES
from wearlytics.sources.tables import write_table

# ---------------------------------------------------------------- impossible values

VERDICT = "broken_rules"
PASSED = "none"


def _negative(table: str) -> Column:
    """Whether any measure, that is any column but the account and the date, is below zero."""
    return reduce(Column.__or__, [F.coalesce(F.col(c) < 0, F.lit(False)) for c, _ in RAW_COLUMNS[table][2:]])


def export_rules(table: str) -> dict[str, Column]:
    """The rules for raw rows of ``table``: true where a row breaks one. NULL measures break none."""
    if table == RAW_ACTIVITY:
        return {
            "no_date": parse_date_text("ActivityDate").isNull(),
            "negative": _negative(table),
            "over_a_day": sum_columns(MINUTE_COLUMNS) > MINUTES_PER_DAY,
        }
    if table == RAW_HOURLY:
        return {"no_date": parse_hour_text("ActivityHour").isNull(), "negative": _negative(table)}
    return {
        "no_date": F.col("SleepDay").isNull(),
        "negative": _negative(table),
        "over_a_day": F.col("TotalTimeInBed") > MINUTES_PER_DAY,
        "asleep_over_in_bed": F.col("TotalMinutesAsleep") > F.col("TotalTimeInBed"),
    }


def validate_exports(spark: SparkSession, raw: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Divide each raw export into passing and quarantined rows; count the rows that break each rule.

    ``out_dir``/<table> is written partitioned by ``broken_rules``: the names of all
    rules a row breaks, or "none"; read the parts with ``passing_rows`` and
    ``quarantined_rows``. Every row is written once. The report has one row per
    table and rule and one for "any", also where nothing fails.
    """
    out = None
    for table in RAW_TABLES:
        rules = export_rules(table)
        broken = F.concat_ws(",", *[F.when(test, F.lit(rule)) for rule, test in rules.items()])
        judged = raw[table].withColumn(VERDICT, F.when(broken == "", PASSED).otherwise(broken))
        judged.write.mode("errorifexists").partitionBy(VERDICT).parquet(f"{out_dir}/{table}")
        names = F.split(VERDICT, ",")
        counts = _divided(spark, raw[table], out_dir, VERDICT, table).agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(F.array_contains(names, rule)).alias(rule) for rule in rules],
            F.count_if(F.col(VERDICT) != PASSED).alias("any"),
        )
        each = [F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("failed")) for rule in (*rules, "any")]
        part = counts.select(F.lit(table).alias("table_name"), "rows", F.explode(F.array(*each)).alias("r")).select(
            "table_name", "r.rule", "rows", "r.failed"
        )
        out = part if out is None else out.unionByName(part)
    return out


def _divided(spark: SparkSession, export: DataFrame, out_dir: str, verdict: str, table: str) -> DataFrame:
    """What was written for ``table``, with the verdict as its last column; an empty export has no files to tell it."""
    schema = export.select(*[c for c in export.columns if c != verdict]).schema.add(verdict, "string")
    return spark.read.schema(schema).parquet(f"{out_dir}/{table}")


def passing_rows(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """The rows of ``table`` that broke no rule, as they were exported."""
    return spark.read.parquet(f"{out_dir}/{table}").where(F.col(VERDICT) == PASSED).drop(VERDICT)


def quarantined_rows(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """The rows of ``table`` that broke a rule, with the names of all that they broke."""
    return spark.read.parquet(f"{out_dir}/{table}").where(F.col(VERDICT) != PASSED)


_ACTIVITY_MEASURES = [c for c, _ in RAW_COLUMNS[RAW_ACTIVITY][2:]]
_CHECKS_SQL = {
    RAW_ACTIVITY: {
        "no_date": f"{SQL_ACTIVITY_DATE} IS NULL",
        "negative": " OR ".join(f"coalesce({c} < 0, false)" for c in _ACTIVITY_MEASURES),
        "over_a_day": "VeryActiveMinutes + FairlyActiveMinutes + LightlyActiveMinutes + SedentaryMinutes > 1440",
    },
    RAW_HOURLY: {"no_date": f"{SQL_HOUR} IS NULL", "negative": "StepTotal < 0"},
    RAW_SLEEP: {
        "no_date": "SleepDay IS NULL",
        "negative": "least(TotalSleepRecords, TotalMinutesAsleep, TotalTimeInBed) < 0",
        "over_a_day": "TotalTimeInBed > 1440",
        "asleep_over_in_bed": "TotalMinutesAsleep > TotalTimeInBed",
    },
}
VALIDATE_EXPORTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{rule}' AS rule, COUNT(*)::BIGINT AS rows, COUNT(*) FILTER (WHERE {test})::BIGINT AS failed FROM {table}"
    for table, rules in _CHECKS_SQL.items()
    for rule, test in {**rules, "any": " OR ".join(f"coalesce({t}, false)" for t in rules.values())}.items()
)

# ---------------------------------------------------------------- shared accounts

SHARED = "shared"


def conflicting_hours(hourly: DataFrame) -> DataFrame:
    """Per account, its distinct hours and those with differing step counts, which one device does not report.

    An account is shared if more than half of its hours conflict. ``hourly`` is
    clean hourly steps; an account without readable hours gives no row.
    """
    hours = hourly.groupBy("Id", "Date_time").agg(F.min("StepTotal").alias("low"), F.max("StepTotal").alias("high"))
    accounts = hours.groupBy("Id").agg(
        F.count("Date_time").alias("hours"),
        F.count_if(F.col("Date_time").isNotNull() & (F.col("low") < F.col("high"))).alias("conflicting_hours"),
    )
    return accounts.withColumn(SHARED, 2 * F.col("conflicting_hours") > F.col("hours"))


def split_shared_accounts(spark: SparkSession, raw: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Divide each raw export into rows of ordinary and of shared accounts; report every account.

    ``out_dir``/<table> is written partitioned by ``shared``; read a part with
    ``account_rows``. Only the list of shared accounts is joined to the exports. Counts are 0 where an account is missing
    from an export.
    """
    accounts = spark.read.parquet(write_table(conflicting_hours(clean_hourly_steps(raw[RAW_HOURLY])), f"{out_dir}/accounts"))
    shared = accounts.where(SHARED).select(F.col("Id").alias("__id"))
    rows = {RAW_ACTIVITY: "activity_rows", RAW_HOURLY: "hourly_rows", RAW_SLEEP: "sleep_rows"}
    counts = None
    for table, column in rows.items():
        export = raw[table]
        marked = export.join(shared, export["Id"] == shared["__id"], "left").withColumn(SHARED, F.col("__id").isNotNull())
        marked.drop("__id").write.mode("errorifexists").partitionBy(SHARED).parquet(f"{out_dir}/{table}")
        written = _divided(spark, export, out_dir, SHARED, table).groupBy("Id").agg(F.count(F.lit(1)).alias("n"))
        part = written.select("Id", *[(F.col("n") if c == column else F.lit(0)).cast("long").alias(c) for c in rows.values()])
        counts = part if counts is None else counts.unionByName(part)
    totals = counts.groupBy("Id").agg(*[F.sum(c).alias(c) for c in rows.values()])
    return totals.join(accounts, "Id", "left").select(
        "Id",
        F.coalesce("hours", F.lit(0)).alias("hours"),
        F.coalesce("conflicting_hours", F.lit(0)).alias("conflicting_hours"),
        F.coalesce(SHARED, F.lit(False)).alias(SHARED),
        *rows.values(),
    )


def account_rows(spark: SparkSession, out_dir: str, table: str, shared: bool) -> DataFrame:
    """The rows of ``table`` that belong to shared accounts, or all others, as they were exported."""
    return spark.read.parquet(f"{out_dir}/{table}").where(F.col(SHARED).cast("boolean") == shared).drop(SHARED)


SPLIT_SHARED_ACCOUNTS_SQL = f"""
WITH hours AS (
  SELECT Id, Date_time, COUNT(DISTINCT StepTotal) > 1 AS conflict
  FROM (SELECT Id, {SQL_HOUR} AS Date_time, StepTotal FROM hourlysteps_merged) WHERE Date_time IS NOT NULL GROUP BY 1, 2),
accounts AS (SELECT Id, COUNT(*) AS hours, COUNT(*) FILTER (WHERE conflict) AS conflicting_hours FROM hours GROUP BY Id),
ids AS (SELECT Id FROM dailyactivity_merged UNION SELECT Id FROM hourlysteps_merged UNION SELECT Id FROM sleepday_merged)
SELECT ids.Id, COALESCE(hours, 0)::BIGINT AS hours, COALESCE(conflicting_hours, 0)::BIGINT AS conflicting_hours,
  COALESCE(conflicting_hours > hours / 2, false) AS shared,
  (SELECT COUNT(*) FROM dailyactivity_merged t WHERE t.Id = ids.Id)::BIGINT AS activity_rows,
  (SELECT COUNT(*) FROM hourlysteps_merged t WHERE t.Id = ids.Id)::BIGINT AS hourly_rows,
  (SELECT COUNT(*) FROM sleepday_merged t WHERE t.Id = ids.Id)::BIGINT AS sleep_rows
FROM ids LEFT JOIN accounts USING (Id)
"""
