"""Loading the raw exports and the whole cleaning run, with publication.

``clean_tables`` reads the three raw exports, writes the three clean tables
(and the quarantined hour text) into a folder of this run, publishes them
under their final catalog names only once all of them are written, and
reports what each clean table holds by reading back the written files.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearlytics.operators.cleaning import (
    CLEAN_ACTIVITY_CTE,
    CLEAN_HOURLY_CTE,
    CLEAN_SLEEP_CTE,
    UNREAD,
    clean_daily_activity,
    clean_hourly_steps,
    clean_hourly_with_text,
    clean_sleep_records,
    quarantine_of,
)
from wearlytics.schemas import (
    DAILY_ACTIVITY,
    DAILY_SLEEP,
    HOURLY_QUARANTINE,
    HOURLY_STEPS,
    RAW_ACTIVITY,
    RAW_HOURLY,
    RAW_SLEEP,
)
from wearlytics.sources.exports import read_export
from wearlytics.sources.tables import publish_table, publish_tables, write_table


def load_tracker_exports(
    spark: SparkSession,
    paths: Mapping[str, str],
    out_dir: str,
    fmt: str = "parquet",
    publish: bool = True,
) -> DataFrame:
    """Read each export (by header name, cast by name), write it as a raw table, count its rows.

    ``paths`` maps raw table names to export files or folders. Returns
    ``table_name`` and ``rows`` as read back from the written tables.
    """
    written = {}
    for table, path in paths.items():
        written[table] = write_table(read_export(spark, path, table, fmt), f"{out_dir}/{table}")
    if publish:
        publish_tables(spark, written)
    out = None
    for table, path in written.items():
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
            F.lit(table).alias("table_name"), "rows"
        )
        out = part if out is None else out.unionByName(part)
    return out


def clean_tables(
    spark: SparkSession,
    raw: Mapping[str, DataFrame],
    out_dir: str,
    strict: bool = False,
    publish: bool = True,
) -> DataFrame:
    """Clean the three raw exports into a new folder under ``out_dir`` and report each clean table.

    A run that stopped half-way is simply repeated: its files stay unpublished.

    The raw inputs are only read. With ``strict`` an unreadable hour fails the
    run (and nothing is published); otherwise such rows are kept with a NULL
    time and their raw text is written to a quarantine table.
    """
    activity, hourly, sleep = raw[RAW_ACTIVITY], raw[RAW_HOURLY], raw[RAW_SLEEP]
    cleaned = {
        DAILY_ACTIVITY: clean_daily_activity(activity),
        HOURLY_STEPS: clean_hourly_steps(hourly, strict=True) if strict else clean_hourly_with_text(hourly),
        DAILY_SLEEP: clean_sleep_records(sleep),
    }
    run = f"{out_dir}/{uuid.uuid4().hex}"
    written = {name: write_table(df, f"{run}/{name}") for name, df in cleaned.items()}
    if not strict:
        set_aside = quarantine_of(spark.read.parquet(written[HOURLY_STEPS]))
        written[HOURLY_QUARANTINE] = write_table(set_aside, f"{run}/{HOURLY_QUARANTINE}")
    if publish:
        for name, path in written.items():
            publish_table(spark, name, path, without=UNREAD)

    date_col = {DAILY_ACTIVITY: "Date", HOURLY_STEPS: "Date_time", DAILY_SLEEP: "Date"}
    source = {DAILY_ACTIVITY: activity, HOURLY_STEPS: hourly, DAILY_SLEEP: sleep}
    out = None
    for name in (DAILY_ACTIVITY, HOURLY_STEPS, DAILY_SLEEP):
        rows_in = source[name].agg(F.count(F.lit(1))).scalar()
        part = spark.read.parquet(written[name]).agg(
            F.lit(name).alias("table_name"),
            rows_in.cast("long").alias("rows_in"),
            F.count(F.lit(1)).alias("rows_out"),
            F.count_distinct("Id").alias("users"),
            F.count_if(F.col(date_col[name]).isNull()).alias("null_dates"),
        )
        out = part if out is None else out.unionByName(part)
    return out


LOAD_TRACKER_EXPORTS_SQL = """
SELECT 'dailyactivity_merged' AS table_name, COUNT(*)::BIGINT AS rows FROM dailyactivity_merged
UNION ALL SELECT 'hourlysteps_merged', COUNT(*)::BIGINT FROM hourlysteps_merged
UNION ALL SELECT 'sleepday_merged', COUNT(*)::BIGINT FROM sleepday_merged
"""


CLEAN_TABLES_SQL = f"""
WITH {CLEAN_ACTIVITY_CTE}, {CLEAN_HOURLY_CTE}, {CLEAN_SLEEP_CTE}
SELECT 'daily_activity' AS table_name, (SELECT COUNT(*) FROM dailyactivity_merged)::BIGINT AS rows_in,
  COUNT(*)::BIGINT AS rows_out, COUNT(DISTINCT Id)::BIGINT AS users,
  COUNT(*) FILTER (WHERE Date IS NULL)::BIGINT AS null_dates FROM daily_activity
UNION ALL
SELECT 'hourly_steps', (SELECT COUNT(*) FROM hourlysteps_merged)::BIGINT, COUNT(*)::BIGINT,
  COUNT(DISTINCT Id)::BIGINT, COUNT(*) FILTER (WHERE Date_time IS NULL)::BIGINT FROM hourly_steps
UNION ALL
SELECT 'dailysleep_records', (SELECT COUNT(*) FROM sleepday_merged)::BIGINT, COUNT(*)::BIGINT,
  COUNT(DISTINCT Id)::BIGINT, COUNT(*) FILTER (WHERE Date IS NULL)::BIGINT FROM dailysleep_records
"""
