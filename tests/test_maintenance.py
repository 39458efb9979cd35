"""Loading exports, the cleaning run with publication, merges and the export."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.builders import ACTIVITY_CLEAN_DDL, raw_sleep
from tests.compare import assert_same_rows, spark_rows
from wearlytics.operators import cleaning
from wearlytics.plans import cleaning as cleaning_job
from wearlytics.plans import maintenance
from wearlytics.schemas import RAW_HOURLY, RAW_SLEEP, RAW_TABLES
from wearlytics.sources.exports import MissingColumnError, raw_table, raw_tables, read_export
from wearlytics.sources.tables import publish_table


def test_csv_export_read_by_header_name(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = f"{folder}/hourly.csv"
    # Made-up export with columns in another order, other case, and an extra column.
    with open(path, "w") as f:
        f.write("steptotal,EXTRA,activityhour,ID\n")
        f.write("12,a,2025-03-03 01:00:00,4000000001\n")
        f.write("x,b,3/3/2025 1:00:00 PM,4000000002\n")
    df = read_export(spark, path, RAW_HOURLY, fmt="csv")
    assert df.columns == ["Id", "ActivityHour", "StepTotal", "EXTRA"]
    rows = sorted(df.collect())
    assert rows[0]["StepTotal"] == 12 and rows[1]["StepTotal"] is None
    bad = f"{folder}/bad.csv"
    with open(bad, "w") as f:
        f.write("Id,StepTotal\n1,2\n")
    with pytest.raises(MissingColumnError):
        read_export(spark, bad, RAW_HOURLY, fmt="csv")


def test_csv_sleep_times_read_in_both_forms(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = f"{folder}/sleep.csv"
    # Made-up sleep export with the night as text in the two forms trackers use.
    with open(path, "w") as f:
        f.write("Id,SleepDay,TotalSleepRecords,TotalMinutesAsleep,TotalTimeInBed\n")
        f.write("1,4/12/2025 12:00:00 AM,1,327,346\n")
        f.write("2,2025-04-12 00:00:00,1,300,320\n")
        f.write("3,junk,1,300,320\n")
    got = {r["Id"]: r["SleepDay"] for r in read_export(spark, path, RAW_SLEEP, fmt="csv").collect()}
    assert got == {1: dt.datetime(2025, 4, 12), 2: dt.datetime(2025, 4, 12), 3: None}


def test_load_and_clean_tables_publish_complete_tables(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="load-") + "/run"
    counts = cleaning_job.load_tracker_exports(spark, {t: f"{src}/{t}.parquet" for t in RAW_TABLES}, out)
    got = {r["table_name"]: r["rows"] for r in counts.collect()}
    for t in RAW_TABLES:
        assert got[t] == spark.read.parquet(f"{src}/{t}.parquet").count()
        assert spark.table(t).count() == got[t]
    # Two cleaning runs in one session: each publishes its own complete version.
    run = tempfile.mkdtemp(prefix="clean-") + "/run"
    for _ in range(2):
        report = {r["table_name"]: r for r in cleaning_job.clean_tables(spark, raw_tables(spark, src), run).collect()}
        assert set(report) == {"daily_activity", "hourly_steps", "dailysleep_records"}
        assert spark.table("daily_activity").count() == report["daily_activity"]["rows_out"]
        assert spark.table("hourly_steps").count() == report["hourly_steps"]["rows_in"]
        assert report["dailysleep_records"]["rows_out"] < report["dailysleep_records"]["rows_in"]
        assert spark.table("hourly_steps_quarantine").count() == report["hourly_steps"]["null_dates"] - (
            raw_table(spark, src, RAW_HOURLY).where(F.col("ActivityHour").isNull()).count()
        )


def test_incremental_sleep_merge_any_split_and_order(spark, data_dir):
    raw = raw_table(spark, os.path.join(data_dir, "odd"), RAW_SLEEP)
    want = spark_rows(cleaning.clean_sleep_records(raw))
    part = F.pmod(F.xxhash64(*raw.columns, F.monotonically_increasing_id()), F.lit(3))
    batches = [raw.where(part == i) for i in range(3)]
    store = tempfile.mkdtemp(prefix="store-")
    added = [maintenance.merge_sleep_batch(spark, store, b) for b in (batches[2], batches[0], batches[1])]
    assert sum(added) == len(want)
    assert maintenance.merge_sleep_batch(spark, store, batches[0]) == 0
    assert_same_rows(spark_rows(maintenance.sleep_store_table(spark, store)), want)


def test_merge_treats_nulls_as_equal(spark):
    t = dt.datetime(2025, 3, 3)
    store = tempfile.mkdtemp(prefix="store-")
    first = raw_sleep(spark, [(1, None, 1, None, 5), (1, t, 1, 2, 3)])
    again = raw_sleep(spark, [(1, None, 1, None, 5), (1, t, 1, 2, 3), (1, t, 1, 2, 4)])
    assert maintenance.merge_sleep_batch(spark, store, first) == 2
    assert maintenance.merge_sleep_batch(spark, store, again) == 1


def test_upsert_takes_the_latest_whole_row_per_user_day(spark):
    d1, d2 = dt.date(2025, 3, 1), dt.date(2025, 3, 2)
    current = spark.createDataFrame(
        [(1, d1, 900, 1, 1, 1, 1, 10), (1, d2, 150, 1, 1, 1, 1, 10), (1, d2, 200, 1, 1, 1, 1, None), (1, None, 5, 1, 1, 1, 1, 1)],
        ACTIVITY_CLEAN_DDL,
    )
    later = spark.createDataFrame(
        [(1, d1, 300, 1, 1, 1, 1, 10, None), (1, d1, None, 1, 1, 1, 1, 7, 4), (1, d1, 400, 1, 1, 1, 1, 8, 3),
         (2, d1, 50, 1, 1, 1, 1, 10, None), (2, d1, 60, 1, 1, 1, 1, 10, None), (2, None, 7, 1, 1, 1, 1, 1, 9)],
        ACTIVITY_CLEAN_DDL + ", SyncSeq long",
    )
    merged = maintenance.upsert_daily_activity(current, later)
    rows = sorted((r.Id, r.Date, r.TotalSteps, r.Calories, r.SyncSeq) for r in merged.collect())
    assert rows == [(1, d1, None, 7, 4), (1, d2, 200, None, None), (2, d1, 60, 10, None)]
    assert_same_rows(spark_rows(maintenance.upsert_daily_activity(merged, later)), spark_rows(merged))


def test_publishing_again_switches_the_table_without_dropping_it(spark):
    folder = tempfile.mkdtemp(prefix="versions-")
    for name, df in (("a", spark.range(3)), ("b", spark.range(5)), ("c", spark.range(2).selectExpr("id", "1 AS extra"))):
        df.write.parquet(f"{folder}/{name}")
    publish_table(spark, "versioned", f"{folder}/a")
    reader = spark.table("versioned")
    publish_table(spark, "versioned", f"{folder}/b")
    assert (reader.count(), spark.table("versioned").count()) == (3, 5)
    publish_table(spark, "versioned", f"{folder}/c")
    assert spark.table("versioned").columns == ["id", "extra"]


def test_a_managed_table_is_never_replaced(spark):
    spark.sql("CREATE TABLE kept_table USING parquet AS SELECT 1 AS x")
    try:
        with pytest.raises(ValueError):
            publish_table(spark, "kept_table", tempfile.mkdtemp(prefix="other-"))
        assert spark.table("kept_table").count() == 1
    finally:
        spark.sql("DROP TABLE kept_table")


def test_csv_files_with_differing_headers_are_refused(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up exports of one hour each, the second with its columns in another order.
    for name, lines in (("a", "Id,ActivityHour,StepTotal\n3,2025-03-03 01:00:00,77\n"), ("b", "StepTotal,ActivityHour,Id\n77,2025-03-03 01:00:00,3\n")):
        with open(f"{folder}/{name}.csv", "w") as f:
            f.write(lines)
    with pytest.raises(Exception, match="(?i)header"):
        read_export(spark, folder, RAW_HOURLY, fmt="csv").collect()


def test_export_by_date_reruns_replace_partitions(spark, data_dir):
    hourly = cleaning.clean_hourly_steps(raw_table(spark, os.path.join(data_dir, "sf0.001"), RAW_HOURLY))
    path = tempfile.mkdtemp(prefix="export-") + "/by_date"
    first = {r["Date"]: r["rows"] for r in maintenance.export_hourly_by_date(spark, hourly, path).collect()}
    assert sum(first.values()) == hourly.count()
    assert None in first
    again = {r["Date"]: r["rows"] for r in maintenance.export_hourly_by_date(spark, hourly, path).collect()}
    assert again == first
    assert not [f for f in os.listdir(path) if f.startswith("_temporary")]
