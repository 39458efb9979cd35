"""Keeping stored tables current: upserts of later exports, incremental
deduplicated sleep merges, and a date-partitioned export of hourly steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearlytics.operators.cleaning import CLEAN_HOURLY_CTE
from wearlytics.schemas import SLEEP_KEY
from wearlytics.sources.batches import BatchStore, Change

# ---------------------------------------------------------------- upsert


def upsert_daily_activity(current: DataFrame, later: DataFrame, order_col: str = "SyncSeq") -> DataFrame:
    """Merge a later clean activity export into the current table: one row per user-day.

    A user-day (Id, Date) that the later export mentions takes its row with the
    greatest ``order_col``, NULL being lowest; others keep a current row. Rows
    still tied carry no order, but a day's counters only grow, so the greatest
    row wins, compared column by column. It is always one whole row, NULLs
    included. Rows without a Date are left out; quarantine them. Merging the
    same export again changes nothing.

    One aggregate does it all, combined before the shuffle, so a user-day with
    very many rows sends one row per task.
    """
    measures = [c for c in current.columns if c not in ("Id", "Date", order_col)]

    def ranked(df: DataFrame, newer: bool) -> DataFrame:
        order = F.col(order_col) if order_col in df.columns else F.lit(None)
        row = F.struct(F.lit(newer).alias("newer"), order.cast("long").alias(order_col), *measures)
        return df.where(F.col("Date").isNotNull()).select("Id", "Date", row.alias("row"))

    best = ranked(current, False).unionByName(ranked(later, True)).groupBy("Id", "Date").agg(F.max("row").alias("row"))
    return best.select("Id", "Date", *[F.col(f"row.{c}") for c in (*measures, order_col)])


# ---------------------------------------------------------------- sleep merge

SEEN = "seen"  # distinct raw sleep rows merged so far, by night
SEEN_ROWS = (
    "Id long, SleepDay timestamp_ntz, TotalSleepRecords int, TotalMinutesAsleep int, TotalTimeInBed int, night date"
)


def write_unseen(store: BatchStore, batch: DataFrame) -> Change:
    """Write the distinct raw sleep rows of a batch that the store does not hold yet (NULLs equal).

    Only the nights that the batch mentions are read.
    """
    rows = batch.select(*SLEEP_KEY).dropDuplicates().withColumn("night", F.to_date("SleepDay"))
    # The nights of one batch: a handful of calendar days, bounded by the period it covers.
    nights = [r["night"] for r in rows.select("night").distinct().collect()]
    seen = store.read(SEEN, nights)
    new = rows.join(seen, [rows[c].eqNullSafe(seen[c]) for c in SLEEP_KEY], "left_anti")
    return store.write(SEEN, new, [], replaces=False)


def sleep_store(spark: SparkSession, store_dir: str) -> BatchStore:
    return BatchStore(spark, store_dir, {SEEN: SEEN_ROWS})


def merge_sleep_batch(spark: SparkSession, store_dir: str, batch: DataFrame) -> int:
    """Merge one raw sleep batch into the deduplicated store; returns rows added.

    The store keeps each distinct raw row once. Merging a batch again, or running
    it again after a stop, adds nothing.
    """
    store = sleep_store(spark, store_dir)
    new = write_unseen(store, batch)
    count = store.written(new).count()
    if count:
        store.commit("sleep", [new])
    return count


def sleep_store_table(spark: SparkSession, store_dir: str) -> DataFrame:
    """The clean sleep table held by a store: each merged raw row, night cut to a date."""
    return sleep_store(spark, store_dir).read(SEEN).select("Id", F.col("night").alias("Date"), *SLEEP_KEY[2:])


# ---------------------------------------------------------------- export


def export_hourly_by_date(spark: SparkSession, hourly: DataFrame, path: str) -> DataFrame:
    """Write clean hourly rows partitioned by calendar date; count rows per partition.

    Rows with a NULL time go to a partition of their own (NULL Date). A rerun
    into the same folder replaces just the partitions it writes; the commit
    protocol leaves no partial files behind.
    """
    out = hourly.withColumn("Date", F.to_date("Date_time"))
    (
        out.hint("rebalance", F.col("Date"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("Date")
        .parquet(path)
    )
    return (
        spark.read.parquet(path)
        .groupBy("Date")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.col("Date").cast("date"), "rows")
    )


EXPORT_HOURLY_BY_DATE_SQL = f"""
WITH {CLEAN_HOURLY_CTE}
SELECT CAST(Date_time AS DATE) AS Date, COUNT(*)::BIGINT AS rows FROM hourly_steps GROUP BY 1
"""
