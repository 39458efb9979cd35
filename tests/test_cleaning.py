"""Deduplication laws, numbering of copies, table operators and profiling."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.builders import raw_activity, raw_hourly, raw_sleep
from tests.compare import assert_same_rows, spark_rows
from wearlytics.operators import cleaning
from wearlytics.operators.relational import change_column, delete_where, expand_rows, filter_in, join_spread
from wearlytics.schemas import RAW_HOURLY
from wearlytics.sources.exports import raw_table

T0 = dt.datetime(2025, 3, 3)
T0_NOON = dt.datetime(2025, 3, 3, 12, 0)


def _sleep_rows():
    return [
        (1, T0, 1, None, 400),  # three identical rows with a NULL measure
        (1, T0, 1, None, 400),
        (1, T0, 1, None, 400),
        (1, T0_NOON, 1, 300, 310),  # same night, another time of day
        (1, T0, 1, 300, 310),
        (2, None, 1, 200, 220),
        (2, None, 1, 200, 220),
        (3, T0, 2, 500, 520),
    ]


def test_dedup_counts_and_laws(spark):
    raw = raw_sleep(spark, _sleep_rows())
    clean = cleaning.clean_sleep_records(raw)
    assert clean.count() == 5
    assert cleaning.find_duplicates(raw).count() == 2
    surplus = cleaning.surplus_duplicates(raw)
    assert surplus.count() + clean.count() == raw.count()
    assert sorted(r["row_num"] for r in surplus.collect()) == [2, 2, 3]
    # Idempotent: deduplicating deduplicated rows changes nothing.
    once = cleaning.deduplicate(raw.select(*raw.columns))
    assert cleaning.deduplicate(once).count() == once.count()
    # The time of day keeps two rows that repeat (Id, Date) after the cut.
    per_day = clean.where(F.col("Id") == 1).groupBy("Date").count().collect()
    assert [r["count"] for r in per_day] == [3]


def test_number_duplicates_numbers_each_copy_once(spark):
    raw = raw_sleep(spark, _sleep_rows())
    numbered = cleaning.number_duplicates(raw)
    assert numbered.count() == raw.count()
    groups = numbered.groupBy(*[c for c in numbered.columns if c != "row_num"]).agg(
        F.sort_array(F.collect_list("row_num")).alias("nums")
    )
    for r in groups.collect():
        assert r["nums"] == list(range(1, len(r["nums"]) + 1))


def test_expand_rows_splits_large_counts_into_chunks(spark):
    df = spark.createDataFrame([("a", 10), ("b", 1), ("c", 0)], "k string, n long")
    out = expand_rows(df, "n", index_col="i", start=1, chunk_rows=3)
    got = sorted((r["k"], r["i"]) for r in out.collect())
    assert got == [("a", i) for i in range(1, 11)] + [("b", 1)]


def test_verify_no_duplicates_reports_a_row(spark):
    row = cleaning.verify_no_duplicates(raw_sleep(spark, _sleep_rows())).collect()[0]
    assert (row["rows"], row["groups"], row["repeated_groups"]) == (5, 5, 0)


def test_inspect_users_sorts_nulls_first(spark):
    rows = [(7, T0, 1, 1, 5), (7, T0, 1, 1, None), (7, T0, 1, 1, 2), (8, T0, 1, 1, 1)]
    out = cleaning.inspect_users(raw_sleep(spark, rows), [7]).collect()
    assert [r["TotalTimeInBed"] for r in out] == [None, 2, 5]
    assert cleaning.inspect_users(raw_sleep(spark, rows), []).count() == 0


def test_change_column_raises_on_missing_column(spark):
    df = spark.createDataFrame([(1, "x")], "a int, b string")
    with pytest.raises(ValueError):
        change_column(df, "nope", "c")
    assert change_column(df, "B", "c").columns == ["a", "c"]


def test_delete_where_keeps_null_predicates(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "row_num int")
    kept = delete_where(df, F.col("row_num") > 1)
    assert sorted(r[0] for r in kept.collect() if r[0] is not None) == [1]
    assert kept.count() == 2


def test_filter_in_with_a_dataframe_of_values(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "Id long")
    ids = spark.createDataFrame([(2,), (2,), (3,)], "x long")
    assert sorted(r[0] for r in filter_in(df, "Id", ids).collect()) == [2, 3]


def test_profile_missing_counts_blank_text(spark):
    rows = [
        (1, "2025-03-03", 10, None, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1, 1, 1, 1, 1),
        (2, "  ", None, 1.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1, 1, 1, None, 1),
        (3, None, 5, 1.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1, 1, 1, 1, None),
    ]
    prof = cleaning.profile_missing({"a": raw_activity(spark, rows)})
    got = {r["column_name"]: (r["rows"], r["missing"]) for r in prof.collect()}
    assert got["ActivityDate"] == (3, 2)
    assert got["TotalSteps"] == (3, 1)
    assert got["Id"] == (3, 0)
    assert len(got) == 15


def test_clean_activity_passes_extra_columns_through(spark):
    rows = [(1, "3/5/2025", 10, 1.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1, 1, 1, 1, 100)]
    raw = raw_activity(spark, rows).withColumn("Extra", F.lit("x"))
    clean = cleaning.clean_daily_activity(raw)
    assert clean.columns[1] == "Date" and clean.columns[-1] == "Extra"
    assert clean.collect()[0]["Date"] == dt.date(2025, 3, 5)


def test_hourly_quarantine_report_groups_unreadable_text_by_shape(spark):
    long_junk = "x" * 300 + "7"
    raw = raw_hourly(
        spark,
        [
            (1, "2025-03-03 07:00:00", 10),  # readable: not reported
            (1, "3/3/2025 7:00:00 PM", 10),  # readable: not reported
            (1, "2025-03-03T07:00", 5),
            (2, "2025-03-04T08:00", 5),
            (2, "2025-03-04T08:00", 5),
            (None, "2025-03-05T09:00", 5),
            (3, "", 1),
            (3, None, 1),  # missing, not unreadable: not reported
            (4, long_junk, 1),
            (4, "13:00 Ühr", 1),
        ],
    )
    got = {r["shape"]: r.asDict() for r in cleaning.hourly_quarantine_report(raw).collect()}
    assert set(got) == {"9999-99-99a99:99", "", "a" * 300 + "9", "99:99 Üaa"}
    iso = got["9999-99-99a99:99"]
    assert (iso["n_rows"], iso["n_users"], iso["n_texts"], iso["example"]) == (4, 2, 3, "2025-03-03T07:00")
    assert got["a" * 300 + "9"]["example"] == long_junk
    assert got[""]["n_rows"] == 1


def test_join_spread_finds_every_pair_of_keys_with_many_rows(spark):
    # Key 1 is large on both sides, 2 and 3 on one; rows repeat, and no null key has a partner.
    many = [(1, i % 7) for i in range(20)] + [(2, 0)] * 9 + [(3, 1), (4, 1), (None, 1), (None, 1)]
    few = [(1, i % 5) for i in range(11)] + [(2, None)] + [(3, i) for i in range(8)] + [(5, 1), (None, 1)]
    left, right = spark.createDataFrame(many, "k int, a int"), spark.createDataFrame(few, "k int, b int")
    want = sorted((k, a, str(b)) for k, a in many for j, b in few if k is not None and k == j)
    spread = join_spread(left, right, ["k"], tile_rows=3)
    assert spread.columns == ["k", "a", "b"]
    assert sorted((k, a, str(b)) for k, a, b in spread.collect()) == want
