"""Stored tables and column operators, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests import builders
from wearlytics.operators import activity, cleaning, relational
from wearlytics.sources import tables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_create_insert_scan_and_rename(spark):
    folder = tempfile.mkdtemp(prefix="tables-")
    first = spark.createDataFrame([(1, "a"), (2, None)], "id int, name string")
    tables.create_table(spark, "hand_made", first.schema, f"{folder}/one")
    assert tables.scan_table(spark, "hand_made").count() == 0
    tables.insert_select(first, "hand_made")
    tables.create_table_like(spark, "hand_made", "hand_copy", f"{folder}/two")
    # Matched by position, whatever the columns are called.
    tables.insert_select(spark.createDataFrame([(3, "c")], "x int, y string"), "hand_copy")
    tables.insert_select(tables.scan_table(spark, "hand_made"), "hand_copy")
    tables.rename_table(spark, "hand_copy", "hand_final")
    assert _rows(tables.scan_table(spark, "hand_final")) == [(1, "a"), (2, None), (3, "c")]
    assert not spark.catalog.tableExists("hand_copy")
    assert _rows(tables.scan_table(spark, "hand_made")) == [(1, "a"), (2, None)]


def test_columns_are_changed_in_place_whatever_their_names(spark):
    df = spark.createDataFrame([("7", 1), ("x", 2)], "`a.b` string, `c``d` int")
    assert _rows(relational.retype_column(df, "A.B", "int")) == [(7, 1), (None, 2)]
    changed = relational.change_column(df, "c`d", "n", "string")
    assert changed.columns == ["a.b", "n"] and _rows(changed) == [("7", "1"), ("x", "2")]
    assert _rows(relational.update_column(df, "c`d", F.lit(0))) == [("7", 0), ("x", 0)]
    for change in (relational.retype_column, relational.change_column):
        with pytest.raises(ValueError):
            change(df, "missing", "int")


def test_counts_per_group_and_of_users(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "a"), (2, "a")], "Id long, k string")
    assert _rows(relational.group_count(df, ["k"])) == [("a", 3), ("b", 1)]
    assert _rows(cleaning.count_distinct_users({"t": df, "none": df.limit(0)})) == [("none", 0), ("t", 2)]


def test_weekday_means_and_pairs(spark):
    # Made-up days: the 3rd and 10th of March 2025 are Mondays.
    days = builders.activity(spark, [(1, 3, 100, 10, 60), (1, 10, 300, None, 60), (2, 4, 50, 7, 60), (2, 5, 1, 1, 1)])
    nights = builders.sleep(spark, [(1, 3, 400), (1, 3, 500), (1, 10, None), (2, 4, 300)])
    # The 3rd counts twice for its two sleep rows.
    assert _rows(activity.weekday_profile(days, nights)) == [("Monday", 500 / 3, 450.0), ("Tuesday", 50.0, 300.0)]
    assert _rows(activity.steps_calories_pairs(days)) == [(1, 1), (100, 10), (300, None), (50, 7)]
    assert _rows(activity.steps_sleep_pairs(days, nights)) == [(100, 400), (100, 500), (300, None), (50, 300)]


def test_rows_with_many_copies_are_expanded_in_chunks(spark):
    df = spark.createDataFrame([("a", 7), ("b", 3), ("c", 0), (None, 1)], "`k.k` string, n long")
    out = relational.expand_rows(df, "n", index_col="i", chunk_rows=3)
    want = [("a", i) for i in range(1, 8)] + [("b", i) for i in range(1, 4)] + [(None, 1)]
    assert _rows(out) == sorted(want, key=str)


def test_inspected_rows_come_in_order(spark):
    night = dt.datetime(2025, 3, 3)
    raw = builders.raw_sleep(spark, [(2, night, 1, 5, 9), (1, night, 1, 5, 9), (1, night, 1, 5, None), (3, night, 1, 1, 1)])
    got = [(r.Id, r.TotalTimeInBed) for r in cleaning.inspect_users(raw, [1, 2]).collect()]
    assert got == [(1, None), (1, 9), (2, 9)]
