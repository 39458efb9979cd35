"""Band edges of activity levels, usage tiers and wear bands."""

from __future__ import annotations

from pyspark.sql import functions as F

from wearlytics.functions.labels import activity_level, activity_level_gapfree, usage_tier, wear_band


def _labels(spark, values, fn, dtype="double"):
    cast = float if dtype == "double" else int
    rows = [(i, None if v is None else cast(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_activity_levels_keep_the_gaps(spark):
    values = [4999.5, 5000, 7499, 7499.5, 7500, 9999, 9999.5, None]
    assert _labels(spark, values, activity_level) == [
        "sedentary", "lightly active", "lightly active", "very active",
        "fairly active", "fairly active", "very active", "very active",
    ]


def test_gapfree_levels(spark):
    values = [4999.5, 5000, 7499.5, 7500, 9999.5, 10000, None]
    assert _labels(spark, values, activity_level_gapfree) == [
        "sedentary", "lightly active", "lightly active", "fairly active",
        "fairly active", "very active", None,
    ]


def test_usage_tiers(spark):
    values = [1, 10, 11, 20, 21, 31, 32, 0, None]
    assert _labels(spark, values, usage_tier, "long") == [
        "Low Use", "Low Use", "Moderate Use", "Moderate Use", "High Use", "High Use", " ", " ", " ",
    ]


def test_wear_bands(spark):
    values = [0, 1, 719, 720, 1439, 1440, 1500, -3, None]
    assert _labels(spark, values, wear_band, "long") == [
        " ", "Less than half day", "Less than half day", "More than half day",
        "More than half day", "Whole day", "Whole day", " ", " ",
    ]
