"""Row-level measures and shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearlytics.functions.labels import MINUTES_PER_DAY


def sum_columns(cols: Sequence[str]) -> Column:
    """Sum across a row in 64-bit integers; any NULL makes the sum NULL."""
    total = None
    for c in cols:
        term = F.col(c).cast("long")
        total = term if total is None else total + term
    return total


def percent_of_day(minutes: Column | str) -> Column:
    """Minutes as a percentage of a 1440-minute day, uncapped."""
    m = F.col(minutes) if isinstance(minutes, str) else minutes
    return (m * 100).cast("double") / F.lit(MINUTES_PER_DAY)


def percentage(part: Column | str, whole: Column | str) -> Column:
    """part * 100 / whole as one division of exact integers; NULL when whole is 0."""
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    return F.try_divide((p * 100).cast("double"), w.cast("double"))


def round_percent(c: Column, digits: int = 0) -> Column:
    """Round halves away from zero (not banker's rounding)."""
    return F.round(c, digits)


def share_of_total(df: DataFrame, count_col: str, out: str, within: Sequence[str] = ()) -> DataFrame:
    """Add ``out`` = count * 100 / total of ``count_col`` over rows sharing ``within``.

    Meant for results already aggregated to a handful of labels: with no
    ``within`` the window spans one partition, which is cheap for a few rows.
    """
    w = Window.partitionBy(*within) if within else Window.partitionBy()
    return df.withColumn(out, percentage(F.col(count_col), F.sum(count_col).over(w)))
