"""General table operators used by the cleaning job and the analyses."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows generated per task when a counted row is expanded back into copies.
EXPAND_CHUNK_ROWS = 1_000_000
# Rows of one key, on either side of a join, that one task pairs at a time.
JOIN_TILE_ROWS = 2_000


def _require(df: DataFrame, name: str) -> str:
    """The column's actual name, matched case-insensitively; raises if absent."""
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    raise ValueError(f"column {name!r} not found among {df.columns}")


def column(name: str) -> Column:
    """The column of exactly this name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def update_column(df: DataFrame, col: str, expr: Column) -> DataFrame:
    """Replace a column's value in every row, keeping its position."""
    actual = _require(df, col)
    return df.withColumn(actual, expr)


def retype_column(df: DataFrame, col: str, dtype: str) -> DataFrame:
    """Change a column's type in place; values that cannot take it become NULL."""
    actual = _require(df, col)
    return df.withColumn(actual, column(actual).try_cast(dtype))


def change_column(df: DataFrame, old: str, new: str, dtype: str | None = None) -> DataFrame:
    """Rename and optionally retype a column, keeping its position.

    Unlike ``withColumnsRenamed``, a missing column raises instead of being
    ignored. A timestamp cast to date keeps the calendar day.
    """
    actual = _require(df, old)
    cols = []
    for c in df.columns:
        if c == actual:
            v = column(c) if dtype is None else column(c).cast(dtype)
            cols.append(v.alias(new))
        else:
            cols.append(column(c))
    return df.select(*cols)


def delete_where(df: DataFrame, pred: Column) -> DataFrame:
    """Remove rows where ``pred`` is true; rows where it is NULL stay."""
    return df.where(~F.coalesce(pred, F.lit(False)))


def filter_in(df: DataFrame, col: str, values: Iterable | DataFrame) -> DataFrame:
    """Keep rows whose ``col`` is in a list, or in the first column of a DataFrame.

    A DataFrame of values is applied as a semi join, so the list may be as large
    as the data.
    """
    if isinstance(values, DataFrame):
        keys = values.select(F.col(values.columns[0]).alias("__key")).distinct()
        return df.join(keys, F.col(col) == keys["__key"], "left_semi")
    return df.where(F.col(col).isin(list(values)))


def expand_rows(
    df: DataFrame,
    count_col: str,
    index_col: str | None = None,
    start: int = 1,
    chunk_rows: int = EXPAND_CHUNK_ROWS,
) -> DataFrame:
    """Emit ``count_col`` copies of each row, optionally numbered from ``start``.

    Rows are expanded where they are. Only one with more than ``chunk_rows`` copies
    is first cut into chunks that are spread over the cluster, so no single task
    has to produce a whole hot group. The count column is dropped.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keep = [c for c in df.columns if c != count_col]
    n = F.col(count_col).cast("long")
    zero = F.lit(0).cast("long")
    chunks = df.where(n > chunk_rows).withColumn("__chunk", F.explode(F.sequence(zero, F.floor((n - 1) / chunk_rows))))
    # An explicit partition count keeps adaptive execution from merging the
    # small chunk rows back into one task.
    chunks = chunks.repartition(parts, *[column(c) for c in keep], F.col("__chunk"))
    both = df.where(n.between(1, chunk_rows)).withColumn("__chunk", zero).unionByName(chunks)
    first = F.col("__chunk") * chunk_rows
    last = F.least(first + chunk_rows, n) - 1
    out = both.withColumn("__i", F.explode(F.sequence(first, last)))
    cols = [column(c) for c in keep]
    if index_col is not None:
        cols.append((F.col("__i") + start).cast("int").alias(index_col))
    return out.select(*cols)


def join_spread(left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = JOIN_TILE_ROWS) -> DataFrame:
    """Inner join on ``keys`` that shares out the pairs of a key with many rows.

    Such a key has as many pairs as the product of its rows, all in one task of a
    plain join. Here its rows are cut on both sides into slices of about ``tile_rows``,
    and every left slice meets every right slice, in tasks all over the cluster. A
    row goes to its slice by its values, so a task that runs again deals alike.
    """
    spark = left.sparkSession
    for key in keys:
        left, right = left.where(F.col(key).isNotNull()), right.where(F.col(key).isNotNull())

    def slices(df: DataFrame, side: str, other: str) -> DataFrame:
        large = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > tile_rows)
        return large.select(*keys, F.ceil(F.col("__n") / tile_rows).alias(side), F.lit(1).cast("long").alias(other))

    both = slices(left, "__l", "__r").unionByName(slices(right, "__r", "__l"))
    # Each of these keys stands for thousands of rows, so their list is short.
    large = F.broadcast(both.groupBy(*keys).agg(F.max("__l").alias("__l"), F.max("__r").alias("__r")))

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        slice_of_row = F.pmod(F.xxhash64(*[column(c) for c in df.columns]), F.coalesce(F.col(own), F.lit(1)))
        met = F.sequence(F.lit(0).cast("long"), F.coalesce(F.col(other), F.lit(1)) - 1)
        return df.join(large, list(keys), "left").select(
            *[column(c) for c in df.columns], slice_of_row.alias(f"{own}_at"), F.explode(met).alias(f"{other}_at")
        )

    on = [*keys, "__l_at", "__r_at"]
    # An explicit partition count keeps adaptive execution from merging partitions
    # that are small before the join and large after it.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt_left = dealt(left, "__l", "__r").repartition(parts, *on)
    return dealt_left.join(dealt(right, "__r", "__l"), on).drop("__l_at", "__r_at")


def group_count(df: DataFrame, keys: Sequence[str], out: str = "count") -> DataFrame:
    """Rows per group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))
