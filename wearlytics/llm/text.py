"""Words, shingles and stored intermediates shared by the corpus operators.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. NULL text counts as empty text everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearlytics.session import run_dir
from wearlytics.sources.tables import write_table

GAP = "[\\x20\\x09-\\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for NULL or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def hashed(items: Column) -> Column:
    """One 64-bit hash per array item."""
    return F.transform(items, lambda w: F.xxhash64(w))


def paired(left: Column, right: Column, gap: int) -> Column:
    """Hashes of (left[i], right[i + gap]) for every i that has both."""
    n = F.greatest(F.size(right) - gap, F.lit(0))
    return F.zip_with(
        F.slice(left, F.lit(1), n), F.slice(right, F.lit(1 + gap), n), lambda a, b: F.xxhash64(a, b)
    )


def with_shingles(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add the hashed five-word shingles of column ``text``, in lower case and in order.

    A text of fewer than five words has none. Each step is a column of its own,
    so that every array is computed once per row. Use ``explode_outer`` to turn
    the array into rows: for ``explode``, Spark adds a filter on the array's size
    below these steps, which works the whole array out several times more.
    """
    return (
        df.withColumn("__h1", hashed(words(F.lower(F.col(text)))))
        .withColumn("__h2", paired(F.col("__h1"), F.col("__h1"), 1))
        .withColumn("__h4", paired(F.col("__h2"), F.col("__h2"), 2))
        .withColumn(out, paired(F.col("__h4"), F.col("__h1"), 4))
        .drop("__h1", "__h2", "__h4")
    )


def settled(value: Column) -> Column:
    """``value``, which is never NULL, marked to be worked out once per row.

    Spark moves a filter on a computed column below the steps that compute it and
    repeats them there, which for a chain of arrays multiplies the work many
    times over. It does not move filters below a row number.
    """
    return F.when(F.monotonically_increasing_id() >= 0, value)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder in shared storage and read back.

    Later steps then start from files, which survive lost executors and whose
    size the planner knows when it chooses how to join.
    """
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(write_table(df, run_dir(spark, job)))


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A key of its own for every row of a table read from files, also where ids are NULL or repeat.

    Keys sort by id, then by a hash of the text, so that the place in the files only
    tells apart rows that are alike.
    """
    return F.struct(
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("hash"),
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )


def broadcast_if_small(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Mark a stored table of short rows for broadcast if it has at most ``max_rows`` rows.

    A larger table is returned as it is and joined by a shuffle.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
