"""Read tracker exports into typed raw tables.

Exports come as CSV with a header or as Parquet. Columns are matched by name,
ignoring case and order, and cast to the declared types; a value that cannot
take its type becomes NULL and the row is kept. Columns beyond the declared
ones pass through. A missing declared column is an error, so a renamed export
fails loudly instead of producing a table of NULLs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wearlytics.functions.datetimes import parse_hour_text
from wearlytics.schemas import RAW_COLUMNS, RAW_TABLES


class MissingColumnError(ValueError):
    """An export lacks a column the tracker tables require."""


def conform(df: DataFrame, columns: Sequence[tuple[str, T.DataType]], table: str = "export") -> DataFrame:
    """Select the declared columns by name (any case, any order), cast, then the extras."""
    by_lower: dict[str, str] = {}
    for c in df.columns:
        by_lower.setdefault(c.lower(), c)
    missing = [n for n, _ in columns if n.lower() not in by_lower]
    if missing:
        raise MissingColumnError(f"{table}: missing column(s) {missing}; found {df.columns}")
    declared = {n.lower() for n, _ in columns}
    cols = []
    for name, dtype in columns:
        actual = by_lower[name.lower()]
        src = df.schema[actual].dataType
        value = F.col(f"`{actual}`")
        if isinstance(src, T.StringType) and isinstance(dtype, T.TimestampNTZType):
            # Text times (as in CSV exports) come in the same forms as hour text.
            value = parse_hour_text(value)
        elif src != dtype:
            value = value.try_cast(dtype)
        cols.append(value.alias(name))
    extras = [F.col(f"`{c}`") for c in df.columns if c.lower() not in declared]
    return df.select(*cols, *extras)


def read_export(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """One raw export read from ``path`` in ``fmt`` ('parquet' or 'csv') and typed by name."""
    if fmt == "csv":
        # Every CSV field is read as text; the declared types are applied by name.
        # Files of one folder must agree on their header, or the read fails: Spark
        # would otherwise take the columns of every file in the first one's order.
        df = spark.read.options(header=True, inferSchema=False, enforceSchema=False).csv(path)
    elif fmt == "parquet":
        df = spark.read.parquet(path)
    else:
        raise ValueError(f"unsupported export format {fmt!r}")
    return conform(df, RAW_COLUMNS[table], table)


def raw_tables(spark: SparkSession, folder: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The three raw exports found in ``folder`` as ``<name>.parquet`` (or ``<name>.csv``)."""
    ext = "parquet" if fmt == "parquet" else "csv"
    return {t: read_export(spark, f"{folder}/{t}.{ext}", t, fmt) for t in RAW_TABLES}


def raw_table(spark: SparkSession, folder: str, table: str, fmt: str = "parquet") -> DataFrame:
    ext = "parquet" if fmt == "parquet" else "csv"
    return read_export(spark, f"{folder}/{table}.{ext}", table, fmt)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and ``rows``."""
    out = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        out = part if out is None else out.unionByName(part)
    return out
