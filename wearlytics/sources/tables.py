"""Stored tables: versioned writes and publication under a catalog name.

A job writes each table into a folder of its own run and only then points the
catalog name at it, so readers never see a half-written table and a rerun
after a stop simply publishes a new, complete version. Files of earlier
versions are left in place; nothing here deletes data.
"""

from __future__ import annotations

from collections.abc import Mapping
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a whole catalog table."""
    return spark.table(name)


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as Parquet into ``path``, a folder that must not exist yet."""
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def publish_table(spark: SparkSession, name: str, path: str, without: str | None = None) -> None:
    """Point catalog table ``name`` at the Parquet folder ``path`` (an external table).

    A table that has the same columns already is switched to the new folder in one
    step, so readers always find it. Otherwise it is dropped and created again.
    Dropping an external table only forgets its name; the files stay. A managed
    table would lose its files, so its name is refused. Column ``without`` of the
    files is not part of the table.
    """
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"{name} is a managed table; rename or drop it before publishing under its name")
    schema = spark.read.parquet(path).schema
    schema = T.StructType([f for f in schema.fields if f.name != without])
    if spark.catalog.tableExists(name) and not any(c.isPartition for c in spark.catalog.listColumns(name)):
        if spark.table(name).schema == schema:
            spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{path}'")
            return
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    columns = "" if without is None else f"({schema.toDDL()})"
    spark.sql(f"CREATE TABLE {_quote(name)} {columns} USING parquet LOCATION '{path}'")


def table_location(spark: SparkSession, name: str) -> str | None:
    """The folder that catalog table ``name`` points at, without scheme and host; None if there is no such table."""
    if not spark.catalog.tableExists(name):
        return None
    told = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").where("col_name = 'Location'").first()
    return urlsplit(told.data_type).path if told else None


def publish_tables(spark: SparkSession, written: Mapping[str, str]) -> None:
    """Publish several written tables; call only once all of them are complete."""
    for name, path in written.items():
        publish_table(spark, name, path)


def create_table(spark: SparkSession, name: str, schema: T.StructType, path: str) -> None:
    """An empty Parquet table with a declared schema at ``path``."""
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
    publish_table(spark, name, path)


def create_table_like(spark: SparkSession, src: str, dst: str, path: str) -> None:
    """An empty table ``dst`` with the schema of table ``src``."""
    create_table(spark, dst, spark.table(src).schema, path)


def insert_select(df: DataFrame, table: str) -> None:
    """Append a query result to a table, matching columns by position."""
    df.write.insertInto(table)


def rename_table(spark: SparkSession, old: str, new: str) -> None:
    """Publish a table under a new name."""
    spark.sql(f"ALTER TABLE {_quote(old)} RENAME TO {_quote(new)}")
