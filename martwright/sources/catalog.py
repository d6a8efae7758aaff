"""Spark catalog integration that exposes warehouse tables to SQL users and BI tools."""

from __future__ import annotations

import threading
from collections.abc import Iterable
from contextlib import ExitStack

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, get, get_json_object, lit, lower, posexplode
from pyspark.sql.types import StructType

from martwright.operators.frames import union_all
from martwright.sources import storage
from martwright.sources.warehouse import TableExistsError, Warehouse

# The current database is shared by all threads in a session.
_database_switch_lock = threading.Lock()


class ManagedDatabase(Warehouse):
    """A warehouse of managed catalog tables, which are read and written by name.

    A missing database is created in `folder`, or at the catalog's default location.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        folder: str | None = None,
        fmt: str = "parquet",
    ) -> None:
        _create_database(
            spark, database, folder and storage.qualify_path(spark, folder)
        )
        super().__init__(
            spark,
            spark.catalog.getDatabase(_quote_identifier(database)).locationUri,
            fmt,
        )
        self.database = database

    def exists(self, table: str) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(_quote_identifier(self.database, table))

    def table_type(self, table: str) -> str:
        """Return the catalog table type: 'MANAGED', 'EXTERNAL' or 'VIEW'."""
        return self.spark.catalog.getTable(
            _quote_identifier(self.database, table)
        ).tableType

    def _save(self, table: str, writer: DataFrameWriter) -> None:
        writer.saveAsTable(_quote_identifier(self.database, table))

    def _load(self, table: str, schema: StructType | None) -> DataFrame:
        return self.spark.table(_quote_identifier(self.database, table))


def create_database(warehouse: Warehouse, database: str) -> None:
    """Create a catalog database if missing, with its managed tables under the warehouse root."""
    _create_database(warehouse.spark, database, warehouse.location("_catalog"))


def save_managed_table(
    df: DataFrame,
    database: str,
    table: str,
    fmt: str = "parquet",
    overwrite: bool = False,
) -> DataFrame:
    """Save a DataFrame as a managed table and read it back from the catalog."""
    spark = df.sparkSession
    name = _quote_identifier(database, table)
    if not overwrite and spark.catalog.tableExists(name):
        raise TableExistsError(f"the catalog already holds {name}")
    df.write.saveAsTable(name, fmt, "overwrite" if overwrite else "errorifexists")
    return spark.table(name)


def create_table_as(
    spark: SparkSession, database: str, table: str, statement: str, fmt: str = "parquet"
) -> DataFrame:
    """Run a SQL query against `database` and save the result there as a new managed table."""
    return save_managed_table(run_sql(spark, database, statement), database, table, fmt)


def register_tables(warehouse: Warehouse, database: str, tables: Iterable[str]) -> None:
    """Register warehouse tables in the catalog as `database.table`.

    The tables are external, so dropping one does not delete its files. A managed table with
    the same name is never replaced, because that would delete its data.
    """
    spark = warehouse.spark
    create_database(warehouse, database)
    for table in tables:
        name = _quote_identifier(database, table)
        location = warehouse.location(table)
        schema = warehouse.read(table).schema
        if spark.catalog.tableExists(name):
            if spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise TableExistsError(f"{name} exists and is not an external table")
            spark.sql(f"DROP TABLE {name}")
        # Spark discovers partition columns only when it infers the schema.
        partitioned = warehouse.is_partitioned(table)
        spark.catalog.createTable(
            name, location, warehouse.fmt, None if partitioned else schema
        )
        if partitioned:
            spark.catalog.recoverPartitions(name)


def run_sql(spark: SparkSession, database: str, statement: str) -> DataFrame:
    """Run a SQL statement, resolving unqualified table names against `database`."""
    with _database_switch_lock:
        previous_database = spark.catalog.currentDatabase()
        spark.catalog.setCurrentDatabase(_quote_identifier(database))
        try:
            return spark.sql(statement)
        finally:
            spark.catalog.setCurrentDatabase(previous_database)


def query_warehouse(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run a SQL statement against warehouse tables by name, without a catalog.

    Tables are exposed as temporary views, which are dropped once the statement is resolved so
    that they don't shadow catalog tables of the same name in later statements.
    """
    with ExitStack() as stack:
        for table in warehouse.tables():
            if table.lower() in statement.lower():
                warehouse.read(table).createTempView(_quote_identifier(table))
                stack.callback(warehouse.spark.catalog.dropTempView, table)
        return warehouse.spark.sql(statement)


def describe_tables(
    spark: SparkSession, database: str, tables: Iterable[str]
) -> DataFrame:
    """Return one row per column of each catalog table, with the table's format and location."""
    return union_all(_describe_table(spark, database, table) for table in tables)


def _create_database(spark: SparkSession, database: str, folder: str | None) -> None:
    statement = f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}"
    if folder:
        escaped_path = folder.replace("\\", "\\\\").replace("'", "\\'")
        statement += f" LOCATION '{escaped_path}'"
    spark.sql(statement)


def _describe_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    name = _quote_identifier(database, table)
    column_names, column_types = zip(*spark.table(name).dtypes)
    details_df = spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").toDF("details")
    return details_df.select("details", posexplode(lit(list(column_names)))).select(
        lit(table).alias("table_name"),
        (col("pos") + 1).alias("position"),
        lower("col").alias("column_name"),
        get(lit(list(column_types)), "pos").alias("data_type"),
        get_json_object("details", "$.provider").alias("storage_format"),
        get_json_object("details", "$.location").alias("location"),
    )


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)
