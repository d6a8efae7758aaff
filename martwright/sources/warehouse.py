"""File-based warehouse tables, written with Spark's built-in save modes and commit protocol."""

from __future__ import annotations

import logging
import secrets
from collections.abc import Collection

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from martwright.operators.frames import empty_frame
from martwright.sources import storage
from martwright.sources.scratch import new_scratch_path

# Commit markers left in a table directory by batch writes, streaming file sinks and Delta.
_COMMIT_MARKERS = (storage.SUCCESS_MARKER, "_spark_metadata", "_delta_log")
_WRITE_SUCCESS_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

log = logging.getLogger(__name__)


class TableExistsError(RuntimeError):
    """Raised when a write would replace an existing table and overwriting is not allowed."""


class IncompleteTableError(RuntimeError):
    """Raised when a table is missing or its write was never committed."""


def repartition_for_write(rows: DataFrame, *partition_columns: str) -> DataFrame:
    """Rebalance rows for a partitioned write to avoid small files and split skewed partitions."""
    return rows.hint("rebalance", *partition_columns)


class Warehouse:
    """A directory with one subdirectory per table. Assumes one writer per table at a time.

    `fmt` is any self-describing Spark format, such as Parquet or ORC.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet") -> None:
        self.spark = spark
        self.root = storage.qualify_path(spark, root)
        self.fmt = fmt
        # Cache the schemas this instance writes to avoid a schema inference job on every read.
        self._schemas: dict[str, StructType] = {}

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Warehouse:
        """Return the warehouse at `root`, or an empty one in the shared scratch directory."""
        return cls(spark, root or new_scratch_path(spark, "mart"))

    def location(self, table: str) -> str:
        """Return the table's directory path."""
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        """Return whether the table's path exists, even if its write is uncommitted."""
        return storage.exists(self.spark, self.location(table))

    def committed_at(self, table: str) -> int | None:
        """Return the table's last commit time, or None if it is missing or uncommitted."""
        marker_paths = (
            f"{self.location(table)}/{marker}" for marker in _COMMIT_MARKERS
        )
        timestamps = (
            storage.get_modification_time(self.spark, path) for path in marker_paths
        )
        return next(
            (timestamp for timestamp in timestamps if timestamp is not None), None
        )

    def is_complete(self, table: str) -> bool:
        """Return whether the table exists and its write was committed."""
        return self.committed_at(table) is not None

    def tables(self) -> list[str]:
        """Return the names of all committed tables."""
        return list(
            filter(self.is_complete, storage.list_child_names(self.spark, self.root))
        )

    def is_partitioned(self, table: str) -> bool:
        """Return whether a committed table is partitioned.

        Unpartitioned tables have a top-level data file even when empty.
        """
        return not storage.has_data_file(self.spark, self.location(table))

    def require_partitioning(self, table: str, column: str) -> None:
        """Raise `TableExistsError` if the table is partitioned by a different column."""
        entries = storage.list_child_names(self.spark, self.location(table))
        if other_cols := {name.partition("=")[0] for name in entries if "=" in name} - {
            column
        }:
            raise TableExistsError(
                f"{table} is partitioned by {min(other_cols)}, not by {column}"
            )

    def refuse_existing(self, tables: Collection[str]) -> None:
        """Raise `TableExistsError` if any of the tables already exists."""
        if existing_tables := [table for table in tables if self.exists(table)]:
            raise TableExistsError(
                f"{self.root} already holds {', '.join(existing_tables)}"
            )

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read a committed table. Pass `schema` for a partitioned table that may be empty."""
        if not self.is_complete(table):
            raise IncompleteTableError(
                f"{self.location(table)} is missing or half-written"
            )
        return self._load(table, schema or self._schemas.get(table))

    def read_appended(self, table: str, schema: StructType) -> DataFrame:
        """Read all rows appended so far, or return an empty DataFrame if the table is missing."""
        return (
            self._load(table, schema)
            if self.exists(table)
            else empty_frame(self.spark, schema)
        )

    def read_partitions(
        self, table: str, schema: StructType, column: str, values: Collection[int]
    ) -> DataFrame:
        """Read the requested partitions that exist, without listing any others."""
        paths = (self._partition(table, column, value) for value in values)
        if not (
            existing_paths := [
                path for path in paths if storage.exists(self.spark, path)
            ]
        ):
            return empty_frame(self.spark, schema)
        return self.spark.read.load(
            existing_paths, self.fmt, schema, basePath=self.location(table)
        )

    def write(
        self,
        table: str,
        rows: DataFrame,
        *,
        overwrite: bool = False,
        partition_by: str | None = None,
        arranged: bool = False,
    ) -> DataFrame:
        """Write a table and read it back. Replacing an existing table requires `overwrite`.

        Rows are first repartitioned by `partition_by`; set `arranged` if they already are.
        """
        if not overwrite:
            self.refuse_existing([table])
        writer = self._writer(rows, partition_by, arranged)
        writer = writer.option("partitionOverwriteMode", "static")
        self._save(table, writer.mode("overwrite" if overwrite else "errorifexists"))
        log.info("wrote %s", self.location(table))
        self._schemas[table] = rows.schema
        return self._load(table, rows.schema)

    def truncate(self, table: str, schema: StructType) -> None:
        """Remove all rows from the table if it exists."""
        if self.exists(table):
            self.write(table, empty_frame(self.spark, schema), overwrite=True)

    def append(
        self, table: str, rows: DataFrame, partition_by: str | None = None
    ) -> None:
        """Append rows to a table, creating it if necessary."""
        # Hadoop commits all task output under the application attempt ID, which defaults to 0.
        # A random ID prevents this append from committing leftover output from a killed job.
        options = {
            "mapreduce.job.application.attempt.id": secrets.randbelow(2**31 - 1) + 1
        }
        self._save(
            table, self._writer(rows, partition_by).options(**options).mode("append")
        )

    def rewrite(
        self,
        table: str,
        rows: DataFrame,
        partition_by: str | None = None,
        arranged: bool = False,
    ) -> DataFrame:
        """Overwrite a table with rows that may be derived from it, and read it back.

        If the table exists, the rows are first staged in a new `_rewrite-<table>-*` directory,
        so at least one complete copy survives a crash. The staged copy is deleted once the
        overwrite succeeds.
        """
        if not self.exists(table):
            return self.write(table, rows, partition_by=partition_by, arranged=arranged)
        staging_name = f"_rewrite-{table}-{secrets.token_hex(8)}"
        staging_dir = storage.OwnedFolder(self.spark, self.location(staging_name))
        rows = Warehouse(self.spark, staging_dir.path, self.fmt).write(table, rows)
        written_df = self.write(
            table, rows, overwrite=True, partition_by=partition_by, arranged=arranged
        )
        staging_dir.remove()
        return written_df

    def replace_partitions(
        self,
        table: str,
        rows: DataFrame,
        column: str,
        values_to_clear: Collection[object] = (),
    ) -> None:
        """Overwrite only the partitions present in `rows`, using dynamic partition overwrite.

        Call `repartition_for_write` first unless the rows are already repartitioned. Spark swaps
        the directories after the job succeeds, so `rows` may read from the same table. It cannot
        detect partitions that have become empty; list their values in `values_to_clear`.
        """
        writer = (
            self._writer(rows)
            .partitionBy(column)
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.mode("overwrite").save(self.location(table))
        for value in values_to_clear:
            self.replace_partition(
                table, rows.drop(column).filter(lit(False)), column, value
            )
        storage.mark_success(self.spark, self.location(table))

    def restate_partitions(
        self, table: str, rows: DataFrame, column: str, values: Collection[object]
    ) -> None:
        """Overwrite the partitions in `values`, truncating any that receive no rows.

        Call `repartition_for_write` first unless the rows are already repartitioned. Each write
        generates new file names, so an unchanged listing means a partition received no rows.
        """

        def list_files(value: object) -> list[str]:
            return storage.list_child_names(
                self.spark, self._partition(table, column, value)
            )

        files_before = {value: list_files(value) for value in values}
        self.replace_partitions(table, rows, column)
        empty_df = empty_frame(self.spark, rows.drop(column).schema)
        for value, old_files in files_before.items():
            if old_files and old_files == list_files(value):
                self.replace_partition(table, empty_df, column, value)

    def replace_partition(
        self, table: str, rows: DataFrame, column: str, value: object
    ) -> None:
        """Overwrite the `column=value` partition. `rows` must not include the partition column."""
        self._writer(rows).mode("overwrite").save(self._partition(table, column, value))
        storage.mark_success(self.spark, self.location(table))

    def _partition(self, table: str, column: str, value: object) -> str:
        return self.location(
            f"{table}/{column}={_NULL_PARTITION if value is None else value}"
        )

    def _load(self, table: str, schema: StructType | None) -> DataFrame:
        return self.spark.read.load(
            self.location(table), format=self.fmt, schema=schema
        )

    def _save(self, table: str, writer: DataFrameWriter) -> None:
        writer.save(self.location(table))

    def _writer(
        self, rows: DataFrame, partition_by: str | None = None, arranged: bool = False
    ) -> DataFrameWriter:
        writer = rows.write
        if partition_by:
            rows = rows if arranged else repartition_for_write(rows, partition_by)
            writer = rows.write.partitionBy(partition_by)
        return writer.format(self.fmt).option(_WRITE_SUCCESS_MARKER, True)
