"""Readers for input tables, each a `<name>.parquet` file or directory in the data directory.

Schemas are explicit, so reads trigger no schema inference job and type mismatches raise an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from martwright.schema import (
    DIMENSIONS,
    EXPORT_SCHEMA,
    FACT,
    FACT_COLUMNS,
    FEED_SCHEMA,
    MART_COLUMNS,
    SALES_ID,
    Dimension,
    get_schema,
)

# Maps the tables of a previously built mart to their names in the data directory.
STORED_NAMES = {
    FACT: "stored_fact",
    **{d.table: f"stored_{d.name}" for d in DIMENSIONS},
}
STORED_STAGING_COLUMNS = (SALES_ID, *MART_COLUMNS)


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wide sales extract, which is typed but not cleaned."""
    return _read(spark, data_dir, "sales_export", EXPORT_SCHEMA)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed, in which each row is a full new version of an order line."""
    return _read(spark, data_dir, "sales_feed", FEED_SCHEMA)


def read_line_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of landed CSV files, with one row per physical line."""
    return _read(
        spark,
        data_dir,
        "sales_csv",
        "file_name string, line_no bigint, line_text string",
    )


def read_stored_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table of a previously built mart, using mart column names."""
    return _read_stored(spark, data_dir, STORED_NAMES[FACT], FACT_COLUMNS)


def read_stored_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    """Read a dimension table of a previously built mart, using mart column names."""
    return _read_stored(
        spark, data_dir, STORED_NAMES[dimension.table], dimension.columns
    )


def read_stored_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staging rows used to build the previous mart's fact table."""
    return _read_stored(spark, data_dir, "stored_staging", STORED_STAGING_COLUMNS)


def _read_stored(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str]
) -> DataFrame:
    schema = StructType(
        [StructField(f.name.lower(), f.dataType) for f in get_schema(columns)]
    )
    return _read(spark, data_dir, name, schema).toDF(*columns)


def _read(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")
