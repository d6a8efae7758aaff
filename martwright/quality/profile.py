"""Generic DataFrame profiling: null counts, distinct values and single-key lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import StructField

from martwright.functions.measures import whole_sum
from martwright.functions.rows import all_of
from martwright.operators.frames import pad_missing_groups


def count_nulls(df: DataFrame) -> DataFrame:
    """Return one row with the null count of each column, computed in a single scan."""
    return df.agg(*(count_if(isnull(column)).alias(column) for column in df.columns))


def filter_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where `column` is null."""
    return df.filter(isnull(column))


def get_distinct_values(df: DataFrame, *columns: str) -> DataFrame:
    """Return distinct (`column_name`, `column_value`) pairs as strings, including null values."""
    strings_df = df.select(*(col(column).cast("string") for column in columns))
    return strings_df.unpivot(
        [], list(columns), "column_name", "column_value"
    ).distinct()


def lookup_value(
    df: DataFrame, key_column: str, key: object, value_column: str
) -> DataFrame:
    """Return the key with its minimum non-null value, or no rows if the key is not found.

    The filter is pushed down to the scan, and each task emits at most one row however many match.
    """
    matched_df = df.filter(col(key_column) == lit(key))
    return matched_df.groupBy(key_column).agg(F.min(value_column).alias(value_column))


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's non-null count, distinct count, min, max and mode (smallest on ties).

    All columns share one scan and one large shuffle. Values are unpivoted into one column per data
    type, so they keep their native ordering and are cast to strings only in the final output.
    """
    columns_by_type = {
        field.dataType: f"slot_{index}" for index, field in enumerate(df.schema)
    }

    def to_typed_struct(index: int, field: StructField) -> Column:
        values = [
            (
                col(field.name) if dtype == field.dataType else lit(None).cast(dtype)
            ).alias(column)
            for dtype, column in columns_by_type.items()
        ]
        return struct(lit(index).alias("index"), *values)

    def to_string(value: Column) -> Column:
        return coalesce(
            *(value[column].cast("string") for column in columns_by_type.values())
        )

    value_counts_df = (
        df.select(
            inline(array(*(to_typed_struct(*entry) for entry in enumerate(df.schema))))
        )
        .filter(~all_of(map(isnull, columns_by_type.values())))
        .groupBy("index", *columns_by_type.values())
        .count()
        .select("index", "count", struct(*columns_by_type.values()).alias("value"))
    )
    mode_sort_key = when(isnotnull("count"), struct(-col("count"), "value"))
    profile_df = (
        pad_missing_groups(value_counts_df, "index", range(len(df.columns)))
        .groupBy("index")
        .agg(
            get(lit(df.columns), "index").alias("column_name"),
            whole_sum("count").alias("value_count"),
            count("count").alias("distinct_count"),
            to_string(F.min("value")).alias("min_value"),
            to_string(F.max("value")).alias("max_value"),
            to_string(min_by("value", mode_sort_key)).alias("top_value"),
            coalesce(F.max("count"), lit(0)).alias("top_count"),
        )
    )
    return profile_df.drop("index")
