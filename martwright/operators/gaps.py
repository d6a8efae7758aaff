"""Detect duplicates and gaps in 64-bit id sequences without a single-partition sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lag,
    lit,
    shiftright,
)

# Id ranges are merged hierarchically in blocks of 2^12, 2^30, 2^48 and finally 2^64 ids. No window
# partition holds more than 2^18 ranges, regardless of the id distribution.
_BLOCK_BITS = (12, 30, 48)


def summarize_ids(rows: DataFrame, group_column: str, id_column: str) -> DataFrame:
    """Compute row count, distinct and duplicate id counts, min/max id and gap stats per group."""
    id_ranges = (
        rows.groupBy(group_column, id_column)
        .count()
        .select(
            group_column,
            col("count").alias("row_count"),
            lit(1).alias("distinct_ids"),
            (col("count") > 1).cast("int").alias("repeated_ids"),
            col(id_column).alias("min_id"),
            col(id_column).alias("max_id"),
            lit(0).alias("gap_count"),
            lit(0).alias("longest_gap"),
        )
    )
    for bits in _BLOCK_BITS:
        blocks = id_ranges.withColumn("block", shiftright("min_id", bits))
        id_ranges = _merge_id_ranges(blocks, group_column, "block")
    return _merge_id_ranges(id_ranges, group_column)


def _merge_id_ranges(id_ranges: DataFrame, *keys: str) -> DataFrame:
    previous_end = lag("max_id").over(Window.partitionBy(*keys).orderBy("min_id"))
    gap = coalesce(col("min_id") - (previous_end + 1), lit(0))
    return (
        id_ranges.withColumn("gap", gap)
        .groupBy(*keys)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("distinct_ids").alias("distinct_ids"),
            F.sum("repeated_ids").alias("repeated_ids"),
            F.min("min_id").alias("min_id"),
            F.max("max_id").alias("max_id"),
            (F.sum("gap_count") + count_if(col("gap") > 0)).alias("gap_count"),
            F.max(greatest("longest_gap", "gap")).alias("longest_gap"),
        )
    )
