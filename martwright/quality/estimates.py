"""Sketch-based estimates for sizing a load. Each takes one scan and shuffles only sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_format,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
)

from martwright.functions.rows import all_not_null, row_hash
from martwright.operators.frames import coalesce_for_sketches
from martwright.schema import DIMENSIONS, MONEY

# 2^14 registers take 8 KB and give a standard error below 1%.
HLL_LOG_REGISTERS = 14
# A KLL sketch of this size has a rank error below 0.04% with 99% confidence.
KLL_SIZE = 8_192
# A frequent-items sketch of this size has a count error below 0.1% of the total row count.
TRACKED_VALUES = 3_000


def estimate_dimension_sizes(lines_df: DataFrame) -> DataFrame:
    """Estimate the cardinality of each dimension from the sales lines."""
    key_hashes_df = lines_df.select(
        *(row_hash(d.natural_key).alias(d.table) for d in DIMENSIONS)
    )
    estimates = [
        hll_sketch_estimate(hll_sketch_agg(table, HLL_LOG_REGISTERS)).alias(table)
        for table in key_hashes_df.columns
    ]
    return (
        coalesce_for_sketches(key_hashes_df)
        .agg(count("*").alias("line_count"), *estimates)
        .unpivot("line_count", None, "dimension", "estimated_members")
        .select("dimension", "line_count", "estimated_members")
    )


def estimate_total_quantiles(
    lines_df: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the line totals in each category.

    Totals are sketched as integer cents rather than doubles, so every estimate is an observed value.
    """
    sketch = kll_sketch_agg_bigint((col("Total") * 100).cast("bigint"), KLL_SIZE)
    ranks = lit([percentile / 100 for percentile in percentiles])
    return (
        coalesce_for_sketches(lines_df.filter(isnotnull("Total")))
        .groupBy("Category")
        .agg(
            count("*").alias("line_count"),
            kll_sketch_get_quantile_bigint(sketch, ranks).alias("quantiles"),
        )
        .select(
            "Category", "line_count", posexplode("quantiles").alias("index", "cents")
        )
        .select(
            "Category",
            get(lit(list(percentiles)), "index").alias("percent"),
            "line_count",
            (col("cents").cast("decimal(20,0)") / 100)
            .cast(MONEY)
            .alias("estimated_total"),
        )
    )


def find_hot_values(
    df: DataFrame, columns: Sequence[str], min_fraction: float = 0.01
) -> DataFrame:
    """Find non-null hot keys that occur in at least `min_fraction` of rows and need salting in joins.

    The reporting threshold is 90% of `min_fraction`, so sketch error causes no false negatives.
    """
    threshold = 0.9 * min_fraction
    top_k = math.ceil(1 / threshold) + 10
    max_items_tracked = math.ceil(TRACKED_VALUES * max(1.0, 0.01 / min_fraction))

    def estimate_top_values(column: str) -> Column:
        top_values = call_function(
            "approx_top_k", col(column), lit(top_k), lit(max_items_tracked)
        )
        return top_values.cast(
            "array<struct<key_value:string,estimated_lines:bigint>>"
        ).alias(column)

    return (
        coalesce_for_sketches(df)
        .agg(count("*").alias("total"), *map(estimate_top_values, columns))
        .unpivot("total", None, "column_name", "top")
        .select("total", "column_name", inline("top"))
        .filter(isnotnull("key_value"))
        .filter(col("estimated_lines") >= col("total") * threshold)
        .drop("total")
    )


def daily_buyer_sketches(lines_df: DataFrame) -> DataFrame:
    """Compute a line count and a mergeable HLL sketch of buyers (up to 8 KB) per region and day."""
    return (
        lines_df.filter(all_not_null(["Cust_Id", "Order_Date"]))
        .groupBy("Region", "Order_Date")
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("Cust_Id", HLL_LOG_REGISTERS).alias("buyers"),
        )
    )


def estimate_buyers_per_period(daily_sketches_df: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct buyers per region by month, year and all time."""
    month, year = (
        date_format("Order_Date", pattern) for pattern in ("yyyy-MM", "yyyy")
    )
    periods_df = daily_sketches_df.withColumn(
        "period", explode(array(month, year, lit("all")))
    )
    return periods_df.groupBy("Region", "period").agg(
        F.sum("line_count").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("estimated_buyers"),
    )
