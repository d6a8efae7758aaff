"""A summary table of sales per month and category, refreshed incrementally by month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.types import DateType, LongType, StringType, StructType

from martwright.functions.dates import month_start
from martwright.functions.measures import money_sum, whole_sum
from martwright.maintenance.merge import (
    MONTH,
    build_change_set,
    find_affected_months,
    get_latest_changes,
)
from martwright.operators.frames import union_all
from martwright.schema import CHANGE_ORDER, EXPORT_NAMES, LINE_KEY, MONEY_TOTAL
from martwright.sources.scratch import Scratch
from martwright.sources.warehouse import Warehouse, repartition_for_write

SUMMARY = "monthly_summary"
_REQUIRED_COLUMNS = (*LINE_KEY, "Order_Date", "Category", "Qty_Ordered", "Total")
_SUMMARY_SCHEMA = (
    StructType()
    .add("Category", StringType())
    .add("lines", LongType())
    .add("total", MONEY_TOTAL)
    .add(MONTH, DateType())
)


def summarize_months(lines: DataFrame) -> DataFrame:
    """Aggregate line count and revenue by order month and category; nulls form their own groups."""
    grouped = lines.groupBy(month_start("Order_Date").alias(MONTH), "Category")
    return grouped.agg(count("*").alias("lines"), money_sum("Total").alias("total"))


def store_summary(warehouse: Warehouse, summary: DataFrame) -> None:
    """Write the summary table, partitioned by month."""
    warehouse.write(SUMMARY, summary, partition_by=MONTH)


def read_summary(warehouse: Warehouse) -> DataFrame:
    """Read the summary table."""
    return warehouse.read(SUMMARY, _SUMMARY_SCHEMA)


def refresh_summary(warehouse: Warehouse, lines: DataFrame, feed: DataFrame) -> None:
    """Overwrite only the month partitions in which the feed changes `lines`.

    Months are fully recomputed rather than adjusted by deltas, so the refresh is idempotent.
    """
    lines = lines.select(*_REQUIRED_COLUMNS)
    feed = feed.select(
        *CHANGE_ORDER, *(EXPORT_NAMES[column] for column in _REQUIRED_COLUMNS)
    )
    with Scratch(warehouse.spark) as scratch:
        change_set = build_change_set(
            lines, scratch.save(get_latest_changes(feed)), scratch
        )
        months = find_affected_months(lines, change_set)
        if months.all:
            affected_lines = lines.filter(months.include(month_start("Order_Date")))
            recomputed = repartition_for_write(
                summarize_months(change_set.apply(affected_lines)), MONTH
            )
            warehouse.replace_partitions(SUMMARY, recomputed, MONTH, months.emptied)


def compare_summaries(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return two summary snapshots side by side, with 0 where a group is missing from one."""
    snapshots = {"before": before, "after": after}
    combined = union_all(
        df.withColumnsRenamed({"lines": f"lines_{suffix}", "total": f"total_{suffix}"})
        for suffix, df in snapshots.items()
    )
    sums = [
        sum_fn(f"{measure}_{suffix}").alias(f"{measure}_{suffix}")
        for suffix in snapshots
        for measure, sum_fn in (("lines", whole_sum), ("total", money_sum))
    ]
    return combined.groupBy(MONTH, "Category").agg(*sums)
