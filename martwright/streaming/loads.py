"""Streaming loads that append to a table or maintain running aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.dates import utc_date, utc_hour, seconds_between
from martwright.functions.measures import money_sum, whole_sum
from martwright.functions.rows import all_not_null
from martwright.ingest.records import QUARANTINE_TABLE, parse_once
from martwright.operators.frames import deduplicate_within_batches, union_all
from martwright.plans.cleaning import clean_sales, has_all_keys, is_sale, to_mart_schema
from martwright.schema import CHANGE_ORDER, LINE_KEY, MART_COLUMNS, SOURCE, get_schema
from martwright.sources.warehouse import Warehouse
from martwright.streaming.live_table import LiveTable
from martwright.streaming.runner import StreamTarget

CHANGES = "sales_changes"
LINE_STATUS = "line_status"
HOURLY_REVENUE = "hourly_revenue"
LOAD_MONITOR = "load_monitor"
_CHANGES_SCHEMA = get_schema(["change_id", "changed_at", "batch_date", *MART_COLUMNS])
_BATCH = "batch_id"
_STREAMED_SOURCE_SCHEMA = get_schema(MART_COLUMNS).add("file_name", "string")

# A change normally arrives in the next day's batch.
ON_TIME_DAYS = 1
_KEYS_BY_TABLE = {
    LINE_STATUS: LINE_KEY,
    HOURLY_REVENUE: ("hour_start", "Region", "Status"),
    LOAD_MONITOR: ("batch_date",),
}


def start_csv_ingest(fields: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Append cleaned CSV records to the source table and quarantine malformed ones.

    Both tables are partitioned by batch id, so a replayed batch overwrites its previous attempt.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with parse_once(batch_df) as (records, malformed):
            cleaned = clean_sales(records).select(*_STREAMED_SOURCE_SCHEMA.names)
            target.warehouse.replace_partition(SOURCE, cleaned, _BATCH, batch_id)
            target.warehouse.replace_partition(
                QUARANTINE_TABLE, malformed, _BATCH, batch_id
            )

    return target.start(SOURCE, fields.writeStream.foreachBatch(process_batch))


def start_feed_dedup(feed: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Append changes without PII columns, dropping duplicates however late they arrive."""
    return target.append(CHANGES, _deduplicate_changes(to_mart_schema(feed)))


def start_line_status(feed: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Track each order line's current status and how long it took to leave 'pending'.

    Every aggregate is a count, min or max, so the result does not depend on arrival order.
    """
    changes = to_mart_schema(feed).filter(all_not_null(LINE_KEY))
    settled_at = F.min(when(col("Status") != "pending", col("changed_at")))
    states = (
        _deduplicate_changes(changes.select(*LINE_KEY, *CHANGE_ORDER, "Status"))
        .groupBy(*LINE_KEY)
        .agg(
            max_by("Status", struct(*CHANGE_ORDER)).alias("Status"),
            count("*").alias("change_count"),
            F.min("changed_at").alias("first_changed_at"),
            F.max("changed_at").alias("last_changed_at"),
            seconds_between(F.min("changed_at"), settled_at).alias("seconds_to_settle"),
        )
    )
    return _start_upsert_stream(LINE_STATUS, states, target)


def start_hourly_revenue(feed: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Aggregate the sales entering each status by UTC hour and region, including late changes."""
    hour = utc_hour("changed_at").alias("hour_start")
    sales = clean_sales(feed).select(
        "change_id", hour, "Region", "Status", "Qty_Ordered", "Total"
    )
    totals = (
        _deduplicate_changes(sales)
        .groupBy(*_KEYS_BY_TABLE[HOURLY_REVENUE])
        .agg(
            count("*").alias("change_count"),
            whole_sum("Qty_Ordered").alias("units"),
            money_sum("Total").alias("revenue"),
        )
    )
    return _start_upsert_stream(HOURLY_REVENUE, totals, target)


def start_load_monitor(feed: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Count received rows and distinct, late, rejected and loadable changes per batch date."""
    outcome = (
        when(~is_sale(), "void").when(~has_all_keys(), "null_key").otherwise("loadable")
    )
    delay_days = datediff("batch_date", utc_date("changed_at"))
    changes = to_mart_schema(feed).select(
        "change_id", "batch_date", outcome.alias("fate"), delay_days.alias("delay")
    )
    received = feed.select("batch_date", lit(True).alias("received"))
    counts = (
        union_all([received, _deduplicate_changes(changes)])
        .groupBy("batch_date")
        .agg(
            count("received").alias("received_rows"),
            count("change_id").alias("change_count"),
            count_if(col("delay") > ON_TIME_DAYS).alias("late_changes"),
            F.max("delay").alias("max_delay_days"),
            *(
                count_if(col("fate") == name).alias(f"{name}_changes")
                for name in ("void", "null_key", "loadable")
            ),
        )
    )
    return _start_upsert_stream(LOAD_MONITOR, counts, target)


def read_streamed_source(warehouse: Warehouse) -> DataFrame:
    """Read the order lines ingested by the CSV stream so far, each with its `file_name`."""
    return warehouse.read_appended(SOURCE, _STREAMED_SOURCE_SCHEMA).drop(_BATCH)


def read_changes(warehouse: Warehouse) -> DataFrame:
    """Read the deduplicated changes written so far."""
    return warehouse.read(CHANGES, _CHANGES_SCHEMA)


def read_line_status(warehouse: Warehouse) -> DataFrame:
    """Read the current state of each order line."""
    return _get_live_table(warehouse, LINE_STATUS).read()


def read_hourly_revenue(warehouse: Warehouse) -> DataFrame:
    """Read the current totals by hour, region and status."""
    return _get_live_table(warehouse, HOURLY_REVENUE).read()


def read_load_monitor(warehouse: Warehouse) -> DataFrame:
    """Read the current control totals for each batch date."""
    return _get_live_table(warehouse, LOAD_MONITOR).read()


def _get_live_table(warehouse: Warehouse, table: str) -> LiveTable:
    return LiveTable(warehouse, table, _KEYS_BY_TABLE[table])


def _deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate by `change_id`. State holds only the ids, spread evenly across partitions."""
    return deduplicate_within_batches(changes, "change_id").dropDuplicates(
        ["change_id"]
    )


def _start_upsert_stream(
    table: str, aggregated: DataFrame, target: StreamTarget
) -> StreamingQuery:
    commit = _get_live_table(target.warehouse, table).commit
    return target.start(
        table, aggregated.writeStream.outputMode("update").foreachBatch(commit)
    )
