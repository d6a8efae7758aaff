"""Incrementally load a star schema from the change feed into plain tables that any reader can use.

Tables that grow with order volume are partitioned by order id range: the facts, the order
dimension, the line ids and the applied versions. A batch reads and rewrites only the affected
ranges. Versions, including voids, are logged last, so a stale change never overwrites a line or
restores a deleted one, and a batch replayed after a crash simply reapplies its changes.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.rows import all_not_null
from martwright.maintenance.members import extend_dimensions
from martwright.maintenance.merge import APPLIED_COLUMNS, filter_unapplied_changes
from martwright.maintenance.order_ranges import OrderRanges, order_range
from martwright.operators.frames import empty_frame, get_latest_per_key, union_all
from martwright.plans.cleaning import has_all_keys, is_sale, to_mart_schema
from martwright.plans.dimensions import largest_ids
from martwright.plans.star import look_up_members
from martwright.schema import (
    CHANGE_ORDER,
    DIMENSIONS,
    FACT,
    FACT_COLUMNS,
    FACT_IDS,
    LINE_KEY,
    SALES_ID,
    Dimension,
    get_schema,
)
from martwright.session import run_concurrently
from martwright.sources.scratch import Scratch
from martwright.sources.warehouse import Warehouse
from martwright.streaming.runner import StreamTarget

VERSIONS = "line_versions"
LARGEST_IDS = "largest_ids"

# Sales_ID is assigned like a dimension's surrogate key, so it stays stable across corrections.
LINES = Dimension(
    "lines",
    LINE_KEY,
    id_column=SALES_ID,
    numbered_by="Order_Id",
    business_id="Order_Id",
)
_SURROGATE_KEY_DIMENSIONS = (LINES, *DIMENSIONS)


def start_star_load(
    feed: DataFrame, target: StreamTarget, run_date: date | None = None
) -> StreamingQuery:
    """Upsert and delete facts as changes arrive, adding any missing dimension members."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_changes(target.warehouse, batch_df, batch_id, run_date)

    return target.start(FACT, feed.writeStream.foreachBatch(process_batch))


def load_changes(
    warehouse: Warehouse, feed: DataFrame, batch_id: int, run_date: date | None = None
) -> None:
    """Apply one batch of changes, loading dimensions first to preserve referential integrity."""
    with Scratch(warehouse.spark) as scratch:
        changes = scratch.save(to_mart_schema(feed).filter(all_not_null(LINE_KEY)))
        ranges = OrderRanges.of(warehouse, changes)
        is_loadable = is_sale() & has_all_keys()
        _create_dimensions(ranges)
        high_water_marks = warehouse.read_appended(LARGEST_IDS, get_schema(FACT_IDS))
        max_ids = dict(
            zip(_SURROGATE_KEY_DIMENSIONS, largest_ids(high_water_marks, *FACT_IDS))
        )

        def add_members() -> dict[Dimension, DataFrame]:
            loadable = changes.filter(is_loadable)
            return extend_dimensions(
                warehouse, loadable, max_ids, run_date, scratch, ranges
            )

        def find_unapplied() -> DataFrame:
            applied = ranges.read_appended(VERSIONS, get_schema(APPLIED_COLUMNS))
            latest_changes = get_latest_per_key(changes, LINE_KEY, CHANGE_ORDER)
            return filter_unapplied_changes(latest_changes, applied, scratch)

        members, unapplied = run_concurrently(
            warehouse.spark, [add_members, find_unapplied]
        )
        upserts = look_up_members(
            unapplied.filter(is_loadable), members, spread_by="change_id"
        )
        upserts = scratch.save(upserts.select(*FACT_COLUMNS, order_range()))
        writes = [
            lambda: ranges.replace(
                FACT, _read_unchanged_facts(ranges, unapplied).unionByName(upserts)
            ),
            lambda: _store_max_ids(warehouse, members, max_ids, batch_id),
        ]
        run_concurrently(warehouse.spark, writes)
        ranges.append(VERSIONS, unapplied.select(*APPLIED_COLUMNS))


def _create_dimensions(ranges: OrderRanges) -> None:
    """Create missing dimension tables so the star schema is readable before the first sale."""
    warehouse = ranges.warehouse
    for dimension in DIMENSIONS:
        if not warehouse.exists(dimension.table):
            writer = ranges if ranges.apply_to(dimension) else warehouse
            empty_df = empty_frame(warehouse.spark, get_schema(dimension.columns))
            writer.append(dimension.table, empty_df)


def _read_unchanged_facts(ranges: OrderRanges, changes: DataFrame) -> DataFrame:
    lines = ranges.read_appended(LINES.table, get_schema(LINES.columns))
    changed_ids = lines.join(changes.select(*LINE_KEY), list(LINE_KEY), "semi").select(
        SALES_ID
    )
    return ranges.read_appended(FACT, get_schema(FACT_COLUMNS)).join(
        changed_ids, SALES_ID, "anti"
    )


def _store_max_ids(
    warehouse: Warehouse,
    members: Mapping[Dimension, DataFrame],
    prev_max_ids: Mapping[Dimension, int],
    batch_id: int,
) -> None:
    """Write the max ids, alternating between two partitions so the prior row survives a crash."""
    ids = union_all(df.select(d.id_column) for d, df in members.items())
    max_ids = ids.agg(
        *(
            greatest(F.max(d.id_column), lit(prev_max_ids[d]))
            for d in _SURROGATE_KEY_DIMENSIONS
        )
    )
    warehouse.replace_partition(
        LARGEST_IDS, max_ids.toDF(*FACT_IDS), "turn", batch_id % 2
    )
