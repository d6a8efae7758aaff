"""Merge the change feed into the source table, rewriting only the affected month partitions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, struct
from pyspark.sql.types import DateType

from martwright.functions.dates import month_start
from martwright.functions.rows import all_not_null
from martwright.operators.frames import get_latest_per_key, union_all
from martwright.operators.lookup import (
    Lookup,
    join_in_ranges,
    join_lookup,
    select_join_keys,
    prefilter,
)
from martwright.plans.cleaning import is_sale, to_mart_schema
from martwright.schema import CHANGE_ORDER, LINE_KEY, MART_COLUMNS, SOURCE, get_schema
from martwright.session import is_broadcastable, run_concurrently
from martwright.sources.scratch import Scratch
from martwright.sources.warehouse import Warehouse, repartition_for_write

APPLIED = "applied_changes"
SET_ASIDE = "unidentified_changes"
MONTH = "order_month"
MERGED_COLUMNS = (*MART_COLUMNS, "change_id")
_MERGED_SCHEMA = get_schema(MERGED_COLUMNS).add(MONTH, DateType())
APPLIED_COLUMNS = (*LINE_KEY, *CHANGE_ORDER)


@dataclass(frozen=True)
class AffectedMonths:
    """Order months with added or removed lines, as ISO month start dates or None for null dates."""

    all: tuple[str | None, ...]
    emptied: tuple[str | None, ...]

    def include(self, month: Column) -> Column:
        """Return a predicate that matches rows in these months."""
        is_affected = month.isin([lit(day).cast("date") for day in self.all if day])
        return is_affected | isnull(month) if None in self.all else is_affected


@dataclass(frozen=True)
class ChangeSet:
    """Changes to a table of order lines: the keys to delete and the rows to insert."""

    removed: DataFrame
    added: DataFrame

    def survivors(self, lines: DataFrame, range_column: str | None = None) -> DataFrame:
        """Anti-join the removed keys. Stored lines can stay range-partitioned by `range_column`."""
        if range_column:
            return join_in_ranges(
                lines, [Lookup(self.removed, LINE_KEY, "anti")], [range_column]
            )
        return join_lookup(lines, self.removed, LINE_KEY, "anti")

    def apply(self, lines: DataFrame) -> DataFrame:
        """Apply the changes to `lines`, which may contain only a subset of the columns."""
        return self.survivors(lines).unionByName(self.added.select(*lines.columns))


def get_latest_changes(feed: DataFrame) -> DataFrame:
    """Return the latest change for each order line, in the mart schema.

    Out-of-order and duplicate deliveries do not affect the result.
    """
    valid_changes = to_mart_schema(feed).filter(all_not_null(LINE_KEY))
    return get_latest_per_key(valid_changes, LINE_KEY, CHANGE_ORDER)


def build_change_set(
    lines: DataFrame, latest_changes: DataFrame, scratch: Scratch
) -> ChangeSet:
    """Build a change set where each change replaces all matching lines, or deletes them if voided.

    `latest_changes` is a materialized table, mostly of inserts. The keys of the remaining changes
    are often small enough to broadcast even if the feed is not, which avoids shuffling full rows.
    """
    return ChangeSet(
        select_join_keys(lines, latest_changes, LINE_KEY, scratch.save),
        latest_changes.filter(is_sale()),
    )


def find_affected_months(lines: DataFrame, change_set: ChangeSet) -> AffectedMonths:
    """Return the months affected by the change set, reading only three columns of `lines`."""
    removed_keys = change_set.removed.withColumn("removed", lit(True))
    existing = join_lookup(
        lines.select(*LINE_KEY, "Order_Date"), removed_keys, LINE_KEY, "left"
    )
    added = change_set.added.select("Order_Date", lit(True).alias("added"))
    months = (
        union_all([existing, added])
        .groupBy(month_start("Order_Date").alias(MONTH))
        .agg(
            count(coalesce("removed", "added")).alias("changes"),
            count_if(isnull("removed")).alias("lines_after"),
        )
        .filter(col("changes") > 0)
        .select(col(MONTH).cast("string"), "lines_after")
        .collect()
    )
    return AffectedMonths(
        all=tuple(month for month, _ in months),
        emptied=tuple(month for month, lines_after in months if not lines_after),
    )


def store_mergeable_source(warehouse: Warehouse, lines: DataFrame) -> None:
    """Write `lines` as the source table, partitioned by month and with a `change_id` for merges.

    `lines` may be read from the source table itself, as written by a build.
    """
    # Any existing change log refers to the previous source table and would be stale.
    warehouse.truncate(APPLIED, get_schema(APPLIED_COLUMNS))
    source = lines.select(*MART_COLUMNS, lit(None).cast("bigint").alias("change_id"))
    warehouse.rewrite(SOURCE, with_month(source), partition_by=MONTH)


def read_merged_source(warehouse: Warehouse) -> DataFrame:
    """Read the source table with each line's last applied `change_id`, null if never changed."""
    return warehouse.read(SOURCE, _MERGED_SCHEMA).select(*MERGED_COLUMNS)


def merge_feed(
    warehouse: Warehouse,
    feed: DataFrame,
    before_source: Callable[[ChangeSet, AffectedMonths], None] | None = None,
) -> AffectedMonths:
    """Merge changes into the source table and return the months that were rewritten.

    The version applied to each line is logged, including deletes. This makes the merge idempotent
    and stops a stale, late-arriving change from overwriting or restoring a line. The log is written
    last, so a merge that fails earlier reapplies its changes on retry. A source table maintained by
    a stream is rejected. The `before_source` callback runs before the source partitions are
    replaced and can apply the change set to other tables.
    """
    if not warehouse.is_partitioned(SOURCE):
        store_mergeable_source(warehouse, warehouse.read(SOURCE))
    warehouse.require_partitioning(SOURCE, MONTH)
    source = warehouse.read(SOURCE, _MERGED_SCHEMA)
    change_log = warehouse.read_appended(APPLIED, get_schema(APPLIED_COLUMNS))
    with Scratch(warehouse.spark) as scratch:
        pending_changes, _ = run_concurrently(
            warehouse.spark,
            [
                lambda: filter_unapplied_changes(
                    get_latest_changes(feed), change_log, scratch
                ),
                lambda: _quarantine_null_key_changes(warehouse, feed),
            ],
        )
        change_set = build_change_set(source, pending_changes, scratch)
        months = find_affected_months(source, change_set)
        if months.all:
            if before_source:
                before_source(change_set, months)
            merged = _apply_change_set(
                source.filter(months.include(col(MONTH))), change_set
            )
            warehouse.replace_partitions(SOURCE, merged, MONTH, months.emptied)
        warehouse.append(APPLIED, pending_changes.select(*APPLIED_COLUMNS))
    return months


def _apply_change_set(existing: DataFrame, change_set: ChangeSet) -> DataFrame:
    """Return the merged lines, distributed so that each task writes to few month partitions."""
    unchanged = change_set.survivors(existing)
    added = with_month(change_set.added.select(*MERGED_COLUMNS))
    if is_broadcastable(change_set.removed):
        # A broadcast join preserves the input partitioning, which is already by month.
        return unchanged.unionByName(repartition_for_write(added, MONTH))
    return repartition_for_write(unchanged.unionByName(added), MONTH)


def with_month(lines: DataFrame) -> DataFrame:
    """Add the order month, the partition column of mergeable tables."""
    return lines.withColumn(MONTH, month_start("Order_Date"))


def filter_unapplied_changes(
    latest_changes: DataFrame, change_log: DataFrame, scratch: Scratch
) -> DataFrame:
    """Materialize and return the changes that are newer than every logged version of their line."""
    version = struct(*CHANGE_ORDER)
    log_entries = prefilter(change_log, latest_changes, LINE_KEY, scratch.save)
    applied_versions = log_entries.groupBy(*LINE_KEY).agg(
        F.max(version).alias("applied")
    )
    is_newer = isnull("applied") | (version > col("applied"))
    joined = latest_changes.join(applied_versions, list(LINE_KEY), "left")
    return scratch.save(joined.filter(is_newer).drop("applied"))


def _quarantine_null_key_changes(warehouse: Warehouse, feed: DataFrame) -> None:
    null_key_changes = to_mart_schema(feed).filter(~all_not_null(LINE_KEY)).distinct()
    quarantined = warehouse.read_appended(SET_ASIDE, null_key_changes.schema)
    warehouse.append(SET_ASIDE, null_key_changes.join(quarantined, "change_id", "anti"))
