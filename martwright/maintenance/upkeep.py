"""Incremental appends and merges that update all mart tables and preserve dimension member ids.

On first use, the source, staging, fact and report tables are partitioned by order month. Each run
then computes the new staging rows for the affected months and overwrites only those partitions in
each table. The commit record is written last, so a failed run can be completed by rerunning it.

Within a run, Sales_IDs increase with the order date. Lines, facts and report rows stay
range-partitioned by Sales_ID, so each task writes to few months and writes need no extra shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DateType

from martwright.maintenance import merge
from martwright.maintenance.append import LoadReservation, reserve_ids
from martwright.maintenance.members import extend_dimensions
from martwright.maintenance.merge import (
    MERGED_COLUMNS,
    MONTH,
    ChangeSet,
    AffectedMonths,
    with_month,
)
from martwright.operators.frames import content_digest, union_all
from martwright.operators.lookup import Lookup, join_in_ranges, join_lookup
from martwright.operators.ordering import add_sequential_ids
from martwright.plans.cleaning import has_all_keys
from martwright.plans.dimensions import STAGING_ORDER, largest_ids, stage_lines
from martwright.plans.star import Star, look_up_members
from martwright.quality.recording import record_checks
from martwright.schema import (
    APPENDED,
    DIMENSIONS,
    FACT,
    FACT_COLUMNS,
    LEDGER,
    LEDGER_SCHEMA,
    LINE_KEY,
    MART_COLUMNS,
    MEASURES,
    REPORT,
    SALES_ID,
    SOURCE,
    STAGING,
    get_schema,
)
from martwright.session import is_broadcastable, run_concurrently
from martwright.sources.scratch import Scratch
from martwright.sources.warehouse import IncompleteTableError, Warehouse

_STAGED_SCHEMA = get_schema((*MERGED_COLUMNS, SALES_ID)).add(MONTH, DateType())


@dataclass(frozen=True)
class MartMaintenance:
    """Incremental updates to an existing mart. Each one ends by recording data quality checks.

    Lines with null keys are loaded as facts if `null_safe` is set or the mart already has such facts.
    """

    warehouse: Warehouse
    run_date: date | None = None
    null_safe: bool = False

    def append(self, lines: DataFrame) -> LoadReservation:
        """Append cleaned lines, unless an identical batch has already been appended."""
        self._lay_out_by_month()
        load = self._reserve_ids(lines.select(*MART_COLUMNS))
        completed_loads = self.warehouse.read_appended(APPENDED, LEDGER_SCHEMA)
        if completed_loads.filter(col("digest") == load.digest).isEmpty():
            months = AffectedMonths(tuple(load.months), emptied=())
            added = with_month(stage_lines(lines, load.first_sales_id, load.line_count))
            self._restate(months, load, added)
            self._replace(SOURCE, self._staged(months).drop(SALES_ID), months)
            load.enter_in(self.warehouse, APPENDED)
        record_checks(self.warehouse)
        return load

    def merge(self, feed: DataFrame) -> AffectedMonths:
        """Apply changes newer than the stored version. Unchanged lines keep their Sales_ID."""
        self._lay_out_by_month()

        def propagate_changes(change_set: ChangeSet, months: AffectedMonths) -> None:
            added = change_set.added.select(*MERGED_COLUMNS)
            load = self._reserve_ids(added)
            first_id = load.first_sales_id
            added = add_sequential_ids(
                added, STAGING_ORDER, SALES_ID, first_id, load.line_count
            )
            self._restate(months, load, with_month(added), change_set)

        months = merge.merge_feed(self.warehouse, feed, before_source=propagate_changes)
        record_checks(self.warehouse)
        return months

    def _lay_out_by_month(self) -> None:
        warehouse = self.warehouse
        staging = warehouse.read(STAGING, _STAGED_SCHEMA)
        if not warehouse.is_partitioned(STAGING):
            if warehouse.committed_at(STAGING) < (warehouse.committed_at(SOURCE) or 0):
                raise IncompleteTableError(
                    f"{STAGING} is older than {SOURCE}; resume the load"
                )
            staging = warehouse.rewrite(
                STAGING, with_month(staging), MONTH, arranged=True
            )
        month_lookup = staging.select(SALES_ID, MONTH)
        tables_with_month = {
            FACT: Star.from_warehouse(warehouse).fact.join(
                month_lookup, SALES_ID, "left"
            ),
            REPORT: with_month(self._report()),
        }
        unpartitioned = [
            table for table in tables_with_month if not warehouse.is_partitioned(table)
        ]
        rewrites = [
            partial(
                warehouse.rewrite,
                table,
                tables_with_month[table],
                MONTH,
                arranged=table == REPORT,
            )
            for table in unpartitioned
        ]
        run_concurrently(warehouse.spark, rewrites)
        if not warehouse.is_partitioned(SOURCE):
            merge.store_mergeable_source(warehouse, warehouse.read(SOURCE))

    def _reserve_ids(self, lines: DataFrame) -> LoadReservation:
        ledger = self.warehouse.read_appended(LEDGER, LEDGER_SCHEMA)
        [max_reserved_id] = largest_ids(ledger, "last_sales_id")
        # New ids always exceed the reserved ones, so filter to skip earlier loads by file statistics.
        staged = self.warehouse.read(STAGING, _STAGED_SCHEMA).filter(
            col(SALES_ID) > max_reserved_id
        )
        [max_staged_id] = largest_ids(staged, SALES_ID)
        return reserve_ids(self.warehouse, lines, max_staged_id)

    def _staged(self, months: AffectedMonths) -> DataFrame:
        return self.warehouse.read(STAGING, _STAGED_SCHEMA).filter(
            months.include(col(MONTH))
        )

    def _report(self) -> DataFrame:
        return self.warehouse.read(REPORT, get_schema(MART_COLUMNS))

    def _of_months(
        self, table: str, columns: Sequence[str], months: AffectedMonths
    ) -> DataFrame:
        rows = self.warehouse.read(table, get_schema(columns).add(MONTH, DateType()))
        return rows.filter(months.include(col(MONTH)))

    def _restate(
        self,
        months: AffectedMonths,
        load: LoadReservation,
        added: DataFrame,
        change_set: ChangeSet | None = None,
    ) -> None:
        """Stage a load's lines with the unchanged ones, then update dimensions, facts and report.

        Existing facts and report rows are reused if they exactly match the existing staged lines.
        Otherwise, e.g. after a failed run, they are rebuilt for all lines in the affected months.
        """
        warehouse = self.warehouse
        null_safe = (
            self.null_safe or not self._report().filter(~has_all_keys()).isEmpty()
        )
        existing_lines = self._staged(months).filter(~load.owns_fact())
        with Scratch(warehouse.spark) as scratch:
            eligible_lines = (
                existing_lines if null_safe else existing_lines.filter(has_all_keys())
            )
            reusable = self._carried_over(months, eligible_lines, change_set, scratch)

            def filter_pending_rows(table: str, rows: DataFrame) -> DataFrame:
                return rows.filter(load.owns_fact()) if table in reusable else rows

            def get_pending_ids(table: str) -> range | None:
                return load.sales_ids if table in reusable else None

            def write_partitions(table: str, rows: DataFrame) -> None:
                rows = union_all([reusable[table], rows]) if table in reusable else rows
                self._replace(table, rows, months)

            reusable[STAGING] = (
                change_set.survivors(existing_lines, SALES_ID)
                if change_set
                else existing_lines
            )
            write_partitions(STAGING, added)
            staged = filter_pending_rows(FACT, self._staged(months))
            max_used_ids = dict.fromkeys(DIMENSIONS, 0)
            members = extend_dimensions(
                warehouse, staged, max_used_ids, self.run_date, scratch
            )
            facts = look_up_members(
                staged,
                members,
                null_safe=null_safe,
                in_order=True,
                all_known=True,
                ids=get_pending_ids(FACT),
            )
            write_partitions(FACT, facts.select(*FACT_COLUMNS, MONTH))
            facts = filter_pending_rows(
                REPORT, self._of_months(FACT, FACT_COLUMNS, months)
            )
            star = Star.from_warehouse(warehouse).with_fact(facts)
            write_partitions(
                REPORT,
                star.report(keep=[MONTH], in_order=True, ids=get_pending_ids(REPORT)),
            )

    def _carried_over(
        self,
        months: AffectedMonths,
        lines: DataFrame,
        change_set: ChangeSet | None,
        scratch: Scratch,
    ) -> dict[str, DataFrame]:
        """Return the months' reusable fact and report rows, or {} if they do not match `lines`."""
        facts = self._of_months(FACT, FACT_COLUMNS, months)
        report = self._of_months(REPORT, MART_COLUMNS, months)
        digests = content_digest([SALES_ID, *MEASURES]), content_digest(MART_COLUMNS)
        scans = [lines.agg(*digests), facts.agg(digests[0]), report.agg(digests[1])]
        expected, *actual = run_concurrently(
            self.warehouse.spark, [scan.first for scan in scans]
        )
        if list(expected) != [digest for (digest,) in actual]:
            return {}
        if not change_set:
            return {FACT: facts, REPORT: report}
        removed_lines = join_lookup(
            lines.select(*LINE_KEY, SALES_ID), change_set.removed, LINE_KEY, "semi"
        )
        removed_id_lookup = Lookup(
            scratch.save(removed_lines.select(SALES_ID)), [SALES_ID], "anti"
        )
        reusable = {FACT: join_in_ranges(facts, [removed_id_lookup], [SALES_ID])}
        # Without a broadcast, it is cheaper to rebuild the wide report rows than to shuffle them.
        return (
            {**reusable, REPORT: change_set.survivors(report)}
            if is_broadcastable(change_set.removed)
            else reusable
        )

    def _replace(self, table: str, rows: DataFrame, months: AffectedMonths) -> None:
        self.warehouse.restate_partitions(table, rows, MONTH, months.all)
