"""Write the mart's nine tables in dependency order, with safe reruns."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from martwright.maintenance.merge import MONTH, with_month
from martwright.plans.cleaning import read_sales_lines
from martwright.plans.dimensions import (
    get_distinct_members,
    assign_surrogate_keys,
    stage_lines,
)
from martwright.plans.star import Star, build_fact
from martwright.schema import (
    APPENDED,
    DIMENSION_TABLES,
    DIMENSIONS,
    FACT,
    LEDGER,
    LEDGER_SCHEMA,
    MART_COLUMNS,
    MART_TABLES,
    REPORT,
    SALES_ID,
    SOURCE,
    STAGING,
    get_schema,
)
from martwright.session import run_concurrently, scale_shuffle_partitions
from martwright.sources.scratch import Scratch
from martwright.sources.warehouse import Warehouse

# Default run dates for jobs on the extract (data through 2024) and the feed (data through
# February 2025). Fixed dates keep the output reproducible.
EXTRACT_DATE = date(2025, 1, 1)
FEED_DATE = date(2025, 3, 1)

STAR_TABLES = (STAGING, *DIMENSION_TABLES, FACT)
DERIVED_TABLES = (*STAR_TABLES, REPORT)

# Tables within a stage do not depend on each other, so they are written concurrently.
_BUILD_STAGES = ((SOURCE,), (STAGING, *DIMENSION_TABLES), (FACT,), (REPORT,))
_TABLE_DEPENDENCIES = {
    SOURCE: (),
    STAGING: (SOURCE,),
    **dict.fromkeys(DIMENSION_TABLES, (SOURCE,)),
    FACT: (STAGING, *DIMENSION_TABLES),
    REPORT: (FACT, *DIMENSION_TABLES),
}


class IfExists(Enum):
    """How a build handles tables that already exist in the target."""

    REFUSE = "refuse"
    OVERWRITE = "overwrite"
    RESUME = "resume"


@dataclass(frozen=True)
class MartBuilder:
    """Builds a mart from cleaned sales lines.

    Each table is computed from its persisted upstream tables, so facts always reference the stored
    surrogate keys. `run_date` populates the audit columns and defaults to today. With `null_safe`,
    lines with null keys are included in the fact table. With `by_month`, source, staging, fact and
    report are partitioned by month, so later appends and merges need not rewrite them first.
    """

    warehouse: Warehouse
    lines: DataFrame
    run_date: date | None = None
    null_safe: bool = False
    by_month: bool = False

    def run(
        self,
        tables: Collection[str] = MART_TABLES,
        if_exists: IfExists = IfExists.REFUSE,
    ) -> list[str]:
        """Build the given tables and return the names of those written in this run.

        REFUSE raises `TableExistsError` before anything is written if any of them exists. RESUME
        skips tables that are complete and up to date, and writes the rest.
        """
        if unknown := set(tables) - set(MART_TABLES):
            raise ValueError(f"not mart tables: {', '.join(sorted(unknown))}")
        if if_exists is IfExists.REFUSE:
            self.warehouse.refuse_existing(tables)
        overwrite = if_exists is not IfExists.REFUSE
        lines, written, ids = self.lines, [], None
        for stage in _BUILD_STAGES:
            pending = [table for table in stage if table in tables]
            if if_exists is IfExists.RESUME:
                pending = [
                    table for table in pending if not self._is_finished(table, written)
                ]
                if FACT in pending and STAGING not in written:
                    ids = self._kept_sales_ids()
            if STAGING in pending:
                # Sales_IDs are consecutive, so one count is reused for id assignment and both joins.
                ids = range(1, lines.count() + 1)
            all_keys_known = set(_TABLE_DEPENDENCIES[FACT]) <= set(written)
            writes = [
                partial(self._write, t, lines, overwrite, all_keys_known, ids)
                for t in pending
            ]
            run_concurrently(self.warehouse.spark, writes)
            written += pending
            if SOURCE in stage and SOURCE in tables:
                lines = self.warehouse.read(SOURCE)
        return written

    def _is_finished(self, table: str, written: Collection[str]) -> bool:
        commit_time = self.warehouse.committed_at(table)
        if commit_time is None or any(
            dep in written for dep in _TABLE_DEPENDENCIES[table]
        ):
            return False
        if self._is_kept_up():
            return True
        # An interrupted overwrite leaves complete but stale tables that predate the source.
        upstream = (
            (SOURCE,)
            if self.warehouse.is_complete(SOURCE)
            else _TABLE_DEPENDENCIES[table]
        )
        return all(
            (self.warehouse.committed_at(dep) or 0) <= commit_time for dep in upstream
        )

    def _is_kept_up(self) -> bool:
        """Return whether the mart is maintained by appends or merges, which write the source last."""
        warehouse = self.warehouse
        tables = (SOURCE, STAGING)
        return all(
            warehouse.is_complete(t) and warehouse.is_partitioned(t) for t in tables
        )

    def _kept_sales_ids(self) -> range | None:
        """Return the previously staged Sales_ID range, or None if merges may have left gaps."""
        if self._is_kept_up():
            return None
        return range(
            1, self.warehouse.read(STAGING, get_schema([SALES_ID])).count() + 1
        )

    def _write(
        self,
        table: str,
        lines: DataFrame,
        overwrite: bool,
        all_keys_known: bool,
        ids: range | None,
    ) -> None:
        # Reset the ledger: a source rebuild discards appended lines, and a fact rebuild reassigns
        # the reserved ids.
        if ledger := {SOURCE: APPENDED, FACT: LEDGER}.get(table):
            self.warehouse.truncate(ledger, LEDGER_SCHEMA)
        with Scratch(self.warehouse.spark) as scratch:
            df, write_options = (
                self._rows(table, lines, scratch, all_keys_known, ids),
                {},
            )
            if self.by_month and table in (SOURCE, STAGING):
                null_change_id = lit(None).cast("bigint").alias("change_id")
                ids = [SALES_ID] if table == STAGING else []
                df = with_month(df.select(*MART_COLUMNS, null_change_id, *ids))
            if MONTH in df.columns:
                write_options = {"partition_by": MONTH, "arranged": table != SOURCE}
            self.warehouse.write(table, df, overwrite=overwrite, **write_options)

    def _rows(
        self,
        table: str,
        lines: DataFrame,
        scratch: Scratch,
        all_keys_known: bool,
        ids: range | None,
    ) -> DataFrame:
        partition_columns = [MONTH] if self.by_month else []
        if table == SOURCE:
            return lines.select(*MART_COLUMNS)
        if table == STAGING:
            return stage_lines(lines, line_count=len(ids))
        if table == FACT:
            members = {d: self.warehouse.read(d.table) for d in DIMENSIONS}
            staging_df = self.warehouse.read(STAGING)
            return build_fact(
                staging_df,
                members,
                self.null_safe,
                keep=partition_columns,
                in_order=True,
                all_known=all_keys_known,
                ids=ids,
            )
        if table == REPORT:
            star = Star.from_warehouse(self.warehouse)
            if self.by_month:
                star = star.with_fact(self.warehouse.read(FACT))
            return star.report(keep=partition_columns, in_order=True, ids=ids)
        dimension = DIMENSIONS[DIMENSION_TABLES.index(table)]
        members = scratch.save(get_distinct_members(lines, dimension))
        return assign_surrogate_keys(members, dimension, self.run_date)


def build_from_export(
    spark: SparkSession,
    data_dir: str,
    tables: Collection[str],
    target: str | None = None,
    run_date: date = EXTRACT_DATE,
    null_safe: bool = False,
) -> Warehouse:
    """Build the given mart tables from the extract in `data_dir`."""
    warehouse = Warehouse.at(spark, target)
    lines = read_sales_lines(spark, data_dir)
    with scale_shuffle_partitions(lines):
        MartBuilder(warehouse, lines, run_date, null_safe).run(tables)
    return warehouse
