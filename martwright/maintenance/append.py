"""Idempotent appends of extracts to a stored star schema.

A ledger records the Sales_IDs reserved for each extract. An extract is identified by a digest of
its lines, and ids are assigned deterministically from the line values. A retry therefore finds its
earlier reservation, assigns each line the same id, and appends only the missing facts.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from martwright.functions.dates import month_start
from martwright.maintenance.members import extend_dimensions
from martwright.operators.frames import combine_digests, content_digest
from martwright.plans.cleaning import has_all_keys
from martwright.plans.dimensions import largest_ids, stage_lines
from martwright.plans.star import Star, build_fact
from martwright.schema import (
    DIMENSIONS,
    FACT,
    FACT_IDS,
    LEDGER,
    LEDGER_SCHEMA,
    MART_COLUMNS,
    SALES_ID,
    SOURCE,
    STAGING,
)
from martwright.session import run_concurrently
from martwright.sources.scratch import Scratch
from martwright.sources.warehouse import Warehouse


@dataclass(frozen=True)
class LoadReservation:
    """The Sales_ID range reserved for an extract, with its fact count and order months.

    Each month is the ISO date of its first day; None represents a missing order date.
    """

    digest: str
    first_sales_id: int
    last_sales_id: int
    fact_count: int
    months: frozenset[str | None] = frozenset()

    @property
    def line_count(self) -> int:
        """The number of lines in the extract."""
        return self.last_sales_id - self.first_sales_id + 1

    @property
    def sales_ids(self) -> range:
        """The Sales_IDs of the extract's lines."""
        return range(self.first_sales_id, self.last_sales_id + 1)

    def enter_in(self, warehouse: Warehouse, ledger_table: str) -> None:
        """Append this reservation to a ledger table."""
        columns = [
            lit(getattr(self, f.name)).cast(f.dataType).alias(f.name)
            for f in LEDGER_SCHEMA
        ]
        warehouse.append(
            ledger_table, warehouse.spark.range(1, numPartitions=1).select(*columns)
        )

    def own_table(self, table: str) -> str:
        """Return the load-specific name of a table, such as the staging table."""
        return f"{table}_{self.first_sales_id}_to_{self.last_sales_id}"

    def owns_fact(self) -> Column:
        """Return a filter for this load's facts; file statistics let a scan skip other loads."""
        return col(SALES_ID).between(self.first_sales_id, self.last_sales_id)


def append_extract(
    warehouse: Warehouse, lines: DataFrame, run_date: date | None = None
) -> LoadReservation:
    """Append cleaned lines to a standalone star schema: new dimension members first, then facts.

    Existing rows are never modified. New member ids skip ids still referenced by orphaned facts,
    which would otherwise resolve to unrelated members. A mart with a source table is rejected,
    because its next rebuild would lose these facts; use `MartMaintenance` to append to it.
    """
    warehouse.refuse_existing([SOURCE])
    fact = Star.from_warehouse(warehouse).fact
    max_ids = dict(zip(FACT_IDS, largest_ids(fact, *FACT_IDS)))
    reservation = reserve_ids(warehouse, lines.select(*MART_COLUMNS), max_ids[SALES_ID])
    existing_ids = fact.filter(reservation.owns_fact()).select(SALES_ID)
    existing_count = existing_ids.count()
    if existing_count == reservation.fact_count > 0:
        return reservation

    max_referenced_ids = {d: max_ids[d.id_column] for d in DIMENSIONS}
    with Scratch(warehouse.spark) as scratch:

        def write_staging() -> DataFrame:
            staged = stage_lines(
                lines, reservation.first_sales_id, reservation.line_count
            )
            return warehouse.write(
                reservation.own_table(STAGING), staged, overwrite=True
            )

        staging, members = run_concurrently(
            warehouse.spark,
            [
                write_staging,
                lambda: extend_dimensions(
                    warehouse, lines, max_referenced_ids, run_date, scratch
                ),
            ],
        )
        if existing_count:
            staging = staging.join(existing_ids, SALES_ID, "anti")
        warehouse.append(FACT, build_fact(staging, members))
    return reservation


def reserve_ids(
    warehouse: Warehouse, lines: DataFrame, largest_stored: int
) -> LoadReservation:
    """Reserve unused Sales_IDs for `lines`, or reuse an earlier reservation for the same rows."""
    monthly_stats = (
        lines.groupBy(month_start("Order_Date").alias("first_day"))
        .agg(
            content_digest(lines.columns).alias("digest"),
            count("*").alias("lines"),
            count_if(has_all_keys()).alias("facts"),
        )
        .withColumn("first_day", col("first_day").cast("string"))
        .collect()
    )
    months = frozenset(row.first_day for row in monthly_stats)
    digest = combine_digests(row.digest for row in monthly_stats)
    line_count = sum(row.lines for row in monthly_stats)
    fact_count = sum(row.facts for row in monthly_stats)
    ledger = warehouse.read_appended(LEDGER, LEDGER_SCHEMA)
    matching_first_id = when(col("digest") == digest, col("first_sales_id"))
    existing_first_id, max_reserved_id = ledger.agg(
        F.min(matching_first_id), F.max("last_sales_id")
    ).first()
    first_id = existing_first_id or max(largest_stored, max_reserved_id or 0) + 1
    reservation = LoadReservation(
        digest, first_id, first_id + line_count - 1, fact_count, months
    )
    if existing_first_id is None:
        reservation.enter_in(warehouse, LEDGER)
    return reservation
