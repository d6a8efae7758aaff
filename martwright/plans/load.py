"""End-to-end loads that build and validate a mart from sales CSV files, or append to one."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from martwright.ingest.landing import read_landing_folder
from martwright.ingest.records import QUARANTINE_TABLE, parse_once
from martwright.maintenance.append import LoadReservation, append_extract
from martwright.maintenance.upkeep import MartMaintenance
from martwright.plans.build import DERIVED_TABLES, IfExists, MartBuilder
from martwright.plans.cleaning import clean_sales
from martwright.quality.reconcile import require_same_values
from martwright.quality.recording import CHECKS, NULL_COUNTS, record_checks
from martwright.schema import MART_SCHEMA, MART_TABLES, ORDERS, SOURCE
from martwright.session import scale_shuffle_partitions
from martwright.sources.catalog import ManagedDatabase
from martwright.sources.scratch import Scratch
from martwright.sources.warehouse import Warehouse

LOAD_TABLES = (*MART_TABLES, QUARANTINE_TABLE, NULL_COUNTS, CHECKS)


class ManagedMart(ManagedDatabase):
    """A mart stored as managed tables.

    `verified` maps each table validated by the build to its row count, distinct order id count and
    revenue.
    """

    verified: Mapping[str, tuple[int, int, Decimal | None]]


def load_sales_mart(
    spark: SparkSession,
    input_folder: str,
    target: str,
    run_date: date | None = None,
    *,
    if_exists: IfExists = IfExists.REFUSE,
    null_safe: bool = False,
    fmt: str = "parquet",
    csv_options: Mapping[str, str] | None = None,
    database: str | None = None,
    by_month: bool = False,
) -> Warehouse:
    """Build the mart at `target` from the CSV files in `input_folder`, and reconcile it.

    Writes the nine mart tables plus quarantined records, source null counts and source-to-target
    check results. A failed check is recorded and logged but does not fail the load: lines with null
    keys are expected to be dropped, and the checks report how many.

    If `database` is given, all outputs are managed tables in it; a new database is created at
    `target`. `by_month` partitions a new, path-based mart by month for later appends and merges.
    """
    if by_month and (database or if_exists is not IfExists.REFUSE):
        raise ValueError("only a new mart in a folder can be loaded by month")
    if database:
        warehouse = ManagedDatabase(spark, database, target, fmt)
    else:
        warehouse = Warehouse(spark, target, fmt)
    if if_exists is IfExists.REFUSE:
        warehouse.refuse_existing(LOAD_TABLES)
    raw_df = read_landing_folder(spark, input_folder, **(csv_options or {}))
    source_is_new = _store_source(warehouse, raw_df, if_exists, by_month)
    builder = MartBuilder(
        warehouse, warehouse.read(SOURCE, MART_SCHEMA), run_date, null_safe, by_month
    )
    with scale_shuffle_partitions(builder.lines):
        builder.run(
            DERIVED_TABLES, IfExists.OVERWRITE if source_is_new else IfExists.RESUME
        )
        record_checks(warehouse)
    return warehouse


def build_managed_mart(
    lines: DataFrame,
    database: str,
    run_date: date | None = None,
    *,
    if_exists: IfExists = IfExists.REFUSE,
    folder: str | None = None,
) -> ManagedMart:
    """Build the mart from cleaned lines as nine managed tables in a catalog database.

    A new database is created in `folder`, or at the catalog's default location. The build fails if
    the order ids in the stored order dimension do not exactly match the source's.
    """
    mart = ManagedMart(lines.sparkSession, database, folder)
    MartBuilder(mart, lines, run_date).run(if_exists=if_exists)
    stats = require_same_values(
        mart.read(SOURCE), mart.read(ORDERS.table), "Order_Id", ORDERS.table
    )
    mart.verified = {
        SOURCE: (stats.source_rows, stats.values, stats.source_total),
        ORDERS.table: (stats.stored_rows, stats.values, None),
    }
    return mart


def append_csv_files(
    warehouse: Warehouse,
    input_folder: str,
    run_date: date | None = None,
    csv_options: Mapping[str, str] | None = None,
    null_safe: bool = False,
) -> LoadReservation:
    """Idempotently append the CSV files in `input_folder` to a mart or a standalone star schema.

    All its tables are updated. Invalid records go to a quarantine table named after the load.
    """
    raw_df = read_landing_folder(warehouse.spark, input_folder, **(csv_options or {}))
    with Scratch(warehouse.spark) as scratch:
        with parse_once(raw_df) as (valid_df, invalid_df):
            lines, invalid_df = scratch.save(clean_sales(valid_df)), scratch.save(
                invalid_df
            )
        with scale_shuffle_partitions(lines):
            if warehouse.exists(SOURCE):
                load = MartMaintenance(warehouse, run_date, null_safe).append(lines)
            else:
                load = append_extract(warehouse, lines, run_date)
        warehouse.write(load.own_table(QUARANTINE_TABLE), invalid_df, overwrite=True)
    return load


def _store_source(
    warehouse: Warehouse, raw_df: DataFrame, if_exists: IfExists, by_month: bool
) -> bool:
    """Write the source table, then the quarantine table.

    Returns False if a resumed load reused the existing source table.
    """
    with parse_once(raw_df) as (valid_df, invalid_df):
        builder = MartBuilder(warehouse, clean_sales(valid_df), by_month=by_month)
        written = builder.run([SOURCE], if_exists)
        if written or (
            warehouse.committed_at(QUARANTINE_TABLE) or 0
        ) < warehouse.committed_at(SOURCE):
            warehouse.write(QUARANTINE_TABLE, invalid_df, overwrite=True)
    return bool(written)
