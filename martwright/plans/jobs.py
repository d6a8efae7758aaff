"""Mart build jobs. Each reads a data directory, writes tables and returns the stored result.

`target` is the output directory and defaults to a new one under `spark.checkpoint.dir`.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from martwright.functions.measures import sum_revenue_or_null, whole_sum
from martwright.ingest.landing import restore_landing_folder
from martwright.maintenance.upkeep import MartMaintenance
from martwright.operators.frames import union_all
from martwright.plans.build import (
    EXTRACT_DATE,
    FEED_DATE,
    STAR_TABLES,
    IfExists,
    MartBuilder,
    build_from_export,
)
from martwright.plans.cleaning import read_sales_lines
from martwright.plans.dimensions import stage_lines
from martwright.plans.load import build_managed_mart, load_sales_mart
from martwright.plans.star import Star
from martwright.quality.reconcile import require_totals, compute_row_totals
from martwright.quality.recording import CHECKS
from martwright.schema import (
    ADDRESS,
    CUSTOMERS,
    FACT,
    FACT_COLUMNS,
    ITEMS,
    MART_COLUMNS,
    MART_SCHEMA,
    MART_TABLES,
    MONEY_TOTAL,
    ORDERS,
    REGION,
    REPORT,
    SOURCE,
    STAGING,
)
from martwright.session import compact_file_settings, scale_shuffle_partitions
from martwright.sources import catalog
from martwright.sources.scratch import Scratch, materialize, new_scratch_path
from martwright.sources.tables import read_feed
from martwright.sources.warehouse import TableExistsError, Warehouse

_ORDER_CALENDAR_SQL = """
    SELECT Year, Month, count(*) AS member_count, count(DISTINCT Order_Id) AS order_count,
           min(Purchase_Id) AS first_purchase_id, max(Purchase_Id) AS last_purchase_id
    FROM dim_orders
    GROUP BY Year, Month
    ORDER BY Year, Month
"""
_YEAR_AND_STATE_TOTALS_SQL = """
    SELECT Year, State, count(*) AS line_count, sum(Qty_Ordered) AS units,
           sum(Discount_Amount) AS discount, sum(Total) AS revenue
    FROM source_sales
    GROUP BY Year, State
"""


def sales_mart_build(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_date: date = EXTRACT_DATE,
) -> DataFrame:
    """Load the landed CSV files into a complete, reconciled mart and return its sales report.

    The full load writes source, staging, five dimensions, fact and report, plus the quarantine
    table and check results. The report has one row per valid, non-empty sale with no null dimension
    columns.
    """
    return _load_landed_files(spark, data_dir, target, run_date).read(REPORT)


def sales_mart_checks(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_date: date = EXTRACT_DATE,
) -> DataFrame:
    """Load the landed CSV files into a mart and return the recorded reconciliation checks.

    Review these before releasing a load. Each row has one metric's source and mart values, their
    difference and whether the check passed.
    """
    return _load_landed_files(spark, data_dir, target, run_date).read(CHECKS)


def sales_mart_upkeep(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the landed files, append the extract, merge the feed, and return the final report.

    Covers the mart lifecycle in three runs, each of which updates all tables and records its
    checks. Surrogate keys are stable, and both the append and the merge are idempotent.
    """
    lines = read_sales_lines(spark, data_dir)
    with compact_file_settings(spark):
        root = _load_landed_files(
            spark, data_dir, target, EXTRACT_DATE, by_month=True
        ).root
        with scale_shuffle_partitions(lines):
            MartMaintenance(Warehouse(spark, root), EXTRACT_DATE).append(lines)
            MartMaintenance(Warehouse(spark, root), FEED_DATE).merge(
                read_feed(spark, data_dir)
            )
    return Warehouse(spark, root).read(REPORT, MART_SCHEMA).select(*MART_COLUMNS)


def managed_mart_build(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_date: date = EXTRACT_DATE,
    database: str | None = None,
) -> DataFrame:
    """Build the mart as nine managed tables in a catalog database, by default a new one.

    The tables can then be queried by name in SQL. Returns one row per table with its catalog type,
    row count and, where the columns exist, distinct order id count and revenue.
    """
    lines = read_sales_lines(spark, data_dir)
    folder = target or new_scratch_path(spark, "mart")
    with scale_shuffle_partitions(lines):
        mart = build_managed_mart(
            lines, database or _generate_database_name(), run_date, folder=folder
        )

    def get_verified_stats(table: str) -> DataFrame:
        row_count, order_id_count, revenue = mart.verified[table]
        return spark.range(1, numPartitions=1).select(
            lit(table).alias("table_name"),
            lit(mart.table_type(table)).alias("table_type"),
            lit(row_count).cast("bigint").alias("row_count"),
            lit(order_id_count).cast("bigint").alias("order_id_count"),
            lit(revenue).cast(MONEY_TOTAL).alias("sum_total"),
        )

    def compute_stats(table: str) -> DataFrame:
        df = mart.read(table)
        has_order_id = "Order_Id" in df.columns
        grouped = df.groupBy("Order_Id") if has_order_id else df.groupBy()
        return grouped.agg(
            count("*").alias("rows"), sum_revenue_or_null(df).alias("Total")
        ).agg(
            lit(table).alias("table_name"),
            lit(mart.table_type(table)).alias("table_type"),
            whole_sum("rows").alias("row_count"),
            when(lit(has_order_id), count("*")).alias("order_id_count"),
            sum_revenue_or_null(df).alias("sum_total"),
        )

    return union_all(
        get_verified_stats(t) if t in mart.verified else compute_stats(t)
        for t in MART_TABLES
    )


def source_sales_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Clean the extract, drop PII columns and write the result as the source table.

    All other tables derive from this one. Quantities are corrected and empty sales dropped;
    duplicates, nulls and string values are preserved. Set `overwrite` to replace an existing table.
    """
    lines = read_sales_lines(spark, data_dir)
    return Warehouse.at(spark, target).write(SOURCE, lines, overwrite=overwrite)


def staging_sales_build(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the cleaned lines with consecutive Sales_IDs in date order, and reconcile the totals.

    The extract has no primary key, so this id links each fact to its line. Null dates sort first,
    and duplicate lines each get their own id.
    """
    lines = read_sales_lines(spark, data_dir)
    expected = compute_row_totals(lines)
    with scale_shuffle_partitions(lines):
        numbered_df = stage_lines(lines, line_count=expected.lines)
        staging_df = Warehouse.at(spark, target).write(STAGING, numbered_df)
    require_totals(expected, staging_df, STAGING)
    return staging_df


def dim_orders_build(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_date: date = EXTRACT_DATE,
) -> DataFrame:
    """Write the order dimension, with surrogate keys ordered by order date.

    Status is part of the natural key, so an order whose lines have two statuses yields two members.
    Members with nulls are kept.
    """
    return build_from_export(spark, data_dir, [ORDERS.table], target, run_date).read(
        ORDERS.table
    )


def dim_items_build(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_date: date = EXTRACT_DATE,
) -> DataFrame:
    """Write the item dimension, with surrogate keys ordered by item id.

    Name and category are part of the natural key, so historical sales keep the item's description
    at the time of sale.
    """
    return build_from_export(spark, data_dir, [ITEMS.table], target, run_date).read(
        ITEMS.table
    )


def dim_customers_build(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_date: date = EXTRACT_DATE,
) -> DataFrame:
    """Write the customer dimension, with surrogate keys ordered by customer id.

    The natural key is customer id, user name and gender. Personal names, contact details and
    payment details are excluded.
    """
    table = CUSTOMERS.table
    return build_from_export(spark, data_dir, [table], target, run_date).read(table)


def dim_address_build(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_date: date = EXTRACT_DATE,
) -> DataFrame:
    """Write the address dimension, with surrogate keys ordered by state.

    The natural key is state, county, city, place and zip, without normalization. Zip codes are
    strings to preserve leading zeros.
    """
    return build_from_export(spark, data_dir, [ADDRESS.table], target, run_date).read(
        ADDRESS.table
    )


def dim_region_build(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_date: date = EXTRACT_DATE,
) -> DataFrame:
    """Write the region dimension, with surrogate keys ordered by name.

    Each spelling variant is a separate member, as is null, so unexpected values are easy to spot.
    """
    return build_from_export(spark, data_dir, [REGION.table], target, run_date).read(
        REGION.table
    )


def fact_sales_build(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_date: date = EXTRACT_DATE,
) -> DataFrame:
    """Write staging, dimension and fact tables, and return the facts with their business keys.

    The fact table has only six ids and seven measures. Business keys are joined in from the stored
    dimensions to show which members each fact references. Lines with a null key are excluded.
    """
    return _read_facts_with_business_ids(
        build_from_export(spark, data_dir, STAR_TABLES, target, run_date)
    )


def fact_sales_null_safe(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_date: date = EXTRACT_DATE,
) -> DataFrame:
    """Build a fact table that keeps lines with null keys, and reconcile it with the source.

    Use this when totals must match the source. Dimensions are joined with null-safe equality, and
    the job fails if the row count or sums differ.
    """
    warehouse = build_from_export(
        spark, data_dir, STAR_TABLES, target, run_date, null_safe=True
    )
    require_totals(
        compute_row_totals(read_sales_lines(spark, data_dir)),
        warehouse.read(FACT),
        FACT,
    )
    return _read_facts_with_business_ids(warehouse)


def report_sales_build(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Denormalize the stored star schema into the 25-column sales report table.

    The report is for users and tools that cannot join. Inner joins drop orphaned facts and fan out
    on duplicate ids; `stored_mart_repair` fixes both problems.
    """
    return Warehouse.at(spark, target).write(
        REPORT, Star.from_data_dir(spark, data_dir).report()
    )


def sales_mart_restart(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_date: date = EXTRACT_DATE,
) -> DataFrame:
    """Stop a build after three tables, resume it, and report which run wrote each table.

    This tests recovery on the target storage. The second run keeps the committed tables and their
    ids. Each table is listed with its row count and, where applicable, its revenue.
    """
    partial_mart = build_from_export(
        spark, data_dir, [SOURCE, STAGING, ORDERS.table], target, run_date
    )
    # Use a new Warehouse so the second run relies only on persisted state.
    warehouse = Warehouse(spark, partial_mart.root)
    builder = MartBuilder(warehouse, read_sales_lines(spark, data_dir), run_date)
    resumed = builder.run(if_exists=IfExists.RESUME)
    run_number = (
        when(col("table_name").isin(resumed), 2).otherwise(1).alias("written_in_run")
    )
    return _compute_table_totals(warehouse).select(
        "table_name", run_number, "row_count", "sum_total"
    )


def sales_mart_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_date: date = EXTRACT_DATE,
) -> DataFrame:
    """Rebuild a copy of the stored mart, first with overwrite disabled and then enabled.

    This tests a full reload. Returns each table's row count at the start, after the rejected build
    (which must change nothing) and after the overwrite.
    """
    warehouse = Warehouse.at(spark, target)
    Star.from_data_dir(spark, data_dir).copy_to(warehouse)
    builder = MartBuilder(warehouse, read_sales_lines(spark, data_dir), run_date)

    def count_rows(alias: str) -> DataFrame:
        return _compute_table_totals(warehouse).select(
            "table_name", col("row_count").alias(alias)
        )

    counts = [materialize(count_rows("rows_before"))]
    with suppress(TableExistsError):
        builder.run()
    counts.append(materialize(count_rows("rows_after_refusal")))
    builder.run(if_exists=IfExists.OVERWRITE)
    counts_df = union_all([*counts, count_rows("rows_after_overwrite")])
    return counts_df.groupBy("table_name").agg(
        *(F.max(c).alias(c) for c in counts_df.columns[1:])
    )


def mart_table_descriptions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the mart, register its nine tables in the catalog, and return their catalog metadata.

    The result is a data dictionary: one row per column, with its position and type and the table's
    format and location.
    """
    warehouse = build_from_export(spark, data_dir, MART_TABLES, target)
    return catalog.describe_tables(
        spark, _publish_tables(warehouse, MART_TABLES), MART_TABLES
    )


def order_dimension_calendar(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the order dimension and query its monthly member and order counts with SQL.

    The result exposes missing or invalid months, and the id ranges show whether surrogate keys are
    in chronological order.
    """
    warehouse = build_from_export(spark, data_dir, [ORDERS.table], target)
    return catalog.run_sql(
        spark, _publish_tables(warehouse, [ORDERS.table]), _ORDER_CALENDAR_SQL
    )


def managed_state_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Save the source as a managed table, and create a summary by year and state with CTAS.

    Intended for teams that access tables by name and let the catalog manage the files. Returns the
    new table: line count, units, discount and revenue per year and state.
    """
    database = _publish_tables(Warehouse.at(spark, target), tables=[])
    catalog.save_managed_table(read_sales_lines(spark, data_dir), database, SOURCE)
    return catalog.create_table_as(
        spark, database, "state_summary", _YEAR_AND_STATE_TOTALS_SQL
    )


def _load_landed_files(
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    run_date: date,
    by_month: bool = False,
) -> Warehouse:
    with Scratch(spark) as scratch:
        landing_dir = restore_landing_folder(
            spark, data_dir, scratch.new_path(), compression="gzip"
        )
        target = target or new_scratch_path(spark, "mart")
        return load_sales_mart(spark, landing_dir, target, run_date, by_month=by_month)


def _publish_tables(warehouse: Warehouse, tables: Collection[str]) -> str:
    """Register the tables in a new catalog database, and return its name."""
    database = _generate_database_name()
    catalog.register_tables(warehouse, database, tables)
    return database


def _generate_database_name() -> str:
    return f"mart_{uuid.uuid4().hex}"


def _read_facts_with_business_ids(warehouse: Warehouse) -> DataFrame:
    business_ids = [d.business_id for d in (ORDERS, ITEMS, CUSTOMERS, ADDRESS)]
    return (
        Star.from_warehouse(warehouse)
        .lines(*business_ids)
        .select(*FACT_COLUMNS, *business_ids)
    )


def _compute_table_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and, where applicable, the revenue of each complete mart table."""

    def compute_totals(table: str) -> DataFrame:
        df = warehouse.read(table)
        totals_df = df.agg(lit(table), count("*"), sum_revenue_or_null(df))
        return totals_df.toDF("table_name", "row_count", "sum_total")

    return union_all(
        compute_totals(table) for table in MART_TABLES if warehouse.is_complete(table)
    )
