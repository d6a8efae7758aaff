"""Maintenance jobs that read from a data directory without modifying its tables.

Results are written to `target`, by default a new directory under `spark.checkpoint.dir`. If the
target already contains a job's tables, they are updated in place, so reruns are idempotent.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, when

from martwright.functions.measures import sum_revenue_or_null
from martwright.functions.rows import all_not_null
from martwright.maintenance import changes, conform, members, merge, summary
from martwright.maintenance.append import append_extract
from martwright.maintenance.archive import archive_sales
from martwright.maintenance.recovery import fill_null_keys
from martwright.maintenance.repair import repair_star
from martwright.operators.frames import get_latest_per_key, union_all
from martwright.plans.build import EXTRACT_DATE, FEED_DATE
from martwright.plans.cleaning import read_sales_lines, to_mart_schema
from martwright.plans.dimensions import largest_ids
from martwright.plans.star import Star
from martwright.schema import (
    ADDRESS,
    CHANGE_ORDER,
    CUSTOMERS,
    DIMENSIONS,
    FACT,
    ITEMS,
    SALES_ID,
    SOURCE,
    STAGING,
    Dimension,
)
from martwright.sources.scratch import Scratch, materialize
from martwright.sources.tables import (
    STORED_NAMES,
    read_export,
    read_feed,
    read_stored_dimension,
    read_stored_fact,
)
from martwright.sources.warehouse import Warehouse

ADDRESS_HISTORY_TABLE = "customer_address_history"
RECOVERED = "recovered_lines"
INCOMPLETE = "incomplete_lines"
ARCHIVE_CUTOFF = date(2022, 1, 1)


def sales_mart_append(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_date: date = EXTRACT_DATE,
) -> DataFrame:
    """Append the extract to a copy of the stored mart and return the inserted facts.

    Existing rows and ids never change, new dimension members are inserted before their facts, and
    the same extract is never loaded twice. The `stored_` columns hold a fact's surrogate key if the
    member existed before the load.
    """
    warehouse = Warehouse.at(spark, target)
    stored_star = Star.from_data_dir(spark, data_dir)
    if not warehouse.exists(FACT):
        stored_star.copy_to(warehouse)
    load = append_extract(warehouse, read_sales_lines(spark, data_dir), run_date)

    def existing_member_id(dimension: Dimension) -> Column:
        member_id = col(dimension.id_column)
        [max_id] = largest_ids(stored_star.dimensions[dimension], dimension.id_column)
        name = f"stored_{dimension.id_column.lower()}"
        return when(member_id <= max_id, member_id).alias(name)

    staged = warehouse.read(load.own_table(STAGING))
    return (
        warehouse.read(FACT)
        .filter(load.owns_fact())
        .join(
            staged.select(SALES_ID, "Order_Id", "Item_Id", "Cust_Id", "Zip"), SALES_ID
        )
        .select("*", *map(existing_member_id, (ITEMS, CUSTOMERS, ADDRESS)))
    )


def dim_customers_upsert(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_date: date = EXTRACT_DATE,
) -> DataFrame:
    """Upsert the extract's customers into the stored dimension and return each row's action.

    Existing members keep their surrogate keys, which facts reference. Matched members are marked
    'seen' and get a new load date, and unmatched ones are 'untouched'. New members are 'inserted'
    with ids above the current maximum.
    """
    warehouse = Warehouse.at(spark, target)
    existing = _read_current_dimension(warehouse, data_dir, CUSTOMERS)
    lines = read_sales_lines(spark, data_dir)
    upserted = materialize(members.upsert_members(existing, lines, CUSTOMERS, run_date))
    warehouse.rewrite(CUSTOMERS.table, upserted.drop("action"))
    stored_id = when(col("action") != "inserted", col(CUSTOMERS.id_column))
    return upserted.select(
        *CUSTOMERS.columns, stored_id.alias("stored_user_id"), "action"
    )


def dim_items_overwrite(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_date: date = FEED_DATE,
) -> DataFrame:
    """Overwrite item names and categories with the feed's latest (SCD Type 1) and insert new items.

    Use this to report all past sales under the current descriptions. Surrogate keys are preserved,
    and each row is marked 'updated', 'unchanged' or 'inserted'.
    """
    warehouse = Warehouse.at(spark, target)
    item_changes = to_mart_schema(read_feed(spark, data_dir)).filter(
        all_not_null(ITEMS.natural_key)
    )
    versions = item_changes.select(*ITEMS.natural_key, *CHANGE_ORDER)
    latest = get_latest_per_key(versions, [ITEMS.business_id], CHANGE_ORDER)
    existing = _read_current_dimension(warehouse, data_dir, ITEMS)
    upserted = materialize(members.apply_scd_type1(existing, latest, ITEMS, run_date))
    warehouse.rewrite(ITEMS.table, upserted.drop("action"))
    return upserted


def customer_dimension_repair(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate stored customers and return each fact with its old and new customer id.

    A customer with two ids is counted twice. The lowest id is kept, and both the dimension and the
    fact table are rewritten.
    """
    warehouse = Warehouse.at(spark, target)
    fact = (
        warehouse.read(FACT)
        if warehouse.exists(FACT)
        else read_stored_fact(spark, data_dir)
    )
    customers = _read_current_dimension(warehouse, data_dir, CUSTOMERS)
    repaired = conform.merge_duplicate_members(warehouse, fact, customers, CUSTOMERS)
    old_id = col("old_id").alias("old_user_id")
    return repaired.select(SALES_ID, old_id, CUSTOMERS.id_column, "Total", "action")


def stored_mart_repair(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_date: date = EXTRACT_DATE,
) -> DataFrame:
    """Remove duplicates left by replayed loads and add placeholder members for orphaned facts.

    Afterwards every sale appears exactly once in the report. Returns one row per table with the
    number of duplicates removed and placeholders added.
    """
    warehouse = Warehouse.at(spark, target)
    fact_exists = warehouse.exists(FACT)
    star = (
        Star.from_warehouse(warehouse)
        if fact_exists
        else Star.from_data_dir(spark, data_dir)
    )
    return repair_star(warehouse, star, run_date)


def stored_mart_archive(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: date = ARCHIVE_CUTOFF,
) -> DataFrame:
    """Move sales before `cutoff` from a copy of the stored mart into an archive star schema.

    This keeps the live mart small. Each fact ends up in exactly one location, along with all its
    dimension members. Returns the row count, distinct id count and revenue per table and location.
    """
    live = Warehouse.at(spark, target)
    if not live.exists(FACT):
        Star.from_data_dir(spark, data_dir).copy_to(live)
    marts = {
        "live": live,
        "archive": Warehouse(spark, live.location(f"archive_before_{cutoff}")),
    }
    archive_sales(live, marts["archive"], cutoff)
    id_columns = {FACT: SALES_ID, **{d.table: d.id_column for d in DIMENSIONS}}
    return union_all(
        df.agg(
            lit(STORED_NAMES[table]).alias("table_name"),
            lit(location).alias("place"),
            count("*").alias("row_count"),
            count_distinct(id_columns[table]).alias("distinct_ids"),
            sum_revenue_or_null(df).alias("sum_total"),
        )
        for location, warehouse in marts.items()
        for table, df in Star.from_warehouse(warehouse).tables.items()
    )


def null_key_recovery(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Impute the null keys that exclude sales from the fact table, using lines with the same id.

    Each null is filled with the majority value for its order, item, customer or zip. Recovered
    lines are stored separately from those that are still incomplete, ready to be appended.
    """
    warehouse = Warehouse.at(spark, target)
    with Scratch(spark) as scratch:
        filled = scratch.save(
            fill_null_keys(read_sales_lines(spark, data_dir), scratch.save)
        )
        recovered = warehouse.write(
            RECOVERED, filled.filter("recovered"), overwrite=True
        )
        incomplete = warehouse.write(
            INCOMPLETE, filled.filter("NOT recovered"), overwrite=True
        )
    return recovered.union(incomplete)


def source_sales_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store the cleaned extract, merge the change feed into it, and return the merged table.

    The latest change for an order line updates, inserts or deletes it, and the change id is
    recorded on the row. Changes with a null line key are quarantined.
    """
    warehouse = Warehouse.at(spark, target)
    if not warehouse.exists(SOURCE):
        merge.store_mergeable_source(warehouse, read_sales_lines(spark, data_dir))
    merge.merge_feed(warehouse, read_feed(spark, data_dir))
    return merge.read_merged_source(warehouse)


def monthly_summary_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store the extract's monthly summary and recompute the months affected by the feed.

    Returns line counts and revenue per month and category, before and after the refresh. This shows
    finance how late-arriving orders and corrections changed figures that were already published.
    """
    warehouse = Warehouse.at(spark, target)
    lines = read_sales_lines(spark, data_dir)
    before = materialize(summary.summarize_months(lines))
    if not warehouse.exists(summary.SUMMARY):
        summary.store_summary(warehouse, before)
    summary.refresh_summary(warehouse, lines, read_feed(spark, data_dir))
    return summary.compare_summaries(before, summary.read_summary(warehouse))


def feed_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each change in the feed, column by column, with the version that it replaces.

    This shows what the shop actually corrects and how many changes are no-ops. Returns one row per
    change, with its type and the changed columns.
    """
    return changes.audit_changes(
        read_export(spark, data_dir), read_feed(spark, data_dir)
    )


def customer_address_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store each customer's address history with validity dates (SCD Type 2).

    This supports point-in-time address lookups. Each version ends on the day the next one begins,
    and the latest version is open-ended and current.
    """
    history = changes.build_address_history(read_sales_lines(spark, data_dir))
    return Warehouse.at(spark, target).write(
        ADDRESS_HISTORY_TABLE, history, overwrite=True
    )


def address_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map addresses that differ only in case, padding or Unicode form to one canonical spelling.

    Joining to the mapping consolidates data entry variants of the same address. The most frequent
    spelling is canonical and maps to itself.
    """
    return conform.build_canonical_address_map(read_sales_lines(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids of the same person by shared email addresses and phone numbers.

    People who sign up again look like new customers. Each id is returned with the minimum id and
    the size of its cluster. Matches are transitive, with no limit on path length.
    """
    return conform.cluster_customer_identities(read_export(spark, data_dir))


def _read_current_dimension(
    warehouse: Warehouse, data_dir: str, dimension: Dimension
) -> DataFrame:
    if warehouse.exists(dimension.table):
        return warehouse.read(dimension.table)
    return read_stored_dimension(warehouse.spark, data_dir, dimension)
