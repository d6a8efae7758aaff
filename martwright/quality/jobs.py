"""Data quality jobs for the source extract and the stored mart in a data directory.

Jobs that persist output write to `target`, by default a new directory under `spark.checkpoint.dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.sampling import stratified_sample
from martwright.plans.build import DERIVED_TABLES, STAR_TABLES, build_from_export
from martwright.plans.cleaning import drop_empty_sales, read_sales_lines
from martwright.plans.star import Star
from martwright.quality import estimates, integrity, profile, reconcile, rules
from martwright.schema import EXPORT_NAMES, MART_NAMES, REPORT, STAGING
from martwright.session import run_concurrently
from martwright.sources.tables import STORED_NAMES, read_export, read_stored_staging
from martwright.sources.warehouse import Warehouse

REJECTED_LINES = "fact_rejected_lines"
BUYER_SKETCHES = "daily_buyer_sketches"


def source_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of the cleaned source.

    Returns one row with a count per column. Nulls in dimension columns indicate how many lines will
    be excluded from the fact table.
    """
    return profile.count_nulls(read_sales_lines(spark, data_dir))


def lines_missing_order_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned sales lines with a null order id.

    These lines are excluded from the fact table and all order-level reports, so every column is
    returned for investigation.
    """
    return profile.filter_null_rows(read_sales_lines(spark, data_dir), "Order_Id")


def distinct_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct order ids in the cleaned source.

    The order dimension must contain exactly these ids, including null, as should the shop's records.
    """
    return read_sales_lines(spark, data_dir).select("Order_Id").distinct()


def distinct_states_and_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct states and months in the cleaned source, to help spot invalid values.

    Returns one row per column and value, including null. A misspelled state shows up as a separate
    group in the reports.
    """
    return profile.get_distinct_values(
        read_sales_lines(spark, data_dir), "State", "Month"
    )


def user_lookup(
    spark: SparkSession, data_dir: str, user_name: str = "bulkdesk"
) -> DataFrame:
    """Look up the customer id for a user name (by default the reseller's) in the raw extract.

    Returns no rows for an unknown name. Names are not unique, so the lowest matching id is returned.
    """
    export_df = read_export(spark, data_dir).withColumnsRenamed(MART_NAMES)
    return profile.lookup_value(export_df, "User_Name", user_name, "Cust_Id")


def column_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each cleaned column under its extract name: distinct count, range and mode.

    Use this as a first check on a new extract to spot out-of-range and placeholder values. All
    counts are exact and ignore nulls.
    """
    return profile.profile_columns(
        read_sales_lines(spark, data_dir).withColumnsRenamed(EXPORT_NAMES)
    )


def fact_rejected_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the lines rejected from the fact table because of null keys.

    Each row lists its null dimension columns. The rejected lines and the sales report together
    account for every row in the cleaned source.
    """
    rejected_df = rules.find_rejected_lines(read_sales_lines(spark, data_dir))
    return Warehouse.at(spark, target).write(REJECTED_LINES, rejected_df)


def business_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the order, item, customer and zip business keys that map to multiple dimension members.

    These conflicts inflate order, item and customer counts taken from the dimensions. Each key is
    returned with its member count, its line count and the line count of its most frequent member.
    """
    return rules.find_business_key_conflicts(read_sales_lines(spark, data_dir))


def measure_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines with inconsistent amounts or calendar columns.

    There is one rule each for value, discount, total, year and month. An incorrect quantity
    correction would make nearly all lines fail the value rule.
    """
    return rules.evaluate_measure_rules(read_sales_lines(spark, data_dir))


def repeated_line_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate lines in the source and the revenue they add.

    Loads do not deduplicate, since identical lines may be legitimate. Returns one row per duplicate
    group, showing the revenue impact if they are not.
    """
    return rules.find_duplicate_lines(read_sales_lines(spark, data_dir))


def item_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the lines whose price differs from the item's median by more than a factor of ten.

    These are mostly misplaced decimal points and zero prices, which distort revenue. Items without
    a positive median are skipped.
    """
    return rules.find_price_outliers(read_sales_lines(spark, data_dir))


def source_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the control totals of the cleaned source, which the mart must match.

    Covers the row count, three sums, and counts by year, state and gender, with one row per check
    and group.
    """
    return reconcile.compute_control_totals(read_sales_lines(spark, data_dir))


def stored_mart_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the control totals of the stored mart.

    These are the same metrics as `source_control_totals`, computed through dimension joins, so a
    mart can be validated when its extract is no longer available.
    """
    return reconcile.control_totals_of_star(Star.from_data_dir(spark, data_dir))


def source_target_reconciliation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the mart and reconcile its control totals against the source to detect data loss.

    Returns one row per check and group, with both values and their difference. Failures are
    reported, not raised; see `fact_rejected_lines` for the lines that caused them.
    """
    mart = build_from_export(spark, data_dir, DERIVED_TABLES, target)
    source_df = read_sales_lines(spark, data_dir)
    return reconcile.reconcile(source_df, Star.from_warehouse(mart), mart.read(REPORT))


def source_report_row_check(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the mart and return the rows whose occurrence counts differ between report and source.

    Totals can hide errors that cancel out. This compares all 25 columns of every line, in both
    directions.
    """
    mart = build_from_export(spark, data_dir, DERIVED_TABLES, target)
    return reconcile.compare_rows(read_sales_lines(spark, data_dir), mart.read(REPORT))


def top_sales_check(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the mart and compare its ten largest sales with the source's.

    Missing or mismatched lines have the most impact among the largest sales. Rows from each side
    are ranked and flagged if they match the other side.
    """
    mart = build_from_export(spark, data_dir, STAR_TABLES, target)
    return reconcile.compare_top_sales(
        read_sales_lines(spark, data_dir), Star.from_warehouse(mart)
    )


def fact_column_check(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the mart and compare each denormalized fact with its staging row, column by column.

    Control totals can still match when a fact references the wrong member. Returns one row per mart
    column, with counts of the facts compared and of those that differ or have no match.
    """
    mart = build_from_export(spark, data_dir, STAR_TABLES, target)
    return reconcile.compare_columns(mart.read(STAGING), Star.from_warehouse(mart))


def stored_fact_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored fact with the staging row it was built from, column by column.

    This audits previous loads against their persisted staging table. A fact with a missing
    dimension member or staging row counts as a mismatch.
    """
    star = Star.from_data_dir(spark, data_dir)
    return reconcile.compare_columns(read_stored_staging(spark, data_dir), star)


def random_record_check(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    percent: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Build the mart and check a random source sample, stratified by category, against its report.

    The audit sample covers even the smallest category, and each line has a `found` flag. Sampling
    is deterministic for a given seed.
    """
    source_df = read_sales_lines(spark, data_dir)
    mart, sample_df = run_concurrently(
        spark,
        [
            lambda: build_from_export(spark, data_dir, DERIVED_TABLES, target),
            lambda: stratified_sample(source_df, "Category", percent, seed),
        ],
    )
    return reconcile.find_in_report(sample_df, mart.read(REPORT))


def dimension_lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the extract's matched and unmatched lines for each stored dimension.

    Run this before an append. An unusually high number of new members indicates a key format change
    rather than business growth.
    """
    stored_dimensions = Star.from_data_dir(spark, data_dir).dimensions
    coverage_df = reconcile.compute_lookup_coverage(
        read_sales_lines(spark, data_dir), stored_dimensions
    )
    return coverage_df.replace(STORED_NAMES, subset="dimension")


def dimension_duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate natural keys in the stored dimensions.

    A lookup on a duplicate key would fan out the fact rows. Returns one row per duplicate key, with
    its row count and id range; an empty result means the check passed.
    """
    duplicates_df = integrity.duplicate_members(
        Star.from_data_dir(spark, data_dir).dimensions
    )
    return duplicates_df.replace(STORED_NAMES, subset="dimension")


def order_date_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the conflicting order dates that stored facts join to by purchase id.

    Returns one row, which passes if the count is 0. A higher count means that a purchase id was
    assigned twice, so its sales appear on two dates.
    """
    return integrity.order_date_mismatches(Star.from_data_dir(spark, data_dir))


def fact_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored mart's referential integrity by counting orphaned facts and unused members.

    Returns one row per dimension. Joins drop orphaned facts, so they fail the check and their
    revenue is reported. Unused members do not fail the check.
    """
    summary_df = integrity.broken_links(Star.from_data_dir(spark, data_dir))
    return summary_df.replace(STORED_NAMES, subset="dimension")


def surrogate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each stored table's surrogate keys start at 1 and have no duplicates or gaps.

    Duplicates indicate a replayed load, and gaps indicate lost or deleted rows. Returns one row per
    table, with both counts and the longest gap.
    """
    audit_df = integrity.audit_surrogate_ids(Star.from_data_dir(spark, data_dir))
    return audit_df.replace(STORED_NAMES, subset="table_name")


def approx_dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each dimension before building it.

    One scan shows which dimensions are small enough to broadcast. The standard error is below 1%.
    """
    return estimates.estimate_dimension_sizes(read_sales_lines(spark, data_dir))


def approx_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five percentiles of the line totals in each category.

    This shows typical and extreme sales without a sort. Each estimate is an observed total, with a
    rank error within 0.1%.
    """
    return estimates.estimate_total_quantiles(read_sales_lines(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers, items, zip codes and dates that each account for at least 1% of lines.

    These hot keys would cause skew in an unsalted join or window. Values just below 1% may also be
    included.
    """
    sales_df = drop_empty_sales(read_export(spark, data_dir))
    return estimates.find_hot_values(
        sales_df, ["cust_id", "item_id", "zip", "order_date"]
    )


def approx_buyer_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write daily buyer sketches and use them to estimate distinct buyers per region and period.

    Distinct counts are not additive, but sketches are mergeable, so monthly, yearly and all-time
    estimates do not require rescanning the sales data.
    """
    sketches_df = estimates.daily_buyer_sketches(read_sales_lines(spark, data_dir))
    return estimates.estimate_buyers_per_period(
        Warehouse.at(spark, target).write(BUYER_SKETCHES, sketches_df)
    )
