"""Reporting jobs over a data directory's stored mart and source extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.cleaning import has_all_keys, read_sales_lines
from martwright.plans.star import Star
from martwright.reports import customers, orders, revenue
from martwright.reports.export import REPORT_EXPORT, export_report
from martwright.sources.warehouse import Warehouse

ORDER_TOTALS = "order_totals"


def monthly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sales per category with month-over-month and year-over-year comparisons.

    The two comparisons separate growth from seasonality. They are null when the category had no
    sales in the comparison month.
    """
    return revenue.monthly_revenue_by_category(Star.from_data_dir(spark, data_dir))


def geography_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales by region, state, county and city, with subtotals at every level.

    `depth` ranges from 0 (grand total) to 4 (city) and distinguishes subtotals from nulls in the
    data. Distinct buyer counts are not additive, so they are recomputed at each level.
    """
    return revenue.geography_rollup(Star.from_data_dir(spark, data_dir))


def demographic_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales by gender, age band and category, with all subtotals.

    Every slice is precomputed. `summed_over` identifies the columns rolled up in each row; invalid
    ages have a null band.
    """
    return revenue.demographic_cube(Star.from_data_dir(spark, data_dir))


def top_items_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each region's ten best-selling items by revenue.

    Supports regional inventory planning. Each item's sales are aggregated across all of its
    historical names.
    """
    return revenue.top_items_by_region(Star.from_data_dir(spark, data_dir))


def discount_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales and discount cost by category and discount band.

    Bands are ten percentage points wide and labeled by their upper bound. The effective rate is
    the actual discount amount as a share of gross value.
    """
    return revenue.discount_bands(Star.from_data_dir(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue per region with trailing and year-to-date totals.

    Rolling totals over 7 and 28 calendar days smooth out day-of-week and promotion effects. Days
    without sales have no row but count toward the window.
    """
    return revenue.daily_trend(Star.from_data_dir(spark, data_dir))


def item_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all items by revenue and classify them as A, B or C by cumulative share.

    Shows how concentrated revenue is. Class A covers the first 80% of revenue and B the next 15%;
    items with no revenue are excluded.
    """
    return revenue.item_pareto(Star.from_data_dir(spark, data_dir))


def order_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down revenue by line status for each month and category.

    Booked revenue overstates earned revenue. `lost_share` is the fraction of lines canceled or
    refunded; status matching ignores case and surrounding whitespace.
    """
    return orders.status_mix(read_sales_lines(spark, data_dir))


def order_totals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a summary table with one row per order.

    Basket size and order value queries can then avoid scanning the sales lines. Each row has the
    order's date, customer, counts and sums.
    """
    totals = orders.totals_per_order(read_sales_lines(spark, data_dir))
    return Warehouse.at(spark, target).write(ORDER_TOTALS, totals)


def item_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of items that are bought together, with confidence and lift.

    A pair must appear in at least three orders. Lift above 1 means the items co-occur more often
    than expected by chance, making them candidates for cross-selling.
    """
    return orders.item_affinity(read_sales_lines(spark, data_dir))


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of two or more items ordered together.

    These are candidates for bundles and promotions. An itemset must appear in at least five orders
    and have a support of at least 1 in 2,000 orders.
    """
    return orders.item_bundles(read_sales_lines(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and spend.

    The scores identify segments such as lapsed high-value customers. Each score is the customer's
    quintile, and ties get the same score.
    """
    return customers.rfm_scores(read_sales_lines(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly retention for customer cohorts defined by first purchase month.

    Shows how retention compares between newer and older cohorts. Returns one row per cohort and
    month offset, with its share of active customers and its revenue.
    """
    return customers.cohort_retention(read_sales_lines(spark, data_dir))


def report_folder_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the sales report as CSV partitioned by month and return per-partition control totals.

    The files are for consumers without Spark and overwrite the previous export. The job fails
    unless the data read back matches the report exactly.
    """
    report = read_sales_lines(spark, data_dir).filter(has_all_keys())
    return export_report(report, Warehouse.at(spark, target).location(REPORT_EXPORT))
