"""Model jobs that run on the extract in a data directory. Predictions are out of sample."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from martwright.functions.rows import all_not_null
from martwright.models.cancellation import predict_cancellations
from martwright.models.categories import build_labeled_items, predict_categories
from martwright.models.demand import forecast_demand
from martwright.models.recommendations import recommend_items
from martwright.models.segments import segment_customers
from martwright.plans.cleaning import read_sales_lines
from martwright.reports.customers import customer_activity
from martwright.sources.scratch import materialize
from martwright.sources.tables import read_export

# Default cutoffs hold out the extract's last quarter or last four weeks for model evaluation.
LAST_QUARTER = date(2024, 10, 1)
LAST_FOUR_WEEKS = date(2024, 12, 4)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend.

    Unlike fixed scores, the segments are learned from the data. Returns one row per customer;
    segment ids are unordered.
    """
    return segment_customers(customer_activity(read_sales_lines(spark, data_dir)))


def order_cancellation_model(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_QUARTER
) -> DataFrame:
    """Train on orders before the cutoff and predict cancellation probability for the rest.

    High-risk orders can then be confirmed before shipping. Each scored order includes its actual
    outcome for evaluation; the model never sees it.
    """
    return predict_cancellations(read_export(spark, data_dir), cutoff)


def item_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_QUARTER
) -> DataFrame:
    """Recommend ten new items to each customer, based on purchases before the cutoff.

    Recommendations are popular items in the customer's preferred categories, ranked by score.
    Purchases on or after the cutoff are held out to measure the hit rate.
    """
    purchases = read_sales_lines(spark, data_dir).filter(
        (col("Qty_Ordered") > 0) & all_not_null(["Cust_Id", "Item_Id"])
    )
    return recommend_items(purchases.filter(col("Order_Date") < lit(cutoff)))


def item_category_model(
    spark: SparkSession, data_dir: str, hold_out_every: int = 5
) -> DataFrame:
    """Predict categories for unlabeled items, and for held-out items to measure accuracy.

    A missing category excludes an item's sales from the fact table. Predictions use only the
    tokens in the item name.
    """
    examples = materialize(build_labeled_items(read_export(spark, data_dir)))
    is_train = isnotnull("label") & (col("Item_Id") % hold_out_every != 0)
    return predict_categories(examples.filter(is_train), examples.filter(~is_train))


def category_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_FOUR_WEEKS
) -> DataFrame:
    """Forecast each category's daily units for four weeks from the cutoff, alongside actuals.

    Intended for inventory planning. Each row also includes a seasonal naive baseline: the units
    sold on the same weekday of the last observed week.
    """
    return forecast_demand(read_sales_lines(spark, data_dir), cutoff)
