"""Customer RFM (recency, frequency, monetary) and cohort retention reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, unix_date

from martwright.functions.dates import month_index, month_start
from martwright.functions.measures import money_sum, safe_divide
from martwright.functions.rows import all_not_null
from martwright.operators.ranks import get_values_at_ranks
from martwright.schema import MONEY_TOTAL
from martwright.sources.scratch import materialize


def customer_activity(lines: DataFrame) -> DataFrame:
    """Compute each customer's recency (as of the latest order date), order count and revenue."""
    customers = materialize(
        lines.filter(all_not_null(["Cust_Id", "Order_Id", "Order_Date"]))
        .groupBy("Cust_Id")
        .agg(
            F.max(unix_date("Order_Date")).alias("last_day"),
            count_distinct("Order_Id").alias("order_count"),
            money_sum("Total").alias("revenue"),
        )
    )
    latest_day = customers.agg(F.max("last_day")).first()[0] or 0
    recency = (latest_day - col("last_day")).alias("recency_days")
    return customers.select("Cust_Id", recency, "order_count", "revenue")


def rfm_scores(lines: DataFrame, levels: int = 5) -> DataFrame:
    """Score recency, frequency and spend by quantile, from 1 (worst) to `levels` (best).

    Ranking every customer is unnecessary: a value above the r-th smallest is strictly greater than
    at least r values. A few exact order statistics therefore determine all scores, and ties get
    the same score.
    """
    customers = customer_activity(lines)
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_count"),
        "monetary_score": col("revenue"),
    }
    customer_count = customers.count()
    ranks = [-(-level * customer_count // levels) for level in range(1, levels)]
    metrics_df = customers.select(
        *(m.cast(MONEY_TOTAL).alias(name) for name, m in metrics.items())
    )
    thresholds = get_values_at_ranks(metrics_df, ranks)

    def compute_score(name: str) -> Column:
        return sum(
            (
                (metrics[name] > lit(threshold)).cast("int")
                for threshold in thresholds[name]
            ),
            lit(1),
        )

    return customers.withColumns({name: compute_score(name) for name in metrics})


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month.

    Lines are first aggregated to one row per customer and month, so the number of months bounds
    the partition size of both windows.
    """
    active_months = (
        lines.filter(all_not_null(["Cust_Id", "Order_Date"]))
        .groupBy("Cust_Id", month_start("Order_Date").alias("active_month"))
        .agg(F.sum("Total").alias("Total"))
        .withColumn(
            "cohort_month", F.min("active_month").over(Window.partitionBy("Cust_Id"))
        )
    )
    months_since = month_index("active_month") - month_index("cohort_month")
    cohorts = active_months.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(count("*").alias("active_customers"), money_sum("Total").alias("revenue"))
    # The whole cohort is active in its first month, so the maximum active count is its size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", cohort_size).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        safe_divide(col("active_customers"), col("cohort_size")).alias("retention"),
        "revenue",
    )
