"""Order reports: totals, status breakdown and market basket analysis."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    size,
    when,
)

from martwright.functions.dates import month_start
from martwright.functions.measures import money_sum, safe_divide, sales_aggregates
from martwright.functions.rows import all_not_null
from martwright.functions.text import normalize_text
from martwright.operators.baskets import find_frequent_pairs, find_frequent_itemsets
from martwright.operators.lookup import Lookup, join_lookups
from martwright.sources.scratch import Scratch, materialize

_REPORTED_STATUSES = ("complete", "shipped", "canceled", "refunded")
_LOST_STATUSES = ("canceled", "refunded")


def totals_per_order(lines: DataFrame) -> DataFrame:
    """Aggregate lines by order, using the earliest date and lowest customer id on conflict."""
    by_order = lines.filter(isnotnull("Order_Id")).groupBy("Order_Id")
    totals = by_order.agg(
        F.min("Order_Date").alias("Order_Date"),
        F.min("Cust_Id").alias("Cust_Id"),
        count("*").alias("line_count"),
        *sales_aggregates(),
    )
    # Spark expands each row once per distinct count. A separate aggregation keeps the rows narrow.
    distinct_counts = by_order.agg(
        count_distinct("Item_Id").alias("item_count"),
        count_distinct("Status").alias("status_count"),
    )
    count_cols = ["line_count", "item_count", "status_count"]
    sum_cols = ["units", "gross_value", "discount", "revenue"]
    joined = totals.join(distinct_counts, "Order_Id")
    return joined.select("Order_Id", "Order_Date", "Cust_Id", *count_cols, *sum_cols)


def status_mix(lines: DataFrame) -> DataFrame:
    """Compute revenue by status and the canceled or refunded line share per month and category."""
    status = col("folded_status")
    status_group = when(status.isin(*_REPORTED_STATUSES), status).otherwise("other")
    revenue_aggs = [
        money_sum(when(col("outcome") == name, col("Total"))).alias(f"{name}_total")
        for name in (*_REPORTED_STATUSES, "other")
    ]
    lost_count = count_if(col("outcome").isin(*_LOST_STATUSES))
    return (
        lines.withColumn("folded_status", normalize_text("Status"))
        .withColumn("outcome", status_group)
        .groupBy(month_start("Order_Date").alias("order_month"), "Category")
        .agg(
            count("*").alias("line_count"),
            *revenue_aggs,
            safe_divide(lost_count, count("*")).alias("lost_share"),
        )
    )


def item_affinity(lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Find item pairs that appear in at least `min_orders` orders, with confidence and lift."""
    with Scratch(lines.sparkSession) as scratch:
        basket_items, total_orders = _baskets(lines, scratch)
        item_counts = materialize(basket_items.groupBy("item").count())
        pairs = find_frequent_pairs(basket_items, min_orders).withColumnRenamed(
            "baskets", "pair_orders"
        )
    lookups = [
        Lookup(item_counts.toDF(f"item_{side}", f"orders_{side}"), [f"item_{side}"])
        for side in "ab"
    ]
    pair_orders = col("pair_orders")
    orders_a = col("orders_a")
    orders_b = col("orders_b")
    return join_lookups(pairs, lookups).withColumns(
        {
            "confidence_a_to_b": pair_orders / orders_a,
            "confidence_b_to_a": pair_orders / orders_b,
            "lift": pair_orders.cast("double")
            * total_orders
            / (orders_a.cast("double") * orders_b),
        }
    )


def item_bundles(
    lines: DataFrame, min_orders: int = 5, min_support: Fraction = Fraction(1, 2000)
) -> DataFrame:
    """Find all itemsets of two or more items that meet both `min_orders` and `min_support`."""
    with Scratch(lines.sparkSession) as scratch:
        basket_items, total_orders = _baskets(lines, scratch)
        itemsets = find_frequent_itemsets(
            basket_items, max(min_orders, math.ceil(min_support * total_orders))
        )
    return itemsets.select(
        array_join(col("items").cast("array<string>"), ",").alias("item_ids"),
        size("items").alias("set_size"),
        col("baskets").alias("order_count"),
        safe_divide(col("baskets"), lit(total_orders)).alias("support"),
    )


def _baskets(lines: DataFrame, scratch: Scratch) -> tuple[DataFrame, int]:
    """Return the distinct (basket, item) rows and the number of orders with at least one item."""
    order_items = lines.filter(all_not_null(["Order_Id", "Item_Id"])).select(
        "Order_Id", "Item_Id"
    )
    basket_items = scratch.save(order_items.toDF("basket", "item").distinct())
    return basket_items, basket_items.select("basket").distinct().count()
