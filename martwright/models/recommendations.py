"""Recommend popular items from each customer's preferred categories.

An item's score is the probability that the customer's next new item is in its category, times the
item's share of that category's buyers. The first factor is the customer's category distribution,
smoothed toward the store-wide distribution.

Within a category, and across all categories a customer has not purchased from, scores follow
popularity. The top `count` items therefore lie within the first n + `count` entries of a few
popularity rankings, where n is the number of items the customer has purchased from that ranking.
Scoring only these candidates is exact, and scales with purchases rather than customers times items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    least,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from martwright.functions.text import normalize_text
from martwright.operators.frames import expand_range
from martwright.operators.lookup import join_lookup
from martwright.operators.ordering import add_sequential_ids
from martwright.sources.scratch import materialize

# Weight of the store-wide category prior, as a pseudo-count of purchases per customer.
PRIOR_PURCHASES = 2.0


def recommend_items(purchases: DataFrame, count: int = 10) -> DataFrame:
    """Return each customer's top `count` unpurchased items, ranked by `position`.

    `purchases` must have non-null Cust_Id and Item_Id columns, and a Category column.
    """
    customer_items = materialize(purchases.select("Cust_Id", "Item_Id").distinct())
    items = materialize(_compute_item_stats(purchases, customer_items))
    # Rank each item in two groups (`shelf`): its category, and a global group keyed by null.
    ranking_group = explode(array("category", lit(None))).alias("shelf")
    group_items = items.select(
        "Item_Id", "buyers", (-col("buyers")).alias("descending"), ranking_group
    )
    ranked_items = materialize(
        add_sequential_ids(group_items, ["shelf", "descending", "Item_Id"], "slot")
    )
    group_stats = ranked_items.groupBy("shelf").agg(
        F.min("slot").alias("first_slot"),
        F.max("slot").alias("last_slot"),
        F.sum("buyers").alias("shelf_buyers"),
    )
    history = join_lookup(
        customer_items, items.select("Item_Id", "category"), ["Item_Id"]
    )
    purchase_counts = materialize(
        history.select("Cust_Id", ranking_group).groupBy("Cust_Id", "shelf").count()
    )

    customer_weight = when(isnull("shelf"), 0.0).otherwise(
        col("count") / col("shelf_buyers")
    )
    weight = customer_weight + PRIOR_PURCHASES / max(customer_items.count(), 1)
    last_candidate_slot = least(
        col("first_slot") + col("count") + (count - 1), col("last_slot")
    )
    customer_groups = join_lookup(
        purchase_counts, group_stats, ["shelf"], null_safe=True
    ).withColumn("weight", weight)
    candidates = expand_range(
        customer_groups, col("first_slot"), last_candidate_slot, "slot"
    )
    candidates = materialize(candidates.select("Cust_Id", "slot", "weight"))
    by_score = Window.partitionBy("Cust_Id").orderBy(desc("score"), "Item_Id")
    return (
        join_lookup(
            candidates, ranked_items.select("slot", "Item_Id", "buyers"), ["slot"]
        )
        .groupBy("Cust_Id", "Item_Id")
        .agg(F.max(col("weight") * col("buyers")).alias("score"))
        .join(customer_items, ["Cust_Id", "Item_Id"], "anti")
        .select(
            "Cust_Id", row_number().over(by_score).alias("position"), "Item_Id", "score"
        )
        .filter(col("position") <= count)
    )


def _compute_item_stats(purchases: DataFrame, customer_items: DataFrame) -> DataFrame:
    """Compute each item's distinct buyer count and most frequent category."""
    category = coalesce(normalize_text("Category"), lit("")).alias("category")
    top_categories = (
        purchases.groupBy("Item_Id", category)
        .count()
        .groupBy("Item_Id")
        .agg(max_by("category", struct("count", "category")).alias("category"))
    )
    return (
        customer_items.groupBy("Item_Id")
        .agg(F.count("*").alias("buyers"))
        .join(top_categories, "Item_Id")
    )
