"""Revenue reports over a star schema, using inner joins in which each match counts as a line.

Window functions run over daily or monthly aggregates, so the date range bounds partition size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    count_distinct,
    desc,
    grouping_id,
    isnotnull,
    lit,
    row_number,
    unix_date,
    when,
    year,
)

from martwright.functions.dates import month_index, month_start
from martwright.functions.measures import (
    money_sum,
    safe_divide,
    sales_aggregates,
    whole_sum,
)
from martwright.operators.ordering import with_running_totals
from martwright.plans.star import Star
from martwright.schema import MONEY_TOTAL
from martwright.sources.scratch import materialize

_GEOGRAPHY = ("Region", "State", "County", "City")
_OLDEST_PLAUSIBLE_AGE = 119


def monthly_revenue_by_category(star: Star) -> DataFrame:
    """Aggregate sales by month and category, with revenue from 1 and 12 calendar months earlier."""
    totals = [
        F.count("*").alias("line_count"),
        *(
            F.sum(measure).alias(measure)
            for measure in ("Qty_Ordered", "Total", "Discount_Amount")
        ),
    ]
    monthly_df = (
        star.purchases("Category", "Order_Id", "Order_Date", totals=totals)
        .filter(isnotnull("Order_Date"))
        .groupBy(month_start("Order_Date").alias("order_month"), "Category")
        .agg(
            F.sum("line_count").alias("line_count"),
            count_distinct("Order_Id").alias("order_count"),
            whole_sum("Qty_Ordered").alias("units"),
            money_sum("Total").alias("revenue"),
            money_sum("Discount_Amount").alias("discount"),
        )
    )
    month_window = Window.partitionBy("Category").orderBy(month_index("order_month"))

    def lag_revenue(months: int) -> Column:
        return F.max("revenue").over(month_window.rangeBetween(-months, -months))

    lag_columns = {
        "previous_month_revenue": lag_revenue(1),
        "year_ago_revenue": lag_revenue(12),
    }
    return monthly_df.withColumns(lag_columns)


def geography_rollup(star: Star) -> DataFrame:
    """Roll up line count, distinct buyers and revenue from city (`depth` 4) to grand total (0)."""
    # Pre-aggregate by buyer and location, because the rollup expands each input row into five.
    buyer_totals_df = star.fact.groupBy("Region_Id", "Add_Id", "User_Id").agg(
        F.count("*").alias("line_count"), F.sum("Total").alias("Total")
    )
    rollup_df = (
        star.with_fact(buyer_totals_df)
        .lines(*_GEOGRAPHY)
        .rollup(*_GEOGRAPHY)
        .agg(
            (len(_GEOGRAPHY) - bit_count(grouping_id())).alias("depth"),
            F.sum("line_count").alias("line_count"),
            count_distinct("User_Id").alias("buyer_count"),
            money_sum("Total").alias("revenue"),
        )
    )
    return rollup_df.select(
        "depth", *_GEOGRAPHY, "line_count", "buyer_count", "revenue"
    )


def demographic_cube(star: Star) -> DataFrame:
    """Aggregate sales over every grouping set of gender, age band and category.

    `summed_over` is a bitmask of the rolled-up columns: 4 = gender, 2 = age band, 1 = category.
    """
    age = col("Age")
    band = when(age.between(0, _OLDEST_PLAUSIBLE_AGE), age - age % 10)
    cube_keys = ("Gender", "age_band", "Category")
    # Pre-aggregate at the finest grain, because the cube expands each input row into eight.
    agg_df = (
        star.lines("Gender", "Category")
        .withColumn("age_band", band)
        .groupBy(*cube_keys)
        .agg(
            F.count("*").alias("line_count"),
            F.sum("Qty_Ordered").alias("units"),
            F.sum("Total").alias("revenue"),
        )
    )
    cube_df = agg_df.cube(*cube_keys).agg(
        grouping_id().cast("int").alias("summed_over"),
        F.sum("line_count").alias("line_count"),
        whole_sum("units").alias("units"),
        money_sum("revenue").alias("revenue"),
    )
    return cube_df.select("summed_over", *cube_keys, "line_count", "units", "revenue")


def top_items_by_region(star: Star, count: int = 10) -> DataFrame:
    """Return each region's top items by revenue across item versions, breaking ties by lowest ID.

    Spark also applies the rank limit before the shuffle, capping tasks at `count` rows per region.
    """
    rank_window = Window.partitionBy("Region").orderBy(desc("revenue"), "Item_Id")
    return (
        star.lines("Region", "Item_Id")
        .filter(isnotnull("Item_Id"))
        .groupBy("Region", "Item_Id")
        .agg(
            money_sum("Total").alias("revenue"), whole_sum("Qty_Ordered").alias("units")
        )
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= count)
        .select("Region", "position", "Item_Id", "revenue", "units")
    )


def discount_bands(star: Star) -> DataFrame:
    """Aggregate sales and discounts by category and 10-percentage-point discount band."""
    upper_bound = (ceil(col("Discount_Percent") / 10) * 10).cast("int")
    grouped = star.lines("Category").groupBy("Category", upper_bound.alias("band_top"))
    effective_rate = safe_divide(col("discount"), col("gross_value"))
    return grouped.agg(
        F.count("*").alias("line_count"), *sales_aggregates()
    ).withColumn("effective_rate", effective_rate)


def daily_trend(star: Star) -> DataFrame:
    """Return daily revenue by region with rolling 7- and 28-calendar-day and YTD totals."""
    daily_df = (
        star.purchases("Region", "Order_Date", totals=[F.sum("Total").alias("Total")])
        .filter(isnotnull("Order_Date"))
        .groupBy("Region", "Order_Date")
        .agg(money_sum("Total").alias("revenue"))
    )
    day_window = Window.partitionBy("Region").orderBy(unix_date("Order_Date"))
    windows = {
        "revenue_7_days": day_window.rangeBetween(-6, 0),
        "revenue_28_days": day_window.rangeBetween(-27, 0),
        "revenue_year_to_date": day_window.partitionBy("Region", year("Order_Date")),
    }
    return daily_df.withColumns(
        {
            name: F.sum("revenue").over(window).cast(MONEY_TOTAL)
            for name, window in windows.items()
        }
    )


def item_pareto(
    star: Star, class_a_percent: int = 80, class_b_percent: int = 95
) -> DataFrame:
    """Rank items with positive revenue and assign ABC classes by the preceding cumulative share."""
    revenue = col("revenue")
    item_revenue_df = materialize(
        star.lines("Item_Id")
        .filter(isnotnull("Item_Id"))
        .groupBy("Item_Id")
        .agg(money_sum("Total").alias("revenue"))
        .filter(revenue > 0)
    )
    total_revenue = lit(item_revenue_df.agg(money_sum(revenue)).first()[0])
    ranked_df = with_running_totals(
        item_revenue_df.withColumn("descending", -revenue),
        ["descending", "Item_Id"],
        {"position": lit(1), "so_far": revenue},
    )
    preceding_revenue = (col("so_far") - revenue).cast(MONEY_TOTAL)
    abc_class = (
        when(preceding_revenue * 100 < total_revenue * class_a_percent, "A")
        .when(preceding_revenue * 100 < total_revenue * class_b_percent, "B")
        .otherwise("C")
    )
    share = safe_divide(col("so_far"), total_revenue).alias("cumulative_share")
    return ranked_df.select(
        "Item_Id", "revenue", "position", share, abc_class.alias("abc_class")
    )
