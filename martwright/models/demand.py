"""Forecast daily demand per category as a recent level times store-wide weekly seasonality.

Promotions and bulk orders cause spikes that do not predict later demand. To be robust to these
outliers, seasonality is a median over weeks and the level is a trimmed mean over days. The full
history before the forecast is used, with exponentially decaying weights for the level.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    median,
    pmod,
    sequence,
    struct,
    try_divide,
    try_element_at,
)

from martwright.functions.measures import whole_sum
from martwright.functions.rows import all_not_null
from martwright.operators.frames import union_all
from martwright.sources.scratch import materialize

MIN_HISTORY_DAYS = 28
HALF_LIFE_DAYS = 21
TRIM_FRACTION = 0.25


def forecast_demand(
    lines: DataFrame,
    start_date: date,
    horizon_days: int = 28,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast each category's daily units from `start_date`, using all earlier history.

    Returns `forecast_units`, `actual_units` and a seasonal naive baseline: the units on the same
    weekday of the last observed week. Categories with too few days of sales are excluded.
    """
    day, units = col("day"), col("units")
    daily_sales = materialize(
        lines.filter(all_not_null(["Category", "Order_Date"]))
        .groupBy("Category", datediff("Order_Date", lit(start_date)).alias("day"))
        .agg(whole_sum("Qty_Ordered").alias("units"))
    )
    # Safe to broadcast: the seasonality table has one row per weekday.
    seasonality = broadcast(_compute_weekly_seasonality(daily_sales))

    def add_weekday_share(df: DataFrame) -> DataFrame:
        joined = df.withColumn("weekday", pmod(day, lit(7))).join(
            seasonality, "weekday", "left"
        )
        return joined.fillna(1 / 7, "share")

    def get_units_sold(offset: Column) -> Column:
        return coalesce(try_element_at("sold", offset), lit(0))

    evaluation_sales = daily_sales.filter(day.between(-7, horizon_days - 1)).groupBy(
        "Category"
    )
    actuals = evaluation_sales.agg(
        map_from_entries(collect_list(struct(day, units))).alias("sold")
    )
    levels = _estimate_weekly_levels(
        add_weekday_share(daily_sales.filter(day < 0)), half_life_days
    )
    day_offset = explode(sequence(lit(0), lit(horizon_days - 1)))
    return add_weekday_share(
        levels.join(actuals, "Category", "left").withColumn("day", day_offset)
    ).select(
        "Category",
        date_add(lit(start_date), day).alias("forecast_date"),
        get_units_sold(day).alias("actual_units"),
        get_units_sold(col("weekday") - 7).alias("baseline_units"),
        greatest(col("level") * col("share"), lit(0.0)).alias("forecast_units"),
    )


def _compute_weekly_seasonality(daily_sales: DataFrame) -> DataFrame:
    """Compute each weekday's median `share` of weekly units across all categories."""
    day = col("day")
    week_total = F.sum("units").over(Window.partitionBy(floor(day / 7)))
    return (
        daily_sales.filter(day < 0)
        .groupBy(day)
        .agg(greatest(F.sum("units"), lit(0)).alias("units"))
        .withColumn("share", try_divide("units", week_total))
        .groupBy(pmod(day, lit(7)).alias("weekday"))
        .agg(median("share").alias("share"))
    )


def _estimate_weekly_levels(history: DataFrame, half_life_days: float) -> DataFrame:
    """Estimate weekly units per category as a weighted, trimmed mean of deseasonalized sales."""
    decay = lit(0.5 ** (1 / half_life_days))
    weight = col("weight")
    implied_weekly_units = col("implied")
    weighted = history.withColumn("weight", F.pow(decay, -1 - col("day")))
    # Represent all zero-sales days since a category's first sale as one row with their total weight.
    all_days_weight = (1 - F.pow(decay, -F.min("day"))) / (1 - decay)
    zero_sales_days = weighted.groupBy("Category").agg(
        greatest(all_days_weight - F.sum(weight), lit(0.0)).alias("weight"),
        lit(0.0).alias("implied"),
        count("*").alias("history_days"),
    )
    sales_days = weighted.select(
        "Category", weight, try_divide("units", "share").alias("implied")
    )
    by_category = Window.partitionBy("Category")
    cumulative_weight = F.sum(weight).over(
        by_category.orderBy(implied_weekly_units).rowsBetween(
            Window.unboundedPreceding, 0
        )
    )
    total_weight = F.sum(weight).over(by_category)
    upper = least(cumulative_weight, (1 - TRIM_FRACTION) * total_weight)
    lower = greatest(cumulative_weight - weight, TRIM_FRACTION * total_weight)
    level = try_divide(F.sum(col("kept") * implied_weekly_units), F.sum("kept"))
    return (
        union_all([zero_sales_days, sales_days.dropna()])
        .withColumn("kept", greatest(upper - lower, lit(0.0)))
        .groupBy("Category")
        .agg(level.alias("level"), F.max("history_days").alias("history_days"))
        .filter(col("history_days") >= MIN_HISTORY_DAYS)
    )
