"""Business rule validation for cleaned sales lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    month,
    struct,
    when,
    year,
)

from martwright.functions.measures import money_sum
from martwright.functions.rows import concat_matching_names, all_not_null
from martwright.operators.frames import union_all
from martwright.operators.lookup import join_lookup
from martwright.operators.ranks import compute_lower_medians
from martwright.plans.cleaning import has_all_keys
from martwright.schema import (
    DIMENSION_COLUMNS,
    DIMENSIONS,
    MART_COLUMNS,
    MONEY_TOTAL,
    Dimension,
)


def find_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return lines excluded from the fact table, listing their null keys in `null_columns`."""
    null_columns = concat_matching_names(
        {column: isnull(column) for column in DIMENSION_COLUMNS}
    )
    return lines.filter(~has_all_keys()).withColumn("null_columns", null_columns)


def find_business_key_conflicts(lines: DataFrame) -> DataFrame:
    """Find orders, items, customers and ZIP codes that map to multiple dimension members."""

    def find_conflicts(dimension: Dimension) -> DataFrame:
        lines_with_id = lines.filter(isnotnull(dimension.business_id))
        members = lines_with_id.groupBy(*dimension.natural_key).count()
        counts_by_id = members.groupBy(dimension.business_id).agg(
            lit(dimension.name).alias("dimension"),
            col(dimension.business_id).cast("string").alias("business_id"),
            count("*").alias("member_count"),
            F.sum("count").alias("line_count"),
            F.max("count").alias("top_member_lines"),
        )
        return counts_by_id.filter(col("member_count") > 1).drop(dimension.business_id)

    return union_all(find_conflicts(d) for d in DIMENSIONS if len(d.natural_key) > 1)


def evaluate_measure_rules(lines: DataFrame) -> DataFrame:
    """Count passed, failed and skipped (null input) lines for each rule in a single scan."""
    value = col("Value")
    discount = col("Discount_Amount")
    rules = {
        "value": value == col("Price") * col("Qty_Ordered"),
        # Allow a one-cent tolerance. Compare in cents to avoid division and keep the result exact.
        "discount": F.abs(discount * 100 - value * col("Discount_Percent")) <= 1,
        "total": col("Total") == value - discount,
        "year": col("Year") == year("Order_Date"),
        "month": col("Month") == month("Order_Date"),
    }

    def build_rule_result(name: str, condition: Column) -> Column:
        return struct(
            lit(name).alias("rule_name"),
            count_if(condition).alias("passed_lines"),
            count_if(~condition).alias("failed_lines"),
            count_if(isnull(condition)).alias("skipped_lines"),
            money_sum(when(~condition, col("Total"))).alias("failed_total"),
        )

    rule_results = array(*(build_rule_result(*rule) for rule in rules.items()))
    return lines.agg(rule_results.alias("rules")).select(inline("rules"))


def find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return one row per group of identical lines, with the excess revenue from duplicates."""
    line_counts = lines.groupBy(*MART_COLUMNS).agg(count("*").alias("copies"))
    excess = (col("Total") * (col("copies") - 1)).cast(MONEY_TOTAL)
    return line_counts.filter(col("copies") > 1).select(
        "Order_Id", "Item_Id", "Status", "Total", "copies", excess.alias("excess_total")
    )


def find_price_outliers(lines: DataFrame, factor: int = 10) -> DataFrame:
    """Find lines priced more than `factor` times above or below the item's exact median price."""
    priced_lines = lines.filter(all_not_null(["Item_Id", "Price"]))
    price = col("Price")
    median = col("median_price")
    medians = compute_lower_medians(priced_lines, "Item_Id", "Price").withColumnRenamed(
        "median", "median_price"
    )
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    sales = priced_lines.select("Order_Id", "Order_Date", "Item_Id", "Price")
    return (
        join_lookup(sales, medians.filter(median > 0), ["Item_Id"])
        .withColumn("direction", direction)
        .filter(isnotnull("direction"))
    )
