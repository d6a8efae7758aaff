"""Aggregates over sales measures. Sums ignore nulls and return 0 for empty or all-null input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_divide

from martwright.schema import MONEY_TOTAL


def money_sum(amount: Column | str) -> Column:
    """Return an exact decimal sum that is independent of aggregation order."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def whole_sum(quantity: Column | str) -> Column:
    """Sum a quantity or count as bigint."""
    return coalesce(F.sum(quantity), lit(0)).cast("bigint")


def sum_revenue_or_null(table: DataFrame) -> Column:
    """Sum the table's `Total` column, or return null if the column is missing."""
    return (
        money_sum("Total") if "Total" in table.columns else lit(None).cast(MONEY_TOTAL)
    )


def sales_aggregates() -> list[Column]:
    """Return the `units`, `gross_value`, `discount` and `revenue` aggregates for sales lines."""
    return [
        whole_sum("Qty_Ordered").alias("units"),
        money_sum("Value").alias("gross_value"),
        money_sum("Discount_Amount").alias("discount"),
        money_sum("Total").alias("revenue"),
    ]


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is 0.

    Both operands are cast first, because dividing wide decimals keeps only six decimal places.
    """
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, truncating toward zero. Exact over the full bigint range."""
    return call_function("div", dividend, lit(divisor))
