"""Change tracking: change feed auditing and customer address history."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    col,
    equal_null,
    isnotnull,
    isnull,
    lag,
    lead,
    min_by,
    row_number,
    struct,
    when,
)

from martwright.functions.rows import concat_matching_names, all_not_null
from martwright.operators.lookup import join_lookup, prefilter
from martwright.operators.ordering import distinct_with_lag
from martwright.schema import ADDRESS, CHANGE_ORDER, EXPORT_NAMES, LINE_KEY, MART_NAMES
from martwright.sources.scratch import materialize

_RAW_LINE_KEY = [EXPORT_NAMES[column] for column in LINE_KEY]
# Sets of compared columns are encoded as bitmasks, with one bit per column.
_COLUMN_BITS = {column: 1 << index for index, column in enumerate(MART_NAMES)}


def audit_changes(export: DataFrame, feed: DataFrame) -> DataFrame:
    """Classify each change as 'insert', 'update' or 'no_change', and list the changed columns.

    Each change is compared with the previous change for its line key or, if it is the first, with
    all extract rows for that key. A column counts as changed if none of those rows has the same
    value. The comparison uses raw rows.
    """
    changes = feed.filter(all_not_null(_RAW_LINE_KEY)).select(
        *CHANGE_ORDER, *_COLUMN_BITS
    )
    version = struct(*_COLUMN_BITS)
    with_previous = distinct_with_lag(
        changes, [*_RAW_LINE_KEY, *CHANGE_ORDER], version, "previous"
    )
    is_same_line = struct(*_RAW_LINE_KEY) == struct(
        *(f"previous.{c}" for c in _RAW_LINE_KEY)
    )
    compared = materialize(
        with_previous.select(
            "change_id",
            *_RAW_LINE_KEY,
            when(is_same_line, _equal_columns_mask("previous")).alias("unchanged"),
            when(~is_same_line, version).alias("first_version"),
        )
    )
    first_changes = compared.filter(isnotnull("first_version")).drop("unchanged")
    export_candidates = prefilter(
        export.select(*_COLUMN_BITS), first_changes, _RAW_LINE_KEY
    )
    compared_to_export = join_lookup(
        export_candidates, first_changes, _RAW_LINE_KEY
    ).select(
        "change_id",
        *_RAW_LINE_KEY,
        _equal_columns_mask("first_version").alias("unchanged"),
    )

    unchanged_mask = col("unchanged")
    is_update = unchanged_mask != sum(_COLUMN_BITS.values())
    changed_columns = concat_matching_names(
        {
            column: unchanged_mask.bitwiseAND(bit) == 0
            for column, bit in _COLUMN_BITS.items()
        }
    )
    change_type = (
        when(isnull(unchanged_mask), "insert")
        .when(is_update, "update")
        .otherwise("no_change")
    )
    return (
        compared.drop("first_version")
        .unionByName(compared_to_export)
        .groupBy("change_id", *_RAW_LINE_KEY)
        .agg(bit_or(unchanged_mask).alias("unchanged"))
        .withColumns(
            {"kind": change_type, "changed_columns": when(is_update, changed_columns)}
        )
        .drop("unchanged")
        .withColumnsRenamed(MART_NAMES)
    )


def build_address_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's addresses, with validity dates.

    Each day uses its most frequent address, with ties going to the smallest. Lines are first
    aggregated to one row per customer and day, which bounds window partitions by the number of days.
    """
    address_key = ADDRESS.natural_key
    customer_day_key = ["Cust_Id", "Order_Date"]
    daily_addresses = (
        lines.filter(all_not_null([*customer_day_key, *address_key]))
        .groupBy(*customer_day_key, *address_key)
        .count()
        .groupBy(*customer_day_key)
        .agg(
            min_by(struct(*address_key), struct(-col("count"), *address_key)).alias(
                "address"
            )
        )
    )
    customer_window = Window.partitionBy("Cust_Id").orderBy("Order_Date")
    address_changed = ~equal_null(col("address"), lag("address").over(customer_window))
    return (
        daily_addresses.withColumn("moved", address_changed)
        .filter("moved")
        .select(
            "Cust_Id",
            row_number().over(customer_window).alias("version"),
            "address.*",
            col("Order_Date").alias("valid_from"),
            lead("Order_Date").over(customer_window).alias("valid_to"),
        )
        .withColumn("is_current", isnull("valid_to"))
    )


def _equal_columns_mask(struct_column: str) -> Column:
    """Return a bitmask of the columns that equal their fields in `struct_column` (null-safe)."""
    bits = [
        equal_null(c, f"{struct_column}.{c}").cast("int") * bit
        for c, bit in _COLUMN_BITS.items()
    ]
    return reduce(operator.add, bits)
