"""Impute null keys from other lines with the same order, item, customer or zip."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    nullif,
    when,
)

from martwright.functions.rows import concat_matching_names, all_not_null
from martwright.operators.lookup import Lookup, join_lookups, prefilter
from martwright.plans.cleaning import has_all_keys
from martwright.schema import MART_COLUMNS
from martwright.session import run_concurrently
from martwright.sources.scratch import SaveFn

# Maps each business id to the attributes that depend on it.
RECOVERABLE_ATTRIBUTES = {
    "Order_Id": ("Ref_Num", "Order_Date", "Year", "Month"),
    "Item_Id": ("Item_Name", "Category"),
    "Cust_Id": ("User_Name", "Gender"),
    "Zip": ("State", "County", "City", "Place_Name", "Region"),
}


def fill_null_keys(lines: DataFrame, save: SaveFn) -> DataFrame:
    """Impute and return the lines with null keys, adding `filled_columns` and `recovered`.

    A null attribute is filled with the strict majority of the non-null values for the same id.
    A line is recovered if no null keys remain. Intermediate tables are materialized with `save`.
    """
    null_key_lines = save(lines.filter(~has_all_keys()))

    def build_lookup(id_column: str, attributes: Sequence[str]) -> Lookup:
        incomplete = null_key_lines.filter(
            isnotnull(id_column) & ~all_not_null(attributes)
        )
        candidates = prefilter(
            lines.select(id_column, *attributes), incomplete, [id_column], save
        )
        return Lookup(
            save(_compute_majority_values(candidates, id_column, attributes)),
            [id_column],
            "left",
        )

    tasks = [partial(build_lookup, *entry) for entry in RECOVERABLE_ATTRIBUTES.items()]
    joined = join_lookups(null_key_lines, run_concurrently(lines.sparkSession, tasks))
    fill_values = {
        c: col(f"usual_{c}") for c in MART_COLUMNS if f"usual_{c}" in joined.columns
    }
    filled_columns = concat_matching_names(
        {c: isnull(c) & isnotnull(value) for c, value in fill_values.items()}
    )
    return (
        joined.withColumn("filled_columns", nullif(filled_columns, lit("")))
        .withColumns(
            {column: coalesce(column, value) for column, value in fill_values.items()}
        )
        .select(*MART_COLUMNS, "filled_columns", has_all_keys().alias("recovered"))
    )


def _compute_majority_values(
    df: DataFrame, id_column: str, attributes: Sequence[str]
) -> DataFrame:
    """Return each attribute's majority value per id as `usual_<attribute>`, or null if none exists.

    Aggregates in two stages to avoid skew on hot keys.
    """
    grouping_sets = [[id_column, attribute] for attribute in attributes]
    value_counts = (
        df.dropna(subset=id_column)
        .groupingSets(grouping_sets, id_column, *attributes)
        .count()
    )

    def majority_value(attribute: str) -> Column:
        count = when(isnotnull(attribute), col("count"))
        value = when(2 * F.max(count) > F.sum(count), max_by(attribute, count))
        return value.alias(f"usual_{attribute}")

    return value_counts.groupBy(id_column).agg(*map(majority_value, attributes))
