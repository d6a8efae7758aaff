"""Star schema checks that need no source data: uniqueness, surrogate keys, referential integrity."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    isnotnull,
    lit,
    posexplode,
    when,
)

from martwright.functions.measures import money_sum, whole_sum
from martwright.operators.frames import union_all, pad_missing_groups
from martwright.operators.gaps import summarize_ids
from martwright.plans.dimensions import is_placeholder
from martwright.plans.star import Star
from martwright.schema import FACT, ORDERS, SALES_ID, Dimension


def duplicate_members(dimensions: Mapping[Dimension, DataFrame]) -> DataFrame:
    """Find duplicate natural keys in each dimension, with their row counts and id ranges.

    Placeholder members added by a repair have no natural key and do not count as duplicates.
    """

    def find_duplicates(dimension: Dimension, dim_df: DataFrame) -> DataFrame:
        key_parts = [
            coalesce(col(c).cast("string"), lit("")) for c in dimension.natural_key
        ]
        key_counts_df = (
            dim_df.filter(~is_placeholder())
            .groupBy(*dimension.natural_key)
            .agg(
                lit(dimension.table).alias("dimension"),
                concat_ws("|", *key_parts).alias("natural_key"),
                count("*").alias("row_count"),
                F.min(dimension.id_column).alias("min_id"),
                F.max(dimension.id_column).alias("max_id"),
            )
        )
        return key_counts_df.filter(col("row_count") > 1).drop(*dimension.natural_key)

    return union_all(find_duplicates(*entry) for entry in dimensions.items())


def has_ambiguous_dates(orders_df: DataFrame) -> bool:
    """Return whether any purchase id in the order dimension maps to more than one date."""
    dates_differ = (F.min("Order_Date") < F.max("Order_Date")).alias("differ")
    return (
        not orders_df.groupBy(ORDERS.id_column)
        .agg(dates_differ)
        .filter("differ")
        .isEmpty()
    )


def order_date_mismatches(star: Star) -> DataFrame:
    """Count the pairs of conflicting order dates that fact rows join to by purchase id.

    Self-joining the order dimension and joining it to the facts would materialize every such
    combination. The count is derived instead: an id with n dated rows, c of them on each date, has
    n^2 - sum(c^2) mismatched pairs per fact row.
    """
    rows_per_date = col("count")
    mismatched_pairs = F.sum(rows_per_date) * F.sum(rows_per_date) - F.sum(
        rows_per_date * rows_per_date
    )
    ambiguous_ids_df = (
        star.dimensions[ORDERS]
        .filter(isnotnull("Order_Date"))
        .groupBy(ORDERS.id_column, "Order_Date")
        .count()
        .groupBy(ORDERS.id_column)
        .agg(mismatched_pairs.alias("pairs"))
        .filter(col("pairs") > 0)
    )
    fact_counts_df = star.fact.groupBy(ORDERS.id_column).agg(count("*").alias("facts"))
    return (
        fact_counts_df.join(ambiguous_ids_df, ORDERS.id_column)
        .agg(whole_sum(col("pairs") * col("facts")).alias("mismatch_count"))
        .withColumn("passed", col("mismatch_count") == 0)
    )


def broken_links(star: Star) -> DataFrame:
    """Count orphaned fact rows and unreferenced members for each dimension.

    Foreign keys and dimension keys are unioned and aggregated rather than joined, so hot keys and
    duplicate ids do not cause task skew.
    """
    dimensions = list(star.dimensions)
    foreign_keys = posexplode(array(*(d.id_column for d in dimensions))).alias(
        "index", "id"
    )
    references_df = star.fact.select(foreign_keys, "Total", lit(True).alias("is_use"))
    member_dfs = [
        dim_df.select(lit(index), d.id_column, lit(True)).toDF(
            "index", "id", "is_member"
        )
        for index, (d, dim_df) in enumerate(star.dimensions.items())
    ]
    id_stats_df = (
        union_all([references_df, *member_dfs])
        .groupBy("index", "id")
        .agg(
            count("is_use").alias("uses"),
            count("is_member").alias("members"),
            F.sum("Total").alias("Total"),
        )
    )
    is_orphan = col("members") == 0
    summary_df = (
        pad_missing_groups(id_stats_df, "index", range(len(dimensions)))
        .groupBy("index")
        .agg(
            get(lit([d.table for d in dimensions]), "index").alias("dimension"),
            whole_sum(when(is_orphan, col("uses"))).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_ids"),
            money_sum(when(is_orphan, col("Total"))).alias("orphan_total"),
            count_if(col("uses") == 0).alias("unused_ids"),
        )
    )
    return summary_df.drop("index").withColumn("passed", col("orphan_rows") == 0)


def audit_surrogate_ids(star: Star) -> DataFrame:
    """Check that each table's surrogate keys are exactly 1 to n, reporting duplicates and gaps."""
    id_columns = {FACT: SALES_ID, **{d.table: d.id_column for d in star.dimensions}}
    ids_df = union_all(
        df.select(lit(table).alias("table_name"), col(id_columns[table]).alias("id"))
        for table, df in star.tables.items()
    )
    summary_df = pad_missing_groups(
        summarize_ids(ids_df, "table_name", "id"), "table_name", list(id_columns)
    )
    audit_df = summary_df.groupBy("table_name").agg(
        *(whole_sum(c).alias(c) for c in ("row_count", "distinct_ids", "repeated_ids")),
        *(F.max(c).alias(c) for c in ("min_id", "max_id")),
        *(whole_sum(c).alias(c) for c in ("gap_count", "longest_gap")),
    )
    is_sequential = (
        (col("min_id") == 1) & (col("repeated_ids") == 0) & (col("gap_count") == 0)
    )
    return audit_df.withColumn("passed", (col("row_count") == 0) | is_sequential)
