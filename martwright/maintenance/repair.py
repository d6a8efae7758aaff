"""Restore uniqueness and referential integrity in a star schema, so reports count each sale once.

Without enforced key constraints, replayed loads duplicate facts and surrogate keys, causing join
fan-out. Deleted dimension members leave orphaned facts, which joins drop.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, lit, struct

from martwright.operators.frames import union_all
from martwright.plans.dimensions import audit_date, is_placeholder
from martwright.plans.star import Star
from martwright.schema import (
    AUDIT_COLUMNS,
    CREATED_DATE,
    FACT,
    LOAD_DATE,
    MODIFIED_DATE,
    Dimension,
)
from martwright.session import run_concurrently
from martwright.sources.warehouse import Warehouse


def repair_star(
    warehouse: Warehouse, star: Star, run_date: date | None = None
) -> DataFrame:
    """Write the star schema with deduplicated facts and exactly one member per referenced id.

    Among rows that share an id, the earliest loaded is kept, with ties going to the smallest row.
    Orphaned ids get a placeholder member with a null natural key, identified by its null load date.
    `star` may be read from `warehouse` itself. Returns removed and added row counts per table.
    """

    def rewrite_with_metrics(table: str, df: DataFrame) -> DataFrame:
        rows_before, placeholders_before = _count_rows_and_placeholders(
            star.tables[table]
        )
        rows_after, placeholders_after = _count_rows_and_placeholders(
            warehouse.rewrite(table, df)
        )
        placeholders_added = placeholders_after - placeholders_before
        metrics = {
            "rows_before": rows_before,
            "repeats_removed": rows_before + placeholders_added - rows_after,
            "placeholders_added": placeholders_added,
            "rows_after": rows_after,
        }
        counts = (
            lit(count).cast("bigint").alias(name) for name, count in metrics.items()
        )
        return warehouse.spark.range(1, numPartitions=1).select(
            lit(table).alias("table_name"), *counts
        )

    # Rewrite the fact table last, because the dimension repairs read the old one.
    tasks = [
        partial(rewrite_with_metrics, d.table, _repair_dimension(star, d, run_date))
        for d in star.dimensions
    ]
    dimension_metrics = run_concurrently(warehouse.spark, tasks)
    return union_all(
        [*dimension_metrics, rewrite_with_metrics(FACT, star.fact.distinct())]
    )


def _repair_dimension(
    star: Star, dimension: Dimension, run_date: date | None
) -> DataFrame:
    member = struct(*AUDIT_COLUMNS, *dimension.natural_key).alias("member")
    existing = star.dimensions[dimension].select(dimension.id_column, member)
    audit_dates = {
        c: coalesce(c, audit_date(run_date)) for c in (CREATED_DATE, MODIFIED_DATE)
    }
    return (
        union_all([existing, star.fact.select(dimension.id_column).distinct()])
        .groupBy(dimension.id_column)
        .agg(F.min("member").alias("member"))
        .select(dimension.id_column, "member.*")
        .withColumns(audit_dates)
        .select(*dimension.columns)
    )


def _count_rows_and_placeholders(df: DataFrame) -> tuple[int, int]:
    """Return a table's total row count and placeholder count."""
    placeholder_filter = is_placeholder() if LOAD_DATE in df.columns else lit(False)
    return df.agg(F.count("*"), count_if(placeholder_filter)).first()
