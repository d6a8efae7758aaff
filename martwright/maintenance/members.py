"""Inserts and updates for stored dimensions. Surrogate keys are never changed or reused."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, isnull, lit, struct, when

from martwright.maintenance.order_ranges import OrderRanges
from martwright.operators.frames import join_on, union_all
from martwright.operators.lookup import join_lookup
from martwright.plans.dimensions import (
    audit_date,
    get_distinct_members,
    is_placeholder,
    largest_ids,
    assign_surrogate_keys,
)
from martwright.schema import LOAD_DATE, MODIFIED_DATE, Dimension, get_schema
from martwright.session import is_broadcastable, run_concurrently
from martwright.sources.scratch import Scratch, materialize
from martwright.sources.warehouse import Warehouse


def extend_dimensions(
    warehouse: Warehouse,
    lines: DataFrame,
    max_used_ids: Mapping[Dimension, int],
    run_date: date | None,
    scratch: Scratch,
    ranges: OrderRanges | None = None,
) -> dict[Dimension, DataFrame]:
    """Idempotently append the new members in `lines` to each dimension.

    New ids start above both the dimension's maximum id and its entry in `max_used_ids`. Returns,
    for each dimension, the natural keys in `lines` with their surrogate keys; a duplicated natural
    key resolves to its lowest id. The results are only readable while `scratch` is open.

    If the lines' `ranges` are given, dimensions with an order id are partitioned by order range and
    only those partitions are read, so `max_used_ids` must cover the ids in all other partitions.
    """

    def extend_dimension(dimension: Dimension) -> DataFrame:
        key = dimension.natural_key
        id_column = dimension.id_column
        storage = ranges if ranges and ranges.apply_to(dimension) else warehouse

        def read_dimension() -> DataFrame:
            return storage.read_appended(dimension.table, get_schema(dimension.columns))

        existing = read_dimension()
        members = scratch.save(_lookup_incoming_members(existing, lines, dimension))
        new_members = members.filter(isnull(id_column))
        if not (new_count := new_members.count()):
            return members
        first_id = max(*largest_ids(existing, id_column), max_used_ids[dimension]) + 1
        with_ids = assign_surrogate_keys(
            new_members, dimension, run_date, first_id, new_count
        )
        storage.append(dimension.table, with_ids)
        inserted = read_dimension().filter(col(id_column) >= first_id)
        return members.filter(isnotnull(id_column)).unionByName(
            inserted.select(*key, id_column)
        )

    key_maps = run_concurrently(
        warehouse.spark, [partial(extend_dimension, d) for d in max_used_ids]
    )
    return dict(zip(max_used_ids, key_maps))


def upsert_members(
    existing: DataFrame, lines: DataFrame, dimension: Dimension, run_date: date | None
) -> DataFrame:
    """Upsert the members in `lines` and return the dimension with an `action` column.

    Existing members are marked 'seen' and get a new load date if they occur in `lines`, and are
    'untouched' otherwise. New members are marked 'inserted'.
    """
    key = dimension.natural_key
    incoming = materialize(_lookup_incoming_members(existing, lines, dimension))
    seen_keys = incoming.select(*key, lit(True).alias("seen"))
    is_seen = col("seen")
    merged = join_lookup(existing, seen_keys, key, "left", null_safe=True).withColumns(
        {
            LOAD_DATE: _when_else_column(is_seen, audit_date(run_date), LOAD_DATE),
            "action": when(is_seen, "seen").otherwise("untouched"),
        }
    )
    new_members = incoming.filter(isnull(dimension.id_column))
    return _append_new_members(merged, new_members, existing, dimension, run_date)


def apply_scd_type1(
    existing: DataFrame, latest: DataFrame, dimension: Dimension, run_date: date | None
) -> DataFrame:
    """Overwrite changed attributes (SCD Type 1) and return the dimension with an `action` column.

    `latest` holds one natural key per business id. Existing rows with that id but different
    attributes are 'updated', all others are 'unchanged', and new business ids are 'inserted'.
    """
    business_id = dimension.business_id
    attributes = [column for column in dimension.natural_key if column != business_id]
    existing_ids = existing.groupBy(business_id).agg(lit(True).alias("known"))
    latest = materialize(
        latest.select(*dimension.natural_key).join(existing_ids, business_id, "left")
    )
    updates = latest.select(business_id, struct(*attributes).alias("wanted"))
    is_updated = col("updated")
    merged = (
        join_lookup(existing, updates, [business_id], "left")
        .withColumn("updated", col("wanted") != struct(*attributes))
        .withColumns(
            {
                name: _when_else_column(is_updated, col("wanted")[name], name)
                for name in attributes
            }
        )
        .withColumns(
            {
                c: _when_else_column(is_updated, audit_date(run_date), c)
                for c in (LOAD_DATE, MODIFIED_DATE)
            }
        )
        .withColumn("action", when(is_updated, "updated").otherwise("unchanged"))
    )
    return _append_new_members(
        merged, latest.filter(isnull("known")), existing, dimension, run_date
    )


def _lookup_incoming_members(
    existing: DataFrame, lines: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return each natural key in `lines` with its lowest existing id, or null if it has none.

    Uses a union and a single aggregation, which is not affected by key skew.
    """
    key = dimension.natural_key
    id_column = dimension.id_column
    existing_keys = existing.filter(~is_placeholder()).select(*key, id_column)
    incoming_keys = get_distinct_members(lines, dimension)
    if is_broadcastable(incoming_keys) and not is_broadcastable(existing_keys):
        # Prefilter a large dimension for a small load, so unmatched members are never shuffled.
        existing_keys = join_on(
            existing_keys, incoming_keys, key, "semi", null_safe=True
        )
    return (
        union_all([lines.select(*key, lit(True).alias("wanted")), existing_keys])
        .groupBy(*key)
        .agg(F.min(id_column).alias(id_column), bool_or("wanted").alias("wanted"))
        .filter("wanted")
        .drop("wanted")
    )


def _when_else_column(condition: Column, value: Column, fallback_column: str) -> Column:
    return when(condition, value).otherwise(col(fallback_column))


def _append_new_members(
    merged: DataFrame,
    new_members: DataFrame,
    existing: DataFrame,
    dimension: Dimension,
    run_date: date | None,
) -> DataFrame:
    [max_id] = largest_ids(existing, dimension.id_column)
    inserted = assign_surrogate_keys(new_members, dimension, run_date, max_id + 1)
    return merged.select(*dimension.columns, "action").unionByName(
        inserted.withColumn("action", lit("inserted"))
    )
