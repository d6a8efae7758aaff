"""Star schema operations: build facts through surrogate key lookups and denormalize them back."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from martwright.functions.rows import row_hash
from martwright.operators.lookup import (
    Lookup,
    join_in_ranges,
    join_lookup,
    join_lookups,
)
from martwright.plans.cleaning import has_all_keys
from martwright.schema import (
    DIMENSIONS,
    FACT,
    FACT_COLUMNS,
    MART_COLUMNS,
    ORDERS,
    SALES_ID,
    Dimension,
    get_schema,
)
from martwright.session import estimate_size_bytes, is_broadcastable, run_concurrently
from martwright.sources.tables import read_stored_dimension, read_stored_fact
from martwright.sources.warehouse import Warehouse


def look_up_members(
    lines: DataFrame,
    dimensions: Mapping[Dimension, DataFrame],
    spread_by: str = SALES_ID,
    null_safe: bool = False,
    in_order: bool = False,
    all_known: bool = False,
    ids: range | None = None,
) -> DataFrame:
    """Add each dimension's surrogate key to the sales lines, joining on the full natural key.

    Small dimensions are joined first. Each lookup replaces several string columns with one id, so
    rows are as narrow as possible when they are shuffled for a large dimension. With `in_order`,
    stored lines stay range-partitioned by `spread_by`. Computing the ranges takes two passes unless
    that column's id range is passed as `ids`.

    Set `all_known` only if every line's natural key exists in the dimensions. A key hash with no
    collisions in a dimension then identifies the member exactly and is shuffled instead of the key.
    """
    lookups = []
    for dimension, dim_df in dimensions.items():
        join_keys = dimension.natural_key
        id_column = dimension.id_column
        lookup_df = dim_df.select(*join_keys, id_column)
        if all_known and not is_broadcastable(lookup_df):
            key_hash = row_hash(join_keys)
            hash_column = f"_{dimension.name}_hash"
            if lookup_df.groupBy(key_hash).count().filter("count > 1").isEmpty():
                lines = lines.withColumn(hash_column, key_hash)
                join_keys = [hash_column]
                lookup_df = lookup_df.select(key_hash.alias(hash_column), id_column)
        lookups.append(Lookup(lookup_df, join_keys, null_safe=null_safe))
    lookups.sort(key=lambda lookup: estimate_size_bytes(lookup.table))
    join_fn = partial(join_in_ranges, ids=ids) if in_order else join_lookups
    joined_df = join_fn(lines, lookups, [spread_by]).drop(
        *(f"_{d.name}_hash" for d in dimensions)
    )
    # Spark pushes this filter down to the full-row scan. Applying it before the join would force
    # each dimension's pass to read the key columns of all the other dimensions too.
    return (
        joined_df.filter(has_all_keys()) if all_known and not null_safe else joined_df
    )


def build_fact(
    staging_df: DataFrame,
    dimensions: Mapping[Dimension, DataFrame],
    null_safe: bool = False,
    *,
    keep: Sequence[str] = (),
    in_order: bool = False,
    all_known: bool = False,
    ids: range | None = None,
) -> DataFrame:
    """Build one fact row per staging row: six ids, seven measures and any columns in `keep`.

    Rows with a null in a dimension column match no member and are dropped, unless `null_safe`
    enables null-safe joins. See `look_up_members` for the other options.
    """
    fact_df = look_up_members(
        staging_df, dimensions, SALES_ID, null_safe, in_order, all_known, ids
    )
    return fact_df.select(*FACT_COLUMNS, *keep)


@dataclass(frozen=True)
class Star:
    """A fact table and its five dimensions. Key integrity is not assumed."""

    fact: DataFrame
    dimensions: Mapping[Dimension, DataFrame]

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse) -> Star:
        """Load the star schema written by a batch build or a stream, regardless of partitioning."""

        def read_table(table: str, columns: Sequence[str]) -> DataFrame:
            return warehouse.read(table, get_schema(columns)).select(*columns)

        return cls(
            read_table(FACT, FACT_COLUMNS),
            {d: read_table(d.table, d.columns) for d in DIMENSIONS},
        )

    @classmethod
    def from_data_dir(cls, spark: SparkSession, data_dir: str) -> Star:
        """Load the existing mart from a data directory."""
        dimensions = {d: read_stored_dimension(spark, data_dir, d) for d in DIMENSIONS}
        return cls(read_stored_fact(spark, data_dir), dimensions)

    @property
    def tables(self) -> dict[str, DataFrame]:
        """The fact and dimension tables, keyed by table name."""
        return {
            FACT: self.fact,
            **{d.table: dim_df for d, dim_df in self.dimensions.items()},
        }

    def copy_to(self, warehouse: Warehouse) -> None:
        """Write all six tables to a warehouse, failing if any of them already exists."""
        warehouse.refuse_existing(self.tables)
        writes = [
            partial(warehouse.write, table, df) for table, df in self.tables.items()
        ]
        run_concurrently(warehouse.spark, writes)

    def with_fact(self, fact: DataFrame) -> Star:
        """Return a copy with a different fact table, such as an aggregate or a subset."""
        return replace(self, fact=fact)

    def lines(
        self,
        *attributes: str,
        matching: Sequence[Dimension] = (),
        in_order: bool = False,
        ids: range | None = None,
    ) -> DataFrame:
        """Join the given dimension attributes to the facts by surrogate key, one row per match.

        Only dimensions that provide a requested attribute or appear in `matching` are joined. Large
        dimensions are joined first, while the shuffled rows are still narrow. `in_order` requires
        unique ids and keeps the facts range-partitioned by Sales_ID, using the `ids` range if given.
        """
        lookups = []
        for dimension, dim_df in self.dimensions.items():
            selected_columns = [
                column for column in dimension.natural_key if column in attributes
            ]
            if selected_columns or dimension in matching:
                lookup_df = dim_df.select(dimension.id_column, *selected_columns)
                # Replayed loads create duplicate purchase ids.
                lookups.append(
                    Lookup(
                        lookup_df, [dimension.id_column], may_repeat=dimension == ORDERS
                    )
                )
        lookups.sort(key=lambda lookup: estimate_size_bytes(lookup.table), reverse=True)
        spread_by = [SALES_ID] if SALES_ID in self.fact.columns else None
        join_fn = partial(join_in_ranges, ids=ids) if in_order else join_lookups
        return join_fn(self.fact, lookups, spread_by)

    def purchases(
        self,
        *attributes: str,
        totals: Sequence[Column],
        matching: Sequence[Dimension] = (),
    ) -> DataFrame:
        """Join attributes as `lines` does, with facts pre-aggregated per purchase using `totals`.

        Replayed loads create duplicate purchase ids in the order dimension. Aggregating before that
        join gives the same sums and avoids a many-to-many fan-out.
        """
        order_columns = [
            column for column in attributes if column in ORDERS.natural_key
        ]
        other_columns = [column for column in attributes if column not in order_columns]
        fact_df = self.lines(
            *other_columns, matching=[d for d in matching if d != ORDERS]
        )
        totals_df = fact_df.groupBy(ORDERS.id_column, *other_columns).agg(*totals)
        orders_df = self.dimensions[ORDERS].select(ORDERS.id_column, *order_columns)
        return join_lookup(orders_df, totals_df, [ORDERS.id_column])

    def report(
        self,
        *,
        keep: Sequence[str] = (),
        in_order: bool = False,
        ids: range | None = None,
    ) -> DataFrame:
        """Build the flat sales report: all 25 mart columns for facts that match every dimension."""
        return self.lines(*MART_COLUMNS, in_order=in_order, ids=ids).select(
            *MART_COLUMNS, *keep
        )
