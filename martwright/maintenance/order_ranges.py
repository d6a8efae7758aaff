"""Range partitioning by order id, so that a load reads only the partitions it affects."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, pmod
from pyspark.sql.types import IntegerType, StructField, StructType

from martwright.functions.measures import integer_divide
from martwright.schema import Dimension
from martwright.sources.warehouse import Warehouse, repartition_for_write

RANGE = "order_range"
ORDERS_PER_RANGE = 1_000_000
# Range ids wrap around at this limit, which bounds the partition count even for sparse order ids.
MAX_RANGES = 16_384


def order_range() -> Column:
    """Return the range partition for a row's `Order_Id`."""
    range_id = pmod(integer_divide(col("Order_Id"), ORDERS_PER_RANGE), MAX_RANGES)
    return range_id.cast("int").alias(RANGE)


@dataclass(frozen=True)
class OrderRanges:
    """A view of a warehouse's partitioned tables, restricted to the ranges in `touched`."""

    warehouse: Warehouse
    touched: Sequence[int]

    @classmethod
    def of(cls, warehouse: Warehouse, df: DataFrame) -> OrderRanges:
        """Create a view of the ranges present in `df`. `Order_Id` must not be null."""
        range_ids = df.select(order_range()).distinct().collect()
        return cls(warehouse, [range_id for (range_id,) in range_ids])

    @staticmethod
    def apply_to(dimension: Dimension) -> bool:
        """Return whether the dimension's natural key includes `Order_Id`."""
        return "Order_Id" in dimension.natural_key

    def read_appended(self, table: str, schema: StructType) -> DataFrame:
        """Read these partitions of a table, including the `RANGE` column."""
        partitioned_schema = StructType([*schema, StructField(RANGE, IntegerType())])
        return self.warehouse.read_partitions(
            table, partitioned_schema, RANGE, self.touched
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to their range partitions. `df` must have an `Order_Id` column."""
        self.warehouse.append(table, df.select("*", order_range()), partition_by=RANGE)

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite these partitions with `df`, which must have the `RANGE` column."""
        self.warehouse.restate_partitions(
            table, repartition_for_write(df, RANGE), RANGE, self.touched
        )
