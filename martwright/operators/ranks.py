"""Exact order statistics computed from cumulative value counts.

Multiple columns or groups share one global sort order, so a single running total covers them all.
High-cardinality columns or groups are range-partitioned across tasks like the rest of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode, when

from martwright.functions.measures import integer_divide
from martwright.operators.lookup import join_lookup
from martwright.operators.ordering import with_running_totals
from martwright.sources.scratch import Scratch, materialize


def get_values_at_ranks(df: DataFrame, ranks: Sequence[int]) -> dict[str, list]:
    """Return each column's exact values at the given 1-based ranks in ascending order.

    All columns must have the same type and contain no nulls.
    """
    with Scratch(df.sparkSession) as scratch:
        unpivoted_df = df.select(posexplode(array(*df.columns)).alias("index", "value"))
        counts_df = scratch.save(unpivoted_df.groupBy("index", "value").count())
        cumulative_df = with_running_totals(
            counts_df, ["index", "value"], {"end": col("count")}
        )
        last_rank = col("end") - col("index").cast("bigint") * df.count()
        rank_exprs = [F.min(when(last_rank >= rank, col("value"))) for rank in ranks]
        values_by_index = dict(
            cumulative_df.groupBy("index").agg(array(*rank_exprs)).collect()
        )
    return {
        name: values_by_index.get(i, [None] * len(ranks))
        for i, name in enumerate(df.columns)
    }


def compute_lower_medians(df: DataFrame, group: str, value: str) -> DataFrame:
    """Return each group's `median`, using the lower middle value for even-sized groups.

    The `group` and `value` columns must not contain nulls.
    """
    count, end = col("count"), col("end")
    with Scratch(df.sparkSession) as scratch:
        counts_df = scratch.save(df.groupBy(group, value).count())
        cumulative_df = scratch.save(
            with_running_totals(counts_df, [group, value], {"end": count})
        )
        median_rank = (F.max(end) - integer_divide(F.sum(count), 2)).alias("middle")
        return materialize(
            join_lookup(
                cumulative_df, cumulative_df.groupBy(group).agg(median_rank), [group]
            )
            .filter(col("middle").between(end - count + 1, end))
            .select(group, col(value).alias("median"))
        )
