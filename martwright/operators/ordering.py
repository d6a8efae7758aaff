"""Globally ordered window functions that avoid shuffling the table into a single partition.

Rows are range-partitioned on sampled bounds. The window is evaluated within each range, and small
per-range totals provide the offsets across ranges. A row's range depends only on its values and a
fixed list of bounds, so task retries are deterministic.

These operators trigger Spark jobs eagerly and scan their input more than once. Pass a materialized
table or an equally cheap, deterministic DataFrame. Sort order is ascending, nulls first.
"""

from __future__ import annotations

import decimal
import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    desc,
    equal_null,
    floor,
    from_json,
    get,
    lag,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from martwright.functions.rows import array_literal, file_position_hash
from martwright.session import get_shuffle_partitions

MIN_RANGE_ROWS = 25_000
MAX_RANGE_ROWS = 2_000_000
MAX_RANGES = 65_536
_SAMPLES_PER_RANGE = 20
_LEADING_COLUMNS = 3
_KEY = "_order_key"
_POSITION = "_position"
_RANGE = "_range"


@dataclass(frozen=True)
class RangePartitioning:
    """Contiguous ranges of the sort `key`, split at `bounds` (JSON-encoded rows)."""

    key: StructType
    bounds: Sequence[str]

    def __len__(self) -> int:
        return len(self.bounds) + 1

    def assign(
        self, rows: DataFrame, column: str, bound_goes_up: bool = True
    ) -> DataFrame:
        """Add each row's range id as `column`.

        A row equal to a bound goes to the upper range if `bound_goes_up`, otherwise to the lower.

        Uses an unrolled binary search in which each projection determines one bit of the range id.
        Unlike a loop in a higher-order function, this stays within whole-stage codegen.
        """
        rows = rows.withColumns({_KEY: struct(*self.key.names), column: lit(0)})
        for bit in reversed(range(len(self.bounds).bit_length())):
            pivots = ",".join(self.bounds[2**bit - 1 :: 2 ** (bit + 1)])
            pivot = get(from_json(lit(f"[{pivots}]"), ArrayType(self.key)), column)
            in_upper_half = pivot <= col(_KEY) if bound_goes_up else pivot < col(_KEY)
            rows = rows.withColumn(
                column, 2 * col(column) + when(in_upper_half, 1).otherwise(0)
            )
        return rows.drop(_KEY)


def compute_range_partitioning(
    rows: DataFrame,
    order_by: Sequence[str],
    count: int | None = None,
    total: int | None = None,
    ids: range | None = None,
) -> RangePartitioning:
    """Compute bounds for `count` similarly sized ranges; the default count depends on data size.

    Only the leading sort columns are sampled, unless a skewed key fills an entire range. In that
    case all of `order_by` is used so that the key's rows can be split too. Pass the row count as
    `total` if it is already known. If the first column holds known sequential `ids`, they are split
    evenly without sampling.
    """
    total = rows.count() if total is None else total
    count = min(count or _choose_range_count(rows, total), total)
    if ids:
        bounds = [
            json.dumps({order_by[0]: ids[n * len(ids) // count]})
            for n in range(1, count)
        ]
        return RangePartitioning(rows.select(order_by[0]).schema, bounds)
    ranges = _sample_ranges(rows.select(*order_by[:_LEADING_COLUMNS]), total, count)
    if len(order_by) <= _LEADING_COLUMNS or len(set(ranges.bounds)) == len(
        ranges.bounds
    ):
        return ranges
    return _sample_ranges(rows.select(*order_by), total, count)


def add_sequential_ids(
    rows: DataFrame,
    order_by: Sequence[str],
    id_column: str,
    first: int = 1,
    total: int | None = None,
    deferred_columns: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add consecutive bigint ids starting at `first`, equivalent to a global `row_number`.

    `deferred_columns` maps sort columns to expressions that recompute them after the shuffle, so
    they need not be shuffled. Columns in the range partitioning key are not deferred.
    """
    ranges = compute_range_partitioning(rows, order_by, total=total)
    ranged_df = ranges.assign(rows, _RANGE)
    offset = _compute_range_offsets(ranged_df, ranges, {id_column: F.count("*")})[
        id_column
    ]
    row_id = offset + row_number().over(_range_window(order_by)) + (first - 1)
    deferred = {
        name: c
        for name, c in (deferred_columns or {}).items()
        if name not in ranges.key.names
    }
    partitioned_df = _repartition_by_range_id(ranged_df, ranges).withColumns(deferred)
    return partitioned_df.withColumn(id_column, row_id).drop(_RANGE)


def with_running_totals(
    rows: DataFrame, order_by: Sequence[str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add an inclusive cumulative sum column for each named amount. Amounts must be non-null."""
    ranges = compute_range_partitioning(rows, order_by)
    ranged_df = ranges.assign(rows, _RANGE)
    sums = {name: F.sum(amount) for name, amount in amounts.items()}
    offsets = _compute_range_offsets(ranged_df, ranges, sums)
    window = _range_window(order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {name: offsets[name] + total.over(window) for name, total in sums.items()}
    return _repartition_by_range_id(ranged_df, ranges).withColumns(totals).drop(_RANGE)


def distinct_with_lag(
    rows: DataFrame, order_by: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Deduplicate rows and add the previous row's `value` as `name`, like a global `lag`.

    Only exact duplicates may tie on `order_by`; they are split across ranges by file position.
    Each bound is an actual row: it is the last in its own range and is replicated to the next
    range to supply the lag value for that range's first row.
    """
    sort_columns = [*order_by, _POSITION]
    df = rows.withColumn(_POSITION, file_position_hash(rows))
    ranges = compute_range_partitioning(df, sort_columns)
    df = ranges.assign(ranges.assign(df, "_own", bound_goes_up=False), "_next")
    range_ids = posexplode(array_distinct(array("_own", "_next"))).alias(
        "_lent", _RANGE
    )
    sort_key = struct(*order_by)
    window = _range_window([*order_by, desc("_lent")])
    is_duplicate = equal_null(sort_key, lag(sort_key).over(window))
    return (
        _repartition_by_range_id(df.select(*rows.columns, range_ids), ranges)
        .withColumns({name: lag(value).over(window), "_is_copy": is_duplicate})
        .filter((col("_lent") == 0) & ~col("_is_copy"))
        .select(*rows.columns, name)
    )


def _choose_range_count(rows: DataFrame, total: int) -> int:
    target_count = max(
        get_shuffle_partitions(rows.sparkSession), math.ceil(total / MAX_RANGE_ROWS)
    )
    return min(target_count, total // MIN_RANGE_ROWS, MAX_RANGES)


def _sample_ranges(keys_df: DataFrame, total: int, count: int) -> RangePartitioning:
    """Pick evenly spaced bounds from a sample whose size depends on `count`, not on the data."""
    if count <= 1:
        return RangePartitioning(keys_df.schema, [])
    sample_df = keys_df.sample(min(1.0, count * _SAMPLES_PER_RANGE / total), seed=0)
    sorted_df = sample_df.agg(sort_array(collect_list(struct("*"))).alias("keys"))
    step = size("keys") / count
    bounds = F.filter(
        "keys", lambda _, i: (i > 0) & (floor(i / step) > floor((i - 1) / step))
    )
    options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
    json_bounds = sorted_df.select(
        transform(bounds, lambda b: to_json(b, options))
    ).first()[0]
    return RangePartitioning(keys_df.schema, json_bounds)


def _compute_range_offsets(
    df: DataFrame, ranges: RangePartitioning, aggregates: Mapping[str, Column]
) -> dict[str, Column]:
    """Return an expression per aggregate for its total over all ranges preceding the row's."""
    totals_df = df.groupBy(_RANGE).agg(
        *(a.alias(name) for name, a in aggregates.items())
    )
    by_range = (
        {row[_RANGE]: row for row in totals_df.collect()} if len(ranges) > 1 else {}
    )
    offset_exprs = {}
    for name in aggregates:
        totals = [
            by_range[i][name] if i in by_range else 0 for i in range(len(ranges) - 1)
        ]
        with decimal.localcontext(decimal.Context(prec=38)):
            offsets = list(accumulate(totals, initial=0))
        offset_exprs[name] = get(
            array_literal(offsets, totals_df.schema[name].dataType), _RANGE
        )
    return offset_exprs


def _repartition_by_range_id(df: DataFrame, ranges: RangePartitioning) -> DataFrame:
    return df.repartitionById(len(ranges), _RANGE)


def _range_window(order_by: Sequence[Column | str]) -> WindowSpec:
    return Window.partitionBy(_RANGE).orderBy(*order_by)
