"""General-purpose helpers for building and combining DataFrames."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    count,
    equal_null,
    explode,
    least,
    lit,
    max_by,
    sequence,
    struct,
)
from pyspark.sql.types import StructType

from martwright.functions.rows import all_of, row_hash
from martwright.session import estimate_size_bytes

EXPANSION_CHUNK = 50_000
_MIN_SKETCH_TASKS = 1_024
_ROW_GROUP_BYTES = 2**27


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def pad_missing_groups(
    rows: DataFrame, column: str, values: Sequence[object]
) -> DataFrame:
    """Add a null-filled placeholder row per value, so grouping by `column` includes every value."""
    placeholders = rows.sparkSession.range(1, numPartitions=1)
    return union_all(
        [rows, placeholders.select(explode(lit(list(values))).alias(column))]
    )


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool = False,
    within: Sequence[str] = (),
) -> DataFrame:
    """Join on same-named keys, optionally null-safe, keeping only the left side's key columns.

    `within` lists extra join keys that are never null-safe, so a partitioning on them is reused.
    """
    right_aliases = {key: f"_right_{key}" for key in (*within, *keys)}
    comparators = {
        key: equal_null if null_safe and key in keys else operator.eq
        for key in right_aliases
    }
    condition = all_of(
        comparators[key](col(key), col(right_aliases[key])) for key in right_aliases
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` value for each key.

    Uses an aggregate rather than a window, so partial aggregation reduces a hot key to one row
    per task before the shuffle.
    """
    value_columns = [column for column in rows.columns if column not in keys]
    latest = max_by(struct(*value_columns), struct(*order_by)).alias("latest")
    return (
        rows.groupBy(*keys).agg(latest).select(*keys, "latest.*").select(*rows.columns)
    )


def deduplicate_within_batches(rows: DataFrame, key: str) -> DataFrame:
    """Keep one row per key within each Arrow batch, without a shuffle or any state.

    Streaming `dropDuplicates` has no map-side step, so all duplicates of a row go to one task. This
    limits them to one per batch of a few thousand rows. Only the key column leaves the JVM.
    """

    def is_first(keys: pa.Array) -> pa.Array:
        return pa.array(~keys.to_pandas(integer_object_nulls=True).duplicated())

    return rows.where(arrow_udf(is_first, "boolean").asNondeterministic()(key))


def expand_range(rows: DataFrame, first: Column, last: Column, name: str) -> DataFrame:
    """Repeat each row for every integer in [`first`, `last`]. Requires `first` <= `last`.

    Long ranges are chunked and repartitioned before exploding, to spread the work across tasks.
    """
    is_long = last - first >= EXPANSION_CHUNK
    short_ranges = rows.where(~is_long).withColumn(name, explode(sequence(first, last)))
    start = col("_chunk_start")
    long_ranges = (
        rows.where(is_long)
        .withColumn(
            "_chunk_start", explode(sequence(first, last, lit(EXPANSION_CHUNK)))
        )
        .repartition(rows.sparkSession.sparkContext.defaultParallelism, start)
        .withColumn(
            name, explode(sequence(start, least(start + EXPANSION_CHUNK - 1, last)))
        )
    )
    return short_ranges.unionByName(long_ranges.drop("_chunk_start"))


def ensure_parallelism(table: DataFrame, *spread_by: str) -> DataFrame:
    """Repartition a materialized table for expensive per-row work, unless its scan uses all cores.

    Spark cannot split a Parquet row group, so a small table may be read by a single task.
    """
    cores = table.sparkSession.sparkContext.defaultParallelism
    if estimate_size_bytes(table) >= cores * _ROW_GROUP_BYTES:
        return table
    return table.repartition(cores, *spread_by)


def coalesce_for_sketches(rows: DataFrame) -> DataFrame:
    """Coalesce to about two partitions per core, since one task must merge all partial sketches."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(max(2 * cores, _MIN_SKETCH_TASKS))


def content_digest(columns: Sequence[str]) -> Column:
    """Return an aggregate checksum of a multiset of rows, independent of order and partitioning."""
    hash_sum = F.sum(row_hash(columns).cast("decimal(28,0)"))
    return concat_ws(":", count("*"), hash_sum)


def combine_digests(digests: Iterable[str]) -> str:
    """Combine per-group digests into the `content_digest` of all rows."""
    parts = zip(*(digest.split(":") for digest in digests))
    return ":".join(str(sum(map(int, part))) for part in parts) or "0"
