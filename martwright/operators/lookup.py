"""Skew-tolerant equi-joins between a large DataFrame and lookup tables.

Tables within the session's broadcast threshold are left for Spark to broadcast. For larger tables,
hot keys are detected by sampling the input. Their rows are salted across tasks, and only the lookup
rows for those keys are replicated to every salt. If a key is hot in the lookup table instead, the
join sides are swapped for that key. Inputs with a natural ordering can alternatively use a
range-partitioned join. The result always matches that of a regular join.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from martwright.functions.rows import file_position_hash
from martwright.operators.frames import join_on
from martwright.operators.ordering import compute_range_partitioning
from martwright.session import is_broadcastable, get_shuffle_partitions
from martwright.sources.scratch import SaveFn, materialize

MAX_SALTS = 4_096
JOIN_RANGE_ROWS = 1_000_000
_SAMPLES_PER_SALT = 200
_SALT = "_salt"
_SPREAD = "_spread"
_RANGE = "_join_range"
_JOIN_TYPES = ("inner", "left", "semi", "anti")


@dataclass(frozen=True, eq=False)
class Lookup:
    """A table to join on `keys`, which must have the same names and types on both sides.

    `how` is inner, left, semi or anti. With `null_safe`, null keys match each other. Set
    `may_repeat` for an inner join to a table that may have high-fanout keys (many rows per key).
    """

    table: DataFrame
    keys: Sequence[str]
    how: str = "inner"
    null_safe: bool = False
    may_repeat: bool = False


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join one lookup table; see `join_lookups`."""
    return join_lookups(rows, [Lookup(table, keys, how, null_safe)])


def join_lookups(
    rows: DataFrame, lookups: Sequence[Lookup], spread_by: Sequence[str] | None = None
) -> DataFrame:
    """Join the lookups in order, adding their non-key columns to `rows`.

    All join keys must be columns of `rows`, which is sampled once for all lookups that need a
    shuffle. Hot-key rows are salted by a hash of `spread_by` (all columns by default) and their
    file position. This distributes even identical rows and is deterministic across task retries.
    """
    for lookup in lookups:
        _validate_lookup(rows, lookup)
    num_salts = min(4 * get_shuffle_partitions(rows.sparkSession), MAX_SALTS)
    large_lookups = [lookup for lookup in lookups if not is_broadcastable(lookup.table)]
    for lookup in large_lookups:
        if high_fanout_hashes := _find_high_fanout_key_hashes(lookup, num_salts):
            return _join_high_fanout_keys(
                lookup, high_fanout_hashes, rows, lookups, spread_by
            )
    hot_key_hashes = (
        _find_hot_key_hashes(rows, large_lookups, num_salts)
        if large_lookups and not is_broadcastable(rows)
        else {}
    )
    if hot_key_hashes:
        rows = rows.withColumn(
            _SPREAD, F.hash(*(spread_by or rows.columns), file_position_hash(rows))
        )
    for lookup in lookups:
        if lookup in hot_key_hashes:
            rows = _salted_join(rows, lookup, hot_key_hashes[lookup], num_salts)
        else:
            rows = join_on(
                rows, lookup.table, lookup.keys, lookup.how, lookup.null_safe
            )
    return rows.drop(_SPREAD)


def join_in_ranges(
    rows: DataFrame,
    lookups: Sequence[Lookup],
    order_by: Sequence[str],
    ids: range | None = None,
) -> DataFrame:
    """Join like `join_lookups`, but shuffle `rows` at most once and keep adjacent rows co-located.

    Each task processes one range of `order_by`, which should have few ties, and receives only the
    matching rows of the large lookup tables. Each key is looked up once per range, even if it is
    hot. `rows` is rescanned for every large table, so it should be materialized. Lookups with
    `may_repeat` are not supported.

    If the rows are ordered by known `ids`, they are neither counted nor sampled. The ids only
    balance the partitions and do not affect the result.
    """
    for lookup in lookups:
        _validate_lookup(rows, lookup)
    large_lookups = [lookup for lookup in lookups if not is_broadcastable(lookup.table)]
    if large_lookups:
        row_count = rows.count() if ids is None else len(ids)
        cores = rows.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(cores, math.ceil(row_count / JOIN_RANGE_ROWS))
        ranges = compute_range_partitioning(
            rows, order_by, num_partitions, row_count, ids
        )
        rows = ranges.assign(rows, _RANGE)
    joined = rows
    for lookup in lookups:
        table = lookup.table
        keys = lookup.keys
        how = lookup.how
        null_safe = lookup.null_safe
        if lookup not in large_lookups:
            joined = join_on(joined, table, keys, how, null_safe)
            continue
        lookup_results = join_on(
            rows.select(_RANGE, *keys).distinct(), table, keys, how, null_safe
        )
        lookup_results = lookup_results.repartitionById(len(ranges), _RANGE).hint(
            "shuffle_hash"
        )
        if lookup is large_lookups[0]:
            joined = joined.repartitionById(len(ranges), _RANGE)
        # Use an inner join, since Spark would push a semi or anti join below the shuffle. It must
        # be null-safe for left and anti lookups, whose results include null keys.
        null_safe = null_safe or how in ("left", "anti")
        joined = join_on(
            joined, lookup_results, keys, "inner", null_safe, within=[_RANGE]
        )
    return joined.drop(_RANGE)


def select_join_keys(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], save: SaveFn
) -> DataFrame:
    """Return distinct join keys of `table`, materialized by `save`, covering all matches in `rows`.

    If there are too many keys to broadcast, unmatched keys are dropped. This shuffles only the key
    columns and, if few keys remain, allows wide rows to be matched without a shuffle.
    """
    distinct_keys = save(table.select(*keys).distinct())
    if is_broadcastable(distinct_keys):
        return distinct_keys
    return save(distinct_keys.join(rows.select(*keys).distinct(), list(keys)))


def prefilter(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], save: SaveFn = materialize
) -> DataFrame:
    """Drop unmatched rows before a selective join, if a broadcast semi join is possible."""
    if is_broadcastable(rows):
        return rows
    distinct_keys = select_join_keys(rows, table, keys, save)
    return (
        join_on(rows, distinct_keys, keys, "semi")
        if is_broadcastable(distinct_keys)
        else rows
    )


def _validate_lookup(rows: DataFrame, lookup: Lookup) -> None:
    if lookup.how not in _JOIN_TYPES:
        raise ValueError(f"a lookup join is one of {_JOIN_TYPES}, not {lookup.how!r}")
    if lookup.may_repeat and lookup.how != "inner":
        raise ValueError("only an inner lookup can spread the repeats of a key")
    for key in lookup.keys:
        # Equal values of different types hash differently and would be salted on one side only.
        if rows.schema[key].dataType != lookup.table.schema[key].dataType:
            raise TypeError(f"lookup key {key} has different types on the two sides")


def _find_hot_key_hashes(
    rows: DataFrame, lookups: Sequence[Lookup], num_salts: int, min_rows: int = 0
) -> dict[Lookup, list[int]]:
    """Return hashes of keys in over 1/`num_salts` of sampled rows, at most `num_salts` per lookup."""
    row_count = max(rows.count(), 1)
    sample_size = min(row_count, num_salts * _SAMPLES_PER_SALT)
    key_hashes = array(*(xxhash64(*lookup.keys) for lookup in lookups))
    frequent_keys = (
        rows.sample(sample_size / row_count, seed=0)
        .select(posexplode(key_hashes).alias("lookup", "key_hash"))
        .groupBy("lookup", "key_hash")
        .count()
        .filter(col("count") > sample_size * max(1 / num_salts, min_rows / row_count))
    )
    hot_key_hashes = defaultdict(list)
    for row in frequent_keys.collect():
        hot_key_hashes[lookups[row.lookup]].append(row.key_hash)
    return hot_key_hashes


def _find_high_fanout_key_hashes(lookup: Lookup, num_salts: int) -> list[int]:
    """Return hashes of the lookup table's hot keys whose fanout exceeds the number of salts."""
    if not lookup.may_repeat:
        return []
    return _find_hot_key_hashes(
        lookup.table, [lookup], num_salts, min_rows=num_salts
    ).get(lookup, [])


def _join_high_fanout_keys(
    lookup: Lookup,
    high_fanout_hashes: Sequence[int],
    rows: DataFrame,
    lookups: Sequence[Lookup],
    spread_by: Sequence[str] | None,
) -> DataFrame:
    """Join high-fanout keys separately: other lookups first, then `lookup` with sides swapped."""
    is_high_fanout = xxhash64(*lookup.keys).isin(high_fanout_hashes)
    filtered_lookup = replace(
        lookup, table=lookup.table.filter(~is_high_fanout), may_repeat=False
    )
    regular_lookups = [filtered_lookup if spec is lookup else spec for spec in lookups]
    other_lookups = [spec for spec in lookups if spec is not lookup]
    regular_rows = join_lookups(
        rows.filter(~is_high_fanout), regular_lookups, spread_by
    )
    high_fanout_rows = join_lookups(
        rows.filter(is_high_fanout), other_lookups, spread_by
    )
    high_fanout_table = lookup.table.filter(is_high_fanout)
    return regular_rows.unionByName(
        join_lookup(
            high_fanout_table, high_fanout_rows, lookup.keys, null_safe=lookup.null_safe
        )
    )


def _salted_join(
    rows: DataFrame, lookup: Lookup, hot_key_hashes: Sequence[int], num_salts: int
) -> DataFrame:
    salts_per_key = when(
        xxhash64(*lookup.keys).isin(hot_key_hashes), num_salts
    ).otherwise(1)
    salted = rows.withColumn(_SALT, pmod(_SPREAD, salts_per_key))
    replicated = lookup.table.withColumn(
        _SALT, explode(sequence(lit(0), salts_per_key - 1))
    )
    return join_on(
        salted, replicated, [*lookup.keys, _SALT], lookup.how, lookup.null_safe
    ).drop(_SALT)
