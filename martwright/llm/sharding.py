"""Split documents into contiguous shards of similar byte size, using only DataFrame functions.

Documents are range-partitioned by ID. Per-partition totals give each partition's byte offset, and
a window within each partition completes the global prefix sum. Splitting that sum at equal
intervals gives the shards, without sending a whole shard or a global sort through a single task.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    get,
    greatest,
    lit,
    octet_length,
    row_number,
    zeroifnull,
)
from pyspark.sql.types import LongType

from martwright.functions.rows import array_literal, file_position_hash
from martwright.llm.tasks import workspace
from martwright.operators.ordering import compute_range_partitioning
from martwright.sources.scratch import materialize

MAX_SHARDS = 2**20
_SORT_COLUMNS = ["doc_id", "size", "_file_position"]
_PARTITION, _RANK = "_partition", "_rank"


def stored_size() -> Column:
    """Return a document's size in a shard: the UTF-8 byte length of `text` plus one separator."""
    return zeroifnull(octet_length("text")).cast("long") + 1


def assign_shards(
    docs: DataFrame, num_shards: int, size: Column | None = None
) -> DataFrame:
    """Add `size`, `shard` and `slot` (row index in the shard), numbered from 0 in `doc_id` order.

    Each document is assigned to the shard containing its middle byte, so a shard deviates from the
    mean size by at most the size of the largest document. Shards may be empty if documents are few
    or very large. `size` defaults to `stored_size`. All columns are shuffled, so pass sizes without
    the text if you only need the assignments.

    Null text has size 1. Null IDs sort first. Rows with the same ID, including duplicates, each get
    their own slot, smallest first. Existing columns with the output names are overwritten.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"shards must be between 1 and {MAX_SHARDS}, not {num_shards}")
    size = greatest((stored_size() if size is None else size).cast("long"), lit(1))
    with workspace(docs.sparkSession) as save:
        sized_docs = save(
            docs.withColumns(
                {"size": size, _SORT_COLUMNS[-1]: file_position_hash(docs)}
            )
        )
        sharded = materialize(_assign_shard_and_rank(sized_docs, num_shards))
    min_ranks = dict(sharded.groupBy("shard").agg(F.min(_RANK)).collect())
    min_rank = _lookup_by_index(
        [min_ranks.get(shard, 0) for shard in range(num_shards)], "shard"
    )
    return sharded.withColumn("slot", col(_RANK) - min_rank).drop(_RANK)


def write_shards(docs: DataFrame, output_dir: str, num_shards: int) -> None:
    """Write documents as Parquet to `<output_dir>/shard=<n>`, sorted by slot."""
    sharded = assign_shards(docs, num_shards).repartitionByRange("shard", "slot")
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _assign_shard_and_rank(sized_docs: DataFrame, num_shards: int) -> DataFrame:
    """Add each row's shard and its rank in the global sort order."""
    partitions = compute_range_partitioning(sized_docs, _SORT_COLUMNS)
    partitioned = partitions.assign(sized_docs, _PARTITION)
    sizes = [0] * len(partitions)
    counts = [0] * len(partitions)
    totals = partitioned.groupBy(_PARTITION).agg(F.sum("size"), F.count("*"))
    for partition_id, size, count in totals.collect():
        sizes[partition_id], counts[partition_id] = size, count
    window = Window.partitionBy(_PARTITION).orderBy(*_SORT_COLUMNS)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end_offset = _lookup_by_index(
        list(accumulate(sizes, initial=0)), _PARTITION
    ) + F.sum("size").over(running_window)
    rank = _lookup_by_index(
        list(accumulate(counts, initial=0)), _PARTITION
    ) + row_number().over(window)
    twice_midpoint = (2 * end_offset - col("size")).cast("decimal(20,0)")
    shard = call_function(
        "div", twice_midpoint * num_shards, lit(2 * max(sum(sizes), 1))
    )
    return (
        partitioned.repartitionById(len(partitions), _PARTITION)
        .withColumns({"shard": shard.cast("int"), _RANK: rank})
        .drop(_PARTITION, _SORT_COLUMNS[-1])
    )


def _lookup_by_index(values: list[int], index_col: str) -> Column:
    return get(array_literal(values, LongType()), index_col)
