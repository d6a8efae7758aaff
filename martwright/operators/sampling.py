"""Exact-size stratified random sampling, reproducible from a seed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number, shiftright, xxhash64

from martwright.functions.measures import integer_divide
from martwright.functions.rows import row_hash
from martwright.operators.frames import expand_range
from martwright.operators.lookup import join_lookup, prefilter
from martwright.sources.scratch import Scratch, materialize

_BUCKET_BITS = 14


def stratified_sample(
    df: DataFrame, stratum: str, percent: int, seed: int = 0
) -> DataFrame:
    """Sample `percent` of each stratum's rows, rounded up, without replacement.

    Each row gets a sampling hash of the seed, its values and its index among duplicates. The rows
    with the lowest hashes are selected, so the result is independent of file layout and
    partitioning. Sampling runs on row hashes only; the full rows are joined back afterwards.
    """
    keys = [stratum, "_row"]
    hashed_df = df.withColumn("_row", row_hash(df.columns))
    with Scratch(df.sparkSession) as scratch:
        counts_df = scratch.save(
            hashed_df.groupBy(*keys).agg(count("*").alias("_copies"))
        )
        expanded_df = expand_range(counts_df, lit(1), col("_copies"), "_copy")
        candidates_df = expanded_df.withColumn(
            "_lot", xxhash64(lit(seed), "_row", "_copy")
        )
        sample_df = scratch.save(
            _select_lowest_hashes(candidates_df, stratum, percent, scratch).select(
                *keys
            )
        )
        lookup_df = prefilter(hashed_df, sample_df, ["_row"]).dropDuplicates(keys)
        return materialize(
            join_lookup(sample_df, lookup_df, keys, null_safe=True).select(*df.columns)
        )


def _select_lowest_hashes(
    df: DataFrame, stratum: str, percent: int, scratch: Scratch
) -> DataFrame:
    """Select each stratum's lowest hashes, sorting only within the buckets the sample needs."""
    df = df.withColumn("_cell", shiftright("_lot", 64 - _BUCKET_BITS))
    quotas_df = scratch.save(_compute_bucket_quotas(df, stratum, percent))
    bucket_window = Window.partitionBy(stratum, "_cell").orderBy("_lot")
    return (
        join_lookup(df, quotas_df, [stratum, "_cell"], null_safe=True)
        .withColumn("_rank", row_number().over(bucket_window))
        .filter(col("_rank") <= col("_still_wanted"))
    )


def _compute_bucket_quotas(df: DataFrame, stratum: str, percent: int) -> DataFrame:
    """Return the buckets to sample, each with the quota remaining after all lower buckets."""
    stratum_window = Window.partitionBy(stratum)
    sample_size = integer_divide(
        F.sum("count").over(stratum_window) * percent + 99, 100
    )
    preceding_count = F.sum("count").over(stratum_window.orderBy("_cell")) - col(
        "count"
    )
    return (
        df.groupBy(stratum, "_cell")
        .count()
        .select(
            stratum, "_cell", (sample_size - preceding_count).alias("_still_wanted")
        )
        .filter(col("_still_wanted") > 0)
    )
