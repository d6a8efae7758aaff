"""Replay archived input through a stream to backfill its tables or test restarts.

The archive is replayed in a few chunks, in its original arrival order. The stream starts once per
chunk and stops when it has caught up, so every run after the first resumes from a checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martwright.ingest.landing import unpack_line_archive
from martwright.operators.ordering import compute_range_partitioning
from martwright.schema import PERSONAL_COLUMNS
from martwright.sources.scratch import Scratch
from martwright.sources.warehouse import Warehouse
from martwright.streaming.runner import (
    CHECKPOINTS,
    StreamTarget,
    csv_stream,
    feed_stream,
)

StartLoad = Callable[[DataFrame, StreamTarget], StreamingQuery]
NUM_REPLAY_CHUNKS = 3


def replay_feed(
    feed: DataFrame,
    start_load: StartLoad,
    warehouse: Warehouse,
    num_chunks: int = NUM_REPLAY_CHUNKS,
) -> None:
    """Run a streaming load over an entire archived feed, chunked by batch date range."""
    with Scratch(warehouse.spark) as scratch:
        input_dir = scratch.new_path()
        for chunk in _split_into_chunks(feed, "batch_date", num_chunks, warehouse):
            chunk.drop(*PERSONAL_COLUMNS).write.mode("append").parquet(input_dir)
            start_load(
                feed_stream(warehouse.spark, input_dir), StreamTarget(warehouse)
            ).awaitTermination()


def replay_csv_files(
    archive: DataFrame,
    start_load: StartLoad,
    warehouse: Warehouse,
    num_chunks: int = NUM_REPLAY_CHUNKS,
) -> None:
    """Run a streaming load over all files in a line archive, chunked by file name range."""
    with Scratch(warehouse.spark) as scratch:
        landing_dir = scratch.new_path()
        for chunk in _split_into_chunks(archive, "file_name", num_chunks, warehouse):
            unpack_line_archive(chunk, landing_dir)
            start_load(
                csv_stream(warehouse.spark, landing_dir), StreamTarget(warehouse)
            ).awaitTermination()


def _split_into_chunks(
    df: DataFrame, column: str, num_chunks: int, warehouse: Warehouse
) -> list[DataFrame]:
    # A checkpoint from another input folder would treat the replayed files as new data.
    warehouse.refuse_existing([CHECKPOINTS])
    ranges = compute_range_partitioning(
        df.select(column).distinct(), [column], num_chunks
    )
    chunked = ranges.assign(df, "instalment")
    return [
        chunked.filter(chunked.instalment == i).drop("instalment")
        for i in range(len(ranges))
    ]
