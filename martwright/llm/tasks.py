"""Spark execution helpers shared by the corpus operators.

Python functions receive Arrow columns in chunks of about 1 MB, so a task's memory usage depends on
its largest row rather than its partition size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.llm.arrays import slice_by_size
from martwright.session import estimate_size_bytes, session_settings
from martwright.sources.scratch import SaveFn, Scratch

PIECE_BYTES = 2**20
ROW_KEY = ["_row_id", "_row_text"]

# Maps input columns to output columns, each an Arrow array, a NumPy array or a list.
BatchFunction = Callable[..., Sequence]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BYTES_PER_CORE = 2**22
_RESULT_COLUMN = "_new_columns"


def sanitized_text() -> Column:
    """Return `text` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add `ROW_KEY`, a join key that matches results to texts even with null or duplicate IDs."""
    row_id = coalesce(col("doc_id").cast("long"), xxhash64("text"))
    return docs.withColumns(dict(zip(ROW_KEY, (row_id, F.hash("text")))))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table with few files across cores, since its scan may be a single task."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size = estimate_size_bytes(df)
    if (
        PIECE_BYTES < size < cores * _SMALL_BYTES_PER_CORE
        and len(df.inputFiles()) < cores
    ):
        return df.repartition(min(cores, size // PIECE_BYTES + 1))
    return df


@contextmanager
def workspace(spark: SparkSession) -> Iterator[SaveFn]:
    """Yield a function that saves intermediate results to shared scratch storage until exit.

    Saved results survive executor loss, so their shuffle files are cleaned up immediately.
    """
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with session_settings(spark, cleanup_conf), Scratch(spark) as scratch:
        yield scratch.save


def annotate(
    df: DataFrame,
    batch_fn: BatchFunction,
    inputs: Sequence[Column],
    fields: str,
    chunk_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Add or overwrite the columns in `fields`. `batch_fn` must return one row per input row."""
    schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in _split_batch(
                pa.RecordBatch.from_struct_array(batch), chunk_bytes
            ):
                yield _batch(batch_fn(*chunk.columns), arrow_schema).to_struct_array()
        _release_memory()

    _limit_batches(df.sparkSession)
    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF for each use.
    udf = arrow_udf(run, schema).asNondeterministic()
    arguments = struct(*(column.alias(f"_{i}") for i, column in enumerate(inputs)))
    outputs = {name: col(_RESULT_COLUMN)[name] for name in schema.names}
    return (
        df.withColumn(_RESULT_COLUMN, udf(arguments))
        .withColumns(outputs)
        .drop(_RESULT_COLUMN)
    )


def flat_map(
    df: DataFrame, batch_fn: BatchFunction, fields: str, chunk_bytes: int = PIECE_BYTES
) -> DataFrame:
    """Apply `batch_fn` to each chunk's columns, producing any number of rows with schema `fields`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_batch(batch, chunk_bytes):
                yield _batch(batch_fn(*chunk.columns), arrow_schema)
        _release_memory()

    _limit_batches(df.sparkSession)
    return df.mapInArrow(run, fields)


def map_groups(
    df: DataFrame, keys: Sequence[str], batch_fn: BatchFunction, fields: str
) -> DataFrame:
    """Shuffle by integer keys and call `batch_fn(batch, offsets)` on batches of complete groups.

    Unlike `applyInArrow`, one call handles many small groups. The caller must bound group size.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in _align_batches_to_groups(batches, keys):
            yield _batch(batch_fn(batch, offsets), arrow_schema)
        _release_memory()

    _limit_batches(df.sparkSession)
    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, fields)


def _limit_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at a few chunks, since each is held both off-heap in the JVM and in Python.

    Evaluation is lazy, so the limit must stay set on the session. A user-set limit is preserved.
    """
    limit = spark.conf.get(_BATCH_BYTES_SETTING, str(4 * PIECE_BYTES))
    spark.conf.set(_BATCH_BYTES_SETTING, limit)


def _release_memory() -> None:
    """Release unused Arrow memory so that idle Spark workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    buffer = None
    for chunk in (
        chunk for batch in batches for chunk in _split_batch(batch, 2 * PIECE_BYTES)
    ):
        buffer = chunk if buffer is None else pa.concat_batches([buffer, chunk])
        key_changed = np.any(
            [np.diff(buffer[key].to_numpy()) != 0 for key in keys], axis=0
        )
        starts = np.flatnonzero(np.append(True, key_changed))
        if len(starts) > 1:
            yield buffer.slice(0, starts[-1]), starts
            buffer = buffer.slice(starts[-1])
    if buffer is not None:
        yield buffer, np.array([0, len(buffer)])


def _split_batch(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    sizes = np.full(len(batch), 8 * batch.num_columns)
    for column in batch.columns:
        if pa.types.is_list(column.type):
            sizes += 4 * column.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        elif not pa.types.is_primitive(column.type):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return (batch[rows] for rows in slice_by_size(sizes, max_bytes))


def _batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema)
