"""Row-level expressions over multiple columns."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat_ws,
    from_json,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true if all the given columns are non-null."""
    return all_of(isnotnull(column) for column in columns)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in the given order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a null-aware 64-bit hash of the columns.

    Spark's hash functions skip nulls, so (null, 'a') and ('a', null) would otherwise collide.
    """
    hash_inputs = [expr for column in columns for expr in (isnull(column), column)]
    return xxhash64(lit(seed), *hash_inputs)


def file_position_hash(df: DataFrame) -> Column:
    """Hash each row's source file path and row index to distinguish identical rows.

    Unlike a random number or a partition id, the hash is deterministic across task retries. It is
    constant for rows not read directly from files, and constant per file for non-Parquet formats.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return lit(0)
    field_names = df.select(metadata).schema[0].dataType.names
    return xxhash64(
        *(metadata[name] for name in ("file_path", "row_index") if name in field_names)
    )


def array_literal(values: Sequence[object], element_type: DataType) -> Column:
    """Build a constant array from one JSON literal instead of one expression per element."""
    strings = from_json(
        lit(json.dumps([str(value) for value in values])), "array<string>"
    )
    return strings.cast(ArrayType(element_type))
