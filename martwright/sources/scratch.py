"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

A written table outlives the executors that computed it, cuts the lineage of a loop, and gives
the optimizer a true size to decide broadcasts by.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from martwright.sources import storage

# A function that saves an intermediate DataFrame: `materialize`, or `save` on an open `Scratch`.
SaveFn = Callable[[DataFrame], DataFrame]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, accessible to all executors."""
    return f"{_get_shared_folder(spark).rstrip('/')}/martwright/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    As with a checkpoint, the files are retained because the caller's result reads them lazily.
    Jobs that write their own output should use `Scratch`, which cleans up on exit.
    """
    return Scratch(rows.sparkSession).save(rows)


class Scratch:
    """A temporary directory for intermediate tables, deleted when the `with` block exits."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = storage.OwnedFolder(spark, new_scratch_path(spark, "scratch"))

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def new_path(self) -> str:
        """Return a unique path in the scratch directory."""
        return f"{self._folder.path}/{uuid.uuid4().hex}"

    def save(self, rows: DataFrame) -> DataFrame:
        """Write a DataFrame to the scratch directory and read it back."""
        path = self.new_path()
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="martwright-"))
    return sc.getCheckpointDir()
