"""A keyed table with streaming upserts, for formats that do not support in-place updates."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from martwright.operators.frames import get_latest_per_key, union_all
from martwright.sources import storage
from martwright.sources.warehouse import IncompleteTableError, Warehouse

_BATCH = "_batch"


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table: micro-batches write changed rows, and reads take the latest per key.

    Write cost therefore scales with the changes, not the table size. To keep reads fast, every 32nd
    batch compacts the last 32 batches, every 1,024th the last 1,024, and so on in powers of
    `compact_every`, so each row is rewritten only a few times. Folders are named after their last
    and first batch ids. A folder whose batch range is covered by another is no longer read. It is
    deleted if this run wrote it; folders from earlier runs are left to a retention policy.
    """

    warehouse: Warehouse
    name: str
    keys: Sequence[str]
    compact_every: int = 32
    _own: dict[str, storage.OwnedFolder] = field(
        default_factory=dict, init=False, compare=False
    )

    def __post_init__(self) -> None:
        if self.compact_every < 2:
            raise ValueError("compacting takes at least two batches")

    def commit(self, updates: DataFrame, batch_id: int) -> None:
        """Write a batch to its own folder. A replayed batch overwrites its previous attempt."""
        num_batches = 1
        while (batch_id + 1) % (num_batches * self.compact_every) == 0:
            num_batches *= self.compact_every
        first_batch_id = batch_id + 1 - num_batches
        df = updates.withColumn(_BATCH, lit(batch_id).cast("bigint"))
        if num_batches > 1:
            df = self._newest([df, *self._parts(since=first_batch_id, before=batch_id)])
        folder = f"{self.name}/{batch_id:012d}-from-{first_batch_id}"
        if not self.warehouse.exists(folder):
            location = self.warehouse.location(folder)
            self._own[folder] = storage.OwnedFolder(self.warehouse.spark, location)
        self.warehouse.write(folder, df, overwrite=True)
        # Retain the folders covering earlier batches, which a replay of this batch would need.
        for superseded in self._own.keys() - {folder, *self._folders(before=batch_id)}:
            self._own.pop(superseded).remove()

    def read(self) -> DataFrame:
        """Return the latest row per key as of the last committed batch."""
        parts = self._parts()
        if not parts:
            raise IncompleteTableError(f"no batch has been committed to {self.name}")
        return self._newest(parts).drop(_BATCH)

    def _newest(self, dfs: Sequence[DataFrame]) -> DataFrame:
        return get_latest_per_key(union_all(dfs), self.keys, [_BATCH])

    def _parts(self, since: int = 0, before: float = math.inf) -> list[DataFrame]:
        return list(map(self.warehouse.read, self._folders(since, before)))

    def _folders(self, since: int = 0, before: float = math.inf) -> list[str]:
        """Return the minimal set of committed folders that covers a batch range."""
        names = storage.list_child_names(
            self.warehouse.spark, self.warehouse.location(self.name)
        )
        folders = []
        for name in reversed(names):
            last_id, first_id = map(int, name.split("-from-"))
            if since <= last_id < before and self.warehouse.is_complete(
                f"{self.name}/{name}"
            ):
                folders.append(f"{self.name}/{name}")
                before = first_id
        return folders
