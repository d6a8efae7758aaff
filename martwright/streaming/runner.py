"""Sources, checkpoints and triggers shared by all streaming loads."""

from __future__ import annotations

import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from martwright.ingest.landing import stream_landing_folder
from martwright.ingest.records import BALANCED_SCAN_CONF
from martwright.schema import FEED_SCHEMA
from martwright.session import session_defaults, session_settings
from martwright.sources.warehouse import Warehouse

CHECKPOINTS = "_checkpoints"

# Cap the micro-batch size when processing a backlog, and accept files of any age. By default,
# Spark ignores files more than a week older than the newest one it has seen.
_SOURCE_OPTIONS = {"maxBytesPerTrigger": str(2**38), "maxFileAge": "36500d"}

# No load uses a watermark, because late changes must never be dropped. State is therefore
# unbounded, so keep it on disk in RocksDB rather than on the heap and use changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A query copies the session config when it starts, so queries must start one at a time.
_query_start_lock = threading.Lock()


def feed_stream(spark: SparkSession, inbox: str, **options: str) -> DataFrame:
    """Stream change records from the Parquet files arriving in a folder."""
    reader = spark.readStream.schema(FEED_SCHEMA).options(
        **{**_SOURCE_OPTIONS, **options}
    )
    return reader.parquet(inbox)


def csv_stream(spark: SparkSession, landing_folder: str, **options: str) -> DataFrame:
    """Stream unvalidated lines from the sales CSV files arriving in a folder."""
    return stream_landing_folder(
        spark, landing_folder, **{**_SOURCE_OPTIONS, **options}
    )


@dataclass(frozen=True)
class StreamTarget:
    """Sink and trigger settings for a stream. Checkpoints are stored alongside their tables.

    Without an `interval` such as '1 minute', the stream processes the available data and stops.
    `state_partitions` is fixed when the stream first starts. It defaults to the number of cores,
    or to the session's shuffle partition count if that is explicitly set higher.
    """

    warehouse: Warehouse
    interval: str | None = None
    state_partitions: int | None = None

    def start(self, table: str, writer: DataStreamWriter) -> StreamingQuery:
        """Start the streaming query for a table, resuming from its checkpoint if there is one.

        Fails if the table exists without a checkpoint, because batch ids would restart at 0 and
        collide with the existing data.
        """
        spark = self.warehouse.spark
        checkpoint = f"{CHECKPOINTS}/{table}"
        if not self.warehouse.exists(checkpoint):
            self.warehouse.refuse_existing([table])
        configured = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 1)
        partitions = self.state_partitions or max(
            configured, spark.sparkContext.defaultParallelism
        )
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", self.warehouse.location(checkpoint)
        )
        with (
            _query_start_lock,
            session_defaults(spark, {**_STATE_SETTINGS, **BALANCED_SCAN_CONF}),
            session_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}),
        ):
            return writer.trigger(**trigger).start()

    def append(self, table: str, df: DataFrame) -> StreamingQuery:
        """Append a stream to a table. The file sink's commit log ensures exactly-once writes."""
        writer = df.writeStream.format(self.warehouse.fmt)
        return self.start(table, writer.option("path", self.warehouse.location(table)))
