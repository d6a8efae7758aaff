"""Streaming jobs. Each replays input from `data_dir` through a load and returns the final table.

Tables are written to `target`, which defaults to a new directory under `spark.checkpoint.dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.star import Star
from martwright.sources.tables import read_feed, read_line_archive
from martwright.sources.warehouse import Warehouse
from martwright.streaming import loads
from martwright.streaming.replay import StartLoad, replay_csv_files, replay_feed
from martwright.streaming.star import start_star_load


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Clean CSV files as they land and append them to the source table exactly once.

    Sales become available without waiting for a batch load. Invalid rows are quarantined, and
    each stored row includes its source file name.
    """
    warehouse = Warehouse.at(spark, target)
    replay_csv_files(
        read_line_archive(spark, data_dir), loads.start_csv_ingest, warehouse
    )
    return loads.read_streamed_source(warehouse)


def stream_feed_dedup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate the streaming change feed and store it without PII columns.

    The source system can resend changes weeks later; downstream readers see each only once.
    Void records, which have a quantity of 0 or null, are retained.
    """
    return loads.read_changes(_replay(spark, data_dir, target, loads.start_feed_dedup))


def stream_star_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the change feed into a star schema and return the facts joined to their dimensions.

    Each order line reflects its latest change, regardless of arrival order. A line has no fact
    row if that change voids it or has a null key. Surrogate keys are stable.
    """
    return Star.from_warehouse(
        _replay(spark, data_dir, target, start_star_load)
    ).report()


def stream_line_status(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Track each order line's status and time taken to leave 'pending' from the change stream.

    Useful for finding stuck lines and measuring processing time. Returns one row per line, with
    its change count and first and last change timestamps.
    """
    return loads.read_line_status(
        _replay(spark, data_dir, target, loads.start_line_status)
    )


def stream_hourly_revenue(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain hourly totals by region for the sales entering each status.

    Surfaces cancellation spikes and inactive hours in near real time. Hours are in UTC. Duplicate
    changes are counted once, and late changes are assigned to their event-time hour.
    """
    return loads.read_hourly_revenue(
        _replay(spark, data_dir, target, loads.start_hourly_revenue)
    )


def stream_load_monitor(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain control counts per feed batch: duplicates, late changes and rows a load would drop.

    The counts surface data quality problems in the feed. Each change in a batch is classified
    as void, null-key or loadable.
    """
    return loads.read_load_monitor(
        _replay(spark, data_dir, target, loads.start_load_monitor)
    )


def _replay(
    spark: SparkSession, data_dir: str, target: str | None, start: StartLoad
) -> Warehouse:
    warehouse = Warehouse.at(spark, target)
    replay_feed(read_feed(spark, data_dir), start, warehouse)
    return warehouse
