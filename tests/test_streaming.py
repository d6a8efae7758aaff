"""Tests that streaming output is unaffected by batching, input order, redelivery and replay."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
import pytest

from martwright.ingest.records import QUARANTINE_TABLE
from martwright.maintenance.order_ranges import ORDERS_PER_RANGE
from martwright.plans.star import Star
from martwright.quality.integrity import duplicate_members
from martwright.registry import load_expected_sql
from martwright.schema import FACT, FEED_SCHEMA, ORDERS, SOURCE
from martwright.sources.catalog import query_warehouse
from martwright.sources.warehouse import TableExistsError
from martwright.streaming import jobs, loads
from martwright.streaming.live_table import LiveTable
from martwright.streaming.runner import (
    CHECKPOINTS,
    StreamTarget,
    csv_stream,
    feed_stream,
)
from martwright.streaming.star import LINES, VERSIONS, load_changes, start_star_load
from tests.support import (
    query_duckdb,
    bag,
    make_change_record,
    to_csv_line,
    create_df,
    write_landing_file,
    to_local_path,
    make_sale,
    write_table,
)

FEED_LOADS = {
    jobs.stream_feed_dedup: (loads.start_feed_dedup, loads.read_changes),
    jobs.stream_star_load: (
        start_star_load,
        lambda warehouse: Star.from_warehouse(warehouse).report(),
    ),
    jobs.stream_line_status: (loads.start_line_status, loads.read_line_status),
    jobs.stream_hourly_revenue: (loads.start_hourly_revenue, loads.read_hourly_revenue),
    jobs.stream_load_monitor: (loads.start_load_monitor, loads.read_load_monitor),
}


def simulate_crash_before_commit(warehouse, batch_id):
    """Delete a batch's checkpoint commit files to simulate a crash after its output was written."""
    commit_files = list(
        to_local_path(warehouse.location(CHECKPOINTS)).glob(f"*/commits/*{batch_id}*")
    )
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()


@pytest.mark.parametrize("job", FEED_LOADS)
def test_feed_load_handles_out_of_order_input_and_crash_recovery(
    spark, awkward_dir, warehouse, tmp_path, job
):
    start_query, read_output = FEED_LOADS[job]
    changes = pq.read_table(f"{awkward_dir}/sales_feed.parquet").to_pylist()
    random.Random(0).shuffle(changes)
    input_dir = tmp_path / "inbox"

    def write_and_process_file(file_index):
        write_table(
            input_dir / f"{file_index}.parquet", changes[file_index::2], FEED_SCHEMA
        )
        target = StreamTarget(warehouse, state_partitions=2)
        start_query(feed_stream(spark, str(input_dir)), target).awaitTermination()

    write_and_process_file(0)
    simulate_crash_before_commit(warehouse, batch_id=0)
    write_and_process_file(1)
    assert bag(read_output(warehouse)) == bag(
        query_duckdb(awkward_dir, load_expected_sql(job))[1]
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_csv_files_are_ingested_exactly_once_regardless_of_mtime(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    csv_line = to_csv_line(make_sale())

    def ingest_available_files():
        stream_df = csv_stream(spark, str(landing_dir))
        loads.start_csv_ingest(stream_df, StreamTarget(warehouse)).awaitTermination()

    write_landing_file(landing_dir, "a.csv", csv_line, csv_line, "cut,off")
    ingest_available_files()
    simulate_crash_before_commit(warehouse, batch_id=0)
    write_landing_file(landing_dir, "b.csv", csv_line)
    os.utime(landing_dir / "b.csv", (1e9, 1e9))
    ingest_available_files()
    assert bag(warehouse.read(SOURCE).select("file_name")) == bag(
        zip(["a.csv", "a.csv", "b.csv"])
    )
    assert warehouse.read(QUARANTINE_TABLE).count() == 1


def test_stream_rejects_existing_table_without_checkpoint(spark, warehouse, tmp_path):
    write_landing_file(tmp_path / "landing", "a.csv", to_csv_line(make_sale()))
    warehouse.write(SOURCE, spark.range(1))
    stream_df = csv_stream(spark, str(tmp_path / "landing"))
    with pytest.raises(TableExistsError):
        loads.start_csv_ingest(stream_df, StreamTarget(warehouse))


def test_running_stream_picks_up_new_files(spark, warehouse, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    target = StreamTarget(warehouse, interval="100 milliseconds", state_partitions=1)
    query = loads.start_line_status(feed_stream(spark, str(input_dir)), target)
    try:
        for index, status in enumerate(["pending", "shipped"]):
            write_table(
                tmp_path / "next",
                [make_change_record(index, index, status=status)],
                FEED_SCHEMA,
            )
            (tmp_path / "next").rename(input_dir / f"{index}.parquet")
            query.processAllAvailable()
            query.processAllAvailable()
            state = loads.read_line_status(warehouse).first()
            assert (state.Status, state.seconds_to_settle) == (
                status,
                index * 60 or None,
            )
    finally:
        query.stop()


def test_surrogate_keys_are_stable_across_updates_deletes_and_reinserts(
    spark, warehouse
):
    def load_batch_and_read_star(batch_id, *changes):
        load_changes(warehouse, create_df(spark, changes, FEED_SCHEMA), batch_id)
        star = Star.from_warehouse(warehouse)
        fact_rows = (
            star.lines("Order_Id")
            .select("Order_Id", "Sales_ID", "Purchase_Id")
            .collect()
        )
        return star, {order_id: tuple(ids) for order_id, *ids in fact_rows}

    _, keys_by_order = load_batch_and_read_star(
        0, make_change_record(1, 1, order_id=5), make_change_record(2, 1, order_id=6)
    )
    assert keys_by_order == {5: (1, 1), 6: (2, 2)}
    deletion = make_change_record(3, 2, order_id=5, qty_ordered=1)
    update = make_change_record(4, 2, order_id=6, status="x")
    _, keys_by_order = load_batch_and_read_star(
        1, deletion, update, make_change_record(5, 2, order_id=4)
    )
    assert keys_by_order == {4: (3, 3), 6: (2, 4)}
    star, keys_by_order = load_batch_and_read_star(
        2, make_change_record(6, 3, order_id=5), make_change_record(7, 0, order_id=6)
    )
    assert keys_by_order == {4: (3, 3), 5: (1, 1), 6: (2, 4)}
    assert duplicate_members(star.dimensions).isEmpty()


def test_batch_prunes_unaffected_order_range_partitions(spark, warehouse):
    def load_batch(batch_id, *changes):
        load_changes(warehouse, create_df(spark, changes, FEED_SCHEMA), batch_id)

    load_batch(
        0,
        make_change_record(1, 0, order_id=1),
        make_change_record(2, 0, order_id=ORDERS_PER_RANGE),
    )
    unaffected_files = to_local_path(warehouse.root).glob("*/order_range=1/part-*")
    original_contents = {file: file.read_bytes() for file in unaffected_files}
    assert {file.parts[-3] for file in original_contents} == {
        FACT,
        ORDERS.table,
        LINES.table,
        VERSIONS,
    }
    # The files are corrupted on purpose, so that any read of them would fail the batch.
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    load_batch(
        1,
        make_change_record(3, 1, order_id=1, qty_ordered=1),
        make_change_record(4, 1, order_id=2),
    )
    for file, content in original_contents.items():
        file.write_bytes(content)
    statement = "SELECT Order_Id, Sales_ID FROM fact_sales LEFT JOIN dim_orders USING (Purchase_Id)"
    assert bag(query_warehouse(warehouse, statement)) == bag(
        [(ORDERS_PER_RANGE, 2), (2, 3)]
    )


def test_live_table_handles_compaction_replay_and_partial_writes(spark, warehouse):
    table = LiveTable(warehouse, "t", ["k"], compact_every=2)
    expected = {}
    for batch_id in (0, 1, 2, 2, 3, 3, 4, 5, 6):
        upserts = {batch_id % 3: batch_id, None: batch_id}
        table.commit(create_df(spark, upserts.items(), "k int, v int"), batch_id)
        expected.update(upserts)
        assert bag(table.read()) == bag(expected.items())
    scanned_dirs = {
        file.split("/")[-2].lstrip("0") for file in table.read().inputFiles()
    }
    assert scanned_dirs == {"3-from-0", "5-from-4", "6-from-6"}
    assert len(list(to_local_path(warehouse.location("t")).iterdir())) == len(
        scanned_dirs
    )
    (to_local_path(warehouse.location("t")) / "000000000007-from-0").mkdir()
    assert bag(table.read()) == bag(expected.items())
