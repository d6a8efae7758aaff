"""Test contiguous shard assignment against a running sum computed in plain Python."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest

from martwright.llm import jobs
from martwright.llm.sharding import assign_shards, write_shards
from tests.llm.oracles import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_table_rows,
)
from tests.support import bag, create_df


def compute_expected_shard_positions(
    sizes: list[int], num_shards: int
) -> list[tuple[int, int]]:
    positions = []
    rows_per_shard = Counter()
    offset = 0
    for size in sizes:
        shard = (2 * offset + size) * num_shards // (2 * sum(sizes))
        positions.append((shard, rows_per_shard[shard]))
        rows_per_shard[shard] += 1
        offset += size
    return positions


def test_assigns_edge_case_rows_across_many_partitions(spark, as_if_large):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(i, i % 40) for i in range(90)),
        "é" * 3_000,
    ]
    rows = [(None, "no id")] * 2 + [(-5, "repeated")] * 50 + list(enumerate(texts))
    docs_df = create_df(
        spark, [(*row, "old") for row in rows], "doc_id long, text string, shard string"
    )
    sizes = [len((text or "").encode()) + 1 for _, text in rows]
    expected = [
        (*row, size, *position)
        for row, size, position in zip(
            rows, sizes, compute_expected_shard_positions(sizes, 7)
        )
    ]
    sharded_df = assign_shards(docs_df, 7).select(
        "doc_id", "text", "size", "shard", "slot"
    )
    assert bag(sharded_df) == bag(expected)


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), 4).count() == 0
    with pytest.raises(ValueError, match="shards must be"):
        assign_shards(documents(spark, []), 0)


def test_written_shards_preserve_document_order(spark, tmp_path):
    texts = [generate_text(i, 10) for i in range(40)]
    write_shards(documents(spark, texts), str(tmp_path / "shards"), 3)
    shard_dfs = [
        spark.read.parquet(str(tmp_path / f"shards/shard={n}")) for n in range(3)
    ]
    assert [
        row.text for df in shard_dfs for row in df.orderBy("slot").collect()
    ] == texts


def test_job_balances_shards_by_byte_size(spark, medium_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(medium_dir, "documents")
    }
    sizes = {i: len(texts[i]) + 1 for i in sorted(texts)}
    positions = dict(
        zip(sizes, compute_expected_shard_positions(list(sizes.values()), 16))
    )
    assert collect_by_id(jobs.balanced_shards(spark, medium_dir)) == {
        i: (i, size, zlib.crc32(texts[i]), "bytes", *positions[i], None)
        for i, size in sizes.items()
    }
    for shard in range(16):
        shard_bytes = sum(size for i, size in sizes.items() if positions[i][0] == shard)
        assert abs(shard_bytes - sum(sizes.values()) / 16) <= max(sizes.values())
