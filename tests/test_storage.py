"""Tests for the warehouse, the catalog and scratch storage."""

from __future__ import annotations

import shutil
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, isnull

from martwright.session import session_settings
from martwright.sources.catalog import (
    create_database,
    create_table_as,
    describe_tables,
    query_warehouse,
    register_tables,
    run_sql,
    save_managed_table,
)
from martwright.sources.scratch import Scratch, materialize, new_scratch_path
from martwright.sources.warehouse import (
    IncompleteTableError,
    TableExistsError,
    Warehouse,
)
from tests.support import bag, list_data_files, create_df, to_local_path


def inject_failure(df):
    return df.filter(isnull(assert_true(col("id") < 0)))


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_write_requires_overwrite_to_replace_table(spark, tmp_path, fmt):
    warehouse = Warehouse(spark, str(tmp_path), fmt)
    warehouse.write("t", spark.range(3))
    with pytest.raises(TableExistsError):
        warehouse.write("t", spark.range(5))
    assert Warehouse(spark, str(tmp_path), fmt).read("t").count() == 3
    assert warehouse.write("t", spark.range(5), overwrite=True).count() == 5


def test_write_marks_table_complete_when_success_markers_are_disabled(spark, warehouse):
    with session_settings(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        warehouse.write("t", spark.range(3))
    assert warehouse.tables() == ["t"]


def test_failed_write_leaves_no_readable_table(spark, warehouse):
    with pytest.raises(PySparkException):
        warehouse.write("t", inject_failure(spark.range(3)))
    assert warehouse.tables() == []
    with pytest.raises(IncompleteTableError):
        warehouse.read("t")


def test_rewrite_can_read_target_table_and_preserves_it_on_failure(spark, warehouse):
    original_df = warehouse.write("t", spark.range(3))
    with pytest.raises(PySparkException):
        warehouse.rewrite("t", inject_failure(original_df))
    paths_after_failure = set(to_local_path(warehouse.root).iterdir())
    doubled_df = warehouse.rewrite(
        "t", warehouse.read("t").select((col("id") * 2).alias("id"))
    )
    assert bag(doubled_df) == bag(warehouse.read("t")) == bag([(0,), (2,), (4,)])
    assert set(to_local_path(warehouse.root).iterdir()) == paths_after_failure


def test_append_ignores_uncommitted_files_from_killed_job(spark, warehouse):
    warehouse.append("t", spark.range(3, numPartitions=1))
    table_dir = to_local_path(warehouse.location("t"))
    stale_task_dir = table_dir / "_temporary" / "0" / "task_202501010000_0001_m_000000"
    stale_task_dir.mkdir(parents=True)
    shutil.copy(
        next(table_dir.glob("part-*")), stale_task_dir / "part-leftover.parquet"
    )
    warehouse.append("t", spark.range(3, 5))
    assert bag(warehouse.read("t")) == bag(zip(range(5)))


def test_replace_partitions_overwrites_or_clears_only_target_partitions(
    spark, warehouse
):
    schema = "n int, p string"
    df = create_df(spark, [(1, "kept"), (2, "changed"), (3, "gone"), (4, None)], schema)
    warehouse.write("t", df, partition_by="p")
    files_before = list_data_files(warehouse.location("t/p=kept"))
    warehouse.replace_partitions(
        "t", create_df(spark, [(5, "changed")], schema), "p", ["gone", None]
    )
    assert bag(warehouse.read("t")) == bag([(1, "kept"), (5, "changed")])
    assert list_data_files(warehouse.location("t/p=kept")) == files_before


def test_sql_resolves_table_names_case_insensitively(spark, warehouse):
    df = create_df(spark, [(1, "a"), (2, "b")], "N int, p string")
    warehouse.write("flat", df)
    warehouse.write("split", df, partition_by="p")
    statement = "SELECT p, sum(n) FROM Flat JOIN SPLIT USING (n, p) GROUP BY p"
    for _ in range(2):
        register_tables(warehouse, "shop_test", warehouse.tables())
        assert bag(run_sql(spark, "shop_test", statement)) == bag([("a", 1), ("b", 2)])
    assert spark.catalog.currentDatabase() == "default"
    assert bag(query_warehouse(warehouse, statement)) == bag([("a", 1), ("b", 2)])
    assert not spark.catalog.tableExists("flat")
    column_metadata = (
        describe_tables(spark, "shop_test", ["flat"]).orderBy("position").first()
    )
    assert column_metadata[:5] == ("flat", 1, "n", "int", "parquet")
    assert to_local_path(column_metadata.location) == to_local_path(
        warehouse.location("flat")
    )


def test_register_tables_does_not_replace_managed_table(spark, warehouse):
    warehouse.write("precious", spark.range(1))
    spark.range(3).write.saveAsTable("precious")
    with pytest.raises(TableExistsError):
        register_tables(warehouse, "default", ["precious"])
    assert spark.table("precious").count() == 3


def test_managed_tables_support_save_ctas_and_explicit_overwrite(spark, warehouse):
    create_database(warehouse, "managed_test")
    save_managed_table(spark.range(3), "managed_test", "numbers")
    with pytest.raises(TableExistsError):
        save_managed_table(spark.range(5), "managed_test", "Numbers")
    save_managed_table(spark.range(5), "managed_test", "numbers", overwrite=True)
    odd_df = create_table_as(
        spark, "managed_test", "odd", "SELECT id FROM numbers WHERE id % 2 = 1"
    )
    assert bag(odd_df) == bag([(1,), (3,)])
    assert spark.catalog.getTable("managed_test.odd").tableType == "MANAGED"
    assert list_data_files(warehouse.location("_catalog/odd"))


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialized_df = materialize(spark.range(3))
    files_before = list_data_files(checkpoint_dir)
    with Scratch(spark) as scratch:
        assert scratch.save(spark.range(2)).count() == 2
        assert list_data_files(checkpoint_dir) > files_before
    assert list_data_files(checkpoint_dir) == files_before
    assert materialized_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(**{"conf.get.return_value": None})
    cluster_session.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "scratch")
