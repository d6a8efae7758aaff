"""Tests for session helpers. Jobs share the caller's SparkSession and must restore its config."""

from __future__ import annotations

import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, isnull

from martwright import session
from martwright.sources.scratch import materialize
from tests.support import get_physical_plan


def test_defaults_respect_user_config_and_are_reverted_on_error(spark):
    unset_key = "spark.sql.files.openCostInBytes"
    user_set_key = "spark.sql.shuffle.partitions"
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), session.session_defaults(
        spark, {unset_key: "1", user_set_key: "1"}
    ):
        assert (spark.conf.get(unset_key), spark.conf.get(user_set_key)) == ("1", "8")
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_shuffle_partitions_increase_only_for_large_tables(spark, monkeypatch):
    df = materialize(spark.range(10_000))
    with session.scale_shuffle_partitions(df):
        assert session.get_shuffle_partitions(spark) == 8
    monkeypatch.setattr(
        session, "FILE_BYTES_PER_PARTITION", session.estimate_size_bytes(df) // 50
    )
    with session.scale_shuffle_partitions(df):
        assert "hashpartitioning(id#, 50)" in re.sub(
            r"#\w+", "#", get_physical_plan(df.distinct())
        )
    assert session.get_shuffle_partitions(spark) == 8


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert session.run_concurrently(
        spark, [spark.range(n).count for n in (3, 1, 2)]
    ) == [3, 1, 2]
    failing_df = spark.range(3).filter(isnull(assert_true(col("id") < 0)))
    with pytest.raises(PySparkException):
        session.run_concurrently(spark, [spark.range(3).count, failing_df.count])
