"""Tests that results stay consistent when partitions are computed before and after executor loss."""

from __future__ import annotations

import pytest

from martwright.operators.lookup import join_lookup
from martwright.operators.ordering import distinct_with_lag
from martwright.plans.cleaning import read_sales_lines
from martwright.plans.dimensions import stage_lines
from martwright.session import session_settings
from martwright.sources.scratch import materialize
from tests.support import bag


def salted_lookup(lines):
    return join_lookup(lines, lines.groupBy("Item_Id").count(), ["Item_Id"], "left")


def lag_over_all_rows(lines):
    return distinct_with_lag(lines, lines.columns, lines.Total, "previous")


def simulate_executor_loss(spark):
    """Unregister the only local executor's shuffle outputs, as the scheduler does on executor loss."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize("operator", [stage_lines, salted_lookup, lag_over_all_rows])
def test_result_is_consistent_across_executor_loss(
    spark, awkward_dir, as_if_large, operator
):
    sales_df = materialize(read_sales_lines(spark, awkward_dir).repartition(6))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = operator(sales_df)
        partition_ids = range(result_df.rdd.getNumPartitions())
        rows_before = spark.sparkContext.runJob(
            result_df.rdd, list, list(partition_ids[::2])
        )
        simulate_executor_loss(spark)
        rows_after = spark.sparkContext.runJob(
            result_df.rdd, list, list(partition_ids[1::2])
        )
    assert (
        rows_before
        and rows_after
        and bag(rows_before + rows_after) == bag(operator(sales_df))
    )
