"""Tests for physical plan properties that affect job scalability."""

from __future__ import annotations

import re

import pytest

from martwright.ingest.landing import read_sales_csv
from martwright.operators.baskets import find_frequent_itemsets
from martwright.plans.cleaning import read_sales_lines
from martwright.plans.dimensions import stage_lines
from martwright.plans.star import Star
from martwright.quality import jobs as quality
from martwright.reports import jobs as reports
from martwright.sources.scratch import Scratch
from tests.support import create_df, write_landing_file, get_physical_plan


def get_scanned_columns(plan: str) -> set[str]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


def count_operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "job, pushed, columns",
    [
        (quality.user_lookup, "EqualTo(user_name,bulkdesk)", {"user_name", "cust_id"}),
        (
            quality.distinct_order_ids,
            "Not(EqualTo(qty_ordered,1))",
            {"order_id", "qty_ordered"},
        ),
        (
            quality.order_date_column_check,
            "IsNotNull(order_date)",
            {"purchase_id", "order_date"},
        ),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_dir, job, pushed, columns
):
    plan = get_physical_plan(job(spark, small_dir))
    assert pushed in plan
    assert get_scanned_columns(plan) == columns


@pytest.mark.parametrize(
    "job",
    [
        quality.source_null_profile,
        quality.source_control_totals,
        quality.column_value_profile,
        quality.measure_rule_check,
        quality.approx_dimension_sizes,
        quality.approx_hot_keys,
        reports.customer_cohort_retention,
    ],
)
def test_extract_is_scanned_once(spark, small_dir, job):
    assert (
        count_operators(get_physical_plan(job(spark, small_dir)), "Scan parquet") == 1
    )


def test_small_dimensions_are_joined_without_a_shuffle(spark, small_dir):
    plan = get_physical_plan(Star.from_data_dir(spark, small_dir).report())
    assert (
        count_operators(plan, "BroadcastHashJoin"),
        count_operators(plan, "Exchange"),
    ) == (5, 0)


def test_large_dimensions_are_never_broadcast(spark, small_dir, as_if_large):
    plan = get_physical_plan(Star.from_data_dir(spark, small_dir).report())
    assert "Broadcast" not in plan and "_salt" in plan


def test_top_items_limit_is_applied_before_shuffle(spark, small_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        reports.top_items_per_region(spark, small_dir)
    )


def test_control_totals_scan_fact_table_twice(spark, small_dir, as_if_large):
    plan = get_physical_plan(quality.stored_mart_control_totals(spark, small_dir))
    assert len(re.findall(r"Location: .*stored_fact", plan)) == 2


def test_valid_csv_records_are_read_in_one_scan(spark, tmp_path):
    write_landing_file(tmp_path, "a.csv")
    assert (
        count_operators(get_physical_plan(read_sales_csv(spark, str(tmp_path))), "Scan")
        == 1
    )


def test_line_numbering_uses_narrow_sort_key(spark, small_dir, as_if_large):
    plan = get_physical_plan(stage_lines(read_sales_lines(spark, small_dir)))
    sort_columns = set(re.findall(r"(\w+)#\d+L? ASC", plan))
    assert sort_columns == {
        "_range",
        "Order_Date",
        "Order_Id",
        "Item_Id",
        "_digest",
        "_position",
    }


def test_itemset_candidates_are_generated_once_per_level(
    spark, as_if_large, monkeypatch
):
    plans, original_save = [], Scratch.save

    def record_plan_and_save(scratch, df):
        plans.append(get_physical_plan(df))
        return original_save(scratch, df)

    monkeypatch.setattr(Scratch, "save", record_plan_and_save)
    baskets_df = create_df(
        spark, [(b, i) for b in range(2) for i in range(4)], "basket int, item int"
    )
    itemsets_df = find_frequent_itemsets(baskets_df, min_baskets=2)
    assert itemsets_df.count() == 6 + 4 + 1
    assert (
        sum(
            plan.count("posexplode(members")
            for plan in [*plans, get_physical_plan(itemsets_df)]
        )
        == 3
    )
