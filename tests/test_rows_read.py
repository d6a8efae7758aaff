"""Tests that mart jobs avoid redundant table scans while producing exact results."""

from __future__ import annotations

from decimal import Decimal

import pytest

from martwright import registry
from martwright.maintenance import upkeep
from martwright.maintenance.append import reserve_ids
from martwright.operators.frames import content_digest, join_on
from martwright.operators.lookup import Lookup, join_in_ranges
from martwright.plans import jobs
from martwright.plans.build import MartBuilder
from martwright.plans.cleaning import clean_sales, has_all_keys
from martwright.plans.star import Star
from martwright.quality import reconcile
from martwright.quality.recording import CHECKS, record_checks
from martwright.schema import EXPORT_SCHEMA, FACT, MART_COLUMNS, REPORT, SOURCE
from martwright.sources.scratch import materialize
from martwright.sources.warehouse import Warehouse
from tests.support import (
    RUN_DATE,
    query_duckdb,
    bag,
    create_df,
    count_rows_read,
    make_sale,
    write_data_dir,
)

# Use many sales lines and small dimensions so that sales and fact scans dominate the rows read.
ROW_COUNT = 5_000
EDGE_CASE_SALES = [
    make_sale(order_id=None),
    make_sale(order_date=None),
    make_sale(region=None),
    make_sale(zip=None, total=Decimal(10**6)),
    make_sale(total=None),
    make_sale(total=None),
]


def generate_sales(count):
    regular_sales = [
        make_sale(order_id=n % 3, state=f"State {n % 25}", total=Decimal(n // 2))
        for n in range(count - len(EDGE_CASE_SALES))
    ]
    return regular_sales + EDGE_CASE_SALES


def materialize_clean_sales(spark, count=ROW_COUNT):
    return materialize(
        clean_sales(create_df(spark, generate_sales(count), EXPORT_SCHEMA))
    )


def count_scans(spark, action) -> int:
    return round(count_rows_read(spark, action) / ROW_COUNT)


@pytest.mark.parametrize(
    "ids", [range(1, 41), range(10, 12), range(500, 900), range(0)]
)
def test_join_in_known_ranges_is_lazy_and_matches_inner_join(spark, as_if_large, ids):
    values = [(n or None, n % 3 or None) for n in (*range(41), 7, 7)]
    df = materialize(create_df(spark, values, "n long, k int"))
    lookup_df = create_df(
        spark, [(1, "a"), (2, "b"), (None, "c")], "k int, name string"
    )
    results = []

    def plan_join():
        results.append(join_in_ranges(df, [Lookup(lookup_df, ["k"])], ["n"], ids))

    assert count_rows_read(spark, plan_join) == 0
    assert bag(results[0]) == bag(join_on(df, lookup_df, ["k"], "inner"))


def test_append_computes_months_and_ids_in_one_scan(
    spark, warehouse, as_if_large, monkeypatch
):
    initial_df = materialize_clean_sales(spark, 10)
    extract_df = materialize_clean_sales(spark)
    MartBuilder(warehouse, initial_df, RUN_DATE, by_month=True).run()
    monkeypatch.setattr(upkeep, "record_checks", lambda warehouse: None)
    maintenance = upkeep.MartMaintenance(warehouse, RUN_DATE)

    # Scans: digest 1, ID assignment 4 (skewed orders), dimensions 5, facts 6, report 6, source 1.
    assert count_scans(spark, lambda: maintenance.append(extract_df)) == 23
    rerun = maintenance.append(extract_df)
    assert (rerun.months, rerun.sales_ids) == (
        {None, "2024-03-01"},
        range(11, ROW_COUNT + 11),
    )
    all_sales_df = initial_df.union(extract_df)
    assert bag(warehouse.read(SOURCE).select(*MART_COLUMNS)) == bag(all_sales_df)
    report_df = warehouse.read(REPORT).select(*MART_COLUMNS)
    assert bag(report_df) == bag(all_sales_df.filter(has_all_keys()))


@pytest.mark.parametrize("sales", [[], EDGE_CASE_SALES])
def test_extract_is_identified_by_digest_of_all_rows(spark, warehouse, sales):
    sales_df = clean_sales(create_df(spark, sales, EXPORT_SCHEMA))
    load = reserve_ids(warehouse, sales_df, largest_stored=7)
    assert load.digest == sales_df.agg(content_digest(sales_df.columns)).first()[0]
    assert (load.sales_ids, load.fact_count) == (
        range(8, 8 + len(sales)),
        len(sales[4:]),
    )


def test_managed_build_counts_lines_and_orders_once(spark, tmp_path, as_if_large):
    data_dir = write_data_dir(tmp_path, sales_export=generate_sales(ROW_COUNT))
    results = []

    def build():
        results.append(bag(jobs.managed_mart_build(spark, data_dir)))

    # Scans: source 1, ID assignment 5, dimensions 5, facts 6, report 6, verification 1, metrics 3.
    assert count_scans(spark, build) == 27
    _, expected = query_duckdb(
        data_dir, registry.load_expected_sql(jobs.managed_mart_build)
    )
    assert results == [bag(expected)]


def test_resumed_build_counts_retained_lines_once(spark, tmp_path, as_if_large):
    data_dir = write_data_dir(tmp_path, sales_export=generate_sales(ROW_COUNT))
    results = []

    def restart():
        results.append(bag(jobs.sales_mart_restart(spark, data_dir)))

    # Scans: source 1, ID assignment 5, dimensions 5, row count 1, facts 6, report 6, metrics 4.
    assert count_scans(spark, restart) == 28
    _, expected = query_duckdb(
        data_dir, registry.load_expected_sql(jobs.sales_mart_restart)
    )
    assert results == [bag(expected)]


class TestRecordedChecks:
    @pytest.fixture(scope="class")
    @classmethod
    def mart(cls, spark, tmp_path_factory):
        warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("mart")))
        MartBuilder(warehouse, materialize_clean_sales(spark), RUN_DATE).run()
        return warehouse

    def test_matches_full_reconciliation_within_scan_limit(
        self, spark, mart, as_if_large
    ):
        assert count_scans(spark, lambda: record_checks(mart)) <= 6
        source_df = mart.read(SOURCE)
        star = Star.from_warehouse(mart)
        assert bag(mart.read(CHECKS)) == bag(
            reconcile.check_mart(source_df, star, mart.read(REPORT))
        )

    def test_finds_top_facts_below_threshold(self, mart, as_if_large):
        source_df = mart.read(SOURCE)
        star = Star.from_warehouse(mart).with_fact(
            mart.read(FACT).filter("Total < 2002")
        )
        result_df = reconcile.compare_top_sales(source_df, star, floor=Decimal(2_000))
        assert bag(result_df) == bag(reconcile.compare_top_sales(source_df, star))

    @pytest.mark.parametrize("groups, floor", [(0, None), (9, None), (10, 0), (25, 5)])
    def test_threshold_requires_ten_groups_with_non_null_totals(
        self, spark, groups, floor
    ):
        totals = [(Decimal(n),) for n in range(groups)] + [(None,)] * 3
        summary_df = create_df(spark, totals, "largest decimal(18,2)")
        assert reconcile.compute_top_sale_threshold(summary_df, "largest") == floor
