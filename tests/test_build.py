"""Tests for data cleaning and for building, resuming and reconciling a mart."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from martwright.ingest.records import QUARANTINE_TABLE
from martwright.plans import jobs
from martwright.plans.build import IfExists, MartBuilder
from martwright.plans.cleaning import clean_sales, read_sales_lines, standardize_names
from martwright.plans.dimensions import stage_lines
from martwright.plans.load import LOAD_TABLES, build_managed_mart, load_sales_mart
from martwright.plans.star import Star
from martwright.quality import reconcile
from martwright.quality.jobs import distinct_order_ids
from martwright.quality.recording import CHECKS, NULL_COUNTS
from martwright.quality.rules import find_rejected_lines
from martwright.schema import (
    EXPORT_SCHEMA,
    FACT,
    FACT_COLUMNS,
    ITEMS,
    MART_COLUMNS,
    MART_TABLES,
    ORDERS,
    PERSONAL_COLUMNS,
    REGION,
    REPORT,
    SOURCE,
    STAGING,
    get_schema,
)
from martwright.session import session_settings
from martwright.sources.scratch import materialize
from martwright.sources.warehouse import TableExistsError, Warehouse
from tests.support import (
    RUN_DATE,
    bag,
    to_csv_line,
    list_data_files,
    create_df,
    write_landing_file,
    to_local_path,
    make_sale,
    write_data_dir,
)


def create_clean_sales_df(spark, *rows):
    return clean_sales(create_df(spark, rows, EXPORT_SCHEMA))


def get_failed_checks(checks_df) -> set[str]:
    return {row.check_name for row in checks_df.collect() if not row.passed}


class TestCleaning:
    def test_decrements_quantities_and_drops_empty_sales(self, spark):
        quantities = [3, 2, 1, 0, -4, None]
        sales_df = create_clean_sales_df(
            spark, *(make_sale(qty_ordered=quantity) for quantity in quantities)
        )
        assert tuple(sales_df.columns) == MART_COLUMNS
        assert sorted(row.Qty_Ordered for row in sales_df.collect()) == [-5, -1, 1, 2]

    def test_quantity_underflow_returns_null(self, spark):
        assert (
            create_clean_sales_df(spark, make_sale(qty_ordered=-(2**31)))
            .first()
            .Qty_Ordered
            is None
        )

    def test_missing_columns_raise_only_in_strict_mode(self, spark):
        raw_df = create_df(
            spark, [(2, "x", "y")], "qty_ordered int, `User Name` string, SSN string"
        )
        assert clean_sales(standardize_names(raw_df)).columns == [
            "Qty_Ordered",
            "User_Name",
        ]
        with pytest.raises(ValueError, match="order_id"):
            standardize_names(raw_df, strict=True)


class TestBuiltMart:
    @pytest.fixture(scope="class")
    @classmethod
    def mart(cls, spark, awkward_dir, tmp_path_factory):
        warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("mart")))
        MartBuilder(
            warehouse, read_sales_lines(spark, awkward_dir), RUN_DATE, null_safe=True
        ).run()
        return warehouse

    def test_null_safe_report_matches_source(self, mart):
        assert bag(mart.read(REPORT)) == bag(mart.read(SOURCE))
        assert tuple(mart.read(FACT).columns) == FACT_COLUMNS
        assert not get_failed_checks(
            reconcile.check_mart(mart.read(SOURCE), Star.from_warehouse(mart))
        )

    def test_missing_fact_row_fails_reconciliation(self, mart):
        star = Star.from_warehouse(mart)
        is_largest = col("Total").eqNullSafe(Decimal("9999999999.99"))
        corrupted_star = star.with_fact(star.fact.filter(~is_largest))
        failed_checks = get_failed_checks(
            reconcile.check_mart(mart.read(SOURCE), corrupted_star)
        )
        assert failed_checks >= {
            "row_count",
            "sum_total",
            "count_by_state",
            "top_sales_differences",
        }
        with pytest.raises(reconcile.ReconciliationError):
            reconcile.require_totals(
                reconcile.compute_row_totals(mart.read(SOURCE)),
                corrupted_star.fact,
                FACT,
            )

    def test_duplicate_dimension_members_fail_reconciliation(self, mart):
        star = Star.from_warehouse(mart)
        orders_df = star.dimensions[ORDERS]
        regions_df = star.dimensions[REGION]
        duplicated_dimensions = {
            ORDERS: orders_df.union(
                orders_df.withColumn("Order_Date", lit(date(2020, 1, 1)))
            ),
            REGION: regions_df.union(regions_df),
        }
        corrupted_star = Star(star.fact, {**star.dimensions, **duplicated_dimensions})
        failed_checks = get_failed_checks(
            reconcile.check_mart(mart.read(SOURCE), corrupted_star)
        )
        assert failed_checks >= {
            "duplicate_members",
            "order_date_mismatches",
            "rows_by_gender",
        }

    def test_wrong_foreign_key_passes_totals_but_fails_column_check(self, mart):
        star = Star.from_warehouse(mart)
        corrupted_star = star.with_fact(
            star.fact.withColumn("Region_Id", col("Region_Id") % 2 + 1)
        )
        assert not get_failed_checks(
            reconcile.reconcile(mart.read(SOURCE), corrupted_star)
        )
        results = reconcile.compare_columns(
            mart.read(STAGING), corrupted_star
        ).collect()
        assert [row.column_name for row in results if not row.passed] == ["Region"]

    @pytest.mark.parametrize(
        "pointer, failing",
        [("Product_Id", ITEMS.natural_key), ("Sales_ID", MART_COLUMNS)],
    )
    def test_column_check_detects_orphaned_facts(self, mart, pointer, failing):
        star = Star.from_warehouse(mart)
        is_odd = col("Sales_ID") % 2 == 1
        corrupted_df = star.fact.withColumn(
            pointer, when(is_odd, -1).otherwise(col(pointer))
        )
        fact_count = star.fact.count()
        orphan_count = star.fact.filter(is_odd).count()
        expected = [
            (c, fact_count, orphan_count * (c in failing), c not in failing)
            for c in MART_COLUMNS
        ]
        results_df = reconcile.compare_columns(
            mart.read(STAGING), star.with_fact(corrupted_df)
        )
        assert bag(results_df) == bag(expected)

    def test_order_dimension_matches_source_order_ids(self, spark, awkward_dir, mart):
        orders_df = mart.read(ORDERS.table).select("Order_Id")
        assert bag(orders_df.distinct()) == bag(distinct_order_ids(spark, awkward_dir))
        with pytest.raises(reconcile.ReconciliationError, match="1 values"):
            reconcile.require_same_values(
                mart.read(SOURCE), orders_df.dropna(), "Order_Id", "orders"
            )

    def test_row_check_reports_missing_and_extra_rows(self, mart):
        source_df = mart.read(SOURCE)
        report_df = mart.read(REPORT)
        assert reconcile.compare_rows(source_df, report_df).isEmpty()
        corrupted_df = report_df.filter("Order_Id <> 3").union(
            report_df.filter("Order_Id = 1")
        )
        source_bag = bag(source_df)
        report_bag = bag(corrupted_df)
        expected = [
            (*row, source_bag[row], report_bag[row])
            for row in source_bag
            if source_bag[row] != report_bag[row]
        ]
        assert bag(reconcile.compare_rows(source_df, corrupted_df)) == bag(expected)


def test_report_plus_rejected_lines_equals_source(spark, awkward_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), fmt="orc")
    sales_df = read_sales_lines(spark, awkward_dir)
    MartBuilder(warehouse, sales_df).run()
    rejected_df = find_rejected_lines(sales_df).drop("null_columns")
    assert bag(warehouse.read(REPORT)) + bag(rejected_df) == bag(sales_df)
    assert abs(warehouse.read(REGION.table).first().LOAD_DATE - date.today()).days <= 1


def test_duplicate_lines_get_sequential_ids_across_partitions(
    spark, tmp_path, as_if_large
):
    data_dir = write_data_dir(tmp_path, sales_export=[make_sale()] * 2_000)
    staged_df = stage_lines(read_sales_lines(spark, data_dir))
    rows = staged_df.select("Sales_ID", spark_partition_id()).collect()
    assert sorted(sales_id for sales_id, _ in rows) == list(range(1, 2_001))
    assert len({partition_id for _, partition_id in rows}) == 8


def test_sales_ids_are_stable_when_recomputed_with_different_partitioning(
    spark, awkward_dir, as_if_large
):
    sales_df = materialize(read_sales_lines(spark, awkward_dir).repartition(6))
    staged_df = stage_lines(sales_df)
    initial_rows = bag(staged_df)
    with session_settings(spark, {"spark.sql.files.maxPartitionNum": "2"}):
        assert bag(staged_df.select("*")) == initial_rows
    assert sorted(row[-1] for row in initial_rows) == list(
        range(1, sales_df.count() + 1)
    )


class TestReruns:
    def test_build_fails_without_writing_if_table_exists(self, spark, warehouse):
        warehouse.write(REPORT, spark.range(1))
        with pytest.raises(TableExistsError):
            MartBuilder(warehouse, create_clean_sales_df(spark, make_sale())).run()
        assert warehouse.tables() == [REPORT]

    def test_resume_skips_completed_tables_and_rebuilds_partial_writes(
        self, spark, warehouse
    ):
        sales_df = create_clean_sales_df(
            spark, make_sale(), make_sale(order_id=2, item_id=11)
        )
        MartBuilder(warehouse, sales_df, RUN_DATE).run(
            [SOURCE, STAGING, ORDERS.table, "dim_items"]
        )
        # Use surrogate keys a rebuild would not generate to verify that facts use the stored keys.
        shifted_df = warehouse.read(ORDERS.table).withColumn(
            "Purchase_Id", col("Purchase_Id") + 70
        )
        warehouse.rewrite(ORDERS.table, shifted_df)
        warehouse.rewrite(
            "dim_items", warehouse.read("dim_items").filter("Item_Id = 10")
        )
        (to_local_path(warehouse.location("dim_items")) / "_SUCCESS").unlink()
        completed = {
            t: list_data_files(warehouse.location(t))
            for t in (SOURCE, STAGING, ORDERS.table)
        }

        builder = MartBuilder(Warehouse(spark, warehouse.root), sales_df, RUN_DATE)
        assert set(builder.run(if_exists=IfExists.RESUME)) == set(MART_TABLES) - set(
            completed
        )
        assert {
            table: list_data_files(warehouse.location(table)) for table in completed
        } == completed
        assert {row.Purchase_Id for row in warehouse.read(FACT).collect()} == {71, 72}
        assert bag(warehouse.read(REPORT)) == bag(sales_df)
        assert builder.run(if_exists=IfExists.RESUME) == []

    def test_resume_after_partial_overwrite_replaces_stale_tables(
        self, spark, warehouse
    ):
        MartBuilder(
            warehouse, create_clean_sales_df(spark, make_sale()), RUN_DATE
        ).run()
        builder = MartBuilder(
            warehouse,
            create_clean_sales_df(spark, make_sale(order_id=2, region="Uplands")),
            RUN_DATE,
        )
        builder.run([SOURCE, STAGING], IfExists.OVERWRITE)
        assert len(builder.run(if_exists=IfExists.RESUME)) == 7
        assert bag(warehouse.read(REPORT)) == bag(builder.lines)


def test_load_audits_dropped_rows_and_excludes_pii_columns(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    target_dir = str(tmp_path / "mart")
    write_landing_file(
        landing_dir,
        "a.csv",
        to_csv_line(make_sale()),
        to_csv_line(make_sale(qty_ordered=1)),
        "cut,off",
    )
    write_landing_file(
        landing_dir,
        "b.csv",
        to_csv_line(make_sale()),
        to_csv_line(make_sale(state=None)),
    )
    mart = load_sales_mart(spark, str(landing_dir), target_dir, date(2030, 5, 6))

    assert set(mart.tables()) == set(LOAD_TABLES)
    assert bag(mart.read(REPORT)) == bag(
        create_clean_sales_df(spark, make_sale(), make_sale())
    )
    assert mart.read(REGION.table).first() == ("Coast", *[date(2030, 5, 6)] * 3, 1)
    assert mart.read(QUARANTINE_TABLE).first() == (
        "a.csv",
        "cut,off",
        "field_count",
        None,
    )
    assert mart.read(NULL_COUNTS).first().State == 1
    assert mart.read(CHECKS).filter("check_name = 'row_count'").first()[2:] == (
        3,
        2,
        1,
        False,
    )
    stored_columns = {
        column.lower() for table in LOAD_TABLES for column in mart.read(table).columns
    }
    assert not stored_columns & set(PERSONAL_COLUMNS)

    with pytest.raises(TableExistsError):
        load_sales_mart(spark, str(landing_dir), target_dir)
    quarantine_files = list_data_files(mart.location(QUARANTINE_TABLE))
    load_sales_mart(spark, str(landing_dir), target_dir, if_exists=IfExists.RESUME)
    assert list_data_files(mart.location(QUARANTINE_TABLE)) == quarantine_files


def test_load_creates_managed_tables_and_requires_explicit_overwrite(spark, tmp_path):
    write_landing_file(tmp_path / "landing", "a.csv", to_csv_line(make_sale()))
    load_sales_mart(
        spark, str(tmp_path / "landing"), str(tmp_path / "mart"), database="shop"
    )
    table_types = {
        table.name: table.tableType for table in spark.catalog.listTables("shop")
    }
    assert table_types == dict.fromkeys(LOAD_TABLES, "MANAGED")
    new_sales_df = create_clean_sales_df(
        spark, make_sale(order_id=2), make_sale(order_id=3)
    )
    with pytest.raises(TableExistsError):
        build_managed_mart(new_sales_df, "shop")
    assert bag(spark.table("shop.report_sales")) == bag(
        create_clean_sales_df(spark, make_sale())
    )
    build_managed_mart(new_sales_df, "shop", if_exists=IfExists.OVERWRITE)
    assert bag(spark.table("shop.report_sales")) == bag(new_sales_df)


def test_top_sales_are_exact_when_largest_facts_are_orphaned(spark, as_if_large):
    facts = [(n, 1 if n < 3 else 2, 1, Decimal(n)) for n in range(300)]
    facts = create_df(
        spark, facts, get_schema(["Sales_ID", "Product_Id", "Qty_Ordered", "Total"])
    )
    items_df = create_df(
        spark, [(1, "pan", "Pans")], get_schema(["Product_Id", "Item_Name", "Category"])
    )
    star = Star(facts, {ITEMS: items_df})
    top_sales_df = reconcile.compare_top_sales(
        star.lines("Item_Name", "Category"), star, count=2
    )
    assert bag(top_sales_df.select("Total", "sides_agree")) == {
        (2, True): 2,
        (1, True): 2,
    }


def test_table_descriptions_match_stored_schemas(spark, small_dir):
    descriptions = (
        jobs.mart_table_descriptions(spark, small_dir).orderBy("position").collect()
    )
    assert len(descriptions) == 127
    for table in MART_TABLES:
        rows = [row for row in descriptions if row.table_name == table]
        stored_df = spark.read.load(rows[0].location, format=rows[0].storage_format)
        expected = [
            (n, name.lower(), dtype)
            for n, (name, dtype) in enumerate(stored_df.dtypes, 1)
        ]
        assert [row[1:4] for row in rows] == expected
