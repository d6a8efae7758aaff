"""Tests for incremental loads: idempotency, failure recovery and preservation of existing data."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from martwright.maintenance import jobs, merge, summary
from martwright.maintenance.append import append_extract
from martwright.maintenance.archive import archive_sales
from martwright.maintenance.upkeep import MartMaintenance
from martwright.plans.build import STAR_TABLES, IfExists, MartBuilder
from martwright.plans.cleaning import clean_sales
from martwright.plans.star import Star
from martwright.quality.integrity import (
    audit_surrogate_ids,
    broken_links,
    duplicate_members,
    order_date_mismatches,
)
from martwright.quality.recording import CHECKS
from martwright.schema import (
    CUSTOMERS,
    EXPORT_SCHEMA,
    FACT,
    FEED_SCHEMA,
    ITEMS,
    MEASURES,
    REPORT,
    SOURCE,
)
from martwright.sources.warehouse import TableExistsError, Warehouse
from tests.support import (
    RUN_DATE,
    bag,
    make_change_record,
    list_data_files,
    create_df,
    to_local_path,
    make_sale,
    write_data_dir,
)

JANUARY, FEBRUARY, MARCH = (date(2024, month, 5) for month in (1, 2, 3))


def create_clean_sales_df(spark, *rows):
    return clean_sales(create_df(spark, rows, EXPORT_SCHEMA))


@pytest.mark.parametrize(
    "job",
    [
        jobs.sales_mart_append,
        jobs.dim_customers_upsert,
        jobs.dim_items_overwrite,
        jobs.customer_dimension_repair,
        jobs.stored_mart_repair,
        jobs.source_sales_merge,
        jobs.monthly_summary_refresh,
        jobs.customer_address_history,
        jobs.stored_mart_archive,
    ],
)
def test_job_is_idempotent(spark, awkward_dir, warehouse, job):
    def snapshot_tables():
        return {table: bag(warehouse.read(table)) for table in warehouse.tables()}

    job(spark, awkward_dir, warehouse.root)
    first_snapshot = snapshot_tables()
    job(spark, awkward_dir, warehouse.root)
    assert first_snapshot and snapshot_tables() == first_snapshot


class TestAppend:
    def test_preserves_existing_rows_and_orphans(self, spark, awkward_dir, warehouse):
        before = Star.from_data_dir(spark, awkward_dir)
        jobs.sales_mart_append(spark, awkward_dir, warehouse.root)
        after = Star.from_warehouse(warehouse)
        for table, df in before.tables.items():
            assert not bag(df) - bag(after.tables[table])
        added = bag(after.dimensions[ITEMS]) - bag(before.dimensions[ITEMS])
        assert {row[3:6] for row in added} == {(RUN_DATE,) * 3}
        orphans = [
            bag(broken_links(star).drop("unused_ids")) for star in (before, after)
        ]
        assert orphans[0] == orphans[1]

    def test_interrupted_load_resumes_after_another_load(
        self, spark, warehouse, monkeypatch
    ):
        first_df, second_df, third_df = (
            create_clean_sales_df(
                spark,
                *(make_sale(order_id=order, item_id=item) for item in (order, 7, 7, 8)),
            )
            for order in (1, 2, 3)
        )
        MartBuilder(warehouse, first_df, RUN_DATE).run(STAR_TABLES)

        def append_with_partial_failure(table, df):
            Warehouse.append(warehouse, table, df.limit(2) if table == FACT else df)
            if table == FACT:
                raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(warehouse, "append", append_with_partial_failure)
            append_extract(warehouse, second_df)
        append_extract(warehouse, third_df)
        append_extract(warehouse, second_df.repartition(3))

        star = Star.from_warehouse(warehouse)
        assert bag(star.report()) == bag(first_df) + bag(second_df) + bag(third_df)
        assert all(row.passed for row in audit_surrogate_ids(star).collect())

    def test_reloads_same_extract_after_mart_rebuild(self, spark, warehouse):
        extract_df = create_clean_sales_df(spark, make_sale(order_id=9))
        MartBuilder(warehouse, create_clean_sales_df(spark, make_sale()), RUN_DATE).run(
            STAR_TABLES
        )
        append_extract(warehouse, extract_df)
        rebuild_df = create_clean_sales_df(spark, make_sale(), make_sale(order_id=2))
        MartBuilder(warehouse, rebuild_df, RUN_DATE).run(
            STAR_TABLES, IfExists.OVERWRITE
        )
        append_extract(warehouse, extract_df)
        assert bag(Star.from_warehouse(warehouse).report()) == bag(rebuild_df) + bag(
            extract_df
        )


class TestMerge:
    @pytest.fixture
    def source(self, spark, warehouse):
        order_dates = [JANUARY, FEBRUARY, MARCH, None]
        rows = [
            make_sale(order_id=n, order_date=day)
            for n, day in enumerate(order_dates, start=1)
        ]
        warehouse.write(SOURCE, create_clean_sales_df(spark, *rows))
        merge.merge_feed(warehouse, create_df(spark, [], FEED_SCHEMA))
        return warehouse

    @staticmethod
    def merged(warehouse, *changes):
        merge.merge_feed(warehouse, create_df(warehouse.spark, changes, FEED_SCHEMA))
        df = merge.read_merged_source(warehouse).select(
            "Order_Id", "Order_Date", "change_id"
        )
        return sorted(map(tuple, df.collect()))

    def test_rewrites_only_affected_partitions(self, source):
        january_path = source.location(f"{SOURCE}/order_month=2024-01-01")
        files = list_data_files(january_path)
        moved = make_change_record(1, 0, order_id=2)
        voided = make_change_record(2, 0, order_id=4, qty_ordered=1)
        expected = [(1, JANUARY, None), (2, MARCH, 1), (3, MARCH, None)]
        assert self.merged(source, moved, voided) == expected
        assert files and list_data_files(january_path) == files

        files = list_data_files(source.location(SOURCE))
        assert self.merged(source, moved, voided) == expected
        assert list_data_files(source.location(SOURCE)) == files

    def test_stale_changes_do_not_overwrite_or_restore_rows(self, source):
        corrected = make_change_record(5, 9, order_id=3)
        voided = make_change_record(6, 9, order_id=2, qty_ordered=1)
        state = self.merged(source, corrected, voided)
        assert (
            self.merged(
                source,
                make_change_record(7, 1, order_id=3),
                make_change_record(4, 9, order_id=2),
            )
            == state
        )
        assert (2, MARCH, 8) in self.merged(
            source, make_change_record(8, 9, order_id=2)
        )

    def test_quarantines_changes_with_null_ids_once(self, source):
        invalid = make_change_record(1, 0, item_id=None)
        assert self.merged(source, invalid, invalid) == self.merged(source, invalid)
        [row] = source.read(merge.SET_ASIDE).collect()
        assert row.change_id == 1 and "ssn" not in row.asDict()

    def test_rejects_source_table_written_by_stream(self, spark, warehouse):
        warehouse.replace_partition(
            SOURCE, create_clean_sales_df(spark, make_sale()), "batch_id", 0
        )
        files = list_data_files(warehouse.root)
        with pytest.raises(TableExistsError, match="batch_id"):
            self.merged(warehouse, make_change_record(1, 0))
        assert list_data_files(warehouse.root) == files

    def test_reapplies_same_changes_after_source_rebuild(self, spark, source):
        self.merged(source, make_change_record(1, 0))
        source.write(
            SOURCE,
            create_clean_sales_df(spark, make_sale(order_date=JANUARY)),
            overwrite=True,
        )
        assert self.merged(source, make_change_record(1, 0)) == [(1, MARCH, 1)]


def test_summary_refresh_rewrites_only_affected_partitions(spark, warehouse, tmp_path):
    export = [
        make_sale(order_id=1, order_date=JANUARY),
        make_sale(order_id=2, order_date=FEBRUARY),
    ]
    feed = [
        make_change_record(1, 0, order_id=2, order_date=MARCH, total=Decimal("5.00"))
    ]
    data_dir = write_data_dir(tmp_path / "data", sales_export=export, sales_feed=feed)
    summary.store_summary(
        warehouse, summary.summarize_months(create_clean_sales_df(spark, *export))
    )
    january_path = warehouse.location(f"{summary.SUMMARY}/order_month=2024-01-01")
    files = list_data_files(january_path)

    jobs.monthly_summary_refresh(spark, data_dir, warehouse.root)
    assert files and list_data_files(january_path) == files
    assert bag(summary.read_summary(warehouse)) == bag(
        [("Kitchen", 1, 18, date(2024, 1, 1)), ("Kitchen", 1, 5, date(2024, 3, 1))]
    )


def test_customer_repair_deduplicates_keys_and_preserves_report(
    spark, awkward_dir, warehouse
):
    before = Star.from_data_dir(spark, awkward_dir)
    before.copy_to(warehouse)
    jobs.customer_dimension_repair(spark, awkward_dir, warehouse.root)
    after = Star.from_warehouse(warehouse)
    keys = [
        bag(s.dimensions[CUSTOMERS].select(*CUSTOMERS.natural_key))
        for s in (before, after)
    ]
    assert max(keys[0].values()) > 1 and keys[1] == bag(set(keys[0]))
    assert bag(after.report()) == bag(before.report())
    assert bag(after.fact.drop("User_Id")) == bag(before.fact.drop("User_Id"))


def test_repaired_mart_reports_each_fact_once(spark, awkward_dir, warehouse):
    before = Star.from_data_dir(spark, awkward_dir)
    before.copy_to(warehouse)
    jobs.stored_mart_repair(spark, awkward_dir, warehouse.root)
    after = Star.from_warehouse(warehouse)
    assert bag(after.report().select(*MEASURES)) == bag(
        before.fact.distinct().select(*MEASURES)
    )
    assert all(row.passed for row in broken_links(after).collect())
    assert order_date_mismatches(after).first().passed
    added = bag(after.dimensions[ITEMS]) - bag(before.dimensions[ITEMS])
    assert added == bag([(None, None, None, None, RUN_DATE, RUN_DATE, 2**46)])


def test_placeholder_members_are_not_treated_as_duplicates(spark, warehouse):
    MartBuilder(
        warehouse,
        create_clean_sales_df(spark, *(make_sale(cust_id=n) for n in range(3))),
    ).run(STAR_TABLES)
    warehouse.rewrite(
        CUSTOMERS.table, warehouse.read(CUSTOMERS.table).filter("Cust_Id = 0")
    )
    jobs.stored_mart_repair(spark, "unused", warehouse.root)
    assert duplicate_members(Star.from_warehouse(warehouse).dimensions).isEmpty()
    repaired_df = jobs.customer_dimension_repair(spark, "unused", warehouse.root)
    assert bag(repaired_df.select("User_Id", "action")) == bag(
        (n, "kept") for n in (1, 2, 3)
    )
    assert {folder.name for folder in to_local_path(warehouse.root).iterdir()} == set(
        STAR_TABLES
    )


def test_interrupted_archive_resumes_without_data_loss(spark, warehouse, monkeypatch):
    dates = [JANUARY, JANUARY, FEBRUARY, MARCH]
    sales_df = create_clean_sales_df(
        spark, *(make_sale(order_id=day.month, order_date=day) for day in dates)
    )
    MartBuilder(warehouse, sales_df).run(STAR_TABLES)
    archive = Warehouse(spark, warehouse.location("archive"))

    def rewrite_fact_table_only(table, df):
        if table != FACT:
            raise InterruptedError
        Warehouse.rewrite(warehouse, table, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "rewrite", rewrite_fact_table_only)
        archive_sales(warehouse, archive, FEBRUARY)
    archive_sales(warehouse, archive, FEBRUARY)
    with pytest.raises(TableExistsError, match="holds other sales"):
        archive_sales(warehouse, archive, MARCH)
    assert bag(Star.from_warehouse(archive).report()) == bag(
        sales_df.filter("Order_Id = 1")
    )
    assert bag(Star.from_warehouse(warehouse).report()) == bag(
        sales_df.filter("Order_Id > 1")
    )
    assert warehouse.read("dim_orders").count() == 2


def test_maintenance_keeps_tables_in_sync_after_failures_and_retries(
    spark, warehouse, monkeypatch
):
    def collect_ids():
        star = Star.from_warehouse(warehouse)
        rows = (
            star.lines("Order_Id")
            .select("Order_Id", "Sales_ID", "Purchase_Id")
            .collect()
        )
        return sorted(map(tuple, rows))

    def fail_before_write(table, action):
        def failing_replace_partitions(name, *args):
            if name == table:
                raise InterruptedError
            Warehouse.replace_partitions(warehouse, name, *args)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(warehouse, "replace_partitions", failing_replace_partitions)
            action()

    initial = [
        make_sale(order_id=1, order_date=JANUARY),
        make_sale(order_id=2, order_date=FEBRUARY),
    ]
    appended = [
        make_sale(order_id=3),
        make_sale(order_id=4),
        make_sale(order_id=5, zip=None),
    ]
    feed = [
        make_change_record(1, 0, order_id=2),
        make_change_record(2, 0, order_id=3, qty_ordered=1),
    ]
    extract_df, feed = create_clean_sales_df(spark, *appended), create_df(
        spark, feed, FEED_SCHEMA
    )
    MartBuilder(warehouse, create_clean_sales_df(spark, *initial), RUN_DATE).run()
    maintenance = MartMaintenance(warehouse, RUN_DATE)

    fail_before_write(SOURCE, lambda: maintenance.append(extract_df))
    maintenance.append(extract_df)
    assert collect_ids() == [(1, 1, 1), (2, 2, 2), (3, 3, 3), (4, 4, 4)]
    january_files = {
        file for file in list_data_files(warehouse.root) if "2024-01-01" in file
    }
    fail_before_write(FACT, lambda: maintenance.merge(feed))
    maintenance.merge(feed)
    maintenance.append(extract_df)
    assert not maintenance.merge(feed).all
    assert collect_ids() == [(1, 1, 1), (2, 6, 6), (4, 4, 4)]
    assert len(january_files) == 4 and january_files <= list_data_files(warehouse.root)
    expected_df = create_clean_sales_df(
        spark, initial[0], make_sale(order_id=2), *appended[1:]
    )
    assert bag(warehouse.read(SOURCE).select(expected_df.columns)) == bag(expected_df)
    assert bag(warehouse.read(REPORT).drop(merge.MONTH)) == bag(
        expected_df.dropna(subset="Zip")
    )
    assert warehouse.read(CHECKS).filter("check_name = 'row_count'").first()[2:4] == (
        4,
        3,
    )


@pytest.mark.parametrize(
    "job, dimension",
    [(jobs.dim_customers_upsert, CUSTOMERS), (jobs.dim_items_overwrite, ITEMS)],
)
def test_stored_dimension_matches_job_result(
    spark, awkward_dir, warehouse, job, dimension
):
    result_df = job(spark, awkward_dir, warehouse.root)
    assert bag(warehouse.read(dimension.table)) == bag(
        result_df.select(*dimension.columns)
    )
