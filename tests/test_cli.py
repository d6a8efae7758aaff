"""End-to-end CLI tests, from loading landing files to querying the mart."""

from __future__ import annotations

from pathlib import Path

import pytest

from martwright.cli import main
from martwright.plans.star import Star
from martwright.registry import get_all_jobs
from martwright.reports.export import read_exported_report
from martwright.schema import FEED_SCHEMA
from tests.support import (
    HEADER_LINE,
    bag,
    make_change_record,
    to_csv_line,
    write_landing_file,
    make_sale,
    write_table,
)


@pytest.fixture
def martwright(spark, capsys):
    def run_cli(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_load_append_merge_and_query(spark, martwright, tmp_path):
    mart_dir = tmp_path / "mart"
    write_landing_file(tmp_path / "first", "a.csv", to_csv_line(make_sale()))
    write_landing_file(
        tmp_path / "second", "b.csv", to_csv_line(make_sale(order_id=2)), "cut,off"
    )
    write_table(
        tmp_path / "feed" / "1.parquet",
        [make_change_record(1, 0, status="refunded")],
        FEED_SCHEMA,
    )

    assert "row_count" in martwright(
        "load", tmp_path / "first", mart_dir, "--database", "cli_test"
    )
    assert spark.table("cli_test.report_sales").count() == 1
    with pytest.raises(SystemExit, match="already holds"):
        martwright("load", tmp_path / "first", mart_dir)
    assert "1 lines with Sales_ID 2 to 2" in martwright(
        "append", tmp_path / "second", mart_dir
    )
    assert "36.00" in martwright("sql", mart_dir, "SELECT sum(Total) FROM fact_sales")
    assert "1 months rewritten" in martwright("merge", tmp_path / "feed", mart_dir)
    assert "refunded" in martwright("sql", mart_dir, "SELECT Status FROM source_sales")
    resume_options = [
        "--if-exists",
        "resume",
        "--strict-checks",
        "--database",
        "cli_test",
    ]
    martwright("load", tmp_path / "first", mart_dir, *resume_options)
    sales_df = spark.table("cli_test.report_sales").select("Order_Id", "Status")
    assert bag(sales_df) == bag([(1, "refunded"), (2, "complete")])
    assert spark.table("cli_test.fact_sales").count() == 2


def test_strict_checks_exit_with_error_after_load_completes(
    spark, martwright, tmp_path
):
    line = to_csv_line(make_sale(zip=None, full_name="Test Person"))
    (tmp_path / "a.csv").write_text(f"{HEADER_LINE}\n{line}\n".replace(",", ";"))
    options = ["--separator", ";", "--strict-header", "--strict-checks"]
    with pytest.raises(SystemExit, match="the mart is built"):
        martwright("load", tmp_path / "a.csv", tmp_path / "mart", *options)
    assert spark.read.parquet(str(tmp_path / "mart" / "staging_sales")).count() == 1


def test_repair_report_and_export(spark, martwright, awkward_dir, warehouse):
    Star.from_data_dir(spark, awkward_dir).copy_to(warehouse)
    assert "false" in martwright("report", "broken-links", warehouse.root)
    assert "placeholders_added" in martwright("repair", warehouse.root)
    assert "false" not in martwright("report", "broken-links", warehouse.root)
    export_dir = martwright("export", warehouse.root).split()[-1]
    assert bag(read_exported_report(spark, export_dir)) == bag(
        Star.from_warehouse(warehouse).report()
    )


def test_stream_deduplicates_change_feed(martwright, tmp_path):
    write_table(
        tmp_path / "feed" / "1.parquet", [make_change_record(4711, 0)] * 2, FEED_SCHEMA
    )
    martwright("stream", "feed-dedup", tmp_path / "feed", tmp_path / "mart")
    output = martwright("sql", tmp_path / "mart", "SELECT change_id FROM sales_changes")
    assert output.count("4711") == 1
    assert martwright("live", "feed-dedup", tmp_path / "mart").count("4711") == 1


def test_jobs_are_listed_and_run_by_name(spark, martwright, small_dir, tmp_path):
    assert [line.split()[0] for line in martwright("jobs").splitlines()] == list(
        get_all_jobs()
    )
    assert len(martwright("jobs", "user_lookup").splitlines()) > 2
    assert "bulkdesk" in martwright("run", "user_lookup", small_dir)
    martwright("run", "measure_rule_check", small_dir, "--output", tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).count() == 5
    with pytest.raises(SystemExit, match="takes no --target"):
        martwright("run", "user_lookup", small_dir, "--target", tmp_path)


def test_job_docs_are_up_to_date(martwright):
    docs_path = Path(__file__).parents[1] / "docs" / "jobs.md"
    assert docs_path.read_text("utf-8") == martwright("jobs", "--markdown")
