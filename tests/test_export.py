"""Round-trip tests for the report's CSV export."""

from __future__ import annotations

import pytest

from martwright.plans.cleaning import clean_sales
from martwright.quality.reconcile import ReconciliationError
from martwright.reports import export
from martwright.reports.export import export_report, read_exported_report
from martwright.schema import EXPORT_SCHEMA
from tests.support import bag, create_df, make_sale

# Synthetic values that are hard to round-trip through CSV.
EDGE_CASE_TEXTS = [
    *("", " ", '"', '""', ",", '",', "\\", '\\"', "#", "null", "\\N", "\t"),
    *("a\nb", "a\r\nb", "a\r", "\n", " padded ", "é\U0001f600", "y" * 50_000, None),
]


def test_round_trip_preserves_edge_case_strings_and_nulls(spark, tmp_path):
    rows = [
        make_sale(sku=text, region=text, total=None, discount_percent=None)
        for text in EDGE_CASE_TEXTS
    ]
    report_df = clean_sales(
        create_df(spark, [*rows, make_sale(year=None, month=-1)], EXPORT_SCHEMA)
    )
    export_dir = str(tmp_path / "export")
    assert (
        sum(row.line_count for row in export_report(report_df, export_dir).collect())
        == report_df.count()
    )
    assert bag(read_exported_report(spark, export_dir)) == bag(report_df)


def test_export_replaces_all_existing_partitions(spark, tmp_path):
    export_dir = tmp_path / "export"
    for months in ([1, 2], [2, 3]):
        report_df = clean_sales(
            create_df(
                spark, [make_sale(month=month) for month in months], EXPORT_SCHEMA
            )
        )
        export_report(report_df, str(export_dir))
    files = sorted(export_dir.rglob("*.csv"))
    partition_dirs = [str(file.parent.relative_to(export_dir)) for file in files]
    assert partition_dirs == ["Year=2024/Month=2", "Year=2024/Month=3"]
    assert all(file.read_text().startswith("Order_Id,Ref_Num,") for file in files)


def test_export_raises_on_round_trip_mismatch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        export, "DIALECT", {**export.DIALECT, "ignoreTrailingWhiteSpace": "true"}
    )
    report_df = clean_sales(
        create_df(spark, [make_sale(), make_sale(month=4, city="Ford ")], EXPORT_SCHEMA)
    )
    with pytest.raises(ReconciliationError):
        export_report(report_df, str(tmp_path / "export"))
