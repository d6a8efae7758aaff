"""Tests of reports and audits against hand-computed results on small inputs with ties and nulls."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from martwright.maintenance.changes import audit_changes
from martwright.maintenance.conform import build_canonical_address_map
from martwright.plans.build import STAR_TABLES, MartBuilder
from martwright.plans.cleaning import clean_sales
from martwright.plans.star import Star
from martwright.reports import customers, orders, revenue
from martwright.schema import EXPORT_SCHEMA, FEED_SCHEMA
from martwright.sources.warehouse import Warehouse
from tests.support import bag, make_change_record, create_df, make_sale

JAN_23 = date(2023, 1, 1)
DEC_23 = date(2023, 12, 1)
JAN_24 = date(2024, 1, 1)
EVE = date(2023, 12, 31)
SIXTH = date(2024, 1, 6)
SEVENTH = date(2024, 1, 7)

# Every line has quantity 2, value 20.00 and discount 2.00; its total is set independently.
SALES_COLUMNS = "order_id order_date cust_id item_id category region status total age discount_percent"
SALES_ROWS = [
    (1, JAN_23, 1, 10, "Pans", "Coast", "complete", 40, 39, 0),
    (2, EVE, 1, 11, "Pans", "Coast", " Canceled", 30, 39, 10),
    (3, SIXTH, 2, 11, "Pans", "Coast", "refunded", 10, 30, "12.5"),
    (3, SEVENTH, 3, 12, "Pans", "Coast", None, 15, 120, 20),
    (4, SEVENTH, 3, 13, None, None, "shipped", None, None, None),
    (None, None, None, 14, None, None, "shipped", 5, None, None),
]
EXPECTED_STAR_REPORTS = {
    revenue.monthly_revenue_by_category: [
        (JAN_23, "Pans", 1, 1, 2, 40, 2, None, None),
        (DEC_23, "Pans", 1, 1, 2, 30, 2, None, None),
        (JAN_24, "Pans", 2, 1, 4, 25, 4, 30, 40),
        (JAN_24, None, 1, 1, 2, 0, 2, None, None),
    ],
    revenue.geography_rollup: [
        (0, None, None, None, None, 6, 4, 100),
        (1, "Coast", None, None, None, 4, 3, 95),
        (2, "Coast", "Northland", None, None, 4, 3, 95),
        (3, "Coast", "Northland", "Hill", None, 4, 3, 95),
        (4, "Coast", "Northland", "Hill", "Ford", 4, 3, 95),
        (1, None, None, None, None, 2, 2, 5),
        (2, None, "Northland", None, None, 2, 2, 5),
        (3, None, "Northland", "Hill", None, 2, 2, 5),
        (4, None, "Northland", "Hill", "Ford", 2, 2, 5),
    ],
    revenue.demographic_cube: [
        (grouping_id + 4 * (gender is None), gender, *rest)
        for gender in ("F", None)
        for grouping_id, *rest in [
            (0, 30, "Pans", 3, 6, 80),
            (0, None, "Pans", 1, 2, 15),
            (0, None, None, 2, 4, 5),
            (1, 30, None, 3, 6, 80),
            (1, None, None, 3, 6, 20),
            (2, None, "Pans", 4, 8, 95),
            (2, None, None, 2, 4, 5),
            (3, None, None, 6, 12, 100),
        ]
    ],
    revenue.top_items_by_region: [
        ("Coast", 1, 10, 40, 2),
        ("Coast", 2, 11, 40, 4),
        ("Coast", 3, 12, 15, 2),
        (None, 1, 14, 5, 2),
        (None, 2, 13, 0, 2),
    ],
    revenue.discount_bands: [
        ("Pans", 0, 1, 2, 20, 2, 40, 0.1),
        ("Pans", 10, 1, 2, 20, 2, 30, 0.1),
        ("Pans", 20, 2, 4, 40, 4, 25, 0.1),
        (None, None, 2, 4, 40, 4, 5, 0.1),
    ],
    revenue.daily_trend: [
        ("Coast", JAN_23, 40, 40, 40, 40),
        ("Coast", EVE, 30, 30, 30, 70),
        ("Coast", SIXTH, 10, 40, 40, 10),
        ("Coast", SEVENTH, 15, 25, 55, 25),
        (None, SEVENTH, 0, 0, 0, 0),
    ],
    revenue.item_pareto: [
        (10, 40, 1, 0.4, "A"),
        (11, 40, 2, 0.8, "A"),
        (12, 15, 3, 0.95, "B"),
        (14, 5, 4, 1.0, "C"),
    ],
}
EXPECTED_LINE_REPORTS = {
    orders.status_mix: [
        (JAN_23, "Pans", 1, 40, 0, 0, 0, 0, 0.0),
        (DEC_23, "Pans", 1, 0, 0, 30, 0, 0, 1.0),
        (JAN_24, "Pans", 2, 0, 0, 0, 10, 15, 0.5),
        (JAN_24, None, 1, 0, 0, 0, 0, 0, 0.0),
        (None, None, 1, 0, 5, 0, 0, 0, 0.0),
    ],
    orders.totals_per_order: [
        (1, JAN_23, 1, 1, 1, 1, 2, 20, 2, 40),
        (2, EVE, 1, 1, 1, 1, 2, 20, 2, 30),
        (3, SIXTH, 2, 2, 2, 1, 4, 40, 4, 25),
        (4, SEVENTH, 3, 1, 1, 1, 2, 20, 2, 0),
    ],
    customers.rfm_scores: [
        (1, 7, 2, 70, 1, 2, 4),
        (2, 1, 1, 10, 2, 1, 1),
        (3, 0, 2, 15, 4, 2, 2),
    ],
    customers.cohort_retention: [
        (JAN_23, 0, 1, 1, 1.0, 40),
        (JAN_23, 11, 1, 1, 1.0, 30),
        (JAN_24, 0, 2, 2, 1.0, 25),
    ],
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [dict(zip(SALES_COLUMNS.split(), values)) for values in SALES_ROWS]
    for row in rows:
        row |= {
            c: Decimal(row[c])
            for c in ("total", "discount_percent")
            if row[c] is not None
        }
    return clean_sales(
        create_df(spark, [make_sale(**row) for row in rows], EXPORT_SCHEMA)
    )


@pytest.fixture(scope="module")
def star(spark, lines):
    warehouse = Warehouse.at(spark, None)
    MartBuilder(warehouse, lines, null_safe=True).run(STAR_TABLES)
    return Star.from_warehouse(warehouse)


@pytest.mark.parametrize("report", EXPECTED_STAR_REPORTS)
def test_star_schema_report_returns_expected_rows(star, report):
    assert bag(report(star)) == bag(EXPECTED_STAR_REPORTS[report])


@pytest.mark.parametrize("report", EXPECTED_LINE_REPORTS)
def test_sales_line_report_returns_expected_rows(lines, report):
    assert bag(report(lines)) == bag(EXPECTED_LINE_REPORTS[report])


def test_audit_compares_each_change_with_previous_versions(spark):
    export_rows = [make_sale(status="pending", age=None), make_sale(status="shipped")]
    changes = [
        make_change_record(9, 0, status="pending"),
        make_change_record(9, 0, status="pending"),
        make_change_record(2, 5, status="Pending", age=None),
        make_change_record(3, 5, status="Pending", age=None),
        make_change_record(4, 0, order_id=2),
        make_change_record(5, 0, item_id=None),
    ]
    audit_df = audit_changes(
        create_df(spark, export_rows, EXPORT_SCHEMA),
        create_df(spark, changes, FEED_SCHEMA),
    )
    assert bag(audit_df) == bag(
        [
            (9, 1, 10, "no_change", None),
            (2, 1, 10, "update", "status,age"),
            (3, 1, 10, "no_change", None),
            (4, 2, 10, "insert", None),
        ]
    )


def test_canonical_address_uses_most_frequent_spelling_with_lexicographic_tiebreak(
    spark,
):
    cities = ["ford", "ford", "FORD\u00a0", "Br\u00e9", "Bre\u0301", "Fjord", None]
    lines = clean_sales(
        create_df(spark, [make_sale(city=city) for city in cities], EXPORT_SCHEMA)
    )
    assert bag(
        build_canonical_address_map(lines).select(
            "City", "line_count", "preferred_city"
        )
    ) == bag(
        [
            ("ford", 2, "ford"),
            ("FORD\u00a0", 1, "ford"),
            ("Br\u00e9", 1, "Bre\u0301"),
            ("Bre\u0301", 1, "Bre\u0301"),
            ("Fjord", 1, "Fjord"),
        ]
    )
