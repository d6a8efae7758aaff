"""Tests that estimates and samples match exact results within their stated error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from martwright.plans.cleaning import read_sales_lines
from martwright.quality import jobs
from martwright.schema import DIMENSION_COLUMNS, DIMENSIONS, EXPORT_NAMES
from tests.support import bag, read_raw_sales


@pytest.fixture(scope="module", params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def sales(data_dir):
    return read_raw_sales(data_dir)


def approx_count(expected_count: int):
    return pytest.approx(expected_count, rel=0.05, abs=2)


def test_approx_dimension_sizes(spark, data_dir, sales):
    actual = {
        row[0]: row[1:]
        for row in jobs.approx_dimension_sizes(spark, data_dir).collect()
    }
    for dimension in DIMENSIONS:
        natural_keys = {
            tuple(row[EXPORT_NAMES[c]] for c in dimension.natural_key) for row in sales
        }
        assert actual[dimension.table] == (len(sales), approx_count(len(natural_keys)))


def test_approx_total_quantiles(spark, data_dir, sales):
    totals = defaultdict(list)
    for row in sales:
        if row["total"] is not None:
            totals[row["category"]].append(row["total"])
    actual = jobs.approx_total_quantiles(spark, data_dir).collect()
    assert {row[:2] for row in actual} == {
        (c, p) for c in totals for p in (25, 50, 75, 95, 99)
    }
    for category, percentile, count, estimate in actual:
        values = sorted(totals[category])
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = count / 1000 + 1
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_approx_hot_keys(spark, data_dir, sales):
    columns = ("cust_id", "item_id", "zip", "order_date")
    counts = Counter(
        (c, str(row[c])) for row in sales for c in columns if row[c] is not None
    )
    actual = {
        row[:2]: row[2] for row in jobs.approx_hot_keys(spark, data_dir).collect()
    }
    assert actual.keys() >= {
        key for key, count in counts.items() if count >= 0.01 * len(sales)
    }
    for key, estimate in actual.items():
        assert counts[key] >= 0.008 * len(sales)
        assert abs(estimate - counts[key]) <= 0.002 * len(sales)


def test_approx_buyer_counts(spark, data_dir, sales):
    buyers = defaultdict(list)
    for row in sales:
        if row["cust_id"] is not None and row["order_date"]:
            for period in (
                f"{row['order_date']:%Y-%m}",
                f"{row['order_date']:%Y}",
                "all",
            ):
                buyers[row["region"], period].append(row["cust_id"])
    actual = {
        row[:2]: row[2:] for row in jobs.approx_buyer_counts(spark, data_dir).collect()
    }
    assert actual == {
        key: (len(ids), approx_count(len(set(ids)))) for key, ids in buyers.items()
    }


def test_random_record_check(spark, data_dir, sales):
    sample = jobs.random_record_check(spark, data_dir).collect()
    category_counts = Counter(row["category"] for row in sales)
    expected = {
        category: math.ceil(count / 100) for category, count in category_counts.items()
    }
    assert Counter(row.Category for row in sample) == expected
    assert not bag(row[:-1] for row in sample) - bag(read_sales_lines(spark, data_dir))
    assert all(
        row.found == (None not in row[: len(DIMENSION_COLUMNS)]) for row in sample
    )
