"""Tests that loads, appends and merges minimize shuffles of sales lines without changing results."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import length

from martwright.maintenance import upkeep
from martwright.operators.frames import join_on
from martwright.operators.lookup import Lookup, join_in_ranges
from martwright.plans import star
from martwright.plans.build import MartBuilder
from martwright.plans.cleaning import clean_sales
from martwright.plans.load import load_sales_mart
from martwright.schema import (
    EXPORT_SCHEMA,
    FACT,
    FEED_SCHEMA,
    MART_COLUMNS,
    REGION,
    REPORT,
    SOURCE,
    STAGING,
)
from martwright.sources.warehouse import Warehouse
from tests.support import (
    RUN_DATE,
    bag,
    make_change_record,
    create_df,
    get_physical_plan,
    make_sale,
)


def count_shuffles_with_column(column: str, df) -> int:
    exchanges = re.findall(
        r"^\(\d+\) Exchange\nInput .*", get_physical_plan(df), re.MULTILINE
    )
    return sum(f"{column}#" in exchange for exchange in exchanges)


def create_clean_sales_df(spark, *sales):
    return clean_sales(create_df(spark, sales, EXPORT_SCHEMA))


def test_only_new_lines_are_looked_up_and_shuffled_once_per_table(
    spark, warehouse, as_if_large, monkeypatch
):
    shuffle_counts, lookup_row_counts = {}, []

    def spy_replace_partitions(table, df, *args):
        shuffle_counts[table] = count_shuffles_with_column("Total", df)
        Warehouse.replace_partitions(warehouse, table, df, *args)

    def spy_look_up_members(lines_df, *args, **kwargs):
        lookup_row_counts.append(lines_df.count())
        return star.look_up_members(lines_df, *args, **kwargs)

    initial_sales = [
        make_sale(order_id=1),
        make_sale(order_id=2),
        make_sale(order_id=2),
    ]
    appended_sales = [
        make_sale(order_id=3),
        make_sale(order_id=4, sku="red mug"),
        make_sale(order_id=5, zip=None),
    ]
    changes = [
        make_change_record(1, 0, order_id=2, status="refunded"),
        make_change_record(2, 0, order_id=3, qty_ordered=1),
    ]
    MartBuilder(warehouse, create_clean_sales_df(spark, *initial_sales), RUN_DATE).run()
    monkeypatch.setattr(warehouse, "replace_partitions", spy_replace_partitions)
    monkeypatch.setattr(upkeep, "look_up_members", spy_look_up_members)
    monkeypatch.setattr(upkeep, "record_checks", lambda warehouse: None)

    upkeep.MartMaintenance(warehouse, RUN_DATE).append(
        create_clean_sales_df(spark, *appended_sales)
    )
    assert shuffle_counts == {STAGING: 1, FACT: 1, REPORT: 1, SOURCE: 0}
    upkeep.MartMaintenance(warehouse, RUN_DATE).merge(
        create_df(spark, changes, FEED_SCHEMA)
    )
    assert lookup_row_counts == [3, 1]
    expected = bag(
        create_clean_sales_df(
            spark,
            initial_sales[0],
            make_sale(order_id=2, status="refunded"),
            appended_sales[1],
        )
    )
    assert bag(warehouse.read(REPORT).select(*MART_COLUMNS)) == expected
    assert bag(star.Star.from_warehouse(warehouse).report()) == expected


@pytest.mark.parametrize(
    "how, null_safe",
    [("inner", False), ("inner", True), ("left", True), ("anti", False)],
)
def test_join_in_ranges_matches_regular_join_with_one_shuffle(
    spark, as_if_large, how, null_safe
):
    rows = [(n, n % 5 or None, min(n, 2), -n) for n in range(60)]
    df = create_df(spark, rows, "n int, a int, b int, payload int")
    lookup_a_df = create_df(
        spark, [(1, "x"), (2, "y"), (2, "z"), (None, "none")], "a int, of_a string"
    )
    lookup_b_df = create_df(spark, [(1, "rare"), (2, "hot")], "b int, of_b string")
    lookups = [Lookup(lookup_a_df, ["a"], how, null_safe), Lookup(lookup_b_df, ["b"])]
    joined_df = join_in_ranges(df, lookups, ["n"])
    expected_df = join_on(
        join_on(df, lookup_a_df, ["a"], how, null_safe), lookup_b_df, ["b"], "inner"
    )
    assert count_shuffles_with_column("payload", joined_df) == 1
    assert bag(joined_df) == bag(expected_df)


def test_dimension_lookup_handles_hash_collisions(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(star, "row_hash", lambda keys: length(*keys))
    lines_df = create_df(
        spark, [(1, "East"), (2, "West")], "Sales_ID long, Region string"
    )
    dimensions = {
        REGION: create_df(
            spark, [("East", 7), ("West", 8)], "Region string, Region_Id long"
        )
    }
    result_df = star.look_up_members(
        lines_df, dimensions, null_safe=True, in_order=True, all_known=True
    )
    assert bag(result_df) == bag([(1, "East", 7), (2, "West", 8)])


def test_load_by_month_rejects_database_target(spark, tmp_path):
    with pytest.raises(ValueError, match="by month"):
        load_sales_mart(
            spark, str(tmp_path), str(tmp_path), database="shop", by_month=True
        )
