"""Tests for model quality on held-out data and handling of edge-case and empty input."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from martwright.models import jobs
from martwright.models.cancellation import predict_cancellations
from martwright.models.categories import predict_categories
from martwright.models.demand import forecast_demand
from martwright.models.jobs import LAST_FOUR_WEEKS, LAST_QUARTER
from martwright.models.recommendations import PRIOR_PURCHASES, recommend_items
from martwright.plans.cleaning import clean_sales
from martwright.reports.jobs import customer_rfm_scores
from martwright.schema import EXPORT_SCHEMA
from martwright.sources.tables import read_export
from tests.support import bag, create_df, read_raw_sales, make_sale, write_data_dir

MODEL_JOBS = [
    jobs.customer_segments,
    jobs.order_cancellation_model,
    jobs.item_recommendations,
    jobs.item_category_model,
    jobs.category_demand_forecast,
]


@pytest.fixture(params=["medium_dir", "large_dir"])
def shop_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("job", MODEL_JOBS)
def test_handles_edge_case_single_row_and_empty_input(
    spark, job, awkward_dir, empty_dir, tmp_path
):
    assert job(spark, empty_dir).collect() == []
    single_sale_dir = write_data_dir(
        tmp_path, sales_export=[make_sale(item_id=1, order_date=LAST_QUARTER)]
    )
    for data_dir in (awkward_dir, single_sale_dir):
        assert all(row[-1] is not None for row in job(spark, data_dir).collect())


def test_segments_converge_to_compact_clusters(spark, shop_dir):
    segments = jobs.customer_segments(spark, shop_dir).collect()
    rfm_scores = customer_rfm_scores(spark, shop_dir).collect()
    assert bag(row[:4] for row in segments) == bag(row[:4] for row in rfm_scores)
    labels = np.array([row.segment for row in segments])
    features = np.log1p(
        np.array([row[1:4] for row in segments], dtype=float).clip(min=0)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.5 * (features**2).sum()


class TestCancellations:
    def test_auc_meets_threshold(self, spark, shop_dir):
        scored = jobs.order_cancellation_model(spark, shop_dir).toPandas()
        assert (
            scored.Order_Id.is_unique and scored.cancel_probability.between(0, 1).all()
        )
        n_positive = scored.canceled.sum()
        n_negative = (~scored.canceled).sum()
        positive_ranks = scored.cancel_probability.rank()[scored.canceled]
        auc = (positive_ranks.sum() - n_positive * (n_positive + 1) / 2) / (
            n_positive * n_negative
        )
        assert auc >= 0.68

    def test_no_target_leakage_from_held_out_orders(self, spark, small_dir):
        export_df = read_export(spark, small_dir)
        is_past = col("order_date") < lit(LAST_QUARTER)
        masked_df = export_df.withColumns(
            {c: when(is_past, col(c)) for c in ("status", "bi_st")}
        )
        original_scores, masked_scores = (
            dict(predict_cancellations(df, LAST_QUARTER).drop("canceled").collect())
            for df in (export_df, masked_df)
        )
        assert original_scores and masked_scores == pytest.approx(original_scores)


class TestRecommendations:
    def test_outperforms_popularity_baseline(self, spark, shop_dir):
        history, holdout = defaultdict(set), set()
        for row in read_raw_sales(shop_dir):
            customer, item, day = row["cust_id"], row["item_id"], row["order_date"]
            if row["qty_ordered"] > 1 and None not in (customer, item, day):
                (
                    history[customer].add(item)
                    if day < LAST_QUARTER
                    else holdout.add((customer, item))
                )
        buyer_counts = Counter(item for items in history.values() for item in items)
        ranking = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
        best_sellers = {
            (customer, item)
            for customer, purchased in history.items()
            for item in [
                item for item in ranking[: len(purchased) + 10] if item not in purchased
            ][:10]
        }
        rows = jobs.item_recommendations(spark, shop_dir).collect()
        recommended = {(row.Cust_Id, row.Item_Id) for row in rows}
        assert Counter(c for c, _ in recommended) == Counter(c for c, _ in best_sellers)
        assert all(
            item in buyer_counts and item not in history[c] for c, item in recommended
        )
        assert len(recommended & holdout) > len(best_sellers & holdout)

    def test_matches_brute_force_scoring(self, spark, as_if_large):
        rng = np.random.default_rng(0)
        sizes = [1, 2, 3, 5, 8, 13, 28, 30] * 2
        history = [set(rng.choice(30, size, replace=False).tolist()) for size in sizes]
        buyer_counts = Counter(item for items in history for item in items)

        def score(purchased, item):
            category_items = range(item % 3, 30, 3)
            affinity = len(purchased.intersection(category_items)) / sum(
                buyer_counts[i] for i in category_items
            )
            return (affinity + PRIOR_PURCHASES / buyer_counts.total()) * buyer_counts[
                item
            ]

        expected = [
            (customer, rank, item, score(purchased, item))
            for customer, purchased in enumerate(history)
            for rank, item in enumerate(
                sorted(
                    buyer_counts.keys() - purchased,
                    key=lambda item: (-score(purchased, item), item),
                )[:4],
                start=1,
            )
        ]
        rows = [
            (c, item, f"c{item % 3}")
            for c, items in enumerate(history)
            for item in items
        ]
        purchases_df = create_df(
            spark, rows * 2, "Cust_Id long, Item_Id long, Category string"
        )
        assert bag(recommend_items(purchases_df, count=4)) == bag(expected)


class TestCategories:
    def test_holdout_accuracy_meets_threshold(self, spark, large_dir):
        rows = jobs.item_category_model(spark, large_dir).collect()
        assert len({row[:3] for row in rows}) == len(rows)
        assert len({row[1::2] for row in rows}) == len({row.Item_Name for row in rows})
        is_correct = [row.label == row.predicted_label for row in rows if row.label]
        assert len(is_correct) >= 500 and np.mean(is_correct) >= 0.65

    def test_unseen_names_fall_back_to_majority_class(self, spark):
        train_rows = [
            ("red pan", "kitchen"),
            ("big pan", "kitchen"),
            ("red ball", "toys"),
        ] * 5
        train_df = create_df(spark, train_rows, "Item_Name string, label string")
        items_df = create_df(
            spark, zip(["", "42", "x " * 3_000 + "BALL"]), "Item_Name string"
        )
        predictions = (
            predict_categories(train_df, items_df).orderBy("Item_Name").collect()
        )
        assert [row.predicted_label for row in predictions] == [
            "kitchen",
            "kitchen",
            "toys",
        ]
        untrained_predictions = predict_categories(
            train_df.limit(0), items_df
        ).collect()
        assert [row.predicted_label for row in untrained_predictions] == [None] * 3


class TestDemand:
    def test_outperforms_seasonal_naive_baseline(self, spark, shop_dir):
        units, history_dates = Counter(), defaultdict(set)
        for row in read_raw_sales(shop_dir):
            units[row["category"], row["order_date"]] += row["qty_ordered"] - 1
            is_past = (row["order_date"] or LAST_FOUR_WEEKS) < LAST_FOUR_WEEKS
            if row["category"] is not None and is_past:
                history_dates[row["category"]].add(row["order_date"])
        dates = [LAST_FOUR_WEEKS + timedelta(days=n) for n in range(-7, 28)]
        expected = [
            (category, day, units[category, day], units[category, dates[n % 7]])
            for category in history_dates
            for n, day in enumerate(dates[7:])
            if len(history_dates[category]) >= 28
        ]
        rows = jobs.category_demand_forecast(spark, shop_dir).collect()
        assert bag(row[:4] for row in rows) == bag(expected)
        assert all(0 <= row.forecast_units < math.inf for row in rows)
        forecast_error = sum(abs(row.forecast_units - row.actual_units) for row in rows)
        assert forecast_error < sum(
            abs(row.baseline_units - row.actual_units) for row in rows
        )

    def test_ignores_outliers_and_future_data(self, spark):
        def get_typical_units(day):
            return 20 if day.weekday() == 5 else 10

        dates = [LAST_FOUR_WEEKS + timedelta(days=n) for n in range(-56, 0)]
        rows = [
            make_sale(order_date=day, qty_ordered=get_typical_units(day) + 1)
            for day in dates
        ]
        rows += [
            make_sale(order_date=day, qty_ordered=900)
            for day in (dates[-3], LAST_FOUR_WEEKS)
        ]
        sales_df = clean_sales(create_df(spark, rows, EXPORT_SCHEMA))
        forecast = forecast_demand(sales_df, LAST_FOUR_WEEKS).collect()
        assert len(forecast) == 28
        for row in forecast:
            assert row.forecast_units == pytest.approx(
                get_typical_units(row.forecast_date)
            )

    def test_uses_full_history_despite_weeks_without_sales(self, spark):
        def forecast(*periods):
            daily_units = [
                (LAST_FOUR_WEEKS + timedelta(n), units)
                for offsets, units in periods
                for n in offsets
            ]
            rows = [
                make_sale(order_date=day, qty_ordered=units + 1)
                for day, units in daily_units
            ]
            sales_df = clean_sales(create_df(spark, rows, EXPORT_SCHEMA))
            return (
                forecast_demand(sales_df, LAST_FOUR_WEEKS)
                .orderBy("forecast_date")
                .first()[-1]
            )

        recent_period = (range(-84, -28), 10)
        older_periods = [(range(-700, -399), 10), (range(-700, -399, 7), 30)]
        recent_only_forecast = forecast(recent_period)
        assert 0 < 1.5 * recent_only_forecast < forecast(recent_period, *older_periods)
