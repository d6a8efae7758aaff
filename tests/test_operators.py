"""Tests for the generic operators against brute-force implementations and on skewed data."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal
from itertools import accumulate, combinations, pairwise
from statistics import median_low

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, collect_list, spark_partition_id, when, xxhash64

from martwright.operators import baskets, frames, ordering
from martwright.operators.components import connected_components
from martwright.operators.frames import (
    content_digest,
    expand_range,
    join_on,
    get_latest_per_key,
    ensure_parallelism,
    deduplicate_within_batches,
)
from martwright.operators.gaps import summarize_ids
from martwright.operators.lookup import Lookup, join_lookup, join_lookups, prefilter
from martwright.operators.ranks import compute_lower_medians, get_values_at_ranks
from martwright.operators.sampling import stratified_sample
from martwright.session import session_settings
from martwright.sources.scratch import materialize
from tests.support import bag, create_df, get_physical_plan

few_examples = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
AQE_DISABLED_CONF = {"spark.sql.adaptive.enabled": "false"}


def nulls_first(row):
    return [(value is not None, value) for value in row]


def get_largest_task_share(df) -> float:
    partition_sizes = [n for _, n in df.groupBy(spark_partition_id()).count().collect()]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.usefixtures("as_if_large")
class TestOrdering:
    @few_examples
    @given(
        st.lists(
            st.tuples(st.none() | st.integers(-2, 2), st.none() | st.text(max_size=2))
        )
    )
    def test_ids_follow_sort_order_without_gaps(self, spark, rows):
        numbered_df = ordering.add_sequential_ids(
            create_df(spark, rows, "k int, t string"), ["k", "t"], "id"
        )
        expected = [
            (*row, n) for n, row in enumerate(sorted(rows, key=nulls_first), start=1)
        ]
        assert bag(numbered_df) == bag(expected)

    def test_ids_can_exceed_32_bits(self, spark):
        numbered_df = ordering.add_sequential_ids(
            spark.range(50), ["id"], "n", first=2**31 - 10
        )
        assert bag(numbered_df) == bag((i, 2**31 - 10 + i) for i in range(50))

    def test_ids_do_not_depend_on_partitioning(self, spark):
        df = spark.range(2_000).select((col("id") % 7).alias("k"), "id")
        single_partition_df, multi_partition_df = (
            ordering.add_sequential_ids(df.repartition(n), ["k", "id"], "n")
            for n in (1, 13)
        )
        assert bag(single_partition_df) == bag(multi_partition_df)

    @pytest.mark.parametrize("count", [0, 1, 2, 7, 8, 5_000])
    def test_range_assignment_matches_bisect(self, spark, count):
        df = spark.range(-1, 3_001)
        bounds = sorted(random.Random(count).choices(range(3_000), k=count))
        ranges = ordering.RangePartitioning(
            df.schema, [f'{{"id":{bound}}}' for bound in bounds]
        )
        assigned_df = ranges.assign(
            ranges.assign(df, "down", bound_goes_up=False), "up"
        )
        expected = [
            (n, bisect_left(bounds, n), bisect_right(bounds, n))
            for n in range(-1, 3_001)
        ]
        assert bag(assigned_df) == bag(expected)

    def test_id_assignment_distributes_hot_key_across_tasks(self, spark):
        skewed_key = when(col("id") % 10 == 0, col("id")).otherwise(5)
        df = spark.range(4_000).select(
            skewed_key.alias("a"), skewed_key.alias("b"), skewed_key.alias("c"), "id"
        )
        numbered_df = ordering.add_sequential_ids(df, ["a", "b", "c", "id"], "n")
        assert "SinglePartition" not in get_physical_plan(numbered_df)
        assert get_largest_task_share(numbered_df) < 0.3
        assert sorted(row.n for row in numbered_df.collect()) == list(range(1, 4_001))

    def test_running_totals_are_exact(self, spark):
        amounts = [Decimal(n * n - 900) / 100 for n in range(200)]
        df = create_df(spark, enumerate(amounts), "k int, amount decimal(18,2)")
        totals_df = ordering.with_running_totals(df, ["k"], {"sum": col("amount")})
        assert bag(totals_df) == bag(zip(range(200), amounts, accumulate(amounts)))

    def test_lag_crosses_range_boundaries(self, spark):
        keys = [*range(60), *[17] * 60]
        df = create_df(spark, zip(keys), "k int")
        lagged_df = ordering.distinct_with_lag(df, ["k"], col("k"), "previous")
        assert bag(lagged_df) == bag(zip(range(60), [None, *range(59)]))

    def test_lag_deduplicates_across_ranges(self, spark):
        df = materialize(create_df(spark, zip([*range(60), *[17] * 600]), "k int"))
        lagged_df = ordering.distinct_with_lag(df, ["k"], col("k"), "previous")
        assert bag(lagged_df) == bag(zip(range(60), [None, *range(59)]))

    def test_values_at_ranks_are_order_statistics(self, spark):
        rng = random.Random(0)
        rows = [(rng.randrange(5), rng.randrange(-500, 500)) for _ in range(300)]
        ranks = [1, 60, 61, 299, 300]
        actual = get_values_at_ranks(create_df(spark, rows, "a int, b int"), ranks)
        for name, values in zip("ab", zip(*rows)):
            assert actual[name] == [sorted(values)[rank - 1] for rank in ranks]

    def test_medians_are_exact_when_group_spans_ranges(self, spark):
        rng = random.Random(0)
        sizes = [1, 2, 3, 4, 500, 7, 10, 1]
        groups = [[rng.randrange(-size, size) for _ in range(size)] for size in sizes]
        rows = [
            (group, value) for group, values in enumerate(groups) for value in values
        ]
        medians_df = compute_lower_medians(
            create_df(spark, rows, "g int, v int"), "g", "v"
        )
        assert bag(medians_df) == bag(enumerate(map(median_low, groups)))


class TestLookup:
    @pytest.fixture
    def sides(self, spark):
        keys = [7] * 200 + [None] * 100 + list(range(100))
        df = create_df(spark, enumerate(keys), "id int, k int")
        lookup_rows = [(7, "a"), (7, "b"), (None, "c"), (3, "d"), (-1, "e")]
        return df, create_df(spark, lookup_rows, "k int, v string")

    @pytest.mark.parametrize("null_safe", [False, True])
    @pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
    def test_salted_join_matches_unsalted_join(
        self, sides, how, null_safe, as_if_large
    ):
        salted_df = join_lookup(*sides, ["k"], how, null_safe)
        assert "_salt" in get_physical_plan(salted_df)
        assert bag(salted_df) == bag(join_on(*sides, ["k"], how, null_safe))

    def test_distributes_hot_key_across_tasks(self, spark, sides, as_if_large):
        with session_settings(spark, AQE_DISABLED_CONF):
            assert get_largest_task_share(join_on(*sides, ["k"], "left")) > 0.6
            assert get_largest_task_share(join_lookup(*sides, ["k"], "left")) < 0.3

    def test_distributes_duplicate_rows_from_same_file(self, spark, sides, as_if_large):
        duplicates_df = materialize(create_df(spark, [(7,)] * 500, "k int"))
        with session_settings(spark, AQE_DISABLED_CONF):
            assert (
                get_largest_task_share(join_lookup(duplicates_df, sides[1], ["k"]))
                < 0.3
            )

    def test_distributes_hot_key_in_lookup_table(self, spark, sides, as_if_large):
        df, names_df = sides
        skewed_df = create_df(
            spark, enumerate([3] * 2_000 + [7, None, 99]), "copy int, k int"
        )
        baseline_df = join_on(
            join_on(df, skewed_df, ["k"], "inner"), names_df, ["k"], "inner"
        )
        with session_settings(spark, AQE_DISABLED_CONF):
            lookups = [
                Lookup(skewed_df, ["k"], may_repeat=True),
                Lookup(names_df, ["k"]),
            ]
            result_df = join_lookups(df, lookups)
            assert (
                get_largest_task_share(baseline_df) > 0.8
                and get_largest_task_share(result_df) < 0.3
            )
        assert result_df.columns == baseline_df.columns and bag(result_df) == bag(
            baseline_df
        )

    def test_prefilter_applies_only_when_few_keys_match(self, spark):
        def create_keys_df(start, end):
            return materialize(
                spark.range(start, end).select(xxhash64("id").alias("k"), "id")
            )

        df = create_keys_df(0, 20_000)
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
            filtered_df, unfiltered_df = (
                prefilter(df, create_keys_df(start, 40_000), ["k"])
                for start in (19_990, 5_000)
            )
            assert "hashpartitioning" not in get_physical_plan(
                filtered_df
            ) and "Broadcast" in get_physical_plan(filtered_df)
            assert bag(filtered_df.select("id")) == bag(zip(range(19_990, 20_000)))
        assert unfiltered_df is df

    def test_broadcasts_small_table_without_salting(self, sides):
        plan = get_physical_plan(join_lookup(*map(materialize, sides), ["k"]))
        assert "BroadcastHashJoin" in plan and "_salt" not in plan

    def test_rejects_mismatched_join_key_types(self, sides):
        df, lookup_df = sides
        with pytest.raises(TypeError):
            join_lookup(df, lookup_df.withColumn("k", col("k").cast("bigint")), ["k"])


class TestComponents:
    @staticmethod
    def groups(spark, edges):
        labels_df = connected_components(create_df(spark, edges, "a long, b long"))
        components_df = labels_df.groupBy("component").agg(collect_list("node"))
        return {frozenset(nodes) for _, nodes in components_df.collect()}

    def test_finds_long_chain_and_large_star_components(self, spark):
        chain, star = range(3_000), range(10_000, 13_000)
        edges = [*pairwise(chain), *((star[-1], leaf) for leaf in star), (-1, -1)]
        assert self.groups(spark, edges) == {frozenset(chain), frozenset(star)}

    def test_matches_brute_force_on_random_graph(self, spark, as_if_large):
        rng = random.Random(0)
        edges = [tuple(rng.sample(range(150), 2)) for _ in range(70)]
        expected = set()
        for edge in map(frozenset, edges):
            overlapping = {component for component in expected if component & edge}
            expected = expected - overlapping | {edge.union(*overlapping)}
        assert self.groups(spark, edges) == expected


class TestBaskets:
    @staticmethod
    def entries(spark, transactions):
        rows = [
            (basket, item)
            for basket, items in enumerate(transactions)
            for item in items
        ]
        return materialize(create_df(spark, rows, "basket long, item long"))

    @staticmethod
    def random_baskets(seed, sizes, items):
        rng = random.Random(seed)
        return [sorted(rng.sample(range(items), size)) for size in sizes]

    @pytest.mark.parametrize("min_baskets", [1, 2, 3, 6, 20])
    def test_frequent_pairs_match_brute_force(self, spark, monkeypatch, min_baskets):
        monkeypatch.setattr(baskets, "TILE_ITEMS", 4)
        transactions = self.random_baskets(
            min_baskets, [1, 2, 3, 4, 5, 9, 9, 17, 20] * 9, items=22
        )
        counts = Counter(
            pair for items in transactions for pair in combinations(items, 2)
        )
        expected = [(*pair, n) for pair, n in counts.items() if n >= min_baskets]
        pairs_df = baskets.find_frequent_pairs(
            self.entries(spark, transactions), min_baskets
        )
        assert expected and bag(pairs_df) == bag(expected)

    def test_frequent_itemsets_match_brute_force(self, spark, monkeypatch):
        monkeypatch.setattr(baskets, "TILE_ITEMS", 4)
        transactions = self.random_baskets(
            0, [1, 2, 3, 3, 4, 6] * 4 + [12, 9], items=12
        )
        counts = Counter(
            subset
            for items in transactions
            for n in range(2, 13)
            for subset in combinations(items, n)
        )
        expected = [entry for entry in counts.items() if entry[1] >= 4]
        assert max(len(items) for items, _ in expected) >= 4
        assert bag(
            baskets.find_frequent_itemsets(self.entries(spark, transactions), 4)
        ) == bag(expected)

    def test_counts_large_baskets_without_generating_all_pairs(self, spark):
        # Generating all pairs for these baskets would produce ten billion rows.
        all_items = range(100_000)
        transactions = [all_items, all_items, *([n, n + 1] for n in all_items[::2])]
        pairs_df = baskets.find_frequent_pairs(self.entries(spark, transactions), 3)
        assert bag(pairs_df) == bag((n, n + 1, 3) for n in all_items[::2])


class TestSampling:
    @pytest.fixture
    def rows(self, spark):
        strata = (
            [("big", n) for n in range(1_000)]
            + [("big", -1)] * 1_001
            + [(None, 0), ("", 0)]
        )
        return create_df(spark, strata, "stratum string, n int")

    def test_sizes_are_exact_and_duplicates_are_sampled_individually(
        self, rows, as_if_large
    ):
        sample = stratified_sample(rows, "stratum", percent=10).collect()
        assert Counter(row.stratum for row in sample) == {"big": 201, None: 1, "": 1}
        assert not bag(sample) - bag(rows)
        assert 70 < sum(row.n == -1 for row in sample) < 130

    def test_sample_depends_on_seed_but_not_partitioning(self, rows):
        first_sample = bag(stratified_sample(rows, "stratum", 10, seed=1))
        assert (
            bag(stratified_sample(rows.repartition(5), "stratum", 10, seed=1))
            == first_sample
        )
        assert bag(stratified_sample(rows, "stratum", 10, seed=2)) != first_sample


@few_examples
@given(st.lists(st.integers(-3, 3) | st.integers(-(2**61), 2**61), min_size=1))
def test_id_summary_matches_brute_force(spark, ids):
    block_boundary_ids = [2**12 - 1, 2**12, 2**30 - 2, 2**30, 2**48 - 1, 2**48]
    ids = [*ids, *block_boundary_ids, 2**20 - 1, 2**20, 2**42 - 2, 2**42]
    counts = Counter(ids)
    gaps = [b - a - 1 for a, b in pairwise(sorted(counts)) if b - a > 1]
    n_duplicated = sum(n > 1 for n in counts.values())
    expected = (
        "t",
        len(ids),
        len(counts),
        n_duplicated,
        min(ids),
        max(ids),
        len(gaps),
        max(gaps),
    )
    df = create_df(spark, [("t", value) for value in ids], "name string, id long")
    assert bag(summarize_ids(df, "name", "id")) == bag([expected])


def test_expand_range_handles_short_and_long_ranges(spark, as_if_large):
    bounds = [(1, 1), (1, 7), (1, 8), (-3, 40)]
    expanded_df = expand_range(
        create_df(spark, bounds, "a long, b long"), col("a"), col("b"), "n"
    )
    assert bag(expanded_df) == bag(
        (a, b, n) for a, b in bounds for n in range(a, b + 1)
    )


def test_get_latest_per_key_preserves_nulls(spark):
    df = create_df(
        spark, [("x", 1, 1), (None, 1, 2), ("y", None, 1)], "v string, k int, at int"
    )
    assert bag(get_latest_per_key(df, ["k"], ["at"])) == bag(
        [(None, 1, 2), ("y", None, 1)]
    )


def test_batch_deduplication_keeps_all_keys_and_reduces_duplicates(spark):
    key = when(col("id") % 3 == 0, 2**62 + col("id")).when(col("id") % 3 == 1, 7)
    df = spark.range(3_000, numPartitions=2).select(
        key.alias("k"), key.cast("string").alias("v")
    )
    deduplicated = bag(deduplicate_within_batches(df, "k"))
    assert deduplicated.keys() == bag(df).keys() and max(deduplicated.values()) == 2


def test_ensure_parallelism_repartitions_only_small_tables(spark, monkeypatch):
    df = materialize(spark.range(1_000, numPartitions=1))
    assert "Exchange" in get_physical_plan(ensure_parallelism(df, "id"))
    monkeypatch.setattr(frames, "_ROW_GROUP_BYTES", 1)
    assert ensure_parallelism(df, "id") is df


def test_digest_depends_on_duplicates_and_null_positions_but_not_row_order(spark):
    def digest(*rows):
        return (
            create_df(spark, rows, "a string, b string")
            .agg(content_digest(["a", "b"]))
            .first()[0]
        )

    row_a, row_b = ("x", None), (None, "x")
    assert digest(row_a, row_b) == digest(row_b, row_a)
    assert (
        len(
            {
                digest(),
                digest(row_a),
                digest(row_b),
                digest(row_a, row_a),
                digest(row_a, row_b),
            }
        )
        == 5
    )
