"""Exact frequent pair and itemset mining for baskets of any size.

Pair generation is quadratic in basket size, so a few very large baskets would dominate the cost.
Three optimizations prevent this without changing the result:

* Items below the minimum support are pruned first; they cannot be in any frequent itemset.
* Each item skips its largest baskets, always fewer than the minimum support. A frequent pair must
  still co-occur in some other basket, so only those candidate pairs are checked against the
  skipped baskets. This is the prefix filter of set-similarity joins (Chaudhuri et al., ICDE 2006).
* The rest of each large basket is split into tiles of bounded size, distributed across tasks.

Larger itemsets reuse the same step. The frequent itemsets that extend a given prefix (`stem`) by
two items are the frequent pairs among the baskets containing that prefix.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from martwright.operators.frames import union_all
from martwright.operators.lookup import Lookup, join_lookup, join_lookups
from martwright.sources.scratch import SaveFn, Scratch, materialize

TILE_ITEMS = 64
MAX_SKIPPED_BASKETS = 16
_BASKET = ("stem", "basket")
_ITEM = ("stem", "item")
_PAIR = ("stem", "item_a", "item_b")


@dataclass(frozen=True)
class _FrequentPairs:
    """Frequent pairs with support (`baskets`), and a superset of their co-occurrences (`meetings`)."""

    frequent: DataFrame
    meetings: DataFrame


def find_frequent_pairs(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return pairs `item_a` < `item_b` whose support (`baskets`) is at least `min_baskets`.

    `basket_items` must be a materialized table of distinct, non-null `basket` and `item` pairs.
    """
    with Scratch(basket_items.sparkSession) as scratch:
        filtered = _filter_frequent_items(basket_items, min_baskets, scratch)
        pairs = _find_pairs(filtered, min_baskets, scratch, keep=lambda df: df)
        return materialize(pairs.frequent.drop("stem"))


def find_frequent_itemsets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return sorted sets of two or more `items` whose support (`baskets`) is at least `min_baskets`.

    `basket_items` must be a materialized table of distinct, non-null `basket` and `item` pairs.
    """
    with Scratch(basket_items.sparkSession) as scratch:
        basket_items = _filter_frequent_items(basket_items, min_baskets, scratch)
        extended_prefix = array_append("stem", col("item_a"))
        levels = []
        while True:
            pairs = _find_pairs(basket_items, min_baskets, scratch, keep=scratch.save)
            levels.append(materialize(pairs.frequent))
            extendable_prefixes = (
                levels[-1].groupBy("stem", "item_a").count().filter(col("count") > 1)
            )
            if extendable_prefixes.isEmpty():
                break
            cooccurrences = join_lookup(
                pairs.meetings, levels[-1].select(*_PAIR), _PAIR, "semi"
            )
            basket_items = scratch.save(
                cooccurrences.select(
                    extended_prefix.alias("stem"), "basket", col("item_b").alias("item")
                )
            )
    items = array_append(extended_prefix, col("item_b"))
    return union_all(levels).select(items.alias("items"), "baskets")


def _filter_frequent_items(
    basket_items: DataFrame, min_baskets: int, scratch: Scratch
) -> DataFrame:
    frequent_items = (
        basket_items.groupBy("item")
        .count()
        .filter(col("count") >= min_baskets)
        .select("item")
    )
    empty_prefix = F.slice(array("item"), 1, 0).alias("stem")
    filtered = join_lookup(basket_items, frequent_items, ["item"], "semi")
    return scratch.save(filtered.select(empty_prefix, "basket", "item"))


def _find_pairs(
    basket_items: DataFrame, min_baskets: int, scratch: Scratch, keep: SaveFn
) -> _FrequentPairs:
    """Find frequent pairs. Co-occurrences are generated once; `keep` can save them for reuse."""
    basket_sizes = basket_items.groupBy(*_BASKET).agg(count("*").alias("size"))
    large_baskets = scratch.save(basket_sizes.filter(col("size") > TILE_ITEMS))
    if large_baskets.isEmpty():
        cooccurrences = keep(_generate_cooccurrences(basket_items, blocks=lit(1)))
        counts = cooccurrences.groupBy(*_PAIR).agg(count("*").alias("baskets"))
    else:
        counts, cooccurrences = _count_pairs_with_large_baskets(
            basket_items, large_baskets, min_baskets, scratch, keep
        )
    return _FrequentPairs(counts.filter(col("baskets") >= min_baskets), cooccurrences)


def _count_pairs_with_large_baskets(
    basket_items: DataFrame,
    large_baskets: DataFrame,
    min_baskets: int,
    scratch: Scratch,
    keep: SaveFn,
) -> tuple[DataFrame, DataFrame]:
    """Return exact support counts and co-occurrences for all candidate frequent pairs."""
    large_basket_items = join_lookup(basket_items, large_baskets, _BASKET)
    by_size = Window.partitionBy(*_ITEM).orderBy(desc("size"), "basket")
    skipped_baskets = (
        large_basket_items.withColumn("rank", row_number().over(by_size))
        .filter(col("rank") <= min(min_baskets - 1, MAX_SKIPPED_BASKETS))
        .groupBy(*_ITEM)
        .agg(sort_array(collect_list("basket")).alias("sat_out"))
    )
    retained_items = join_lookups(
        basket_items,
        [
            Lookup(large_baskets, _BASKET, "left"),
            Lookup(skipped_baskets, _ITEM, "left"),
        ],
    ).filter(isnull("sat_out") | ~array_contains("sat_out", col("basket")))
    blocks = ceil(coalesce("size", lit(1)) / TILE_ITEMS)
    cooccurrences = keep(_generate_cooccurrences(retained_items, blocks, "sat_out"))

    # All items rank baskets in the same order, so among a pair's shared baskets, those skipped by
    # one item are a superset of the other's. The longer skip list therefore bounds the undercount.
    both_have_skips = isnotnull("sat_out_a") & isnotnull("sat_out_b")
    max_undercount = when(
        both_have_skips, greatest(size("sat_out_a"), size("sat_out_b"))
    )
    candidates = scratch.save(
        cooccurrences.groupBy(*_PAIR, "sat_out_a", "sat_out_b")
        .agg(count("*").alias("baskets"))
        .filter(col("baskets") + coalesce(max_undercount, lit(0)) >= min_baskets)
    )
    skipped_cooccurrences = _find_skipped_cooccurrences(
        candidates.filter(both_have_skips), large_basket_items.drop("size")
    )
    counts = union_all(
        [
            candidates.select(*_PAIR, "baskets"),
            skipped_cooccurrences.withColumn("baskets", lit(1)),
        ]
    )
    return (
        counts.groupBy(*_PAIR).agg(F.sum("baskets").alias("baskets")),
        cooccurrences.select(*_PAIR, "basket").unionByName(skipped_cooccurrences),
    )


def _find_skipped_cooccurrences(
    pairs: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Find baskets skipped by one item of a pair that also contain the other item."""
    probes = pairs.withColumn("basket", explode(array_union("sat_out_a", "sat_out_b")))
    other_item = when(array_contains("sat_out_a", col("basket")), col("item_b"))
    probes = probes.select(
        *_PAIR, "basket", other_item.otherwise(col("item_a")).alias("item")
    )
    return join_lookup(probes, large_basket_items, [*_BASKET, "item"], "semi").drop(
        "item"
    )


def _generate_cooccurrences(
    basket_items: DataFrame, blocks: Column, *extra_columns: str
) -> DataFrame:
    """Generate one row per item pair in each basket, with the `extra_columns` of both items.

    A basket's items are hashed into `blocks` blocks. Each pair of blocks forms a tile, and items
    are only collected per tile rather than per basket.
    """
    replicated = basket_items.withColumn(
        "block", pmod(F.hash("item"), blocks)
    ).withColumn("partner", explode(sequence(lit(0), blocks - 1)))
    low_block = least("block", "partner")
    high_block = greatest("block", "partner")
    tiles = replicated.groupBy(
        *_BASKET, low_block.alias("low"), high_block.alias("high")
    ).agg(
        sort_array(collect_list(struct("item", "block", *extra_columns))).alias(
            "members"
        )
    )
    subsequent_items = F.slice("members", col("index") + 2, size("members"))
    pair_columns = [
        col(side)[name].alias(f"{name}_{side}")
        for name in ("item", *extra_columns)
        for side in "ab"
    ]
    return (
        tiles.select("*", posexplode("members").alias("index", "a"))
        .withColumn("b", explode(subsequent_items))
        .filter((col("low") == col("high")) | (col("a.block") != col("b.block")))
        .select(*_BASKET, *pair_columns)
    )
