"""Near-duplicate detection by banded min-max hashing, verified against the full shingle sets.

Documents with identical sets are deduplicated first. Each remaining document that shares a bucket
is compared with a leader, the smallest id in its largest bucket, which resolves a dense cluster of
any size in linear time. Two documents in a bucket that are not both similar to the same leader must
still be compared. They are partitioned into bounded blocks, and a task compares two blocks with a
matrix product and returns a spanning forest. No candidate is dropped and no pairs are enumerated.

Boilerplate can skew a bucket with many documents that have little else in common. These documents
are rebucketed by their rarest shingles, at least one of which any two similar documents must share
(the prefix filter of Chaudhuri et al., ICDE 2006).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    equal_null,
    explode,
    isnotnull,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from martwright.llm.arrays import matrix_array, offsets_to_row_indices
from martwright.llm.clusters import find_connected_components, build_spanning_forest
from martwright.llm.shingles import (
    ShingleSets,
    are_similar,
    compute_num_bands,
    prefix_lengths,
)
from martwright.llm.tasks import (
    annotate,
    flat_map,
    map_groups,
    sanitized_text,
    repartition_if_small,
    workspace,
)
from martwright.operators.lookup import join_lookup
from martwright.sources.scratch import SaveFn, materialize

BLOCK_DOCUMENTS = 400
# Number of shingles for which a document takes up one additional slot in its block.
_SHINGLES_PER_PLACE = 1_024
# Above this many blocks, counting shingles is cheaper than replicating each text to every block.
SKEWED_BUCKET_BLOCKS = 8
_DIGEST_KEY = ["digest_a", "digest_b"]
_SURROGATE_ID_BASE = 2**62


def group_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of `threshold` or more.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest id in the
    connected component) and `kept` (whether that is the row's own id). A pair exactly at the
    threshold matches, but is missed with probability about `miss_rate`. More similar pairs are
    missed far less often.

    Rows with a null id, or a `text` that is null or has no words, match nothing and are kept.
    Duplicate rows get identical results. Different texts with the same id are all compared, and
    their groups may merge through that id. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    texts = docs.select(
        col("doc_id").cast("long").alias("id"), sanitized_text().alias("text")
    )
    sketch_fn = partial(
        _compute_sketches,
        width=shingle_words,
        bands=compute_num_bands(threshold, miss_rate),
    )
    schema = "n_shingles long, digest_a long, digest_b long, buckets array<long>"
    matcher = _SimilarityMatcher(shingle_words, threshold, block_documents)
    with workspace(docs.sparkSession) as save:
        sketches = save(
            annotate(
                repartition_if_small(texts), sketch_fn, [col("text")], schema
            ).drop("text")
        )
        distinct_sets = save(
            sketches.filter("n_shingles > 0 AND id IS NOT NULL")
            .groupBy(*_DIGEST_KEY, "n_shingles", "buckets")
            .agg(F.min("id").alias("id"))
        )
        links = _find_verified_links(
            texts,
            distinct_sets.select("id", explode("buckets").alias("bucket")),
            matcher,
            save,
        )
        components = save(
            distinct_sets.join(
                find_connected_components(links, save), "id", "left"
            ).select(*_DIGEST_KEY, coalesce("component_id", "id").alias("component_id"))
        )
        component_id = when(isnotnull("id"), coalesce("component_id", "id"))
        return materialize(
            join_lookup(
                sketches.drop("buckets"), components, _DIGEST_KEY, "left"
            ).select(
                col("id").alias("doc_id"),
                "n_shingles",
                component_id.alias("component_id"),
                equal_null(component_id, "id").alias("kept"),
            )
        )


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Unmatched rows are kept, including null texts and null ids. Rows with the same id and text are
    deduplicated. Different texts with the same id are evaluated separately: one, chosen by hash,
    keeps the id's priority, and the rest rank below any near duplicate that has its own id.
    """
    column_aliases = [
        name if name in ("doc_id", "text") else f"_{i}"
        for i, name in enumerate(docs.columns)
    ]
    keyed_docs = _assign_unique_ids(docs.toDF(*column_aliases))
    groups = group_near_duplicates(
        keyed_docs.select(col("number").alias("doc_id"), "text"), threshold
    )
    dropped_ids = materialize(
        groups.filter("NOT kept").select(col("doc_id").alias("number"))
    )
    return (
        keyed_docs.join(dropped_ids, "number", "anti")
        .select(*column_aliases)
        .toDF(*docs.columns)
    )


def _assign_unique_ids(docs: DataFrame) -> DataFrame:
    """Deduplicate by id and text and add a unique `number`: the id, or a surrogate on conflict."""
    keyed_docs = docs.withColumn("number", col("doc_id").cast("long"))
    duplicate_ids = materialize(
        keyed_docs.groupBy("number").count().filter("count > 1").dropna()
    )
    if duplicate_ids.isEmpty():
        return keyed_docs
    conflicts = materialize(
        keyed_docs.join(duplicate_ids, "number", "semi").dropDuplicates(
            ["number", "text"]
        )
    )
    surrogate_id = _SURROGATE_ID_BASE + pmod(
        xxhash64("number", "text"), _SURROGATE_ID_BASE
    )
    id_owners = conflicts.groupBy("number").agg(F.min(surrogate_id).alias("holder"))
    unique_id = when(surrogate_id == col("holder"), col("number")).otherwise(
        surrogate_id
    )
    rekeyed_docs = join_lookup(conflicts, id_owners, ["number"]).withColumn(
        "number", unique_id
    )
    return keyed_docs.join(duplicate_ids, "number", "anti").unionByName(
        rekeyed_docs.drop("holder")
    )


def _compute_sketches(texts: pa.Array, width: int, bands: int) -> tuple:
    sets = ShingleSets.of(texts, width)
    return sets.sizes, *sets.digests(), matrix_array(sets.buckets(bands))


@dataclass(frozen=True)
class _SimilarityMatcher:
    """Similarity settings and the batch operations that use them to compare texts."""

    width: int
    threshold: float
    block_places: int

    def compare_pairwise(self, texts: pa.Array, other_texts: pa.Array) -> tuple:
        """Return whether each text is similar to its paired text, and its block slot count."""
        left = ShingleSets.of(texts, self.width)
        right = ShingleSets.of(other_texts, self.width)
        intersections = (
            np.intersect1d(left[i], right[i], assume_unique=True)
            for i in range(len(texts))
        )
        intersection_sizes = np.fromiter(map(len, intersections), np.int64)
        is_similar = are_similar(
            intersection_sizes, left.sizes + right.sizes, self.threshold
        )
        return is_similar, 1 + left.sizes // _SHINGLES_PER_PLACE

    def link_tiles(self, batch: pa.RecordBatch, tile_offsets: np.ndarray) -> np.ndarray:
        """Return the endpoint ids of the links in each tile's spanning forest."""
        sets = ShingleSets.of(batch["text"], self.width)
        links = []
        for start, stop in pairwise(tile_offsets):
            offsets = sets.offsets[start : stop + 1]
            tile = ShingleSets(
                sets.hashes[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
            size_sums = np.add.outer(tile.sizes, tile.sizes)
            is_similar = are_similar(tile.intersections(), size_sums, self.threshold)
            links.append(
                start
                + np.array(build_spanning_forest(*np.nonzero(is_similar), stop - start))
            )
        return batch["id"].to_numpy()[np.hstack(links)]

    def list_shingles(self, ids: pa.Array, texts: pa.Array) -> tuple:
        """Return one row per shingle, with its text's id, digest and prefix length."""
        sets = ShingleSets.of(texts, self.width)
        rows = offsets_to_row_indices(sets.offsets)
        prefix_sizes = prefix_lengths(sets.sizes, self.threshold)
        return (
            sets.hashes.view(np.int64),
            ids.take(rows),
            sets.digests()[0][rows],
            prefix_sizes[rows],
        )


def _find_verified_links(
    texts: DataFrame,
    bucket_entries: DataFrame,
    matcher: _SimilarityMatcher,
    save: SaveFn,
    split_crowds: bool = True,
) -> DataFrame:
    """Return verified links that connect any two similar texts sharing a bucket."""
    buckets = bucket_entries.groupBy("bucket").agg(
        count("*").alias("size"), F.min("id").alias("first")
    )
    members = save(
        join_lookup(bucket_entries, save(buckets.filter("size > 1")), ["bucket"])
    )
    candidates = save(_compare_with_leaders(texts, members, matcher, save))
    num_blocks = ceil(F.sum("places") / matcher.block_places)
    is_skewed = (
        (num_blocks > SKEWED_BUCKET_BLOCKS) & ~bool_or("close") & lit(split_crowds)
    )
    groups = save(
        candidates.groupBy("party").agg(
            num_blocks.alias("blocks"), is_skewed.alias("crowd")
        )
    )
    tiles = _build_unresolved_tiles(candidates, members, groups, save)
    tile_links = map_groups(tiles, ["tile"], matcher.link_tiles, "id long, leader long")
    links = tile_links.union(candidates.filter("close").select("id", "leader"))
    if groups.filter("crowd").isEmpty():
        return links
    skewed_docs = join_lookup(
        candidates, groups.filter("crowd"), ["party"], "semi"
    ).select("id", "text")
    skewed_docs = save(skewed_docs)
    rebucketed = save(_select_prefix_shingles(skewed_docs, matcher, save))
    return links.union(
        _find_verified_links(skewed_docs, rebucketed, matcher, save, split_crowds=False)
    )


def _compare_with_leaders(
    texts: DataFrame, members: DataFrame, matcher: _SimilarityMatcher, save: SaveFn
) -> DataFrame:
    """Return one row per member: `text`, `leader`, similarity flag `close` and group key `party`.

    Each leader's documents form up to two groups: those similar to it and those that are not.
    """
    leader = min_by("first", struct(-col("size"), "first")).alias("leader")
    leaders = save(members.groupBy("id").agg(leader))
    candidates = save(texts.join(leaders, "id").distinct())
    leader_texts = candidates.select(
        col("id").alias("leader"), col("text").alias("leading")
    )
    pairs = join_lookup(
        candidates, leader_texts.join(leaders, "leader", "semi"), ["leader"]
    )
    inputs = [col("text"), col("leading")]
    compared = annotate(
        pairs, matcher.compare_pairwise, inputs, "close boolean, places long"
    )
    return compared.drop("leading").withColumn("party", xxhash64("leader", "close"))


def _build_unresolved_tiles(
    candidates: DataFrame, members: DataFrame, groups: DataFrame, save: SaveFn
) -> DataFrame:
    """Assign texts to tiles (block pairs) so every unconnected pair in a bucket is compared.

    Each group is split into blocks, and a document is replicated to all blocks of every group it
    shares a bucket with. Pairs with both documents in skewed groups are left to the prefix filter.
    """
    block_id = xxhash64("party", pmod(xxhash64("id"), "blocks"))
    doc_groups = join_lookup(
        candidates.select("id", "close", "party"), groups, ["party"]
    )
    member_blocks = save(
        members.select("id", "bucket").join(
            doc_groups.withColumn("block", block_id), "id"
        )
    )
    bucket_groups = member_blocks.select(
        "bucket", struct(*groups.columns).alias("host")
    ).distinct()
    tile_id = xxhash64(sort_array(array("block", xxhash64("host.party", "number"))))
    tile_assignments = (
        join_lookup(member_blocks, save(bucket_groups), ["bucket"])
        .filter("NOT (close AND party = host.party) AND NOT (crowd AND host.crowd)")
        .select("id", "block", "host")
        .distinct()
        .withColumn("number", explode(sequence(lit(0), col("host.blocks") - 1)))
        .groupBy("id")
        .agg(collect_set(tile_id).alias("tiles"))
    )
    return candidates.join(tile_assignments, "id").select(
        explode("tiles").alias("tile"), "id", "text"
    )


def _select_prefix_shingles(
    texts: DataFrame, matcher: _SimilarityMatcher, save: SaveFn
) -> DataFrame:
    """Return `id` and `bucket` for the shared shingles in each text's rarest-first prefix."""
    schema = "bucket long, id long, digest long, prefix long"
    shingles = save(flat_map(texts, matcher.list_shingles, schema))
    shared_shingles = save(shingles.groupBy("bucket").count().filter("count > 1"))
    rank = row_number().over(
        Window.partitionBy("id", "digest").orderBy("count", "bucket")
    )
    ranked = join_lookup(shingles, shared_shingles, ["bucket"], "left").withColumn(
        "rank", rank
    )
    return ranked.filter("rank <= prefix AND count > 1").select("id", "bucket")
