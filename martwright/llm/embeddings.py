"""Near-duplicate embedding detection with cross-polytope LSH and cosine similarity verification.

Identical vectors are deduplicated first. Each distinct vector is hashed to several buckets in
several tables, and a task verifies a bucket with one matrix product. Oversized buckets are split
into blocks, and each pair of blocks forms a tile. A vector pair is counted only in its first shared
bucket, so tasks return link counts and a spanning forest instead of the pairs themselves.

Vectors within half the threshold angle of a pivot are all linked to each other. One such clique is
found for every oversized bucket and its links are counted without pairwise comparisons, so a very
large group of near-duplicates takes linear time.
"""

from __future__ import annotations

import math
import operator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    equal_null,
    exists,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    nanvl,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from martwright.llm.arrays import list_array, lengths_to_offsets, concat_ranges
from martwright.llm.clusters import find_connected_components, build_spanning_forest
from martwright.llm.cross_polytope import (
    MIN_SIZE,
    PROBES,
    TABLE_SHIFT,
    CrossPolytopeHash,
)
from martwright.llm.tasks import annotate, map_groups, workspace
from martwright.operators.frames import union_all
from martwright.operators.lookup import join_lookup
from martwright.session import estimate_size_bytes
from martwright.sources.scratch import SaveFn, materialize

BLOCK_ROWS = 1_024
PASS_BYTES_PER_CORE, MAX_PASSES = 2**23, 8
_DIGEST_KEY = ["digest_a", "digest_b"]
_BUCKET_KEY = ["length", "bucket"]
_TILE_KEY = [*_BUCKET_KEY, "low_block", "high_block"]
_LINK_FIELDS = "id long, links long, root long"
# Prevents rounding errors from adding a vector just outside the threshold to a clique.
_SAFETY_MARGIN = 1e-9


def cluster_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    miss_rate: float = 1e-5,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster (`vec_id`, `embedding`) rows whose cosine similarity is at least `min_cosine`.

    Returns one row per input row: `vec_id`, `n_links` (number of directly linked rows),
    `component_id` (the smallest id in the connected component) and `kept` (whether the row has
    that id). Similarity is computed in double precision and no link is below the threshold. The
    false negative rate is about `miss_rate` for pairs at the threshold, regardless of table size,
    and much lower for more similar pairs.

    Vectors that are null, empty or zero, or have a null or non-finite component, are never linked,
    nor are vectors of different lengths. Rows with a null id are kept and have no links. Duplicate
    rows link to each other. Other columns are ignored.
    """
    if not 0 < min_cosine < 1:
        raise ValueError(f"min_cosine must lie between 0 and 1, not {min_cosine}")
    vector = col("embedding")
    is_valid = isnotnull("vec_id") & _is_finite_nonzero(vector)
    digests = [
        when(is_valid, xxhash64(lit(key), vector)).alias(key) for key in _DIGEST_KEY
    ]
    hashed_df = vectors.select(col("vec_id").cast("long"), vector, *digests)
    with workspace(vectors.sparkSession) as save:
        points = save(
            _with_buckets(hashed_df.dropna(subset=_DIGEST_KEY), min_cosine, miss_rate)
        )
        points = _with_cliques(points, min_cosine, block_rows, save)
        verify = partial(_verify_tiles, min_cosine=min_cosine)
        passes = _split_into_passes(
            _assign_tiles(points, block_rows, save), estimate_size_bytes(points)
        )
        tile_links = [
            save(map_groups(tiles, _TILE_KEY, verify, _LINK_FIELDS)) for tiles in passes
        ]
        links_df = union_all([*tile_links, _links_within_cliques(points)])
        clusters_df = materialize(
            points.select(*_DIGEST_KEY, "id", "copies")
            .join(
                links_df.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
            )
            .join(
                find_connected_components(links_df.select("id", "root"), save),
                "id",
                "left",
            )
        )
    component = coalesce("component_id", "id", "vec_id")
    return join_lookup(
        hashed_df.drop("embedding"), clusters_df, _DIGEST_KEY, "left"
    ).select(
        "vec_id",
        (zeroifnull(col("copies") - 1) + zeroifnull("links")).alias("n_links"),
        component.alias("component_id"),
        equal_null(component, "vec_id").alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    """Check that a vector is nonzero and has no null or non-finite components.

    Spark orders NaN above infinity, so checking the min and max catches every non-finite value.
    """
    max_abs = greatest(F.abs(array_max(vector)), F.abs(array_min(vector)))
    return ~exists(vector, isnull) & (max_abs > 0) & (max_abs < float("inf"))


def _with_buckets(rows: DataFrame, min_cosine: float, miss_rate: float) -> DataFrame:
    """Deduplicate vectors and return each with its smallest id, row count and LSH buckets."""
    exponent = F.length(F.bin(greatest(size("embedding"), lit(MIN_SIZE)) - 1))
    hashers = {
        log_dim: CrossPolytopeHash.tuned(2**log_dim, count, min_cosine, miss_rate)
        for log_dim, count in rows.groupBy(exponent).count().collect()
    }

    def compute_buckets(vectors: pa.Array, log_dims: pa.Array) -> tuple:
        lengths, log_dims = vectors.value_lengths().to_numpy(), log_dims.to_pylist()
        counts = np.array([hashers[log_dim].tables * PROBES for log_dim in log_dims])
        offsets = lengths_to_offsets(counts)
        bucket_ids = np.empty(offsets[-1], np.int64)
        for length in np.unique(lengths):
            indices = np.flatnonzero(lengths == length)
            probes = hashers[log_dims[indices[0]]].buckets(
                _scaled_matrix(vectors.take(indices))
            )
            bucket_ids[concat_ranges(offsets[indices], counts[indices])] = (
                probes.ravel()
            )
        return (list_array(bucket_ids, offsets),)

    points = rows.groupBy(*_DIGEST_KEY, size("embedding").alias("length")).agg(
        F.min("vec_id").alias("id"),
        F.count("*").alias("copies"),
        first("embedding").alias("embedding"),
    )
    return annotate(
        points, compute_buckets, [col("embedding"), exponent], "buckets array<long>"
    )


def _explode_buckets(points: DataFrame) -> DataFrame:
    """Return one row per point and probed bucket."""
    return points.drop(*_DIGEST_KEY).withColumn("bucket", explode("buckets"))


def _with_cliques(
    points: DataFrame, min_cosine: float, block_rows: int, save: SaveFn
) -> DataFrame:
    """Add `clique`: the pivot of a point's largest oversized bucket, if it is similar enough."""
    entries = _explode_buckets(points).select("id", *_BUCKET_KEY)
    random_pivot = min_by("id", xxhash64("id")).alias("pivot")
    buckets = entries.groupBy(*_BUCKET_KEY).agg(
        F.count("*").alias("rows"), random_pivot
    )
    oversized = save(buckets.filter(col("rows") > block_rows))
    if oversized.isEmpty():
        return points.withColumn("clique", lit(None).cast("long"))
    best_pivot = max_by("pivot", struct("rows", "pivot")).alias("pivot")
    pivots = (
        join_lookup(entries, oversized, _BUCKET_KEY)
        .groupBy("id", "length")
        .agg(best_pivot)
    )
    centres = points.select("id", "length", "embedding").toDF(
        "pivot", "length", "centre"
    )
    centres = centres.join(oversized, "pivot", "semi").dropDuplicates(
        ["pivot", "length"]
    )
    joined = save(points.join(pivots, ["id", "length"], "left"))
    joined = join_lookup(joined, save(centres), ["pivot", "length"], "left")

    def dot(left: str, right: str) -> Column:
        products = zip_with(left, right, lambda a, b: a.cast("double") * b)
        return aggregate(products, lit(0.0), operator.add)

    norms = sqrt(dot("centre", "centre")) * sqrt(dot("embedding", "embedding"))
    cosine = nanvl(try_divide(dot("centre", "embedding"), norms), lit(0.0))
    in_clique = cosine >= math.cos(math.acos(min_cosine) / 2) + _SAFETY_MARGIN
    return save(
        joined.select(*points.columns, when(in_clique, col("pivot")).alias("clique"))
    )


def _links_within_cliques(points: DataFrame) -> DataFrame:
    members = points.select("id", "copies", "clique").dropna()
    clique_sizes = members.groupBy("clique").agg(F.sum("copies").alias("size"))
    joined = join_lookup(members, clique_sizes, ["clique"])
    return joined.select("id", col("size") - col("copies"), "clique").toDF(
        "id", "links", "root"
    )


def _assign_tiles(points: DataFrame, block_rows: int, save: SaveFn) -> DataFrame:
    """Replicate each bucket entry once per block it must be compared with.

    The largest clique in an oversized bucket is assigned to the last blocks, which do not need to
    be compared with each other.
    """
    entries = _explode_buckets(points)
    clique_size = when(isnotnull("clique"), col("count"))
    bucket_stats = (
        entries.groupBy(*_BUCKET_KEY, "clique")
        .count()
        .groupBy(*_BUCKET_KEY)
        .agg(
            F.sum("count").alias("rows"),
            zeroifnull(F.max(clique_size)).alias("inner_rows"),
            max_by("clique", clique_size).alias("largest"),
        )
    )
    oversized = bucket_stats.filter(col("rows") > block_rows).select(
        *_BUCKET_KEY,
        "largest",
        ceil((col("rows") - col("inner_rows")) / block_rows).alias("outer"),
        ceil(col("inner_rows") / block_rows).alias("inner"),
    )
    n_outer = coalesce("outer", lit(1))
    n_inner = zeroifnull("inner")
    is_inner = col("clique") == col("largest")
    salt = F.hash("id")
    block = when(is_inner, n_outer + pmod(salt, n_inner)).otherwise(pmod(salt, n_outer))
    n_tiles = when(is_inner, n_outer).otherwise(n_outer + n_inner)
    return (
        join_lookup(entries, save(oversized), _BUCKET_KEY, "left")
        .filter(n_tiles > 0)
        .withColumn("other", explode(sequence(lit(0), n_tiles - 1)))
        .select(
            *entries.columns,
            block.alias("block"),
            least(block, "other").alias("low_block"),
            greatest(block, "other").alias("high_block"),
        )
    )


def _split_into_passes(tiles: DataFrame, stored_bytes: int) -> list[DataFrame]:
    """Split a large table by bucket so that a vector's replicas are not all on disk at once."""
    cores = tiles.sparkSession.sparkContext.defaultParallelism
    n_passes = min(stored_bytes // (cores * PASS_BYTES_PER_CORE) + 1, MAX_PASSES)
    return [
        tiles.filter(pmod(xxhash64("bucket"), n_passes) == n) for n in range(n_passes)
    ]


def _verify_tiles(
    batch: pa.RecordBatch, offsets: np.ndarray, min_cosine: float
) -> np.ndarray:
    tiles = (batch[start:stop] for start, stop in pairwise(offsets))
    return np.hstack([_verify_tile(tile, min_cosine) for tile in tiles])


def _verify_tile(tile: pa.RecordBatch, min_cosine: float) -> np.ndarray:
    """Return the ids, link counts and spanning forest roots of the points linked within a tile."""
    vectors = _scaled_matrix(tile["embedding"])
    norms = np.linalg.norm(vectors, axis=1)
    ids, copies, block = (tile[name].to_numpy() for name in ("id", "copies", "block"))
    low, high = (
        np.flatnonzero(block == tile[name][0].as_py()) for name in _TILE_KEY[-2:]
    )
    is_similar = (
        vectors[low] @ vectors[high].T / np.outer(norms[low], norms[high]) >= min_cosine
    )
    left, right = np.nonzero(is_similar)
    left, right = low[left], high[right]
    is_unique_pair = (block[left] != block[right]) | (left < right)
    clique = tile["clique"].dictionary_encode().indices.fill_null(-1).to_numpy()
    is_candidate = is_unique_pair & (
        (clique[left] != clique[right]) | (clique[left] < 0)
    )
    left, right = _deduplicate_candidate_pairs(
        tile, left[is_candidate], right[is_candidate]
    )
    links = np.bincount(left, copies[right], len(ids)) + np.bincount(
        right, copies[left], len(ids)
    )
    members, roots = build_spanning_forest(left, right, len(ids))
    root_ids = ids.copy()
    root_ids[members] = ids[roots]
    return np.array([ids, links.astype(np.int64), root_ids])[:, links > 0]


def _deduplicate_candidate_pairs(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that also collide in a bucket with a lower id than this tile's bucket."""
    if not len(left):
        return left, right
    bucket = tile["bucket"][0].as_py()
    probes = tile["buckets"].flatten().to_numpy().reshape(len(tile), -1, PROBES)
    for table in range((bucket >> TABLE_SHIFT) + 1):
        for probe in probes[:, table].T:
            left_probe = probe[left]
            seen = (left_probe < bucket) & (
                left_probe[:, None] == probes[right, table]
            ).any(axis=1)
            left, right = left[~seen], right[~seen]
    return left, right


def _scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as float64, scaled exactly to avoid overflow when squared."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)
