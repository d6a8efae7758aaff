"""Tests for near-duplicate embedding detection against a brute-force all-pairs reference."""

from __future__ import annotations

import numpy as np
import pytest

from martwright.llm import embeddings, jobs
from martwright.llm.cross_polytope import CrossPolytopeHash, hadamard
from martwright.llm.embeddings import cluster_embeddings
from martwright.llm.tasks import map_groups
from tests.llm.oracles import (
    collect_by_id,
    compute_embedding_dedup_rows,
    read_table_rows,
)
from tests.support import bag, create_df

SCHEMA = "vec_id long, embedding array<float>"


def generate_vectors_at_cosines(
    vectors: np.ndarray, cosines: np.ndarray | float, seed: int
) -> np.ndarray:
    """Generate random unit vectors with the given cosine similarities to `vectors`."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = np.random.default_rng(seed).standard_normal(vectors.shape)
    orthogonal -= unit * (unit * orthogonal).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosines * unit + np.sqrt(1 - cosines**2) * orthogonal


def test_hadamard_transform_matches_explicit_matrix():
    matrix = np.kron(np.kron([[1, 1], [1, -1]], [[1, 1], [1, -1]]), [[1, 1], [1, -1]])
    assert np.allclose(hadamard(np.eye(8)), matrix / np.sqrt(8))


@pytest.mark.parametrize("rows", [500, 10**6, 10**9])
def test_pairs_at_threshold_share_a_bucket_at_every_table_size(rows):
    lsh = CrossPolytopeHash.tuned(64, rows, min_cosine=0.9, miss_rate=1e-3)
    vectors = np.random.default_rng(1).standard_normal((500, 50))
    left = lsh.buckets(vectors)
    right = lsh.buckets(generate_vectors_at_cosines(vectors, 0.9, seed=2))
    assert np.mean([bool(set(a) & set(b)) for a, b in zip(left, right)]) >= 0.99


def test_clustering_matches_brute_force_with_skewed_buckets(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(embeddings, "PASS_BYTES_PER_CORE", 1)
    monkeypatch.setattr(embeddings, "MAX_PASSES", 2)
    rng = np.random.default_rng(0)
    originals = rng.standard_normal((150, 48))
    near_threshold = generate_vectors_at_cosines(
        originals, rng.uniform(0.88, 0.92, (150, 1)), seed=1
    )
    transitive = generate_vectors_at_cosines(near_threshold[:50], 0.93, seed=2)
    tight_cluster = generate_vectors_at_cosines(
        originals[[0] * 150], rng.uniform(0.995, 1, (150, 1)), seed=3
    )
    loose_clusters = generate_vectors_at_cosines(
        originals[[0] * 60 + [1] * 60], rng.uniform(0.9, 1, (120, 1)), seed=4
    )
    parts = [
        originals,
        3 * near_threshold,
        transitive,
        tight_cluster,
        loose_clusters,
        originals[[0, 2] * 40],
    ]
    vectors = rng.permutation(np.vstack(parts)).astype(np.float32)
    result = cluster_embeddings(
        create_df(spark, list(enumerate(vectors.tolist())), SCHEMA), block_rows=40
    )
    assert collect_by_id(result) == compute_embedding_dedup_rows(vectors)


def test_tight_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    cross_block_counts = []

    def spy_map_groups(tiles, *args):
        cross_block_counts.append(tiles.filter("low_block != high_block").count())
        return map_groups(tiles, *args)

    monkeypatch.setattr(embeddings, "map_groups", spy_map_groups)
    cluster = generate_vectors_at_cosines(np.ones((300, 64)), 0.9999, seed=0)
    result = cluster_embeddings(
        create_df(spark, list(enumerate(cluster.tolist())), SCHEMA), block_rows=10
    )
    assert bag(result.select("n_links", "component_id")) == {
        (299, 0): 300
    } and cross_block_counts == [0]


def test_invalid_vectors_have_no_matches(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, -float("inf")],
    ]
    rows = [(i, vector, "old") for i, vector in enumerate(invalid + invalid)]
    rows += [(20, [1e-30, 0.0], ""), (21, [3e38, 1.0], ""), (21, [3e38, 1.0], "")]
    rows += [(22, [1.0, 0.0, 0.0], ""), (23, [1.0] * 100, ""), (None, [1.0, 0.0], "")]
    expected = [(i, 0, i, True) for i in [*range(12), 22, 23, None]]
    expected += [(20, 2, 20, True), (21, 2, 20, False), (21, 2, 20, False)]
    assert bag(
        cluster_embeddings(create_df(spark, rows, f"{SCHEMA}, n_links string"))
    ) == bag(expected)


def test_handles_empty_table(spark):
    assert cluster_embeddings(create_df(spark, [], SCHEMA)).count() == 0


def test_job_matches_brute_force(spark, small_dir):
    rows = sorted(
        read_table_rows(small_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    expected = compute_embedding_dedup_rows(
        np.array([row["embedding"] for row in rows])
    )
    assert collect_by_id(jobs.embedding_duplicates(spark, small_dir)) == expected
