"""Cross-polytope LSH for angular distance (Andoni et al., NeurIPS 2015).

A vector is randomly rotated and hashed to the nearest vertex of the cross-polytope: the index and
sign of its largest-magnitude coordinate. The rotation is approximated by three Hadamard transforms,
each preceded by random sign flips, which costs O(d log d) instead of O(d^2).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

PROBES = 3
BUCKET_ROWS = 256
MIN_SIZE = 64
# Bucket ids store the table index above this many bits, so they sort by table.
TABLE_SHIFT = 48

_TRANSFORMS = 3
_TRIAL_PAIRS, _TRIAL_COMPONENTS = 1_000, 2**22


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform to columns of power-of-2 length."""
    dim, num_vectors = columns.shape
    columns = np.ascontiguousarray(columns / math.sqrt(dim))
    for level in range(dim.bit_length() - 1):
        halves = columns.reshape(dim >> (level + 1), 2, num_vectors << level)
        difference = halves[:, 0] - halves[:, 1]
        halves[:, 0] += halves[:, 1]
        halves[:, 1] = difference
    return columns


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH with `tables` tables of 2**`bits` buckets for unit vectors of up to `size` dimensions."""

    size: int
    bits: int
    tables: int = 1

    @classmethod
    def tuned(
        cls, size: int, num_rows: int, min_cosine: float, miss_rate: float
    ) -> CrossPolytopeHash:
        """Choose enough buckets for `num_rows` vectors and enough tables to meet `miss_rate`.

        The per-table miss rate is estimated from random pairs exactly at the similarity threshold.
        """
        hasher = cls(
            size,
            max(size.bit_length(), (num_rows * PROBES // BUCKET_ROWS).bit_length()),
        )
        num_trials = min(_TRIAL_PAIRS, _TRIAL_COMPONENTS // size + 1)
        left, orthogonal = np.random.default_rng(0).standard_normal(
            (2, num_trials, size)
        )
        left = _l2_normalize(left)
        orthogonal = _l2_normalize(
            orthogonal - left * (left * orthogonal).sum(axis=1, keepdims=True)
        )
        right = min_cosine * left + math.sqrt(1 - min_cosine**2) * orthogonal
        collided = (
            hasher.buckets(left)[:, :, None] == hasher.buckets(right)[:, None]
        ).any(axis=(1, 2))
        table_miss_rate = (np.sum(~collided) + 3) / (num_trials + 6)
        return replace(
            hasher, tables=math.ceil(math.log(miss_rate) / math.log(table_miss_rate))
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's own and next most likely buckets, `PROBES` per table, by table."""
        columns = np.zeros((self.size, len(vectors)), np.float32)
        columns[: vectors.shape[1]] = _l2_normalize(vectors).T
        return np.hstack([self._probe(columns, table) for table in range(self.tables)])

    def _probe(self, columns: np.ndarray, table: int) -> np.ndarray:
        """Concatenate polytope hashes, keeping the top `PROBES` buckets for one table.

        The last polytope may have fewer dimensions.
        """
        rng = np.random.default_rng([table, self.size])
        num_vectors = columns.shape[1]
        bucket_ids = np.zeros((num_vectors, 1), np.int64)
        scores = np.zeros((num_vectors, 1), np.float32)
        for remaining_bits in range(self.bits, 0, -self.size.bit_length()):
            bits = min(remaining_bits, self.size.bit_length())
            rotated = columns
            for signs in rng.choice(np.float32([-1, 1]), (_TRANSFORMS, self.size, 1)):
                rotated = hadamard(rotated * signs)
            projections = rotated[: 2 ** (bits - 1)].T
            vertices, vertex_scores = _top_scores(
                np.hstack([projections, -projections])
            )
            bucket_ids = ((bucket_ids[:, :, None] << bits) | vertices[:, None]).reshape(
                num_vectors, -1
            )
            combined_scores = scores[:, :, None] + vertex_scores[:, None]
            top_indices, scores = _top_scores(combined_scores.reshape(num_vectors, -1))
            bucket_ids = np.take_along_axis(bucket_ids, top_indices, axis=1)
        return bucket_ids | (table << TABLE_SHIFT)


def _top_scores(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    k = min(PROBES, scores.shape[1])
    indices = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return indices, np.take_along_axis(scores, indices, axis=1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
