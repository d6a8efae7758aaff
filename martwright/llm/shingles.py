"""Word shingle sets, min-max hash signatures and exact intersection sizes."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martwright.llm.arrays import (
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    hash_ranges,
)

PERMUTATIONS_PER_BAND = 3
_MATRIX_CELLS = 2**22


@dataclass(frozen=True, eq=False)
class ShingleSets:
    """One sorted set of 64-bit shingle hashes per text."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build `width`-word shingles. Shorter texts yield one shingle, or none if they have no words.

        Words are split on ASCII whitespace, and only ASCII letters are lowercased.
        """
        words, word_offsets = _hash_words(texts)
        widths = np.minimum(np.diff(word_offsets), width)
        counts = np.diff(word_offsets) - widths + (widths > 0)
        starts = concat_ranges(word_offsets[:-1], counts)
        offsets = lengths_to_offsets(counts)
        hashes = hash_ranges(words, starts, starts + np.repeat(widths, counts))
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_first = hashes != np.roll(hashes, 1)
        is_first[offsets[:-1][counts > 0]] = True
        return cls(hashes[is_first], lengths_to_offsets(is_first)[offsets])

    def __getitem__(self, row: int) -> np.ndarray:
        return self.hashes[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def digests(self) -> list[np.ndarray]:
        """Return a fingerprint of each set as two 64-bit integers."""
        parts = (self.hashes, mix64(self.hashes))
        return [row_sums(part, self.offsets).view(np.int64) for part in parts]

    def signatures(self, num_permutations: int) -> np.ndarray:
        """Return each set's minimum and maximum hash per permutation (Ji et al., ICDM 2013).

        Two sets match on either value with probability equal to their Jaccard similarity, so each
        permutation gives two unbiased samples. Sampling without replacement lowers the variance.
        """
        values = self.hashes.astype(np.uint32)
        non_empty = np.flatnonzero(self.sizes)
        signatures = np.zeros((num_permutations, 2, len(self.sizes)), np.uint32)
        seeds = (
            mix64(np.arange(1, num_permutations + 1, dtype=np.uint64))
            .view(np.uint32)
            .reshape(-1, 2)
        )
        permuted = np.empty_like(values)
        starts = self.offsets[non_empty]
        for (min_hashes, max_hashes), (factor, shift) in zip(signatures, seeds):
            np.multiply(values, factor | 1, out=permuted)
            permuted += shift
            min_hashes[non_empty] = np.minimum.reduceat(permuted, starts)
            max_hashes[non_empty] = np.maximum.reduceat(permuted, starts)
        return signatures.reshape(2 * num_permutations, -1).T

    def buckets(self, bands: int) -> np.ndarray:
        """Return each set's LSH bucket keys, one per signature band."""
        signatures = self.signatures(bands * PERMUTATIONS_PER_BAND)
        buckets = np.arange(bands, dtype=np.uint64) << np.uint64(32)
        for values in np.moveaxis(signatures.reshape(len(signatures), bands, -1), 2, 0):
            buckets = mix64(buckets + values)
        return np.ascontiguousarray(buckets).view(np.int64)

    def intersections(self) -> np.ndarray:
        """Compute pairwise intersection sizes by matrix multiplication (strict upper triangle)."""
        _, shingle_ids, counts = np.unique(
            self.hashes, return_inverse=True, return_counts=True
        )
        is_shared = (counts > 1)[shingle_ids]
        rows = offsets_to_row_indices(self.offsets)[is_shared]
        columns = lengths_to_offsets(counts > 1)[shingle_ids[is_shared]]
        num_rows = len(self.sizes)
        num_cols = columns.max(initial=-1) + 1
        overlaps = np.zeros((num_rows, num_rows), np.int64)
        block_size = max(_MATRIX_CELLS // num_rows, 1)
        for start in range(0, num_cols, block_size):
            incidence = np.zeros(
                (num_rows, min(block_size, num_cols - start)), np.float32
            )
            in_block = (columns >= start) & (columns < start + block_size)
            incidence[rows[in_block], columns[in_block] - start] = 1
            overlaps += (incidence @ incidence.T).astype(np.int64)
        return np.triu(overlaps, 1)


def compute_num_bands(threshold: float, miss_rate: float) -> int:
    """Return the LSH band count that caps the false negative rate at `miss_rate` for `threshold`."""
    band_match_prob = min(threshold ** (2 * PERMUTATIONS_PER_BAND), 1 - miss_rate)
    return math.ceil(math.log(miss_rate) / math.log(1 - band_match_prob))


def are_similar(
    common: np.ndarray, size_sum: np.ndarray, threshold: float
) -> np.ndarray:
    """Check whether Jaccard similarities meet `threshold`, using integers so that ties are exact."""
    fraction = _as_fraction(threshold)
    return common * fraction.denominator >= (size_sum - common) * fraction.numerator


def prefix_lengths(sizes: np.ndarray, threshold: float) -> np.ndarray:
    """Return prefix filter lengths: the number of shingles a similar set may lack, plus one."""
    max_distance = 1 - _as_fraction(threshold)
    return sizes * max_distance.numerator // max_distance.denominator + 1


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), "", " "
    )
    data, text_offsets = flatten_bytes(padded)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    bounds = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, stops = bounds[::2], bounds[1::2]
    return hash_ranges(data, starts, stops), np.searchsorted(starts, text_offsets)


def _as_fraction(threshold: float) -> Fraction:
    return Fraction(threshold).limit_denominator(10**6)
