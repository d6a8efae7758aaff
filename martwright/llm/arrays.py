"""NumPy helpers for the work inside a task.

Rows of varying length are kept as in Arrow: one flat array of values, and `offsets` such that row
`i` is `values[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

HASH_BASE = 0x9E3779B97F4A7C15
HASHED_AT_ONCE = 2**16


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of rows with these lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """For each value, the row that it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges with these starts and lengths, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row; 0 for an empty one."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled])
    return sums


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive stretches of rows, each of which exceeds `limit` by less than its last row."""
    cuts = np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*cuts.tolist(), len(sizes)])
    )


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a string or binary column, in which null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def flatten_lists(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The elements and offsets of a list column, in which null counts as empty."""
    return column.flatten(), lengths_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Bytes and offsets as a binary column, without copying the bytes."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Values and offsets as a list column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_array(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as a list column."""
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def code_points(text: str) -> np.ndarray:
    """The characters of a text as numbers."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class Alphabet:
    """Evaluates functions of a character once for each character that occurs in a text."""

    def __init__(self, points: np.ndarray) -> None:
        self._points = points.astype(np.intp)
        self._occurs = np.bincount(self._points) > 0

    def map(self, function: Callable[[str], int], dtype: type) -> np.ndarray:
        """The function's value at every position of the text."""
        table = np.zeros(len(self._occurs), dtype)
        table[self._occurs] = [
            function(chr(point)) for point in np.flatnonzero(self._occurs)
        ]
        return table.take(self._points)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the finalizer of SplitMix64."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


class PrefixHashes:
    """Polynomial hashes, modulo 2**64, of all prefixes. They hash any stretch in constant time."""

    def __init__(self, values: np.ndarray, base: int = HASH_BASE) -> None:
        powers = np.full(len(values) + 1, base, np.uint64)
        np.cumprod(powers, out=powers)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        terms = self._sums[1:]
        terms[:] = values
        terms += np.uint64(1)
        terms *= powers[:-1]
        np.cumsum(terms, out=terms)
        powers *= np.uint64(pow(base, -len(powers), 2**64))
        self._inverse_powers = powers[::-1]

    def of(self, starts: np.ndarray | slice, stops: np.ndarray | slice) -> np.ndarray:
        """The hash of each `values[start:stop]`, which does not depend on where it stands."""
        hashes = self._sums[stops] - self._sums[starts]
        hashes *= self._inverse_powers[starts]
        return hashes

    def windows(self, width: int) -> np.ndarray:
        """The hashes of all stretches of one width, by their start."""
        return self.of(slice(max(len(self._sums) - width, 0)), slice(width, None))


def hash_ranges(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """A well-mixed hash of each `values[start:stop]`, for starts and stops that both ascend.

    Prefix hashes take 16 bytes per value, so they are made for a few stretches at a time.
    """
    hashes = np.empty(len(starts), np.uint64)
    cuts = np.searchsorted(starts, np.arange(0, len(values) + 1, HASHED_AT_ONCE))
    for first, last in pairwise(np.unique([*cuts, len(starts)]).tolist()):
        some, origin = slice(first, last), starts[first]
        prefixes = PrefixHashes(values[origin : stops[last - 1]])
        hashes[some] = mix64(prefixes.of(starts[some] - origin, stops[some] - origin))
    return hashes
