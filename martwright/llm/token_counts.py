"""Exact token counting without materializing tokens (based on Mytkowicz et al., ASPLOS 2014).

Texts are split into fixed-size chunks, regardless of token boundaries, and a counting transducer
runs over all chunks in parallel. This gives each chunk a transition map from its possible entry
states to the exit state and emitted token count. Map composition is associative, so a parallel
scan combines the maps of a text in a logarithmic number of steps.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from martwright.llm.arrays import (
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)
from martwright.llm.pretokens import word_starts
from martwright.llm.tasks import annotate, sanitized_text, repartition_if_small
from martwright.llm.transducer import START_STATE, CountingTransducer, Merges

CHUNK_BYTES = 128
SECTION_BYTES = 2**21
MAX_STATES = 600_000

# A transition key packs the chunk index, shifted left by this many bits, with the entry state.
_CHUNK_SHIFT = 32


def count_tokens(
    docs: DataFrame, merges: Merges, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Add `n_bytes` and `n_tokens` for the `text` column, in one pass without a shuffle.

    Counts match the tokenizers library when it adds no special tokens; a special token that appears
    in the text counts as one token. Null text is treated as empty. Duplicate rows are preserved,
    and existing columns with the output names are overwritten.
    """
    counter = TokenCounter(merges, chunk_bytes)

    def count_batch(texts: pa.Array) -> tuple:
        return pc.binary_length(texts), counter.count(texts)

    return annotate(
        repartition_if_small(docs),
        count_batch,
        [sanitized_text()],
        "n_bytes long, n_tokens long",
    )


class TokenCounter:
    """Counts tokens, reusing one transducer across batches until it exceeds `MAX_STATES`."""

    def __init__(self, merges: Merges, chunk_bytes: int = CHUNK_BYTES) -> None:
        self._merges = merges
        self._chunk_bytes = chunk_bytes
        self._transducer: CountingTransducer | None = None

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        if not self._merges.special:
            return self._count_ordinary(texts)
        longest_first = sorted(self._merges.special, key=len, reverse=True)
        escaped = (
            "".join(rf"\x{{{ord(c):x}}}" for c in special) for special in longest_first
        )
        parts, offsets = flatten_lists(pc.split_pattern_regex(texts, "|".join(escaped)))
        return row_sums(self._count_ordinary(parts) + 1, offsets) - 1

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        """Count ordinary tokens. Long texts are split at word starts, where the state resets."""
        data, offsets = flatten_bytes(texts)
        is_word_start = word_starts(data, offsets)
        block_starts = range(0, len(data), SECTION_BYTES)
        split_points = (
            pos + is_word_start[pos : pos + SECTION_BYTES].argmax()
            for pos in block_starts
        )
        counts = np.zeros(len(texts), np.int64)
        for start, stop in pairwise(
            [*(pos for pos in split_points if is_word_start[pos]), len(data)]
        ):
            section_offsets = np.clip(offsets, start, stop) - start
            counts += self._count_section(
                data[start:stop], is_word_start[start:stop], section_offsets
            )
        return counts

    def _count_section(
        self, data: np.ndarray, is_word_start: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        if self._transducer is None or len(self._transducer) > MAX_STATES:
            self._transducer = CountingTransducer(self._merges)
        chunk_offsets = lengths_to_offsets(-(-np.diff(offsets) // self._chunk_bytes))
        rows = offsets_to_row_indices(chunk_offsets)
        starts = (
            offsets[rows]
            + (np.arange(len(rows)) - chunk_offsets[rows]) * self._chunk_bytes
        )
        stops = np.minimum(starts + self._chunk_bytes, offsets[rows + 1])
        sequence = _ByteSequence(self._transducer, data, is_word_start)
        entry_keys, next_keys, counts = _build_chunk_transitions(
            sequence, starts, stops, stops < offsets[rows + 1]
        )
        totals = _compose_transitions(np.searchsorted(entry_keys, next_keys), counts)
        start_indices = np.searchsorted(
            entry_keys, chunk_offsets[:-1] << _CHUNK_SHIFT | START_STATE
        )
        return totals[start_indices] * (np.diff(offsets) > 0)


@dataclass(frozen=True, eq=False)
class _ByteSequence:
    """Input bytes with a mask of word starts, where the transducer resets to its start state."""

    transducer: CountingTransducer
    data: np.ndarray
    restarts: np.ndarray

    def run(
        self, states: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Scan byte ranges in lockstep, each from its own state; return exit states and counts."""
        order = np.argsort(starts - stops)
        positions = starts[order]
        lengths = (stops - starts)[order]
        states = states[order].astype(np.int32)
        counts = np.zeros(len(order), np.int32)
        for n_active in np.searchsorted(-lengths, -np.arange(lengths.max(initial=0))):
            active_positions = positions[:n_active]
            entry_states = np.where(
                self.restarts.take(active_positions), START_STATE, states[:n_active]
            )
            states[:n_active], emitted = self.transducer.advance(
                entry_states, self.data.take(active_positions)
            )
            counts[:n_active] += emitted
            active_positions += 1
        result = np.empty((2, len(order)), np.int64)
        result[:, order] = states, counts
        return result


def _build_chunk_transitions(
    sequence: _ByteSequence, starts: np.ndarray, stops: np.ndarray, has_next: np.ndarray
) -> np.ndarray:
    """Return transitions as three rows (entry key, next chunk's key, count), sorted by entry key.

    A chunk's body, from its first word start onward, is independent of the entry state and is
    scanned once. The head before it is scanned from `START_STATE` and from each possible exit state
    of the previous chunk. Within a word longer than a chunk, a new state is tried speculatively on
    a growing number of later chunks; a periodic word would otherwise propagate it one at a time.
    """
    chunks = np.arange(len(starts))
    word_boundaries = np.append(np.flatnonzero(sequence.restarts), len(sequence.data))
    word_ends = word_boundaries[np.searchsorted(word_boundaries, starts)]
    head_stops = np.minimum(word_ends, stops)
    body_exits, body_counts = sequence.run(
        np.full(len(starts), START_STATE), head_stops, stops
    )
    chunks_to_word_end = np.maximum(np.searchsorted(starts, word_ends) - chunks, 1)

    transitions = np.empty((3, 0), np.int64)
    pending_keys = chunks << _CHUNK_SHIFT | START_STATE
    lookahead = 1
    while len(pending_keys):
        chunk, state = np.divmod(pending_keys, 1 << _CHUNK_SHIFT)
        state, count = sequence.run(state, starts[chunk], head_stops[chunk])
        state = np.where(head_stops[chunk] < stops[chunk], body_exits[chunk], state)
        next_keys = (
            np.where(has_next[chunk], chunk + 1, len(starts)) << _CHUNK_SHIFT | state
        )
        transitions = np.hstack(
            [transitions, [pending_keys, next_keys, count + body_counts[chunk]]]
        )
        missing_keys = np.setdiff1d(next_keys[has_next[chunk]], transitions[0])
        chunk, state = np.divmod(missing_keys, 1 << _CHUNK_SHIFT)
        _, first_indices = np.unique(
            word_ends[chunk] << _CHUNK_SHIFT | state, return_index=True
        )
        spans = np.minimum(chunks_to_word_end[chunk[first_indices]], lookahead)
        speculative_keys = concat_ranges(
            chunk[first_indices], spans
        ) << _CHUNK_SHIFT | np.repeat(state[first_indices], spans)
        pending_keys = np.setdiff1d(
            np.append(missing_keys, speculative_keys), transitions[0]
        )
        lookahead = min(2 * lookahead, len(starts))
    return transitions[:, np.argsort(transitions[0])]


def _compose_transitions(successors: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compose transitions by pointer jumping, summing counts from each entry to its text's end."""
    end = len(counts)
    successors = np.append(successors, end)
    counts = np.append(counts, 0)
    while (successors != end).any():
        successors, counts = successors[successors], counts + counts[successors]
    return counts
