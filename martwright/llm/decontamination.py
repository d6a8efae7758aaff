"""Detect benchmark items in documents, including copies with changed numbers, names or units.

Each text is tokenized both literally and as a template in which numbers, names and units are typed
placeholders (slots). Sliding windows of both forms are hashed and joined with the benchmark's
windows. A template match counts only if its slots are filled consistently: where the item repeats
a value, the document must repeat its own. Verbatim copies match regardless of case and punctuation.

A size-capped Bloom filter drops nearly all windows of clean text before the join. It has no false
negatives, so it does not affect the result. The windows a text shares with the benchmark form its
excerpt, and excerpts are deduplicated before scoring. This keeps a passage that appears in a million
texts and a thousand items, such as a benchmark's instructions, from producing a billion join pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_or,
    bit_xor,
    bool_or,
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    min_by,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from martwright.llm.arrays import list_array, lengths_to_offsets, concat_ranges
from martwright.llm.tasks import (
    ROW_KEY,
    flat_map,
    sanitized_text,
    repartition_if_small,
    with_row_key,
    workspace,
)
from martwright.llm.templates import LITERAL, TokenizedBatch, tokenize_words_and_phrases
from martwright.operators.lookup import join_lookup
from martwright.sources.scratch import SaveFn, materialize

WINDOW_WORDS = 8
MIN_ITEM_WORDS = 5
MAX_FILTER_BITS = 2**28

_FILTER_BITS_PER_WINDOW = 512
_EXCERPT_KEY = ["excerpt_a", "excerpt_b"]
_WINDOW_COLUMNS = ["window", "start", "span", "words"]
_WINDOW_FIELDS = "window long, start int, span int, words array<long>"
_ITEM_FIELDS = "item_id long, item long, length int, by_phrase boolean, kinds array<byte>, places array<int>"
_RESULT_COLUMNS = ["item_id", "n_items", "matched_words", "coverage", "changed_slots"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_words: int = 13,
    min_coverage: float = 0.5,
    min_consistency: float = 0.6,
) -> DataFrame:
    """Flag the documents (`doc_id`, `text`) that contain a benchmark item (`item_id`, `text`).

    A document contains an item if matching windows cover at least `min_words` of the item's words
    or a `min_coverage` fraction of them. Windows with changed slots count if the document repeats
    at least a `min_consistency` fraction of the item's repeated values in that passage.
    A value replaced by one with a different word count is treated as one word.

    Adds `contaminated` and `n_items`, plus `item_id`, `matched_words`, `coverage` and
    `changed_slots` for the item with the highest coverage (ties go to the smallest id). Clean
    documents get a null `item_id` and zero metrics. Null or empty texts are clean. Items shorter
    than five words never match, as they are indistinguishable from ordinary prose, and duplicate
    items count once. Duplicate document rows are preserved, ids may be null or non-unique, and
    existing columns with the same names as the result columns are overwritten.
    """
    keyed_docs = with_row_key(docs).drop(*_RESULT_COLUMNS)
    items = benchmark.groupBy(sanitized_text().alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    items = items.select(
        col("item_id").cast("long"), xxhash64("text").alias("item"), "text"
    )
    item_schema = f"{_ITEM_FIELDS}, {_WINDOW_FIELDS}"
    with workspace(docs.sparkSession) as save:
        item_windows = save(
            flat_map(
                items, partial(_extract_item_windows, width=window_words), item_schema
            )
        )
        extract_windows = partial(
            _extract_document_windows, wanted=_WindowBloomFilter.of(item_windows)
        )
        texts = repartition_if_small(
            keyed_docs.select(*ROW_KEY, sanitized_text().alias("text"))
        )
        doc_windows = save(
            flat_map(
                texts, extract_windows, f"_row_id long, _row_text int, {_WINDOW_FIELDS}"
            )
        )
        doc_excerpts, excerpt_windows = _extract_excerpts(
            doc_windows, save(item_windows.select("window").distinct()), save
        )
        item_windows = item_windows.withColumnsRenamed(
            {name: f"item_{name}" for name in _WINDOW_COLUMNS[1:]}
        )
        overlaps = _overlaps(
            join_lookup(excerpt_windows, item_windows, ["window"]), min_consistency
        )
        meets_threshold = (col("matched_words") >= min_words) | (
            col("coverage") >= min_coverage
        )
        best_matches = save(_select_best_matches(overlaps.filter(meets_threshold)))
        contaminated_docs = materialize(
            join_lookup(doc_excerpts, best_matches, _EXCERPT_KEY).drop(*_EXCERPT_KEY)
        )
    annotated_docs = (
        keyed_docs.join(contaminated_docs, ROW_KEY, "left")
        .drop(*ROW_KEY)
        .fillna(0, _RESULT_COLUMNS[1:])
    )
    return annotated_docs.withColumn("contaminated", col("n_items") > 0)


@dataclass(frozen=True, eq=False)
class _WindowBloomFilter:
    """A Bloom filter that sets two bits per benchmark window, plus the distinct window widths."""

    widths: Sequence[int]
    bits: np.ndarray

    SHIFTS = (36, 8)

    @classmethod
    def of(cls, item_windows: DataFrame) -> _WindowBloomFilter:
        num_windows, widths = item_windows.agg(
            count("*"), collect_set(size("words"))
        ).first()
        num_bits = min(
            2 ** (num_windows * _FILTER_BITS_PER_WINDOW + 64).bit_length(),
            MAX_FILTER_BITS,
        )
        bit_positions = [
            shiftright("window", shift).bitwiseAND(num_bits - 1) for shift in cls.SHIFTS
        ]
        cells = (
            item_windows.select(explode(array(*bit_positions)).alias("place"))
            .groupBy(shiftright("place", 6).alias("cell"))
            .agg(bit_or(expr("shiftleft(1L, int(place & 63))")).alias("bits"))
            .toArrow()
        )
        bits = np.zeros(num_bits // 64, np.int64)
        bits[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
        return cls(sorted(widths), bits)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the benchmark."""
        candidate_indices = np.arange(len(hashes))
        for shift in self.SHIFTS:
            bit_positions = (hashes >> shift) & (64 * len(self.bits) - 1)
            hit_indices = np.flatnonzero(
                (self.bits[bit_positions >> 6] >> (bit_positions & 63)) & 1
            )
            candidate_indices = candidate_indices[hit_indices]
            hashes = hashes[hit_indices]
        return candidate_indices


def _extract_item_windows(
    item_ids: pa.Array, items: pa.Array, texts: pa.Array, width: int
) -> list:
    """Extract all benchmark item windows, treating an item shorter than `width` as one window."""

    def build_columns(batch: TokenizedBatch) -> tuple:
        token_counts = np.diff(batch.offsets)
        window_chunks = []
        item_widths = np.minimum(token_counts, width) * (token_counts >= MIN_ITEM_WORDS)
        for window_width in np.unique(item_widths[item_widths > 0]):
            for starts, hashes in batch.windows(window_width):
                width_mask = item_widths[batch.rows_of(starts)] == window_width
                window_chunks.append(
                    (
                        starts[width_mask],
                        hashes[width_mask],
                        np.full(width_mask.sum(), window_width),
                    )
                )
        rows, token_indices, offsets, window_columns = _build_window_columns(
            batch, window_chunks
        )
        word_offsets = batch.places[batch.offsets]
        word_positions = (
            batch.places[token_indices] - word_offsets[batch.rows_of(token_indices)]
        )
        return (
            item_ids.take(rows),
            items.take(rows),
            pa.array(np.diff(word_offsets)[rows]),
            pa.repeat(batch.by_phrase, len(rows)),
            list_array(batch.kinds[token_indices], offsets),
            list_array(word_positions, offsets),
            *window_columns,
        )

    return [
        *map(
            pa.concat_arrays,
            zip(*map(build_columns, tokenize_words_and_phrases(texts.to_pylist()))),
        )
    ]


def _extract_document_windows(
    row_ids: pa.Array, row_texts: pa.Array, texts: pa.Array, wanted: _WindowBloomFilter
) -> list:
    """Extract the document windows that pass the benchmark's Bloom filter, `wanted`."""

    def build_columns(batch: TokenizedBatch) -> tuple:
        window_chunks = []
        for width in wanted.widths:
            for starts, hashes in batch.windows(width):
                candidate_indices = wanted.passing(hashes)
                window_chunks.append(
                    (
                        starts[candidate_indices],
                        hashes[candidate_indices],
                        np.full(len(candidate_indices), width),
                    )
                )
        rows, _, _, window_columns = _build_window_columns(batch, window_chunks)
        return row_ids.take(rows), row_texts.take(rows), *window_columns

    return [
        *map(
            pa.concat_arrays,
            zip(*map(build_columns, tokenize_words_and_phrases(texts.to_pylist()))),
        )
    ]


def _build_window_columns(batch: TokenizedBatch, window_chunks: list[tuple]) -> tuple:
    """Build the output columns for windows that do not cross a text boundary.

    Returns row indices, token indices with their offsets, and the `_WINDOW_FIELDS` arrays.
    """
    windows = np.hstack([np.empty((3, 0), np.int64), *window_chunks])
    rows = batch.rows_of(windows[0])
    in_bounds = windows[0] + windows[2] <= batch.offsets[rows + 1]
    rows, (starts, hashes, widths) = rows[in_bounds], windows[:, in_bounds]
    token_indices = concat_ranges(starts, widths)
    offsets = lengths_to_offsets(widths)
    spans = batch.places[starts + widths] - batch.places[starts]
    words = list_array(batch.values[token_indices].view(np.int64), offsets)
    return (
        rows,
        token_indices,
        offsets,
        (*map(pa.array, (hashes, starts, spans)), words),
    )


def _extract_excerpts(
    doc_windows: DataFrame, wanted: DataFrame, save: SaveFn
) -> tuple[DataFrame, DataFrame]:
    """Return the document-to-excerpt mapping and the windows of each distinct excerpt.

    Start offsets are relative to the first window found in `wanted`, the benchmark's window hashes,
    so an excerpt does not depend on its position in the document. Each excerpt is keyed by a
    128-bit digest and is never collected into a single row.
    """
    per_doc = Window.partitionBy(*ROW_KEY)
    digests = {
        name: bit_xor(xxhash64(lit(name), *_WINDOW_COLUMNS)).over(per_doc)
        for name in _EXCERPT_KEY
    }
    matched_windows = join_lookup(doc_windows, wanted, ["window"], "semi").distinct()
    shifted_windows = matched_windows.withColumn(
        "start", col("start") - F.min("start").over(per_doc)
    )
    keyed_windows = save(shifted_windows.withColumns(digests))
    doc_excerpts = keyed_windows.select(*ROW_KEY, *_EXCERPT_KEY)
    excerpt_windows = keyed_windows.select(*_EXCERPT_KEY, *_WINDOW_COLUMNS)
    return save(doc_excerpts.distinct()), save(excerpt_windows.distinct())


def _overlaps(matches: DataFrame, min_consistency: float) -> DataFrame:
    """Count the words covered by verbatim or consistent windows for each excerpt and item.

    Windows that align an item with an excerpt at the same offset form one passage. The sets
    collected for a passage have at most one entry per item word. Phrase tokenization hides some
    repeated values, so phrase matches decide the result only when a slot changed length and
    word-level alignment is not possible.
    """
    group_keys = [*_EXCERPT_KEY, "item", "item_id", "length"]
    aligned = matches.select(
        *group_keys,
        "by_phrase",
        (col("start") - col("item_start")).alias("shift"),
        (col("words") == col("item_words")).alias("verbatim"),
        (~col("by_phrase") | (col("span") != col("item_span"))).alias("decides"),
        explode(arrays_zip("kinds", "places", "item_words", "words")).alias("word"),
    )
    position = col("word.places")
    is_slot = col("word.kinds") != LITERAL
    item_word = col("word.item_words")
    doc_word = col("word.words")

    def collect_set_if(value: Column, condition: Column) -> Column:
        return collect_set(when(condition, value))

    num_distinct_values = size(collect_set_if(item_word, is_slot))
    num_repeats = size(collect_set_if(position, is_slot)) - num_distinct_values
    num_conflicts = (
        size(collect_set_if(struct(item_word, doc_word), is_slot)) - num_distinct_values
    )
    is_consistent = num_repeats - num_conflicts >= min_consistency * num_repeats
    word_match = struct(
        position.alias("place"), (item_word != doc_word).alias("changed")
    )
    covered_words = when(is_consistent & bool_or("decides"), collect_set(word_match))
    covered_words = covered_words.otherwise(collect_set_if(word_match, col("verbatim")))
    return (
        aligned.groupBy(*group_keys, "by_phrase", "shift")
        .agg(covered_words.alias("counted"))
        .select(*group_keys, inline("counted"))
        .groupBy(*group_keys)
        .agg(
            size(collect_set("place")).alias("matched_words"),
            size(collect_set_if(col("place"), col("changed"))).alias("changed_slots"),
        )
        .withColumn("coverage", col("matched_words") / col("length"))
    )


def _select_best_matches(overlaps: DataFrame) -> DataFrame:
    match_details = struct("item_id", "matched_words", "coverage", "changed_slots")
    best_match = min_by(
        match_details, struct(-col("coverage"), "item_id", "item")
    ).alias("best")
    per_excerpt = overlaps.groupBy(*_EXCERPT_KEY).agg(
        count("*").alias("n_items"), best_match
    )
    return per_excerpt.select(*_EXCERPT_KEY, "n_items", "best.*")
