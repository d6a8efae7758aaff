"""Exact substring deduplication for a text corpus (based on Lee et al., ACL 2022).

A full suffix array would be many times the size of the corpus, so a sparse one is built per
bucket. Each window of the minimum length has an anchor (minimizer): the shorter substring with the
lowest hash. Identical windows have the same anchor at the same offset, and adjacent windows usually
share one. The substring covering an anchor's windows, called a piece, is shuffled only if that
anchor occurs more than once. Each task sorts the suffixes at an anchor, forwards and backwards, and
finds the duplicate windows from their longest common prefixes (LCP).

Pieces of a hot anchor, one too frequent for a single task, are deduplicated and then searched
again with longer anchors. The longest anchor is the window itself, so no bucket remains oversized
and the result is exact.

Word-level duplicate passages are found by running the same search on texts in which each word is
replaced by a fixed-width hash.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    flatten,
    isnotnull,
    isnull,
    length,
    lit,
    sequence,
    shiftleft,
    struct,
    substring,
    when,
)

from martwright.llm.arrays import (
    PrefixHashes,
    binary_array,
    flatten_bytes,
    flatten_lists,
    mix64,
    offsets_to_row_indices,
    hash_ranges,
)
from martwright.llm.suffix_sort import sort_suffixes
from martwright.llm.tasks import (
    ROW_KEY,
    annotate,
    flat_map,
    map_groups,
    repartition_if_small,
    with_row_key,
    workspace,
)
from martwright.operators.frames import union_all
from martwright.operators.lookup import join_lookup
from martwright.sources.scratch import SaveFn, materialize

MIN_BYTES = 400
BUCKET_PIECES = 8_192
SECTION_BYTES = 2**19
WORD_BYTES = 4

# Number of candidate anchor positions per window in each successive pass.
_ANCHOR_CHOICES = (256, 16, 1)
_BROADCAST_ANCHORS = 4_096
_POSITION_KEY = [*ROW_KEY, "start"]
_SPAN_COLUMNS = [*_POSITION_KEY, "stop"]
_SPAN_FIELDS = "_row_id long, _row_text int, start int, stop int"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_pieces: int = BUCKET_PIECES,
    report_words: int | None = None,
) -> DataFrame:
    """Remove from each `text` every substring of at least `min_bytes` that occurs more than once.

    Texts are compared as UTF-8 bytes. Duplicates may be in the same text and may overlap, but never
    span texts. All occurrences in the input are removed. Adds `n_bytes`, `n_removed`, `span_starts`
    and `span_stops` (the merged removed spans) and `kept` (the remaining bytes). A removal may
    split a multi-byte character.

    A passage of many short words may be under `min_bytes`. If `report_words` is set, a second
    search reports every duplicate sequence of that many words, whether or not it was removed. It
    only adds `n_repeated_words`, `passage_starts` and `passage_stops` (the merged spans, as byte
    offsets into the input). Words are split on ASCII whitespace and compared by 32-bit hash, so
    there are no false negatives, and about one in four billion pairs of distinct words collides.

    Null text is treated as empty. Duplicate rows are retained and match each other. `doc_id` may be
    null or non-unique. Existing columns with the output names are overwritten. No task holds more
    than `bucket_pieces` pieces for one anchor.
    """
    if min_bytes < 1:
        raise ValueError(f"min_bytes must be positive, not {min_bytes}")
    if report_words is not None and report_words < 1:
        raise ValueError(f"report_words must be positive, not {report_words}")
    keyed = with_row_key(docs)
    data = coalesce(col("text").cast("binary"), lit(b""))
    texts = keyed.select(*ROW_KEY, data.alias("data"))
    spans = _find_spans_by_text(
        repartition_if_small(_split_into_sections(texts, min_bytes)),
        min_bytes,
        bucket_pieces,
    )
    annotated = keyed.drop("_spans").join(spans, ROW_KEY, "left")
    if report_words is not None:
        passages = _find_passages_by_text(texts, report_words, bucket_pieces)
        annotated = annotated.drop("_passages").join(passages, ROW_KEY, "left")
        inputs = [when(isnotnull("_passages"), data), col("_passages")]
        fields = (
            "n_repeated_words long, passage_starts array<int>, passage_stops array<int>"
        )
        annotated = annotate(annotated, _locate_passages_batch, inputs, fields).drop(
            "_passages"
        )
    fields = (
        "n_bytes long, n_removed long, span_starts array<int>, span_stops array<int>"
    )
    deduplicated = annotate(
        annotated, _remove_spans_batch, [data, col("_spans")], f"{fields}, kept binary"
    )
    return deduplicated.drop(*ROW_KEY, "_spans")


def _find_spans_by_text(
    sections: DataFrame, width: int, bucket_pieces: int
) -> DataFrame:
    """Return `_spans` for each text with duplicates, packing each start and stop into one long."""
    with workspace(sections.sparkSession) as save:
        spans = _find_duplicate_spans(sections, width, bucket_pieces, save)
        packed = shiftleft(col("start").cast("long"), 32) + col("stop")
        return materialize(
            spans.groupBy(*ROW_KEY).agg(collect_set(packed).alias("_spans"))
        )


def _find_passages_by_text(
    texts: DataFrame, min_words: int, bucket_pieces: int
) -> DataFrame:
    """Return `_passages` for each text with duplicates, as packed spans over its word hashes."""
    width = min_words * WORD_BYTES
    candidates = repartition_if_small(texts.filter(length("data") >= 2 * min_words - 1))
    hashed = flat_map(
        candidates, _hash_words, "_row_id long, _row_text int, data binary"
    )
    spans = _find_spans_by_text(
        _split_into_sections(hashed, width), width, bucket_pieces
    )
    return spans.withColumnRenamed("_spans", "_passages")


def _split_into_sections(texts: DataFrame, width: int) -> DataFrame:
    """Split very long texts into overlapping sections so that each window is in exactly one."""
    last_window = length("data") - width
    start = explode(sequence(lit(0), last_window, lit(SECTION_BYTES)))
    section = substring("data", col("start") + 1, SECTION_BYTES + width - 1).alias(
        "data"
    )
    return (
        texts.filter(last_window >= 0)
        .withColumn("start", start)
        .select(*_POSITION_KEY, section)
    )


def _find_duplicate_spans(
    texts: DataFrame, width: int, bucket_pieces: int, save: SaveFn
) -> DataFrame:
    """Return possibly overlapping spans whose union covers exactly the duplicate windows."""
    spans = []
    for choices in sorted(
        {min(n, 2 * width // 3 + 1) for n in _ANCHOR_CHOICES}, reverse=True
    ):
        anchor_fn = partial(_compute_anchors, width=width, choices=choices)
        anchors = save(
            flat_map(
                texts, anchor_fn, f"{_SPAN_FIELDS}, source int, lead int, anchor long"
            )
        )
        spans.append(anchors.filter(isnull("anchor")).select(*_SPAN_COLUMNS))
        pieces = save(
            _extract_candidate_pieces(texts, anchors.dropna(), bucket_pieces, save)
        )
        sortable = pieces.filter("NOT crowded").drop("crowded")
        search_fn = partial(_search_buckets, width=width)
        spans.append(map_groups(sortable, ["anchor"], search_fn, _SPAN_FIELDS))
        hot_pieces = pieces.filter("crowded").select(*_POSITION_KEY, "data")
        if hot_pieces.isEmpty():
            break
        duplicate_spans, texts = _deduplicate_pieces(hot_pieces, save)
        spans.append(duplicate_spans)
    return union_all(spans)


def _extract_candidate_pieces(
    texts: DataFrame, anchors: DataFrame, bucket_pieces: int, save: SaveFn
) -> DataFrame:
    """Extract pieces whose anchor occurs more than once. No text is shuffled until the last join."""
    counts = save(anchors.groupBy("anchor").count().filter("count > 1"))
    is_hot = col("count") > bucket_pieces
    # Broadcast join the most frequent anchors to avoid skewed shuffle partitions.
    hot_anchors = (
        counts.filter(is_hot).orderBy(desc("count"), "anchor").limit(_BROADCAST_ANCHORS)
    )
    other_anchors = anchors.join(broadcast(hot_anchors), "anchor", "anti").join(
        counts, "anchor"
    )
    request = array("start", "stop", "lead", "anchor", is_hot.cast("long"))
    requests = (
        anchors.join(broadcast(hot_anchors), "anchor")
        .unionByName(other_anchors)
        .groupBy(*ROW_KEY, "source")
        .agg(flatten(collect_set(request)).alias("requests"))
        .withColumnRenamed("source", "start")
    )
    fields = "_row_id long, _row_text int, start int, data binary"
    joined = texts.join(save(requests), _POSITION_KEY).select(
        *_POSITION_KEY, "data", "requests"
    )
    return flat_map(
        joined, _extract_pieces, f"{fields}, lead int, anchor long, crowded boolean"
    )


def _deduplicate_pieces(pieces: DataFrame, save: SaveFn) -> tuple[DataFrame, DataFrame]:
    """Return the spans of pieces with an exact duplicate, and the pieces deduplicated by content."""
    first_position = F.min(struct(*_POSITION_KEY)).alias("first")
    distinct = save(
        pieces.groupBy("data").agg(count("*").alias("copies"), first_position)
    )
    duplicates = join_lookup(
        pieces, distinct.filter("copies > 1").select("data"), ["data"], "semi"
    )
    spans = duplicates.select(
        *_POSITION_KEY, (col("start") + length("data")).alias("stop")
    )
    return save(spans), distinct.select("first.*", "data")


def _compute_anchors(
    row_ids: pa.Array,
    row_texts: pa.Array,
    sources: pa.Array,
    texts: pa.Array,
    width: int,
    choices: int,
) -> tuple:
    """Group consecutive windows into pieces by anchor. `lead` is the anchor's offset in its piece.

    A region with a short period would produce one identical piece per period. These are known
    duplicates, so all but the first are collapsed into a single span with a null anchor.
    """
    data, offsets = flatten_bytes(texts)
    hashes = mix64(PrefixHashes(data).windows(width - choices + 1))
    anchor_positions = _leftmost_minima(hashes, choices)
    last_windows = offsets[1:] - width
    changes = np.flatnonzero(anchor_positions[1:] != anchor_positions[:-1]) + 1
    bounds = np.unique(np.concatenate([offsets, changes, last_windows + 1]))
    rows = np.searchsorted(offsets, bounds[:-1], side="right") - 1
    in_bounds = bounds[:-1] <= last_windows[rows]
    rows, starts, stops = (
        rows[in_bounds],
        bounds[:-1][in_bounds],
        bounds[1:][in_bounds] - 1 + width,
    )
    leads = anchor_positions[starts] - starts
    anchors = hashes[anchor_positions[starts]].view(np.int64)

    keep = np.ones(len(rows), bool)
    is_periodic = np.zeros(len(rows), bool)
    matches_next = np.all(
        [np.diff(values) == 0 for values in (rows, anchors, leads, stops - starts)],
        axis=0,
    )
    for first, last in np.flatnonzero(
        np.diff(matches_next, prepend=False, append=False)
    ).reshape(-1, 2):
        region = data[starts[first] : stops[last]]
        period = starts[first + 1] - starts[first]
        if np.array_equal(region[period:], region[:-period]):
            keep[first + 1 : last], is_periodic[last], starts[last] = (
                False,
                True,
                starts[first],
            )

    rows = rows[keep]
    shift = sources.to_numpy()[rows] - offsets[rows]
    spans = (
        row_ids.take(rows),
        row_texts.take(rows),
        starts[keep] + shift,
        stops[keep] + shift,
    )
    return (
        *spans,
        sources.take(rows),
        leads[keep],
        pa.array(anchors[keep], mask=is_periodic[keep]),
    )


def _leftmost_minima(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window, by the upper 32 bits."""
    packed = hashes >> np.uint64(32) << np.uint64(32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        packed = np.minimum(packed[:-step], packed[step:])
        covered = covered + step
    return packed.astype(np.uint32)


def _extract_pieces(
    row_ids: pa.Array,
    row_texts: pa.Array,
    sources: pa.Array,
    texts: pa.Array,
    requests: pa.Array,
) -> tuple:
    values, offsets = flatten_lists(requests)
    starts, stops, leads, anchors, is_hot = values.to_numpy().reshape(-1, 5).T
    rows, texts = offsets_to_row_indices(offsets // 5), texts.to_pylist()
    shift = sources.to_numpy()[rows]
    ranges = zip(rows.tolist(), (starts - shift).tolist(), (stops - shift).tolist())
    pieces = [texts[row][start:stop] for row, start, stop in ranges]
    return (
        row_ids.take(rows),
        row_texts.take(rows),
        starts,
        pieces,
        leads,
        anchors,
        is_hot > 0,
    )


def _search_buckets(pieces: pa.RecordBatch, buckets: np.ndarray, width: int) -> tuple:
    """Return the span of duplicate windows for each piece that has any.

    A piece with an exact duplicate matches in full, so only distinct pieces are sorted, and only
    in buckets where at least one piece has no exact duplicate.
    """
    content_ids = pieces["data"].dictionary_encode().indices.to_numpy()
    _, first_indices, counts = np.unique(
        content_ids, return_index=True, return_counts=True
    )
    is_duplicate = counts[content_ids] > 1
    bucket_ids = offsets_to_row_indices(buckets)
    selected = first_indices[
        np.isin(bucket_ids[first_indices], bucket_ids[~is_duplicate])
    ]
    starts, stops = np.zeros((2, len(pieces)), np.int64)
    if len(selected):
        bounds = np.searchsorted(selected, buckets)
        starts[selected], stops[selected] = _find_shared_spans(
            pieces.take(selected), bounds, width
        )
    starts[is_duplicate], stops[is_duplicate] = (
        0,
        pc.binary_length(pieces["data"]).to_numpy()[is_duplicate],
    )
    matched = np.flatnonzero(stops)
    shift = pieces["start"].to_numpy()[matched]
    return (
        *(pieces[name].take(matched) for name in ROW_KEY),
        shift + starts[matched],
        shift + stops[matched],
    )


def _find_shared_spans(
    pieces: pa.RecordBatch, buckets: np.ndarray, width: int
) -> np.ndarray:
    """Return the start and stop of each piece's shared windows, or (0, 0) if it has none.

    Two pieces share the window starting `lead` bytes before their anchor if they match for `lead`
    bytes backwards and `width - lead` bytes forwards. Suffixes with a common prefix are adjacent
    in a suffix array, so the two pieces must fall in the same run in both arrays.
    """
    data, offsets = flatten_bytes(pieces["data"])
    leads = pieces["lead"].to_numpy().astype(np.int64)
    anchors = offsets[:-1] + leads
    forwards = _SuffixMatchStats(
        *sort_suffixes(data, anchors, offsets[1:] - anchors, buckets)
    )
    backwards = _SuffixMatchStats(
        *sort_suffixes(data[::-1], len(data) - anchors, leads, buckets)
    )
    max_lead = np.full(len(leads), -1)
    min_lead = np.full(len(leads), -1)
    for lead in range(leads.max() + 1):
        candidates = np.flatnonzero(
            (backwards.reach >= lead) & (forwards.reach >= width - lead)
        )
        run_ids = backwards.runs(candidates, lead) << 32 | forwards.runs(
            candidates, width - lead
        )
        _, inverse, counts = np.unique(run_ids, return_inverse=True, return_counts=True)
        duplicates = candidates[counts[inverse] > 1]
        max_lead[duplicates] = lead
        min_lead[duplicates[min_lead[duplicates] < 0]] = lead
    return np.where(max_lead >= 0, [leads - max_lead, leads - min_lead + width], 0)


class _SuffixMatchStats:
    """LCP statistics for a suffix array. `reach` is each suffix's longest match with any other."""

    def __init__(self, order: np.ndarray, common: np.ndarray) -> None:
        self._common = common
        self._ranks = np.argsort(order)
        self.reach = np.maximum(common, np.append(common[1:], -1))[self._ranks]

    def runs(self, suffixes: np.ndarray, depth: int) -> np.ndarray:
        """Return run IDs that group the suffixes of each bucket by their first `depth` bytes."""
        return np.cumsum(self._common < depth)[self._ranks[suffixes]]


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> Iterable:
    return zip(*map(_remove_spans, texts.to_pylist(), spans.to_pylist()))


def _remove_spans(data: bytes, packed_spans: list[int] | None) -> tuple:
    """Merge a text's spans and remove the bytes they cover."""
    starts, stops = _merge_spans(packed_spans)
    remaining = b"".join(
        data[start:stop] for start, stop in zip([0, *stops], [*starts, len(data)])
    )
    return len(data), len(data) - len(remaining), starts, stops, remaining


def _merge_spans(
    packed_spans: list[int] | None, unit_bytes: int = 1
) -> tuple[list[int], list[int]]:
    """Convert spans to units of `unit_bytes`, rounding inward, and merge any that overlap or touch."""
    starts, stops = [], []
    for start, stop in (divmod(span, 2**32) for span in sorted(packed_spans or ())):
        start = -(-start // unit_bytes)
        stop = stop // unit_bytes
        if stops and start <= stops[-1]:
            stops[-1] = max(stops[-1], stop)
        elif start < stop:
            starts.append(start)
            stops.append(stop)
    return starts, stops


def _word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop byte offsets of each word in a batch of texts."""
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.pad(in_word[:-1] & in_word[1:], 1)
    continues_word[offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def _hash_words(row_ids: pa.Array, row_texts: pa.Array, texts: pa.Array) -> tuple:
    data, offsets = flatten_bytes(texts)
    starts, stops = _word_bounds(data, offsets)
    hashes = hash_ranges(data, starts, stops).astype(f"<u{WORD_BYTES}").view(np.uint8)
    return (
        row_ids,
        row_texts,
        binary_array(hashes, np.searchsorted(starts, offsets) * WORD_BYTES),
    )


def _locate_passages_batch(texts: pa.Array, spans: pa.Array) -> Iterable:
    return zip(*map(_locate_passages_in_text, texts.to_pylist(), spans.to_pylist()))


def _locate_passages_in_text(
    data: bytes | None, packed_spans: list[int] | None
) -> tuple:
    """Count the words covered by word-hash spans and map the spans to byte offsets in the text."""
    if not packed_spans:
        return 0, [], []
    start_words, stop_words = np.array(_merge_spans(packed_spans, WORD_BYTES), np.int64)
    starts, stops = _word_bounds(
        np.frombuffer(data, np.uint8), np.array([0, len(data)])
    )
    return (
        int((stop_words - start_words).sum()),
        starts[start_words].tolist(),
        stops[stop_words - 1].tolist(),
    )
