"""Byte-level BPE that encodes each distinct word in the corpus only once.

Texts are exploded into words with their positions. The words are deduplicated by a shuffle and
encoded, their token ids are joined back, and each text is reassembled by position.

Word frequencies are highly skewed, so the join is split. A size-limited table of the most common
words is broadcast, and each text is shuffled in a compact form (`_outline`): a varint index,
usually one or two bytes, for each common word and a placeholder for each rare word. Only rare words
are shuffled as rows. The choice of common words affects performance but never the result.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, length, sort_array, struct

from martwright.llm.arrays import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from martwright.llm.pretokens import split_words
from martwright.llm.tasks import (
    PIECE_BYTES,
    ROW_KEY,
    annotate,
    flat_map,
    sanitized_text,
    repartition_if_small,
    with_row_key,
    workspace,
)
from martwright.operators.lookup import join_lookup
from martwright.sources.scratch import SaveFn, materialize

COMMON_WORDS = 2**18
COMMON_WORD_BYTES = 32
SAMPLE_DOCUMENTS = 50_000

_RARE_WORD_MARKER = 0
_PIECE_BYTES = 3 * PIECE_BYTES // 2


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its id per line."""
    with open(path, "rb") as file:
        pairs = (line.split() for line in file if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in pairs}


def encode_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word by repeatedly merging the lowest-ranked adjacent pair, leftmost first."""
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    merges = [
        (get_rank(word[start : start + 2]), start, start + 2)
        for start in range(size - 1)
    ]
    merges = sorted(merge for merge in merges if merge[0] is not None)
    while merges:
        _, start, end = heapq.heappop(merges)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        for left, right in ((prev_starts[start], end), (start, ends[end])):
            if (
                left >= 0
                and right <= size
                and (rank := get_rank(word[left:right])) is not None
            ):
                heapq.heappush(merges, (rank, left, right))
    return [ranks[word[start:end]] for start, end in enumerate(ends[:size]) if end]


def encode(
    docs_df: DataFrame,
    ranks: Mapping[bytes, int],
    max_common_words: int = COMMON_WORDS,
    round_trip: bool = False,
) -> DataFrame:
    """Replace each document's `text` with `token_ids`, matching tiktoken's `encode_ordinary`.

    Null or empty text produces no tokens. `doc_id` may be null or non-unique. Duplicate rows and
    other columns are preserved, but an existing `token_ids` column is overwritten. The broadcast
    table holds at most `max_common_words` words of up to 32 bytes each.

    `round_trip` also adds the output of `decode`, without a second Python worker per task.
    """
    spark = docs_df.sparkSession
    keyed_df = repartition_if_small(with_row_key(docs_df)).drop("_fills")
    broadcast_ranks = spark.sparkContext.broadcast(dict(ranks))
    common_words_df = _get_most_frequent_words(keyed_df, max_common_words)
    with workspace(spark) as save:
        repartitioned_df = common_words_df.repartition(
            spark.sparkContext.defaultParallelism
        )
        table = _encode_words(repartitioned_df, broadcast_ranks).toArrow()
        table = table.sort_by([("count", "descending"), ("word", "ascending")])
        common = spark.sparkContext.broadcast(
            table.select(["word", "ids"]).combine_chunks()
        )
        # Repartition first: a text's words span all tasks, so map-side aggregation would not help.
        rare_words_df = _encode_rare_words(
            keyed_df, common, broadcast_ranks, save
        ).repartition(*ROW_KEY)
        ordered_ids = sort_array(collect_set(struct("position", "ids")))["ids"]
        rare_ids_df = materialize(
            rare_words_df.groupBy(*ROW_KEY).agg(ordered_ids.alias("_fills"))
        )

    token_bytes = _broadcast_token_bytes(spark, ranks) if round_trip else None

    def assemble_tokens(packed_indices: pa.Array, rare_ids: pa.Array) -> tuple:
        token_ids = _assemble_token_ids(packed_indices, rare_ids, common)
        return (
            (token_ids, *_join_bytes(token_ids, token_bytes))
            if round_trip
            else (token_ids,)
        )

    pack_indices = partial(_outline, common=common)
    packed_df = annotate(
        keyed_df, pack_indices, [sanitized_text()], "_outline binary", _PIECE_BYTES
    )
    # Use a sort-merge join: the rare-word ids grow with the corpus, and a broadcast join would
    # chain two Python workers in one task.
    joined_df = packed_df.drop("text").join(rare_ids_df.hint("merge"), ROW_KEY, "left")
    schema = "token_ids array<int>" + (", decoded binary" if round_trip else "")
    tokens_df = annotate(
        joined_df, assemble_tokens, [col("_outline"), col("_fills")], schema
    )
    return tokens_df.drop(*ROW_KEY, "_outline", "_fills")


def decode(df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column by a map-side join with the token table.

    A null or empty list decodes to empty bytes, and a list with a null or unknown id decodes to
    null. Duplicate rows are preserved, and an existing `decoded` column is overwritten.
    """
    decode_batch = partial(
        _join_bytes, table=_broadcast_token_bytes(df.sparkSession, ranks)
    )
    return annotate(
        df, decode_batch, [col("token_ids").cast("array<int>")], "decoded binary"
    )


def _broadcast_token_bytes(
    spark: SparkSession, ranks: Mapping[bytes, int]
) -> Broadcast:
    """Broadcast token bytes indexed by id, with a trailing null entry for unknown ids."""
    tokens = {rank: token for token, rank in ranks.items()}
    bytes_by_id = pa.array(
        [tokens.get(rank) for rank in range(max(tokens) + 2)], pa.binary()
    )
    return spark.sparkContext.broadcast(bytes_by_id)


def _join_bytes(token_ids: pa.Array, table: Broadcast) -> tuple:
    ids, offsets = flatten_lists(token_ids)
    ids = np.minimum(ids.fill_null(-1).to_numpy().view(np.uint32), len(table.value) - 1)
    return (pc.binary_join(list_array(table.value.take(ids), offsets), b""),)


def _get_most_frequent_words(docs_df: DataFrame, limit: int) -> DataFrame:
    """Return the most frequent repeated words in a sample of about `SAMPLE_DOCUMENTS` texts."""

    def count_words(texts: pa.Array) -> list[pa.Array]:
        return pc.value_counts(split_words(texts)[0]).flatten()

    sample_df = docs_df.sample(
        min(SAMPLE_DOCUMENTS / max(docs_df.count(), 1), 1.0), seed=0
    )
    texts_df = sample_df.select(sanitized_text().alias("text"))
    return (
        flat_map(texts_df, count_words, "word binary, count long", _PIECE_BYTES)
        .filter(length("word") <= COMMON_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
        .filter("count > 1")
        .orderBy(desc("count"), "word")
        .limit(limit)
    )


def _encode_words(words_df: DataFrame, ranks: Broadcast) -> DataFrame:
    def encode_batch(column: pa.Array) -> tuple:
        return ([encode_word(word, ranks.value) for word in column.to_pylist()],)

    return annotate(words_df, encode_batch, [col("word")], "ids array<int>")


def _encode_rare_words(
    docs_df: DataFrame, common: Broadcast, ranks: Broadcast, save: SaveFn
) -> DataFrame:
    """Return the row key, `position` and `ids` of every rare word, materialized with `save`."""
    texts_df = docs_df.select(*ROW_KEY, sanitized_text().alias("text"))
    schema = "_row_id long, _row_text int, position int, word binary"
    exploded_df = flat_map(
        texts_df, partial(_extract_rare_words, common=common), schema, _PIECE_BYTES
    )
    with workspace(docs_df.sparkSession) as save_temp:
        rare_words_df = save_temp(exploded_df)
        lookup_df = save_temp(
            _encode_words(rare_words_df.select("word").distinct(), ranks)
        )
        return save(join_lookup(rare_words_df, lookup_df, ["word"]).drop("word"))


def _lookup_common_words(
    texts: pa.Array, common: Broadcast
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the words, row offsets and 1-based common-word indices (0 for rare words)."""
    words, offsets = split_words(texts)
    return (
        words,
        offsets,
        pc.index_in(words, common.value["word"]).fill_null(-1).to_numpy() + 1,
    )


def _extract_rare_words(
    row_ids: pa.Array, row_texts: pa.Array, texts: pa.Array, common: Broadcast
) -> tuple:
    words, offsets, word_indices = _lookup_common_words(texts, common)
    rare_positions = np.flatnonzero(word_indices == _RARE_WORD_MARKER)
    rows = offsets_to_row_indices(offsets)[rare_positions]
    return (
        row_ids.take(rows),
        row_texts.take(rows),
        rare_positions - offsets[rows],
        words.take(rare_positions),
    )


def _outline(texts: pa.Array, common: Broadcast) -> tuple:
    """Encode word indices as varints: 7 bits per byte, high bit set on all but the last byte."""
    _, offsets, word_indices = _lookup_common_words(texts, common)
    shifts = range(7, int(word_indices.max(initial=0)).bit_length(), 7)
    byte_offsets = lengths_to_offsets(
        sum((word_indices >> shift > 0 for shift in shifts), np.ones_like(word_indices))
    )
    data = np.empty(byte_offsets[-1], np.uint8)
    data[byte_offsets[1:] - 1] = word_indices & 0x7F
    for from_end, shift in enumerate(shifts, 2):
        multibyte = np.flatnonzero(word_indices >> shift)
        data[byte_offsets[multibyte + 1] - from_end] = (
            word_indices[multibyte] >> shift
        ) & 0x7F | 0x80
    return (binary_array(data, byte_offsets[offsets]),)


def _decode_word_indices(packed_indices: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(packed_indices)
    end_positions = np.flatnonzero(data < 0x80)
    word_indices = data[end_positions].astype(np.int64)
    lengths = np.diff(end_positions, prepend=-1)
    for from_end in range(1, lengths.max(initial=0)):
        multibyte = np.flatnonzero(lengths > from_end)
        word_indices[multibyte] |= (
            data[end_positions[multibyte] - from_end] & 0x7F
        ).astype(np.int64) << 7 * from_end
    return word_indices, np.searchsorted(end_positions, offsets)


def _assemble_token_ids(
    packed_indices: pa.Array, rare_ids: pa.Array, common: Broadcast
) -> pa.Array:
    word_indices, offsets = _decode_word_indices(packed_indices)
    is_rare = word_indices == _RARE_WORD_MARKER
    word_indices[is_rare] = len(common.value) + 1 + np.arange(is_rare.sum())
    common_ids = common.value["ids"]
    encodings = pa.concat_arrays(
        [*common_ids.chunks, rare_ids.flatten().cast(common_ids.type)]
    )
    ids, word_offsets = flatten_lists(encodings.take(word_indices - 1))
    return list_array(ids, word_offsets[offsets])
