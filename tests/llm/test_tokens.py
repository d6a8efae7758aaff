"""Test BPE encoding, decoding and token counts against the reference tokenizer libraries."""

from __future__ import annotations

from unittest.mock import patch

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martwright.llm import bpe, jobs, pretokens, token_counts
from martwright.llm.pretokens import SPLIT_PATTERN, split_words, vocabulary_path
from martwright.llm.token_counts import TokenCounter, count_tokens
from martwright.llm.transducer import Merges
from tests.llm.oracles import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    digest,
    documents,
    build_tiktoken_encoding,
    generate_text,
    read_table_rows,
)
from tests.support import bag, create_df

EDGE_CASE_TEXT = st.text(" \n\u00a0'strevmldA1²=.é日🙂", max_size=30)
TEXTS = st.lists(
    EDGE_CASE_TEXT | st.text(st.characters(exclude_categories=["Cs", "Cn"])), max_size=6
)
SECTION_SIZES = st.sampled_from([1, 7, 2**20])
LONG_WORDS = [
    " x" + "a" * 50_001,
    "abc" * 9_000,
    "=" * 5_000,
    generate_text(0, 4_000).replace(" ", ""),
]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(vocabulary_path(jobs.ENCODING_VOCABULARY))


@pytest.fixture(scope="module")
def library_ids(ranks):
    encoding = build_tiktoken_encoding(ranks)
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def merges():
    return Merges.read(vocabulary_path(jobs.COUNTING_VOCABULARY))


@pytest.fixture(scope="module")
def tiny_chunks(merges):
    return TokenCounter(merges, chunk_bytes=3)


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(vocabulary_path(jobs.COUNTING_VOCABULARY))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(max_examples=300, deadline=None)
@given(TEXTS, SECTION_SIZES)
def test_pretokenization_matches_split_pattern(texts, section_bytes):
    with patch.object(pretokens, "SECTION_BYTES", section_bytes):
        words, offsets = split_words(pa.array(texts, pa.string()))
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        expected = [word.encode() for word in regex.findall(SPLIT_PATTERN, text)]
        assert words[start:stop].to_pylist() == expected


@pytest.mark.parametrize("common_words", [0, 40, bpe.COMMON_WORDS])
def test_encoding_matches_tiktoken_and_round_trips(
    spark, ranks, library_ids, common_words
):
    texts = [
        *EDGE_CASE_TEXTS,
        *LONG_WORDS,
        generate_text(1, 20_000),
        generate_text(1, 30_000),
    ]
    rows = [
        *enumerate(texts),
        (3, "shares an id"),
        (None, "has none"),
        *[(99, "repeated row")] * 2,
    ]
    schema = "doc_id long, text string, word int, ids int"
    docs_df = create_df(spark, [(*row, 1, 2) for row in rows], schema)
    decoded_df = bpe.decode(bpe.encode(docs_df, ranks, common_words), ranks)
    assert decoded_df.columns == ["doc_id", "word", "ids", "token_ids", "decoded"]
    assert bag(decoded_df) == bag(
        (i, 1, 2, library_ids(text), (text or "").encode()) for i, text in rows
    )


def test_unknown_ids_decode_to_null(spark, ranks):
    token_id_lists = [None, [], [ranks[b"a"]], [0, None], [-1], [len(ranks)], [10**9]]
    decoded_df = bpe.decode(
        create_df(spark, [(ids,) for ids in token_id_lists], "token_ids array<int>"),
        ranks,
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        b"",
        b"",
        b"a",
        None,
        None,
        None,
        None,
    ]


@settings(max_examples=200, deadline=None)
@given(TEXTS, SECTION_SIZES)
def test_counts_match_reference_across_chunk_boundaries(
    tiny_chunks, library_count, texts, section_bytes
):
    with patch.object(token_counts, "SECTION_BYTES", section_bytes):
        counts = tiny_chunks.count(pa.array(texts, pa.string()))
    assert counts.tolist() == list(map(library_count, texts))


def test_counts_match_reference_after_transducer_reset(
    merges, library_count, monkeypatch
):
    monkeypatch.setattr(token_counts, "MAX_STATES", 10)
    counter = TokenCounter(merges)
    for text in (generate_text(seed, 50) for seed in range(3)):
        assert counter.count(pa.array([text])).tolist() == [library_count(text)]


def test_counts_match_reference_for_edge_cases_and_long_words(
    spark, merges, library_count
):
    texts = [*EDGE_CASE_TEXTS, *LONG_WORDS, "twice", "twice"]
    docs_df = create_df(
        spark, [(text, "old") for text in texts], "text string, n_tokens string"
    )
    expected = [
        (text, library_count(text), len((text or "").encode())) for text in texts
    ]
    assert bag(count_tokens(docs_df, merges)) == bag(expected)


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="only a byte-level BPE"):
        Merges.read(vocabulary_path("word_bpe_49k.json"))


def test_empty_input_returns_no_rows(spark, ranks, merges):
    assert bpe.decode(bpe.encode(documents(spark, []), ranks), ranks).collect() == []
    assert count_tokens(documents(spark, []), merges).collect() == []


def test_jobs_match_reference_tokenizers(spark, medium_dir, library_ids, library_count):
    encoded_by_id = collect_by_id(jobs.bpe_round_trip(spark, medium_dir))
    counts_by_id = collect_by_id(jobs.token_counts(spark, medium_dir))
    for row in read_table_rows(medium_dir, "documents"):
        doc_id, text = row["doc_id"], row["text"]
        ids = library_ids(text)
        count = library_count(text)
        assert encoded_by_id.pop(doc_id) == (
            doc_id,
            len(ids),
            digest(",".join(map(str, ids))),
            digest(text),
        )
        assert counts_by_id.pop(doc_id) == (
            doc_id,
            len(text.encode()),
            count,
            count > 1_024,
        )
    assert not encoded_by_id and not counts_by_id
