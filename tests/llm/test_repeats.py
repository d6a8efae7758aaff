"""Test substring deduplication against a brute-force count of all sliding windows."""

from __future__ import annotations

import random
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from pyspark.sql.functions import size

from martwright.llm import jobs
from martwright.llm.arrays import HASH_BASE
from martwright.llm.repeats import (
    SECTION_BYTES,
    WORD_BYTES,
    remove_duplicate_substrings,
)
from martwright.llm.suffix_sort import sort_suffixes
from tests.llm.oracles import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    digest,
    documents,
    generate_text,
    find_repeated_word_spans,
    read_table_rows,
    remove_repeated_substrings,
    write_corpus,
)
from tests.support import bag, create_df


def assert_removal_matches_brute_force(spark, rows, width, **options):
    schema = "doc_id long, text string, kept int, data int"
    docs_df = create_df(spark, [(*row, 0, 0) for row in rows], schema)
    result_df = remove_duplicate_substrings(docs_df, width, **options)
    result_df = result_df.select(
        "doc_id", "n_bytes", "n_removed", size("span_starts"), "kept"
    )
    expected = remove_repeated_substrings([text for _, text in rows], width)
    assert bag(result_df) == bag(
        (i, *outcome) for (i, _), outcome in zip(rows, expected)
    )


def assert_report_matches_brute_force(spark, rows, width, **options):
    docs_df = create_df(spark, rows, "doc_id long, text string")
    result_df = remove_duplicate_substrings(docs_df, report_words=width, **options)
    result_df = result_df.select(
        "doc_id", "n_repeated_words", "passage_starts", "passage_stops"
    )
    expected = find_repeated_word_spans([text for _, text in rows], width)
    expected = [(i, *outcome) for (i, _), outcome in zip(rows, expected)]
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


# With base 1, all anagrams collide.
@pytest.mark.parametrize("hash_base", [HASH_BASE, 1])
def test_suffixes_are_sorted_even_if_hashes_collide(hash_base):
    rng = np.random.default_rng(0)
    data = rng.integers(0, 2, 400, np.uint8)
    starts = rng.integers(0, 380, 300)
    lengths = rng.integers(0, 20, 300)
    group_offsets = np.array([0, 1, 3, 10, 75, 300])
    order, lcp_lengths = sort_suffixes(data, starts, lengths, group_offsets, hash_base)
    suffixes = [
        data[start : start + length].tobytes() for start, length in zip(starts, lengths)
    ]
    for start, stop in pairwise(group_offsets):
        expected = sorted(suffixes[start:stop])
        assert [suffixes[i] for i in order[start:stop]] == expected
        assert list(lcp_lengths[start:stop]) == [
            -1,
            *(len(commonprefix(pair)) for pair in pairwise(expected)),
        ]


def test_removal_handles_edge_case_rows_and_boundary_lengths(spark):
    passage = generate_text(0, 300)
    long_text = generate_text(1, 170_000)
    texts = [
        *EDGE_CASE_TEXTS,
        f"{long_text}|{passage}|",
        *(
            long_text[start : start + 400]
            for start in (SECTION_BYTES - 1, SECTION_BYTES + 5_000)
        ),
        f"<{passage[100:499]}>",
        f"<{passage[600:1000]}>",
        passage[1100:1500] + passage[200:600],
        "b" * 400,
        "c" * 401,
        f"{generate_text(2, 90)}{'a' * 100_000}{generate_text(3, 90)}{'é-x' * 900}{generate_text(4, 90)}",
        f"{generate_text(5, 9)}é{generate_text(6, 80)}",
        f"{generate_text(7, 9)}©{generate_text(6, 80)}",
    ]
    id_edge_cases = [
        (12, generate_text(8, 99)),
        (None, generate_text(9, 99)),
        (None, passage),
        *[(50, generate_text(10, 99))] * 2,
    ]
    assert_removal_matches_brute_force(spark, [*enumerate(texts), *id_edge_cases], 400)


@pytest.mark.parametrize("width", [7, 400])
def test_removal_matches_brute_force_with_skewed_anchors(spark, as_if_large, width):
    rng = random.Random(width)

    def generate_noise(length):
        return "".join(rng.choices("abcd", k=length))

    passage = generate_noise(3 * width)
    slice_bounds = [
        sorted(rng.choices(range(len(passage) + 1), k=2)) for _ in range(40)
    ]
    shared_parts = (
        [passage[start:stop] for start, stop in slice_bounds]
        + [passage] * 20
        + [generate_noise(width - 2)] * 40
    )
    texts = [
        f"{generate_noise(width)}{part}{generate_noise(rng.randrange(width))}"
        for part in shared_parts
    ]
    assert_removal_matches_brute_force(
        spark, list(enumerate(texts + texts[:1] * 10)), width, bucket_pieces=3
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, small_dir):
    rows = read_table_rows(small_dir, "documents")
    outcomes = remove_repeated_substrings([row["text"] for row in rows], 400)
    passages = find_repeated_word_spans([row["text"] for row in rows], 51)
    assert collect_by_id(jobs.repeated_passages(spark, small_dir)) == {
        row["doc_id"]: (
            row["doc_id"],
            *counts,
            digest(deduplicated_text),
            num_repeated_words,
        )
        for row, (*counts, deduplicated_text), (num_repeated_words, _, _) in zip(
            rows, outcomes, passages
        )
    }


def test_job_reports_passages_over_50_words_below_removal_threshold(spark, tmp_path):
    over_limit = generate_text(0, 51)
    at_limit = generate_text(1, 50)
    parts = [over_limit, over_limit, at_limit, at_limit, generate_text(2, 500)]
    texts = [
        f"{generate_text(10 + i, 30)} {part} {generate_text(20 + i, 30)}"
        for i, part in enumerate(parts)
    ]
    data_dir = write_corpus(tmp_path, documents=list(enumerate(texts)))
    assert collect_by_id(jobs.repeated_passages(spark, data_dir)) == {
        i: (i, len(text), 0, 0, digest(text), num_repeated_words)
        for i, (text, num_repeated_words) in enumerate(zip(texts, [51, 51, 0, 0, 0]))
    }


def test_passage_report_handles_edge_case_rows(spark):
    words = generate_text(0, 200, "abé日").split()
    long_text_words = generate_text(1, 140_000).split()
    section_boundary = SECTION_BYTES // WORD_BYTES
    texts = [
        *EDGE_CASE_TEXTS,
        " " * 500,
        " ".join(words),
        "\n \t".join(["", *words[:51], ""]),
        " ".join(words[52:103]),
        " ".join(words[120:150]),
        " ".join(words[150:]),
        " ".join(words).upper(),
        "a " * 51,
        "b " * 52,
        f"{generate_text(2, 9)} {'c d ' * 900}{generate_text(3, 9)}",
        " ".join(long_text_words),
        " ".join(long_text_words[section_boundary - 1 : section_boundary + 51]),
    ]
    id_edge_cases = [
        (12, generate_text(4, 60)),
        (None, generate_text(4, 55)),
        *[(50, generate_text(5, 51))] * 2,
    ]
    assert_report_matches_brute_force(spark, [*enumerate(texts), *id_edge_cases], 51)


def test_unique_word_between_frequent_passages_is_not_reported(spark, as_if_large):
    texts = [
        f"a{i} {generate_text(0, 51)} b{i} {generate_text(1, 52)} c{i} {generate_text(2, 50)}"
        for i in range(1_000)
    ]
    assert_report_matches_brute_force(
        spark, list(enumerate(texts)), 51, bucket_pieces=100
    )


def test_rejects_zero_report_words(spark):
    with pytest.raises(ValueError, match="report_words"):
        remove_duplicate_substrings(documents(spark, ["text"]), report_words=0)
