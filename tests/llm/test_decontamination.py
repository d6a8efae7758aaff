"""Tests for benchmark decontamination, using synthetic questions."""

from __future__ import annotations

import re
from itertools import permutations

from martwright.llm import decontamination, jobs, templates
from martwright.llm.decontamination import find_contamination
from tests.llm.oracles import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_table_rows,
)
from tests.support import bag, create_df

QUESTION_TEMPLATE = (
    "{a} walks {x} {u} to the market and buys {y} ripe pears there. On the way back {b} walks "
    "another {z} {v} and gives some pears to {c}. How far has {d} walked altogether?"
)
BENCHMARK_VALUES = dict(
    a="Tom", x="3", u="miles", y="12", b="Tom", z="3", v="miles", c="Anna", d="Tom"
)
CONSISTENT_SUBSTITUTIONS = dict(
    a="Ida", x="4.5", u="km", y="nine", b="Ida", z="4.5", v="km", c="Lev", d="Ida"
)
INCONSISTENT_SUBSTITUTIONS = dict(
    a="Ida", x="7", u="km", y="2", b="Max", z="8", v="feet", c="Lev", d="Zoe"
)
SHORT = "which gas do green plants absorb"
NUMBERS = "17 4 99 23 8 61 5 42 70 13"


def benchmark(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def test_detects_verbatim_and_reparameterised_items(spark, as_if_large):
    item = QUESTION_TEMPLATE.format(**BENCHMARK_VALUES)
    items = benchmark(spark, [item, SHORT, NUMBERS, item, None, "", "too short"])
    partial_item = " ".join(item.split()[:18])
    expected = {
        item: (0, 1.0, 0),
        item.upper().replace(" ", "!! "): (0, 1.0, 0),
        item.title(): (0, 1.0, 0),
        QUESTION_TEMPLATE.format(**CONSISTENT_SUBSTITUTIONS): (0, 1.0, 9),
        f"{QUESTION_TEMPLATE.format(**CONSISTENT_SUBSTITUTIONS)} {item}": (0, 1.0, 9),
        partial_item: (0, 18 / len(item.split()), 0),
        f"Quiz: {SHORT}?": (1, 1.0, 0),
        NUMBERS: (2, 1.0, 0),
        QUESTION_TEMPLATE.format(**INCONSISTENT_SUBSTITUTIONS): (None, 0.0, 0),
        " ".join(item.split()[:9]): (None, 0.0, 0),
        "1 2 3 4 5 6 7 8 9 10": (None, 0.0, 0),
        "too short": (None, 0.0, 0),
    }
    texts = [
        f"{generate_text(i, 30)} {text} {generate_text(-i, 30)}"
        for i, text in enumerate(expected)
    ]
    result = collect_by_id(find_contamination(documents(spark, texts), items))
    for i, (text, outcome) in enumerate(expected.items()):
        assert (
            result[i].item_id,
            result[i].coverage,
            result[i].changed_slots,
        ) == outcome, text
        assert result[i].contaminated == result[i].n_items == (outcome[0] is not None)


def test_detects_substitutions_with_different_word_counts(spark):
    template = "{} pays {} for {} pears, so how many does {} get for {} in {}?"
    short_item = template.format("Tom", "$6", "3", "Tom", "$10", "Rome")
    long_values = (
        "Ann Lee",
        "twenty-five euros",
        "two dozen",
        "Ann Lee",
        "50 euros",
        "San Remo",
    )
    inconsistent = template.format(*long_values[:3], "Max Roe", *long_values[4:])
    for item, variant in permutations([short_item, template.format(*long_values)]):
        texts = [
            f"{generate_text(0, 30)} {text} {generate_text(1, 30)}"
            for text in (variant, inconsistent)
        ]
        result = collect_by_id(
            find_contamination(documents(spark, texts), benchmark(spark, [item]))
        )
        assert (result[0].matched_words, result[0].changed_slots) == (
            len(short_item.split()),
            6,
        )
        assert item != short_item or not result[1].contaminated


def test_passage_shared_by_many_documents_and_items_is_matched_once(spark, monkeypatch):
    match_counts = []
    original_overlaps = decontamination._overlaps

    def spy_overlaps(matches, *args):
        match_counts.append(matches.filter("NOT by_phrase").count())
        return original_overlaps(matches, *args)

    monkeypatch.setattr(decontamination, "_overlaps", spy_overlaps)
    instructions = generate_text(0, 20)
    num_windows = 20 - decontamination.WINDOW_WORDS + 1
    items = [f"{instructions} {generate_text(i, 10)}" for i in range(1, 51)]
    texts = [
        f"{generate_text(i, i % 90)} {instructions} {generate_text(i, 5)}"
        for i in range(100, 400)
    ]
    result = find_contamination(documents(spark, texts), benchmark(spark, items))
    assert bag(result.select("n_items", "item_id", "matched_words")) == {
        (50, 0, 20): 300
    }
    assert match_counts == [num_windows * len(items)]


def test_short_item_of_mostly_names_matches_only_verbatim(spark):
    item = "Who is the French President"
    docs = documents(spark, [f"{item}?", "Autumn is the Rainy Season there."])
    result = collect_by_id(find_contamination(docs, benchmark(spark, [item])))
    assert [result[i].contaminated for i in range(2)] == [True, False]


def test_chunking_long_texts_preserves_windows(monkeypatch):
    def compute_windows():
        texts = [
            "",
            QUESTION_TEMPLATE.format(**CONSISTENT_SUBSTITUTIONS) * 3,
            "Ann Lee Roe has twenty two km " * 9,
        ]
        batches = (
            batch
            for tokens in templates.tokenize_words_and_phrases(texts)
            for batch in tokens.windows(8)
        )
        return sorted(window for batch in batches for window in zip(*batch))

    expected = compute_windows()
    monkeypatch.setattr("martwright.llm.words.SECTION_CHARACTERS", 7)
    monkeypatch.setattr(templates, "WINDOWS_AT_ONCE", 5)
    assert expected and compute_windows() == expected


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    contaminated = f"{generate_text(0, 200_000)} {SHORT}"
    clean = [*EDGE_CASE_TEXTS, "which gas do", "green plants absorb"]
    rows = (
        [(1, text, False) for text in clean]
        + [(1, contaminated, True)] * 2
        + [(None, SHORT, True)]
    )
    docs = create_df(spark, rows, "doc_id long, text string, item_id boolean")
    result = find_contamination(docs, benchmark(spark, [SHORT]))
    assert bag(result.select("doc_id", "text", "contaminated")) == bag(rows)


def test_handles_empty_tables(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [SHORT])).count() == 0
    )
    result = find_contamination(documents(spark, [SHORT]), benchmark(spark, []))
    assert not result.first().contaminated


def test_job_flags_documents_containing_benchmark_items(spark, medium_dir):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [normalize(row["text"]) for row in read_table_rows(medium_dir, "benchmark")]
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in read_table_rows(medium_dir, "documents")
    }
    expected = {i: any(item in text for item in items) for i, text in texts.items()}
    result = collect_by_id(jobs.benchmark_contamination(spark, medium_dir))
    assert (
        any(expected.values())
        and {i: row.contaminated for i, row in result.items()} == expected
    )
