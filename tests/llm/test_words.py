"""Test that splitting long texts into sections does not affect word tokenization."""

from __future__ import annotations

from unittest.mock import patch

from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm import arrays, words
from martwright.llm.arrays import offsets_to_row_indices
from martwright.llm.words import Section, Words, split_into_sections
from tests.llm.oracles import generate_text


def describe_words(section: Section) -> list[tuple]:
    section_words = Words(section, joiners="*")
    positions = [
        section_words.in_text(word_index)[1:]
        for word_index in range(len(section_words.starts))
    ]
    return list(
        zip(
            offsets_to_row_indices(section_words.offsets),
            positions,
            section_words.hashes(),
        )
    )


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("aBé日*。 \n", max_size=40), max_size=5), st.integers(1, 9))
def test_sections_contain_each_word_exactly_once(texts, section_size):
    expected = describe_words(Section.whole(texts))
    with patch.object(words, "SECTION_CHARACTERS", section_size), patch.object(
        arrays, "HASHED_AT_ONCE", 3
    ):
        assert [
            word
            for section in split_into_sections(texts)
            for word in describe_words(section)
        ] == expected


def test_long_text_section_boundaries_are_independent_of_batch(monkeypatch):
    monkeypatch.setattr(words, "SECTION_CHARACTERS", 100)
    standalone, batched = (
        [
            section.text[section.start : section.stop]
            for section in split_into_sections(texts)
        ][1:-1]
        for texts in (
            [generate_text(0, 500)],
            ["short", generate_text(0, 500), "", "last"],
        )
    )
    assert (
        standalone == batched
        and len(standalone) > 20
        and max(map(len, standalone)) < 120
    )
