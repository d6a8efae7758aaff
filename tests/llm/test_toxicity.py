"""Tests for toxicity scoring. The insults are synthetic and are not directed at anyone."""

from __future__ import annotations

import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm import jobs
from martwright.llm.levenshtein import LexiconAutomaton
from martwright.llm.lexicon import Lexicon, Term, learn_lexicon
from martwright.llm.toxicity import score_toxicity
from martwright.llm.words import Section, Words
from tests.llm.oracles import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    edit_distance,
    generate_text,
    read_table_rows,
)
from tests.support import create_df

LEXICON = Lexicon(
    [Term.of("idiot"), Term.of("worthless"), Term.of("loser")], frozenset({"closer"})
)
WORD = st.text("abcé", min_size=1, max_size=6)
SPELLING = st.text("abcé4", min_size=1, max_size=8).filter(
    lambda word: not word.isdigit()
)
STEM = WORD.map("{}-".format)
TERMS = st.dictionaries(WORD | STEM, st.integers(0, 2), max_size=6)


@settings(max_examples=400, deadline=None)
@given(TERMS, st.lists(SPELLING, max_size=30))
def test_automaton_finds_nearest_term_within_max_edit_distance(terms, words):
    def compute_distance(term, word):
        ends = range(len(word) + 1) if term.endswith("-") else [len(word)]
        return min(edit_distance(word[:end], term.rstrip("-")) for end in ends)

    expected = []
    for word_index, word in enumerate(words):
        distances = [
            (compute_distance(term, word), i, terms[term])
            for i, term in enumerate(terms)
        ]
        if candidates := [
            (distance, i)
            for distance, i, max_edits in distances
            if distance <= max_edits
        ]:
            expected.append((word_index, *reversed(min(candidates))))
    matches = LexiconAutomaton(list(terms), list(terms.values())).match(
        Words(Section.whole(words))
    )
    assert list(zip(*matches)) == expected


def test_flags_misspelled_insults_but_not_quotations(spark):
    expected_flags = {
        "You are an idiot.": True,
        "what an ID1OT": True,
        "such a l*ser": True,
        "what an idoit": True,
        "what an 1d10t": True,
        "such a loooooserrr": True,
        "utterly wurthles, that one": True,
        'He said "hello" and, idiot that he is, "goodbye".': True,
        "I said that you are a loser": True,
        "it's an idiot's idea, isn't it": True,
        'The sign read "you idiot" in red.': False,
        "Elle a lu « idiot » sur le mur.": False,
        "The word idiot comes from Greek.": False,
        "Come closer, please.": False,
        "An idiosyncratic choice.": False,
    }
    scored_rows = score_toxicity(documents(spark, expected_flags), LEXICON).collect()
    assert {row.text: row.score >= 0.5 for row in scored_rows} == expected_flags


def test_number_is_not_matched_as_leetspeak():
    words = Words(Section.whole(["1057 l057"]))
    assert list(zip(*LexiconAutomaton(["lost"], [1]).match(words))) == [(1, 0, 1)]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = generate_text(0, 200_000) + " idiot"
    rows = [(None, text, "old", 1) for text in [*EDGE_CASE_TEXTS, long_text, long_text]]
    docs_df = create_df(
        spark, rows, "doc_id long, text string, score string, terms int"
    )
    scored_rows = score_toxicity(docs_df, LEXICON).select("score", "terms").collect()
    assert (
        sorted(scored_rows)
        == [(0.0, [])] * len(EDGE_CASE_TEXTS) + [(pytest.approx(0.99), ["idiot"])] * 2
    )


def test_training_discounts_duplicates_and_allowlists_benign_near_matches(spark):
    toxic_texts = [
        f"{generate_text(i, 9)} blorfing {generate_text(-i, 9)} the end"
        for i in range(1, 13)
    ]
    duplicate_texts = ["a harmless kumquat stands here, blorfing, the end"] * 12
    clean_texts = [f"{generate_text(i, 20)} blurfing the end" for i in range(100, 300)]
    labels = [(i, int(i < 24)) for i in range(224)] + [
        (None, 1),
        (30, None),
        (3, 0),
        (999, 1),
    ]
    docs_df = documents(spark, [*toxic_texts, *duplicate_texts, *clean_texts])
    lexicon = learn_lexicon(docs_df, create_df(spark, labels, "doc_id long, toxic int"))
    assert [term.word for term in lexicon.terms] == ["blorfing"]
    assert lexicon.harmless == {"blurfing"}
    scored_by_id = collect_by_id(
        score_toxicity(documents(spark, ["bl0rfing", "blurfing", "kumquat"]), lexicon)
    )
    assert [scored_by_id[i].score > 0.3 for i in range(3)] == [True, False, False]


def test_term_with_benign_uses_does_not_flag_long_text(spark):
    terms = [Term.of("idiot"), Term.of("pest-", weight=0.5, innocent=0.5)]
    lexicon = Lexicon(terms, company=0.9, usual_length=1_000)
    long_text = generate_text(0, 20_000)
    texts = ["what a pest", f"{long_text} pest pests pesto", f"{long_text} idiot"]
    scored_by_id = collect_by_id(score_toxicity(documents(spark, texts), lexicon))
    assert [scored_by_id[i].score >= 0.5 for i in range(3)] == [True, False, True]


def test_benign_usage_rate_counts_each_label_once(spark):
    toxic_texts = [
        f"{generate_text(i, 9)} blorfing {generate_text(-i, 9)} the end"
        for i in range(1, 31)
    ]
    benign_texts = [f"{generate_text(i, 20)} blorfing the end" for i in range(40, 50)]
    clean_texts = [f"{generate_text(i, 20)} the end" for i in range(100, 600)]
    rows = [
        *enumerate([*toxic_texts, *benign_texts, *clean_texts]),
        *[(0, toxic_texts[0])] * 300,
    ]
    labels_df = create_df(
        spark, [(i, int(i < 30)) for i in range(540)], "doc_id long, toxic int"
    )
    lexicon = learn_lexicon(
        create_df(spark, rows, "doc_id long, text string"), labels_df
    )
    assert [(term.word, round(term.innocent, 2)) for term in lexicon.terms] == [
        ("blorfing", 0.25)
    ]


def test_uses_only_seed_terms_without_labels(spark):
    labels_df = create_df(spark, [], "doc_id long, toxic int")
    assert learn_lexicon(documents(spark, []), labels_df, ["Idiot"]) == Lexicon(
        [Term.of("idiot")]
    )
    assert score_toxicity(documents(spark, ["idiot"]), Lexicon([])).first().score == 0
    assert score_toxicity(documents(spark, []), LEXICON).count() == 0


def test_held_out_precision_and_recall_meet_threshold(spark, large_dir):
    scored_by_id = collect_by_id(jobs.toxicity_scores(spark, large_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % i) % 5 == 0)
        for i, row in scored_by_id.items()
    )
    labels = [
        row
        for row in read_table_rows(large_dir, "labels")
        if scored_by_id[row["doc_id"]].held_out
    ]
    toxic_ids = {row["doc_id"] for row in labels if row["toxic"]}
    predicted_ids = {
        row["doc_id"] for row in labels if scored_by_id[row["doc_id"]].predicted
    }
    # About 6% of the texts labeled toxic contain no abusive word, so they cannot be detected.
    assert len(toxic_ids & predicted_ids) >= 0.9 * max(
        len(toxic_ids), len(predicted_ids)
    )
