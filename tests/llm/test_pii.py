"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

from __future__ import annotations

import re
import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm import jobs
from martwright.llm.disguises import Deobfuscator
from martwright.llm.pii import KINDS, find_pii, find_spans, find_spans_by_row
from tests.llm.oracles import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    digest,
    documents,
    find_unobfuscated_pii,
    read_table_rows,
)
from tests.support import bag, create_df

DEOBFUSCATOR = Deobfuscator()
FRAGMENTS = [*"a@._ -(0", "+1", "255", "256", "1.2.3", "4111111111111111"]
CHAR_OBFUSCATIONS = {
    "@": [" [at] ", "(AT)", " at ", "_at_", " @ ", "＠"],
    ".": [" dot ", "[.]", " (punkt) ", " . ", "。"],
    "+": ["plus ", "＋"],
    "0": ["O", "zero", " zéro ", "٠"],
    "1": ["l", "one", " ONE ", "-eins-", "１", "1\u200b"],
    "2": ["two", " dos, "],
    "o": ["\u043e"],
}
OBFUSCATED_PII = {
    "jo [at] example [dot] org": "email",
    "jo(at)example.org": "email",
    "jo dot doe AT mail DOT example DOT org": "email",
    "jo＠ex\u0430mple.\u03bfrg": "email",
    "j\u200bo@\u200bexample.org": "email",
    "192[.]0[.]2[.]7": "ip",
    "one nine two dot zero dot two dot seven": "ip",
    "１９２．０．２．７": "ip",
    "four " + "one " * 14 + "one": "card",
    "4111 1l11 1111 1I11": "card",
    "plus one five five five zero one zero zero one nine nine": "phone",
    "+49 fünf fünf fünf 0100 199": "phone",
}


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from([*FRAGMENTS, "x@y.z", "🙂", " one ", " dot "]), max_size=14
    )
)
def test_unobfuscated_spans_are_leftmost_regex_matches(fragments):
    text = "".join(fragments)
    unobfuscated_spans = [
        span[:3] for span in find_spans(text, DEOBFUSCATOR) if not span.disguised
    ]
    assert unobfuscated_spans == find_unobfuscated_pii(text)


@st.composite
def partly_disguised(draw):
    """Generate a PII identifier with up to three obfuscated characters."""
    identifier = draw(
        st.sampled_from(
            ["jo@example.org", "192.0.2.1", "4111111111111111", "+155501001"]
        )
    )
    chars = list(identifier)
    for index in draw(st.sets(st.integers(0, len(identifier) - 1), max_size=3)):
        chars[index] = draw(
            st.sampled_from(
                CHAR_OBFUSCATIONS.get(identifier[index], [identifier[index]])
            )
        )
    return "".join(chars)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(partly_disguised() | st.sampled_from("\n 🙂"), max_size=4), max_size=4
    )
)
def test_line_prefilter_matches_full_scan(batch):
    texts = ["".join(parts) for parts in batch]
    full_scan_spans = {
        row: find_spans(text, DEOBFUSCATOR) for row, text in enumerate(texts)
    }
    expected = {row: spans for row, spans in full_scan_spans.items() if spans}
    assert find_spans_by_row(pa.array(texts, pa.string()), DEOBFUSCATOR) == expected


@pytest.mark.parametrize("repeated", ["7", "7 ", ".c", "сорока ехала "])
def test_peak_memory_is_bounded_for_very_long_line(repeated):
    text = "a@b" + repeated * (200_000 // len(repeated))
    tracemalloc.start()
    find_spans(text, DEOBFUSCATOR)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 40 * len(text)


def test_obfuscated_spans_map_to_original_offsets(spark):
    prefix = "🙂 Twenty\u00ad two, ﬁne: "
    suffix = " ; thanks"
    results = collect_by_id(
        find_pii(documents(spark, [prefix + text + suffix for text in OBFUSCATED_PII]))
    )
    for i, (text, kind) in enumerate(OBFUSCATED_PII.items()):
        assert results[i].pii_spans == [
            (kind, len(prefix), len(prefix + text), True)
        ], text
        assert results[i].redacted == f"{prefix}<{kind.upper()}>{suffix}"


def test_non_pii_and_edge_case_texts_are_unchanged(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Look at example.org, at one or two of them, at 5 on the dot.",
        "Version 1.2.3 of 300.1.2.3 costs 4111 1111 1111 1112.",
        "a" * 300_000 + "@",
        "7" * 300_000 + ".1.2.3",
        "twice 1",
        "twice 1",
    ]
    docs_df = create_df(
        spark, [(text, 1) for text in texts], "text string, pii_spans int"
    )
    assert bag(find_pii(docs_df)) == bag((text, [], text) for text in texts)
    assert find_pii(documents(spark, [])).collect() == []


def test_overlapping_spans_are_redacted_together(spark):
    result = find_pii(documents(spark, ["to jo@192.0.2.7, +1 555 010 0199."])).first()
    assert [span.kind for span in result.pii_spans] == ["email", "ip", "phone"]
    assert result.redacted == "to <EMAIL>, <PHONE>."


def test_identifiers_adjacent_to_other_numbers_are_redacted(spark):
    expected = {
        "+1 (555) 010-0199 192.0.2.117": "<PHONE> <IP>",
        "+1 (555) 010-4199 4111 1111 1111 1111": "<PHONE> <CARD>",
        "4111111111111111 3782-822463-10005": "<CARD> <CARD>",
        "192.0.2.7 4111 1l11 1111 1111 12/27": "<IP> <CARD> 12/27",
        "in 2016 2017 2018 2019 2020 2021 2022": "in 2016 2017 2018 2019 2020 2021 2022",
    }
    results = find_pii(documents(spark, expected)).collect()
    assert {row.text: row.redacted for row in results} == expected


def test_job_matches_reference_regexes_and_adds_adjacent_cards(spark, medium_dir):
    def serialize_spans(spans):
        sorted_spans = sorted(spans, key=lambda span: (KINDS.index(span[0]), span))
        return ",".join(":".join(map(str, span)) for span in sorted_spans)

    expected = {}
    for row in read_table_rows(medium_dir, "documents"):
        doc_id, spans = row["doc_id"], set(find_unobfuscated_pii(row["text"]))
        card_candidates = re.finditer(r"\b[0-9]{16}\b", row["text"])
        extra_spans = {
            ("card", *match.span())
            for match in card_candidates
            if find_unobfuscated_pii(match[0])
        } - spans
        counts = [sum(span[0] == kind for span in spans) for kind in KINDS]
        expected[doc_id] = (
            doc_id,
            *counts,
            digest(serialize_spans(spans)),
            serialize_spans(spans | extra_spans),
            len(extra_spans),
        )
    assert collect_by_id(jobs.personal_data(spark, medium_dir)) == expected
