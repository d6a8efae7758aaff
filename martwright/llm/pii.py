"""Find and redact e-mail addresses, IP addresses, card numbers and phone numbers.

Each text is searched twice: as is, and after transducers have normalised homoglyphs, spelled-out
digits and `at` and `dot` obfuscations. Matches from the second search are mapped back to their
original offsets through the transducers' edits. This runs in a single pass with no shuffle.

Identifiers never span a line feed, so Arrow prefilters lines and Python scans only the candidates.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from martwright.llm.arrays import (
    code_points,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from martwright.llm.disguises import Deobfuscator
from martwright.llm.tasks import annotate, sanitized_text, repartition_if_small

_LOCAL_PART = "[A-Za-z0-9._%+-]"
# Trailing groups use possessive quantifiers to avoid storing backtracking state for each repeat.
PATTERNS = {
    "email": rf"{_LOCAL_PART}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)

# Every valid match of `PATTERNS` contains one of these alternatives.
_PREFILTER_PATTERN = r"@|[0-9](\.[0-9]+){3}|[0-9]([ -]?[0-9]){12}|\+[0-9]"
# A match that fails at the start of a run of these characters also fails inside it. Skipping
# those retries keeps the search linear on very long words and numbers.
_START_BOUNDARIES = {"email": f"(?<!{_LOCAL_PART})", "ip": "(?<![0-9])"}
# Major-network card numbers in standard digit grouping, which separates them from adjacent numbers.
_FORMATTED_CARD_PATTERN = re.compile(
    r"[3-6](?<![\w.-][3-6])"
    r"(?=([0-9]{3}([ -]?)(?:[0-9]{4}\2[0-9]{4}\2[0-9]{4}|[0-9]{6}\2[0-9]{5}))(?![\w-]))"
)
_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
_SPANS_FIELD = (
    "pii_spans array<struct<kind: string, start: int, end: int, disguised: boolean>>"
)


class Span(NamedTuple):
    """An identifier at `text[start:end]`, with offsets in code points."""

    kind: str
    start: int
    end: int
    disguised: bool = False

    def shifted(self, offset: int) -> Span:
        """Return a copy of the span shifted right by `offset` characters."""
        return self._replace(start=self.start + offset, end=self.end + offset)


def find_pii(docs: DataFrame) -> DataFrame:
    """Add `pii_spans` and `redacted` columns derived from `text`.

    Spans are sorted by kind, in `KINDS` order, then by position. Those marked `disguised` were
    found only after deobfuscation, or within a longer run of numbers. The rest are the leftmost
    non-overlapping matches of `PATTERNS` that pass validation. In `redacted`, each span is replaced
    by a tag like `<EMAIL>`.

    A null text has no spans and stays null. Duplicate rows are preserved, and existing columns with
    the output names are overwritten.
    """
    deobfuscator = Deobfuscator()

    def scan_batch(texts: pa.Array) -> tuple:
        spans = [[]] * len(texts)
        redacted = [None] * len(texts)
        for row, row_spans in find_spans_by_row(texts, deobfuscator).items():
            spans[row], redacted[row] = row_spans, redact(texts[row].as_py(), row_spans)
        return spans, redacted

    annotated = annotate(
        repartition_if_small(docs),
        scan_batch,
        [sanitized_text()],
        f"{_SPANS_FIELD}, redacted string",
    )
    return annotated.withColumn("redacted", coalesce("redacted", "text"))


def find_spans_by_row(
    texts: pa.Array, deobfuscator: Deobfuscator
) -> dict[int, list[Span]]:
    """Return `find_spans` results keyed by row index, omitting texts with no identifiers."""
    spans_by_row = defaultdict(list)
    for row, start, line in _find_matching_lines(
        texts, f"{_PREFILTER_PATTERN}|{deobfuscator.cue}"
    ):
        for span in find_spans(line, deobfuscator):
            spans_by_row[row].append(span.shifted(start))
    return {row: _sort_by_kind(spans) for row, spans in spans_by_row.items()}


def find_spans(text: str, deobfuscator: Deobfuscator) -> list[Span]:
    """Return the spans of plain and obfuscated identifiers in a text."""
    spans = set(_find_identifiers(text))
    steps = deobfuscator.normalise(text)
    normalised, matches = (
        (steps[-1].text, set(_find_identifiers(steps[-1].text)))
        if steps
        else (text, spans)
    )
    for kind, start, end, _ in matches | _find_adjacent_identifiers(
        normalised, matches
    ):
        for step in reversed(steps):
            start, end = step.source_span(start, end)
        if Span(kind, start, end) not in spans:
            spans.add(Span(kind, start, end, disguised=True))
    return _sort_by_kind(spans)


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a tag for its kind. Overlapping spans merge under the first tag."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _find_matching_lines(
    texts: pa.Array, pattern: str
) -> Iterator[tuple[int, int, str]]:
    """Yield the row index, start offset and content of each line matching an RE2 pattern."""
    lines, offsets = flatten_lists(pc.split_pattern(texts, "\n"))
    rows = offsets_to_row_indices(offsets)
    starts = lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    for line_index in np.flatnonzero(pc.match_substring_regex(lines, pattern)):
        row = int(rows[line_index])
        yield row, int(starts[line_index] - starts[offsets[row]]), lines[
            line_index
        ].as_py()


def _sort_by_kind(spans: Iterable[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: (KINDS.index(span.kind), span))


def _find_identifiers(text: str) -> Iterator[Span]:
    for kind, pattern in PATTERNS.items():
        regex = re.compile(pattern)
        boundary_regex = re.compile(_START_BOUNDARIES.get(kind, "") + pattern)
        cursor = 0
        while match := regex.match(text, cursor) or boundary_regex.search(text, cursor):
            if _is_valid(kind, match[0]):
                yield Span(kind, *match.span())
            cursor = match.end()


def _find_adjacent_identifiers(text: str, known_spans: set[Span]) -> set[Span]:
    """Find identifiers missed only because the match extends into another or an expiry date."""
    candidates = (
        Span("card", match.start(), match.end(1))
        for match in _FORMATTED_CARD_PATTERN.finditer(text)
    )
    cards = {
        span for span in candidates if _is_valid("card", text[span.start : span.end])
    }
    if not known_spans and not cards:
        return set()
    masked = code_points(text).copy()
    for span in known_spans | cards:
        masked[span.start : span.end] = 0
    return cards.union(_find_identifiers(masked.tobytes().decode("utf-32-le")))


def _is_valid(kind: str, value: str) -> bool:
    if kind == "ip":
        octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
        return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    if kind == "email":
        return True
    num_digits = sum(map(value.count, string.digits))
    return (
        9 <= num_digits <= 15
        if kind == "phone"
        else 13 <= num_digits <= 19 and _passes_luhn(value)
    )


def _passes_luhn(number: str) -> bool:
    digits = [int(character) for character in reversed(number) if character.isdigit()]
    return (
        sum(digits[::2]) + sum(_DOUBLED_DIGITS[digit] for digit in digits[1::2])
    ) % 10 == 0
