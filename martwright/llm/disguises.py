"""Transducers that deobfuscate identifiers and track offsets back to the source text."""

from __future__ import annotations

import re
import unicodedata
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np

# Homoglyphs (Cyrillic and Greek letters, dashes and dots) mapped to their ASCII equivalents.
LOOKALIKES = {
    "аеорсухіјѕԁһ": "aeopcyxijsdh",
    "АВЕКМНОРСТХІЈЅ": "ABEKMHOPCTXIJS",
    "αικνορυ": "aikvopu",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",
    "‐‑‒–−": "-----",
    "。·": "..",
}
# The digits from 0 to 9 in English, German, French and Spanish.
DIGIT_WORDS = (
    "zero|oh|null|zéro|cero",
    "one|eins|un|uno",
    "two|zwei|zwo|deux|dos",
    "three|drei|trois|tres",
    "four|vier|quatre|cuatro",
    "five|fünf|cinq|cinco",
    "six|sechs|seis",
    "seven|sieben|sept|siete",
    "eight|acht|huit|ocho",
    "nine|neun|neuf|nueve",
)
AT_WORDS = "at|arobase|arroba"
DOT_WORDS = "dot|punkt|point|punto"

_ANY_DIGIT_WORD = "|".join(DIGIT_WORDS)
_LAST_LETTER_PLANE = 0x1FFFF


@dataclass(frozen=True, eq=False)
class TransducerResult:
    """A transducer's output, with a row of (output start, stop, input start, stop) per edit."""

    text: str
    edits: np.ndarray

    def source_span(self, start: int, stop: int) -> tuple[int, int]:
        """Return the input span that produced `text[start:stop]`."""
        return self._source_of(start)[0], self._source_of(stop - 1)[1]

    def _source_of(self, pos: int) -> tuple[int, int]:
        index = bisect_right(self.edits[:, 0], pos)
        _, stop, source_start, source_stop = (
            self.edits[index - 1].tolist() if index else [0] * 4
        )
        if pos < stop:
            return source_start, source_stop
        return source_stop + pos - stop, source_stop + pos - stop + 1


@dataclass(frozen=True)
class Transducer:
    """Replaces each match of `pattern` with the result of `output`, from left to right.

    A replacement of the same length preserves character offsets, so no edit is recorded for it.
    """

    pattern: re.Pattern
    output: Callable[[re.Match], str]

    def apply(self, text: str) -> TransducerResult:
        """Rewrite the text and record the edits that shift offsets."""
        edits, shift = array("i"), 0

        def replace_match(match: re.Match) -> str:
            nonlocal shift
            output, start = self.output(match), match.start() + shift
            if len(output) != len(match[0]):
                edits.extend((start, start + len(output), *match.span()))
                shift += len(output) - len(match[0])
            return output

        rewritten = self.pattern.sub(replace_match, text)
        return TransducerResult(rewritten, np.asarray(edits).reshape(-1, 4))


class Deobfuscator:
    """A transducer cascade for homoglyphs, lookalike digits, digit words, `at` and `dot`.

    No transducer matches across a newline. `cue` is an RE2 prefilter that matches every text in
    which the cascade could reveal an identifier.
    """

    def __init__(self) -> None:
        glyphs = _build_homoglyph_map()
        visible = _build_char_class(glyph for glyph, target in glyphs.items() if target)
        invisible = _build_char_class(
            glyph for glyph, target in glyphs.items() if not target
        )
        table = str.maketrans(glyphs)
        self._cascade = [
            Transducer(
                re.compile(f"{visible}+|{invisible}+"), lambda m: m[0].translate(table)
            ),
            _build_lookalike_digit_transducer(),
            _build_digit_word_transducer(),
            _build_symbol_word_transducer(),
        ]
        word = rf"\b({_ANY_DIGIT_WORD})\b"
        spelled_number = rf"{word}\W+({word}|[0-9])|[0-9]\W+{word}|plus [0-9]"
        spelled_symbol = rf"[\[({{<_] ?({AT_WORDS}) ?[\])}}>_]|[\[({{<_ ]({DOT_WORDS}|\.) ?[\])}}>_ ]"
        self.cue = rf"{_build_char_class(glyphs)}|[0-9][OoIl]+[0-9]|(?i:{spelled_number}|{spelled_symbol})"

    def normalise(self, text: str) -> list[TransducerResult]:
        """Return the steps that changed the text, in order. The last has the deobfuscated text."""
        steps = []
        for transducer in self._cascade:
            step = transducer.apply(text)
            if step.text != text:
                steps.append(step)
                text = step.text
        return steps


def _build_homoglyph_map() -> dict[str, str]:
    """Map homoglyphs, Unicode digits and compatibility forms to ASCII; drop format characters."""
    glyphs = {}
    for char in map(chr, range(0x80, _LAST_LETTER_PLANE)):
        category = unicodedata.category(char)
        normalised = unicodedata.normalize("NFKC", char)
        if category == "Cf":
            glyphs[char] = ""
        elif category == "Nd":
            glyphs[char] = str(unicodedata.digit(char))
        elif len(normalised) == 1 and normalised.isascii():
            glyphs[char] = normalised
    for homoglyphs, normalised in LOOKALIKES.items():
        glyphs.update(zip(homoglyphs, normalised, strict=True))
    return glyphs


def _build_char_class(characters: Iterable[str]) -> str:
    """Build a regex character class, merging consecutive code points into ranges."""
    code_points = set(map(ord, characters))
    starts = sorted(code for code in code_points if code - 1 not in code_points)
    ends = sorted(code for code in code_points if code + 1 not in code_points)
    ranges = "".join(f"{chr(start)}-{chr(end)}" for start, end in zip(starts, ends))
    return f"[{ranges}]"


def _build_lookalike_digit_transducer() -> Transducer:
    digit_table = str.maketrans("OoIl", "0011")
    between_digits = re.compile("(?<=[0-9])[OoIl]{1,3}(?=[0-9])")
    return Transducer(between_digits, lambda match: match[0].translate(digit_table))


def _build_digit_word_transducer() -> Transducer:
    """Build a transducer that converts digit words to digits and drops separators between them."""
    groups = "|".join(f"({spellings})" for spellings in DIGIT_WORDS)
    pattern = rf"\b(?:{groups})\b(?:[ ,-]{{1,2}}(?=(?:{_ANY_DIGIT_WORD})\b))?"
    return Transducer(
        re.compile(pattern, re.IGNORECASE), lambda match: str(match.lastindex - 1)
    )


def _build_symbol_word_transducer() -> Transducer:
    """Build a transducer that restores obfuscated `@`, `.` and `+` symbols.

    A bare `at` is treated as an ordinary word unless the following domain has an obfuscated dot.
    """

    def wrap_in_brackets(words: str) -> str:
        return rf" ?[\[({{<_] ?(?:{words}) ?[\])}}>_] ?"

    dot = "|".join([wrap_in_brackets(rf"{DOT_WORDS}|\."), rf" (?:{DOT_WORDS}|\.) "])
    bare_at = rf" (?:{AT_WORDS}) (?=[\w.-]{{1,63}}(?:{dot})\w)"
    at = "|".join([wrap_in_brackets(f"{AT_WORDS}|@"), " @ ", bare_at])
    pattern = re.compile(
        rf"(?<=\w)(?:({at})|({dot}))(?=\w)|(\bplus )(?=[0-9])", re.IGNORECASE
    )
    return Transducer(pattern, lambda match: "@.+"[match.lastindex - 1])
