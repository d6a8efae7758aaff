"""Vectorized word tokenization for batches of texts, with long texts processed in sections."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd

from martwright.llm.arrays import Alphabet, code_points, lengths_to_offsets, hash_ranges

SECTION_CHARACTERS = 2**20

# Whitespace, plus the CJK full stop and comma for scripts written without spaces.
_WORD_SEPARATOR = re.compile(r"[\s。，]")


def is_letter(character: str) -> bool:
    """Return whether a character is a letter or a combining mark, such as an accent."""
    return unicodedata.category(character)[0] in "LM"


def is_letter_or_digit(character: str) -> bool:
    """Return whether a character can be part of a word or a number."""
    return unicodedata.category(character)[0] in "LMN"


@dataclass(frozen=True, eq=False)
class Section:
    """The slice `text[start:stop]` of a batch, starting and ending between words.

    `text` concatenates the batch's texts with a newline before and after each one. `borders` holds
    the positions of those newlines.
    """

    text: str
    borders: np.ndarray
    start: int
    stop: int

    @classmethod
    def whole(cls, texts: Sequence[str]) -> Section:
        """Build a single section from texts that are known to be short."""
        batch_text = "\n".join(["", *texts, ""])
        boundaries = lengths_to_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        return cls(batch_text, boundaries, 0, len(batch_text))


def split_into_sections(texts: Sequence[str]) -> Iterator[Section]:
    """Yield sections that cover each word exactly once, to bound memory use for very long texts.

    Only texts longer than `SECTION_CHARACTERS` are split, at positions independent of batching.
    """
    remaining = Section.whole(texts)
    for row in np.flatnonzero(np.diff(remaining.borders) > SECTION_CHARACTERS):
        position, end = remaining.borders[row : row + 2]
        while separator := _WORD_SEPARATOR.search(
            remaining.text, position + SECTION_CHARACTERS, end
        ):
            yield replace(remaining, stop=separator.end())
            remaining = replace(remaining, start=separator.start())
            position = separator.start()
    yield remaining


class Words:
    """The maximal runs of word characters in a section, with positions relative to its start.

    `points` holds the section's code points and `lower` their lowercase forms. Words `offsets[i]`
    to `offsets[i + 1]` belong to text `i` of the batch. A character in `joiners` continues a word
    if `joins` accepts the characters on both sides of it.
    """

    def __init__(
        self,
        section: Section,
        is_word_char: Callable[[str], bool] = is_letter_or_digit,
        joiners: str = "",
        joins: Callable[[str], bool] = is_letter_or_digit,
    ) -> None:
        self._section = section
        self.points = code_points(section.text[section.start : section.stop])
        alphabet = Alphabet(self.points)
        self.lower = alphabet.map(
            lambda character: ord(character.lower()[0]), np.uint32
        )
        self.inside = alphabet.map(is_word_char, bool)
        if joiners:
            is_joinable = alphabet.map(joins, bool)
            is_joiner = alphabet.map(joiners.__contains__, bool)
            self.inside[1:-1] |= is_joinable[:-2] & is_joiner[1:-1] & is_joinable[2:]
        boundaries = np.flatnonzero(self.inside[1:] != self.inside[:-1]) + 1
        self.starts = boundaries[::2]
        self.stops = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, section.borders - section.start)

    def in_text(self, word: int) -> tuple[str, int, int]:
        """Return the full batch text and the word's start and stop offsets within it."""
        base_offset = self._section.start
        return (
            self._section.text,
            base_offset + self.starts[word],
            base_offset + self.stops[word],
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each lowercased word."""
        return hash_ranges(self.lower, self.starts, self.stops)

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of one occurrence of each distinct word, and the inverse indices."""
        inverse, unique_hashes = pd.factorize(self.hashes())
        unique_indices = np.empty(len(unique_hashes), np.int64)
        unique_indices[inverse] = np.arange(len(inverse))
        return unique_indices, inverse

    def spellings(self, indices: np.ndarray) -> list[str]:
        """Return the selected words as lowercase strings."""
        lower = self.lower.tobytes().decode("utf-32-le")
        spans = zip(self.starts[indices].tolist(), self.stops[indices].tolist())
        return [lower[start:stop] for start, stop in spans]
