"""Normalize texts into templates by replacing numbers, names and units with typed placeholders.

Each text is tokenized by word and again by phrase. A phrase groups the words of one placeholder,
such as `Mary Jane`, `twenty-five` or `3 km`, so that values with different word counts still match.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from martwright.llm.arrays import (
    Alphabet,
    PrefixHashes,
    lengths_to_offsets,
    hash_ranges,
)
from martwright.llm.words import Section, Words, split_into_sections

MIN_LITERALS = 3
WINDOWS_AT_ONCE = 2**16

LITERAL, NUMBER, UNIT, NAME = range(4)

# English vocabulary for the number and unit placeholders.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
UNIT_WORDS = """
    mm cm m km inch inches foot feet yard yards mile miles meter meters metre metres
    centimeter centimeters kilometer kilometers kilometre kilometres mph kph
    mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons
    ml l liter liters litre litres gallon gallons cup cups pint pints
    second seconds minute minutes hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros yen percent degree degrees celsius fahrenheit
""".split()


@dataclass(frozen=True, eq=False)
class TokenizedBatch:
    """Tokens for a batch of texts: phrases if `by_phrase` is set, otherwise words.

    Each token has a hash in `values`, a type in `kinds` and the index of its first word in `places`,
    whose last entry is the total word count. The tokens of text `i` start at `offsets[i]`.
    """

    values: np.ndarray
    kinds: np.ndarray
    places: np.ndarray
    offsets: np.ndarray
    by_phrase: bool

    def windows(self, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield starts and hashes of verbatim and template windows, which may cross text boundaries.

        A template that is mostly placeholders, like a row of numbers, would match any text with
        the same structure, so such windows are only hashed verbatim.
        """
        for chunk_start in range(0, len(self.values) - width + 1, WINDOWS_AT_ONCE):
            chunk = slice(chunk_start, chunk_start + WINDOWS_AT_ONCE + width - 1)
            values = self.values[chunk]
            kinds = self.kinds[chunk]
            if not self.by_phrase:
                verbatim = PrefixHashes(values).windows(width)
                yield chunk_start + np.arange(len(verbatim)), verbatim.view(np.int64)
            literal_cumsum = lengths_to_offsets(kinds == LITERAL)
            num_literals = literal_cumsum[width:] - literal_cumsum[:-width]
            starts = np.flatnonzero(
                (num_literals < width) & (num_literals >= max(width / 3, MIN_LITERALS))
            )
            template = PrefixHashes(
                np.where(kinds == LITERAL, values, kinds.astype(np.uint64))
            )
            yield chunk_start + starts, template.of(starts, starts + width).view(
                np.int64
            )

    def rows_of(self, starts: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each token position."""
        return np.searchsorted(self.offsets, starts, side="right") - 1


def tokenize_words_and_phrases(texts: Sequence[str]) -> Iterator[TokenizedBatch]:
    """Yield the texts tokenized by word, then by phrase."""
    hashes, kinds, continues_phrase, offsets = _classify_words(texts)
    yield TokenizedBatch(
        hashes, kinds, np.arange(len(kinds) + 1), offsets, by_phrase=False
    )
    bounds = np.flatnonzero(np.append(~continues_phrase, True))
    phrase_hashes = hash_ranges(hashes, bounds[:-1], bounds[1:])
    phrase_kinds = kinds[bounds[:-1]]
    yield TokenizedBatch(
        phrase_hashes,
        phrase_kinds,
        bounds,
        np.searchsorted(bounds, offsets),
        by_phrase=True,
    )


def _classify_words(texts: Sequence[str]) -> tuple:
    """Return each word's hash, type and phrase continuation flag, plus the text offsets.

    A phrase continues across a single space or hyphen to a word of the same type or a number's unit.
    """
    *columns, offsets = zip(*map(_tokenize_section, split_into_sections(texts)))
    hashes, kinds, starts, stops, continues_phrase = map(np.concatenate, columns)
    compatible = (kinds[1:] == kinds[:-1]) | (
        (kinds[:-1] == NUMBER) & (kinds[1:] == UNIT)
    )
    continues_phrase[1:] &= (
        compatible & (kinds[1:] != LITERAL) & (starts[1:] == stops[:-1] + 1)
    )
    continues_phrase[:1] = False
    return hashes, kinds, continues_phrase, sum(offsets)


def _tokenize_section(section: Section) -> tuple:
    """Tokenize a section and classify its words, treating any title-case word as a name.

    This includes the first word of a sentence, which is harmless: the same word becomes the same
    placeholder on both sides of a match.
    """
    words = Words(section, joiners=".,:/", joins=str.isdigit)
    hashes = words.hashes()
    vocab = Words(Section.whole(NUMBER_WORDS + UNIT_WORDS))
    vocab_indices = pd.Index(vocab.hashes()).get_indexer(hashes)
    prev_chars, first_chars, second_chars = (
        Alphabet(words.points[words.starts + i]) for i in (-1, 0, 1)
    )
    kinds = np.zeros(len(vocab_indices), np.int8)
    kinds[first_chars.map(str.isupper, bool) & second_chars.map(str.islower, bool)] = (
        NAME
    )
    kinds[first_chars.map(str.isdigit, bool) | (vocab_indices >= 0)] = NUMBER
    kinds[vocab_indices >= len(NUMBER_WORDS)] = UNIT
    bounds = section.start + np.array([words.starts, words.stops], np.int32)
    return (
        hashes,
        kinds,
        *bounds,
        prev_chars.map(" -".__contains__, bool),
        words.offsets,
    )
