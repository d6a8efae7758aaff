"""Vectorized pre-tokenization: split a batch of texts into words for byte-level BPE."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martwright.llm.arrays import Alphabet, binary_array, code_points, flatten_bytes

# Pre-tokenization pattern shared by the byte-level vocabularies. Each match is one word.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SECTION_BYTES = 2**18

# A word boundary depends on fewer than this many bytes of context on either side.
_CONTEXT_BYTES = 32
_CONTRACTION_SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Control characters that Python treats as whitespace but Unicode does not.
_SEPARATORS = "\x1c\x1d\x1e\x1f"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts as a flat binary array, and each text's offsets into it."""
    data, offsets = flatten_bytes(texts)
    starts = np.flatnonzero(word_starts(data, offsets))
    return binary_array(data, np.append(starts, len(data))), np.searchsorted(
        starts, offsets
    )


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 bytes at which a `SPLIT_PATTERN` match starts."""
    mask = np.empty(len(data), bool)
    for start in range(0, len(data), SECTION_BYTES):
        stop = start + SECTION_BYTES
        window_start = _next_character(data, max(start - _CONTEXT_BYTES, 0))
        window_stop = _next_character(data, min(stop + _CONTEXT_BYTES, len(data)))
        window_mask = _starts_in_section(
            data[window_start:window_stop],
            np.clip(offsets, window_start, window_stop) - window_start,
        )
        mask[start:stop] = window_mask[start - window_start : stop - window_start]
    return mask


def _next_character(data: np.ndarray, offset: int) -> int:
    while offset < len(data) and data[offset] & 0xC0 == 0x80:
        offset += 1
    return offset


def _starts_in_section(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that start a word in one section.

    A word is a run of one character class, with two exceptions. The last character of a whitespace
    run is split off, and joins the next word if it is a space. An apostrophe that starts a word is
    merged with a following English contraction suffix.
    """
    char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
    points = code_points(data.tobytes().decode() + "\0" * 3)
    is_text_start = np.zeros(len(points), bool)
    is_text_start[np.searchsorted(char_offsets, offsets)] = True
    classes = Alphabet(points).map(_class_of, np.uint8)
    is_word_start = is_text_start.copy()
    is_word_start[1:] |= classes[1:] != classes[:-1]
    is_last_space = (classes[:-1] == _SPACE) & is_word_start[1:] & ~is_text_start[1:]
    is_word_start[:-1] |= is_last_space
    is_word_start[1:] &= ~(is_last_space & (points[:-1] == ord(" ")))
    apostrophes = np.flatnonzero(is_word_start & (points == ord("'")))
    for suffix in _CONTRACTION_SUFFIXES:
        matches = apostrophes
        for distance, letter in enumerate(suffix, 1):
            matches = matches[
                (points[matches + distance] == ord(letter))
                & ~is_text_start[matches + distance]
            ]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    mask = np.zeros(len(data), bool)
    mask[char_offsets] = is_word_start[: len(char_offsets)]
    return mask


def _class_of(character: str) -> int:
    """Classify a character as whitespace, letter, number or other.

    Falls back to Arrow, which, like the tokenizers, supports a newer Unicode version than Python.
    """
    if character.isspace() and character not in _SEPARATORS:
        return _SPACE
    if character.isprintable():
        return (
            _LETTER
            if character.isalpha()
            else _NUMBER if character.isnumeric() else _OTHER
        )
    if pc.utf8_is_alpha(character).as_py():
        return _LETTER
    return _NUMBER if pc.utf8_is_numeric(character).as_py() else _OTHER
