"""A BPE vocabulary compiled into a deterministic transducer from bytes to token counts.

Two properties make BPE finite-state (Berglund and van der Merwe, NCMA 2023). First, dropping the
last token of an encoding gives the encoding of the remaining prefix. Second, a token sequence is a
valid encoding if and only if every adjacent pair re-encodes to the same two tokens. The state
therefore only needs to track partially matched candidate tokens and the token preceding each.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np

START_STATE = 0

_NO_TOKEN, _ROOT = -1, 0
_TABLE_BITS = 21
_TRANSITION_DTYPE = np.dtype([("key", "i4"), ("target", "i4"), ("count", "i4")])
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Bytes that map to themselves in a vocabulary file; the rest map to code points from U+0100 up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class Merges:
    """BPE merge rules and their token trie. Byte b has token id b; rule i produces id 256 + i."""

    def __init__(
        self, rules: Sequence[tuple[bytes, bytes]], special_tokens: Sequence[str] = ()
    ) -> None:
        self.special = list(special_tokens)
        self.parts: list[tuple[int, int] | None] = [None] * 256
        self.made_of: dict[tuple[int, int], int] = {}
        vocab = {bytes([byte]): byte for byte in range(256)}
        for left, right in rules:
            if left + right in vocab or left not in vocab or right not in vocab:
                raise ValueError(
                    f"{left + right!r} is not made once, from earlier tokens"
                )
            vocab[left + right] = self.made_of[vocab[left], vocab[right]] = len(
                self.parts
            )
            self.parts.append((vocab[left], vocab[right]))
        self.edges: dict[int, int] = {}
        self.token_at = [_NO_TOKEN]
        self.has_children = [True]
        reachable = set()
        for token_bytes, token in vocab.items():
            parts = self.parts[token]
            if (
                not parts
                or reachable.issuperset(parts)
                and self.stay_apart(*parts, until=token)
            ):
                reachable.add(token)
                self._insert(token_bytes, token)

    @classmethod
    def read(cls, path: str) -> Merges:
        """Load byte-level BPE merge rules from a JSON file in the tokenizers library's format."""
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        _validate_byte_level_bpe(config)
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE]
        to_latin_1 = dict(enumerate(non_printable, 0x100))

        def parse_rule(rule: str | list[str]) -> tuple[bytes, bytes]:
            parts = rule.split(" ") if isinstance(rule, str) else rule
            return tuple(part.translate(to_latin_1).encode("latin-1") for part in parts)

        return cls(
            list(map(parse_rule, config["model"]["merges"])),
            [token["content"] for token in config["added_tokens"]],
        )

    def stay_apart(self, left: int, right: int, until: float = float("inf")) -> bool:
        """Return True if no rule ranked before `until` merges across the boundary of two tokens.

        Undoes the tokens' own merges in reverse order, checking each pair at the boundary.
        """
        while self.made_of.get((left, right), until) >= until:
            if left < 256 and right < 256:
                return True
            if left > right:
                until, left = left, self.parts[left][1]
            else:
                until, right = right + 1, self.parts[right][0]
        return False

    def _insert(self, token_bytes: bytes, token: int) -> None:
        node = _ROOT
        for byte in token_bytes:
            self.has_children[node] = True
            node = self.edges.setdefault(node << 8 | byte, len(self.token_at))
            if node == len(self.token_at):
                self.token_at.append(_NO_TOKEN)
                self.has_children.append(False)
        self.token_at[node] = token


class CountingTransducer:
    """Consumes the bytes of a word, emitting the change in token count on each transition.

    A state is the most recent token, followed by a triple for each candidate token: its trie node,
    the preceding token, and the number of tokens it would replace. The full transducer would have
    billions of states, so transitions are compiled lazily on first use.
    """

    def __init__(self, merges: Merges) -> None:
        self._merges = merges
        self._states: list[tuple[int, ...]] = [(_NO_TOKEN,)]
        self._numbers = {self._states[START_STATE]: START_STATE}
        self._table = np.full(2**_TABLE_BITS, -1, _TRANSITION_DTYPE)

    def __len__(self) -> int:
        return len(self._states)

    def advance(
        self, states: np.ndarray, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one byte; return the next states and the emitted counts."""
        keys = states << 8 | data
        transitions = self._table.take(_hash_to_slots(keys))
        cache_misses = np.flatnonzero(transitions["key"] != keys)
        if len(cache_misses):
            new_keys, inverse = np.unique(keys[cache_misses], return_inverse=True)
            compiled = np.array(
                [self._compile(key) for key in new_keys.tolist()], _TRANSITION_DTYPE
            )
            self._table[_hash_to_slots(new_keys)] = compiled
            transitions[cache_misses] = compiled[inverse]
        return transitions["target"], transitions["count"]

    def _compile(self, key: int) -> tuple[int, int, int]:
        merges, byte = self._merges, key & 0xFF
        last_token, *candidates = self._states[key >> 8]
        candidates += (_ROOT, last_token, 0)
        last_token, count_delta, next_candidates = _NO_TOKEN, 0, []
        for node, prev_token, n_replaced in zip(
            candidates[::3], candidates[1::3], candidates[2::3]
        ):
            node = merges.edges.get(node << 8 | byte)
            if node is None:
                continue
            token = merges.token_at[node]
            may_be_last = last_token == _NO_TOKEN and token != _NO_TOKEN
            if may_be_last and (
                prev_token == _NO_TOKEN or merges.stay_apart(prev_token, token)
            ):
                last_token, count_delta = token, 1 - n_replaced
            if merges.has_children[node]:
                next_candidates += (node, prev_token, n_replaced)
        next_candidates[2::3] = [
            n_replaced + count_delta for n_replaced in next_candidates[2::3]
        ]
        state = (last_token, *next_candidates)
        target = self._numbers.setdefault(state, len(self._states))
        if target == len(self._states):
            self._states.append(state)
        return key, target, count_delta


def _hash_to_slots(keys: np.ndarray) -> np.ndarray:
    """Hash transition keys to cache slots. A transition evicted by a collision is recompiled."""
    return (keys.view(np.uint32) * _HASH_MULTIPLIER) >> np.uint32(32 - _TABLE_BITS)


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "only a byte-level BPE without normalisation or options can be compiled"
        )
