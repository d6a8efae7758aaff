"""Fuzzy matching of words against a lexicon (based on Schulz and Mihov, IJDAR 2002)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

from martwright.llm.arrays import Alphabet
from martwright.llm.words import Words

# A term ending in this character is a stem and matches any suffix.
OPEN_END = "-"
# Leetspeak pairs: a digit or symbol followed by the letter it replaces.
LEET_SUBSTITUTIONS = ("0o", "1i", "1l", "3e", "4a", "5s", "7t", "@a", "$s", "!i")

_ROOT, _DEAD, _START, _OTHER_LETTER = 0, 0, 1, 0
# Each edit adds 2 to the cost, leaving the lowest bit to flag a stylised word.
_EDIT, _STYLISED = 2, 1


class _State(NamedTuple):
    """Active (node, cost) pairs and pending transpositions as (expected letter, node, cost)."""

    nodes: frozenset[tuple[int, int]]
    swaps: frozenset[tuple[int, int, int]]


class LexiconAutomaton:
    """The intersection of a Levenshtein automaton with the trie of a lexicon.

    An edit is an insertion, deletion, substitution or adjacent transposition. A stylised word
    repeats letters or uses `LEET_SUBSTITUTIONS`; any number of these counts as one additional edit.

    A state is the set of trie nodes reachable from the input so far, each with its minimum cost.
    States and transitions are built lazily and cached, after which each letter takes one table
    lookup regardless of lexicon size.
    """

    def __init__(self, terms: Sequence[str], max_edits: Sequence[int]) -> None:
        alphabet = sorted(set("".join([*terms, *LEET_SUBSTITUTIONS])))
        self._letters = {letter: i for i, letter in enumerate(alphabet, 1)}
        self._stand_ins = [
            (self._letters[leet], self._letters[char])
            for leet, char in LEET_SUBSTITUTIONS
        ]
        self._children: list[dict[int, int]] = [{}]
        self._budget = [_EDIT * max(max_edits, default=0)]
        self._last_letter: list[int | None] = [None]
        self._term_at: dict[int, tuple[int, int]] = {}
        self._open_end_of: dict[int, int] = {}
        for term_id, (term, edit_limit) in enumerate(
            zip(terms, max_edits, strict=True)
        ):
            self._term_at[self._insert(term, edit_limit)] = (term_id, edit_limit)
        self._states: list[_State] = []
        self._numbers: dict[_State, int] = {}
        self._next = np.full((2, len(self._letters) + 1), -1, np.int32)
        self._accepts = np.full((2, 2), -1, np.int32)
        self._state([])
        self._state([(_ROOT, 0)])

    def match(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the index, nearest term and distance of each word within a term's edit limit.

        Ties are broken by lexicon order. Words consisting only of digits must match exactly.
        """
        letters = Alphabet(words.lower).map(
            lambda c: self._letters.get(c, _OTHER_LETTER), np.int32
        )
        final_states = np.full(len(words.starts), _DEAD, np.int32)
        active = np.arange(len(final_states))
        positions = words.starts
        states = np.full(len(final_states), _START, np.int32)
        while len(active):
            final_states[active] = states = self._advance(states, letters[positions])
            pending = np.flatnonzero((states != _DEAD) & words.inside[positions + 1])
            active = active[pending]
            positions = positions[pending] + 1
            states = states[pending]
        matched = np.flatnonzero(self._accepts[final_states, 0] >= 0)
        is_number = np.array(
            [spelling.isdigit() for spelling in words.spellings(matched)], bool
        )
        matched = matched[~is_number | (self._accepts[final_states[matched], 0] == 0)]
        distances, terms = self._accepts[final_states[matched]].T
        return matched, terms, distances

    def _insert(self, term: str, max_edits: int) -> int:
        node = _ROOT
        for letter in term:
            parent = node
            node = self._children[parent].setdefault(
                self._letters[letter], len(self._children)
            )
            if letter == OPEN_END:
                self._open_end_of[parent] = self._open_end_of[node] = node
            if node == len(self._children):
                self._children.append({})
                self._budget.append(0)
                self._last_letter.append(self._letters[letter])
            self._budget[node] = max(self._budget[node], _EDIT * max_edits)
        return node

    def _advance(self, states: np.ndarray, letters: np.ndarray) -> np.ndarray:
        next_states = self._next[states, letters]
        uncached = np.flatnonzero(next_states < 0)
        for state, letter in set(
            zip(states[uncached].tolist(), letters[uncached].tolist())
        ):
            target = self._step(state, letter)
            self._next[state, letter] = target
        next_states[uncached] = self._next[states[uncached], letters[uncached]]
        return next_states

    def _step(self, state: int, letter: int) -> int:
        """Compute the next state, trying the letter as an exact match, stylised match or edit."""
        nodes, pending = self._states[state]
        decoded = [char for leet, char in self._stand_ins if leet == letter]
        targets = [
            (node, cost) for expected, node, cost in pending if expected == letter
        ]
        swaps = []
        for node, cost in nodes:
            children, new_cost = self._children[node], cost + _EDIT
            if letter in children:
                targets.append((children[letter], cost))
            if node in self._open_end_of:
                targets.append((self._open_end_of[node], cost))
            if letter == self._last_letter[node]:
                targets.append((node, cost | _STYLISED))
            targets += [
                (children[char], cost | _STYLISED)
                for char in decoded
                if char in children
            ]
            if new_cost <= self._budget[node]:
                targets += [(target, new_cost) for target in (node, *children.values())]
                ends = (
                    (expected, self._children[child].get(letter))
                    for expected, child in children.items()
                )
                swaps += [
                    (expected, end, new_cost)
                    for expected, end in ends
                    if end is not None
                ]
        return self._state(targets, swaps)

    def _state(
        self, targets: list[tuple[int, int]], swaps: Iterable[tuple] = ()
    ) -> int:
        """Get or create the state for the epsilon closure of `targets` and return its id."""
        min_costs: dict[int, int] = {}
        while targets:
            node, cost = targets.pop()
            if cost < min_costs.get(node, self._budget[node] + 1):
                min_costs[node] = cost
                if node in self._open_end_of:
                    targets.append((self._open_end_of[node], cost))
                if cost + _EDIT <= self._budget[node]:
                    targets += [
                        (child, cost + _EDIT) for child in self._children[node].values()
                    ]
        state = _State(frozenset(min_costs.items()), frozenset(swaps))
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._add(state)
        return state_id

    def _add(self, state: _State) -> None:
        if len(self._states) == len(self._next):
            self._next = np.vstack([self._next, np.full_like(self._next, -1)])
            self._accepts = np.vstack([self._accepts, np.full_like(self._accepts, -1)])
        distances = [(node, sum(divmod(cost, _EDIT))) for node, cost in state.nodes]
        terminals = [
            (edits, *self._term_at[node])
            for node, edits in distances
            if node in self._term_at
        ]
        accepted = [
            (edits, term_id) for edits, term_id, limit in terminals if edits <= limit
        ]
        self._accepts[len(self._states)] = min(accepted, default=-1)
        self._states.append(state)
