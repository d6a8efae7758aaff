"""Lexicon-based toxicity scoring with fuzzy matching and context weighting.

Each word is matched using a Levenshtein automaton over the lexicon's trie. A match is down-weighted
if the surrounding text quotes or discusses the word, and up-weighted if it addresses someone.
Scoring runs in one pass without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from martwright.llm.arrays import offsets_to_row_indices
from martwright.llm.context import context_weight
from martwright.llm.lexicon import MAX_WEIGHT, Lexicon, tokenize_with_masks
from martwright.llm.tasks import annotate, sanitized_text, repartition_if_small

_SCORE_FIELDS = "score double, n_matches int, n_quoted int, terms array<string>"


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add `score` (0 to 1), `n_matches`, `n_quoted` and the matched `terms` for the `text` column.

    The score is the probability that at least one matched word is abusive, using each word's most
    severe context. Words that also have benign uses are down-weighted in longer texts. Null or
    empty text scores 0. Rows are scored independently, so duplicates are preserved. Existing
    columns with the output names are overwritten.
    """
    automaton = lexicon.automaton()

    def score_batch(texts: pa.Array) -> Iterable:
        accumulators = [_MatchAccumulator() for _ in range(len(texts))]
        relative_lengths = pc.utf8_length(texts).to_numpy() / lexicon.usual_length
        for words in tokenize_with_masks(texts):
            word_indices, term_ids, distances = automaton.match(words)
            rows = offsets_to_row_indices(words.offsets)[word_indices]
            spellings = words.spellings(word_indices)
            terms = (lexicon.terms[term_id] for term_id in term_ids)
            for word_index, row, spelling, term, edits in zip(
                word_indices, rows, spellings, terms, distances
            ):
                if not edits or spelling not in lexicon.harmless:
                    context = context_weight(*words.in_text(word_index))
                    length_factor = term.force(relative_lengths[row])
                    accumulators[row].add(
                        spelling,
                        _Match(context, edits, term.weights[edits], length_factor),
                    )
        return zip(*(acc.summary(lexicon.company) for acc in accumulators))

    return annotate(
        repartition_if_small(docs), score_batch, [sanitized_text()], _SCORE_FIELDS
    )


class _Match(NamedTuple):
    context: float
    edits: int
    weight: float
    force: float

    def chance(self) -> float:
        return min(self.weight * self.force * self.context, MAX_WEIGHT)

    def is_outright(self) -> bool:
        return not self.edits and self.context >= 1


@dataclass
class _MatchAccumulator:
    """Aggregates the matches in one text, storing only the most severe match per spelling."""

    worst: dict[str, _Match] = field(default_factory=dict)
    matches: int = 0
    quoted: int = 0

    def add(self, spelling: str, match: _Match) -> None:
        self.worst[spelling] = max(match, self.worst.get(spelling, match))
        self.matches += 1
        self.quoted += match.context < 1

    def summary(self, cooccurrence_weight: float) -> tuple[float, int, int, list[str]]:
        """Return the values for `_SCORE_FIELDS`."""
        probabilities = [match.chance() for match in self.worst.values()]
        explicit_factors = sorted(
            match.force for match in self.worst.values() if match.is_outright()
        )
        probabilities += [
            cooccurrence_weight * min(factor, 1) for factor in explicit_factors[:-1]
        ]
        score = 1.0 - math.prod(1 - probability for probability in probabilities)
        return score, self.matches, self.quoted, sorted(self.worst)
