"""Language-agnostic lexicon of abusive words and stems, learned from labelled documents.

Training makes three passes over a bounded sample. The first selects candidate terms from word
counts. The second fits term weights by attributing each toxic text to the candidates it contains.
The third allowlists ordinary words that are fuzzy matches of the remaining terms.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    exp,
    greatest,
    struct,
    xxhash64,
)

from martwright.llm.arrays import (
    flatten_lists,
    list_array,
    offsets_to_row_indices,
    row_sums,
)
from martwright.llm.context import context_weight
from martwright.llm.levenshtein import OPEN_END, LexiconAutomaton
from martwright.llm.tasks import (
    flat_map,
    sanitized_text,
    repartition_if_small,
    workspace,
)
from martwright.llm.words import Words, split_into_sections

MAX_EXAMPLES = 40_000
MAX_TERMS = 5_000
MAX_HARMLESS_SPELLINGS = 100_000
# Maximum probability that a single word makes a text toxic, and the decay factor per edit.
MAX_WEIGHT, PER_EDIT = 0.99, 0.9
# Symbols used to mask a letter within a word.
MASK_CHARACTERS = "*@$!#%"

# Priors: the expected number of abusive words, and the possible probabilities that such a word
# makes a text toxic.
_EXPECTED_TERMS = 50
_TOXICITY_PROBABILITIES = (0.5, 0.75, MAX_WEIGHT)
_MIN_BELIEF, _MIN_WEIGHT = 0.1, 0.1
_EM_ITERATIONS = 60
_STEM_LENGTHS = (4, 5, 6)
# Minimum term lengths for matching at edit distances 1 and 2.
_EDIT_LENGTHS = (4, 9)


@dataclass(frozen=True)
class Term:
    """A lower-case word or `stem-`, with its toxicity probability at edit distance 0, 1, ...

    `innocent` is the fraction of texts containing the term that are clean.
    """

    word: str
    weights: tuple[float, ...]
    innocent: float = 0.0

    @classmethod
    def of(cls, word: str, weight: float = MAX_WEIGHT, innocent: float = 0.0) -> Term:
        """Create a term with a length-based edit limit. Lower weights decay faster per edit."""
        max_edits = sum(
            len(word.rstrip(OPEN_END)) >= length for length in _EDIT_LENGTHS
        )
        decay = PER_EDIT * weight**3
        weights = tuple(weight * decay**edits for edits in range(max_edits + 1))
        return cls(word.lower(), weights, innocent)

    def force(self, relative_length: float) -> float:
        """Return the weight multiplier for a text `relative_length` times the typical length.

        Benign uses grow in proportion to text length, so a term that has any is weaker evidence
        in a long text than in a short one.
        """
        return 1 / (1 + self.innocent * (relative_length - 1))


@dataclass(frozen=True)
class Lexicon:
    """Abusive terms, plus an allowlist of ordinary words that are fuzzy matches of them.

    `company` is the additional toxicity probability from each exact match after the first. Term
    weights are calibrated for a text of `usual_length` characters.
    """

    terms: Sequence[Term]
    harmless: frozenset[str] = frozenset()
    company: float = 0.0
    usual_length: float = 2_000.0

    def automaton(self) -> LexiconAutomaton:
        """Build a matcher for the terms and their misspellings."""
        words = [term.word for term in self.terms]
        return LexiconAutomaton(words, [len(term.weights) - 1 for term in self.terms])


def tokenize_with_masks(texts: pa.Array) -> Iterator[Words]:
    """Tokenize texts one section at a time, allowing `MASK_CHARACTERS` in place of letters."""
    return (
        Words(section, joiners=MASK_CHARACTERS)
        for section in split_into_sections(texts.to_pylist())
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Iterable[str] = (),
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> Lexicon:
    """Learn up to `max_terms` terms from at most `max_examples` labels, sampled by id hash.

    `docs` has `doc_id` and `text`; `labels` has `doc_id` and `toxic` (0 or 1). Null ids and labels
    are ignored, and a document with conflicting labels is treated as toxic. Without examples of
    both classes, the lexicon contains only the `known_terms`.
    """
    sampled_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    with workspace(docs.sparkSession) as save:
        examples = repartition_if_small(
            save(labelled.select("doc_id", sanitized_text().alias("text"), "toxic"))
        )
        texts = examples.drop("doc_id")
        occurrences = flat_map(
            texts, _count_word_occurrences, "word string, context long, clean long"
        )
        counts = occurrences.groupBy("word").agg(
            count_distinct("context").alias("toxic"), F.sum("clean").alias("clean")
        )
        candidates = _select_candidate_terms(
            save(counts.filter("toxic + clean > 1")), max_terms
        )
        fitted = (
            _fit_term_weights(candidates, _collect_term_matches(candidates, examples))
            if candidates
            else Lexicon([])
        )
        lexicon = replace(fitted, terms=[*map(Term.of, known_terms), *fitted.terms])
        return _suppress_false_positives(lexicon, examples.filter("NOT toxic"))


def _count_word_occurrences(texts: pa.Array, toxic: pa.Array) -> list[pa.Array]:
    """Return each word's clean text count and a hash of its neighbours in each toxic text.

    Toxic texts are counted by distinct context hash, so duplicates count once. A stem includes the
    occurrences of all its words. Each section of a very long text counts as a separate text.
    """
    occurrences = pa.concat_tables(
        _count_section_occurrences(words, toxic) for words in tokenize_with_masks(texts)
    )
    return [column.combine_chunks() for column in occurrences.columns]


def _count_section_occurrences(words: Words, toxic: pa.Array) -> pa.Table:
    unique_indices, word_ids = words.distinct()
    rows = offsets_to_row_indices(words.offsets)
    hashes = words.hashes().view(np.int64)
    context_hashes = np.zeros(len(rows), np.int64)
    same_text = rows[1:] == rows[:-1]
    context_hashes[1:] += hashes[:-1] * same_text
    context_hashes[:-1] += 3 * hashes[1:] * same_text
    _, first_indices = np.unique(
        rows * len(unique_indices) + word_ids, return_index=True
    )
    word_ids = word_ids[first_indices]
    lengths = (words.stops - words.starts)[first_indices]
    is_clean = ~toxic.to_numpy(zero_copy_only=False)[rows[first_indices]]
    spellings = pa.array(words.spellings(unique_indices), pa.string())
    shared_columns = {
        "context": pa.array(context_hashes[first_indices], mask=is_clean),
        "clean": 1 * is_clean,
    }
    tables = [pa.table({"word": spellings.take(word_ids), **shared_columns})]
    for length in _STEM_LENGTHS:
        prefixes = pc.utf8_slice_codeunits(spellings, 0, length)
        stems = pc.binary_join_element_wise(prefixes, OPEN_END, "")
        tables.append(
            pa.table({"word": stems.take(word_ids), **shared_columns}).filter(
                lengths >= length
            )
        )
    grouped = pa.concat_tables(tables).group_by(["word", "context"], use_threads=False)
    return grouped.aggregate([("clean", "sum")])


def _select_candidate_terms(counts: DataFrame, max_terms: int) -> dict[str, float]:
    """Map candidate words and stems to their probability of being abusive, highest first."""
    vocabulary_size, toxic_count, clean_count = counts.agg(
        count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    if not toxic_count or not clean_count:
        return {}
    base_rate = toxic_count / (toxic_count + clean_count)
    prior = min(_EXPECTED_TERMS / vocabulary_size, 0.05) / len(_TOXICITY_PROBABILITIES)

    def log_odds(probability: float) -> Column:
        log_ratio = math.log(1 + probability * (1 - base_rate) / base_rate)
        return (
            math.log(prior)
            + col("toxic") * log_ratio
            + col("clean") * math.log(1 - probability)
        )

    max_log_odds = greatest(*map(log_odds, _TOXICITY_PROBABILITIES))
    posterior = 1 / (1 + exp(-max_log_odds))
    specificity_order = [col("word").endswith(OPEN_END), -F.length("word"), "word"]
    ranked = counts.filter(posterior >= _MIN_BELIEF).orderBy(
        max_log_odds.desc(), *specificity_order
    )
    return dict(ranked.select("word", posterior).take(max_terms))


def _collect_term_matches(
    candidates: dict[str, float], examples: DataFrame
) -> pa.Table:
    """Collect each example's `length`, unquoted matching `terms` and `toxic` label.

    Rows are deduplicated by id, keeping the longest, so at most one is collected per label.
    """
    automaton = LexiconAutomaton(list(candidates), [0] * len(candidates))

    def find_unquoted_matches(words: Words) -> tuple:
        matched, terms, _ = automaton.match(words)
        is_unquoted = np.array(
            [context_weight(*words.in_text(word)) >= 1 for word in matched], bool
        )
        matched, terms = matched[is_unquoted], terms[is_unquoted]
        return (
            offsets_to_row_indices(words.offsets)[matched],
            words.hashes()[matched].view(np.int64),
            terms,
        )

    def match_batch(ids: pa.Array, texts: pa.Array, toxic: pa.Array) -> tuple:
        word_matches = np.hstack(
            [find_unquoted_matches(words) for words in tokenize_with_masks(texts)]
        )
        rows, _, terms = np.unique(word_matches, axis=1)
        terms = list_array(terms, np.searchsorted(rows, np.arange(len(texts) + 1)))
        return ids, pc.utf8_length(texts), terms, toxic

    matches = flat_map(
        examples, match_batch, "id string, length int, terms array<int>, toxic boolean"
    )
    longest = F.max(struct("length", "terms", "toxic")).alias("longest")
    return matches.groupBy("id").agg(longest).select("longest.*").toArrow()


def _fit_term_weights(candidates: dict[str, float], matches: pa.Table) -> Lexicon:
    """Fit noisy-OR weights for the candidate terms by expectation maximisation.

    The weight of a term that only co-occurs with others decays, faster if its posterior is low.
    """
    terms, offsets = flatten_lists(matches["terms"].combine_chunks())
    terms = terms.to_numpy()
    rows = offsets_to_row_indices(offsets)
    toxic = matches["toxic"].to_numpy()
    weights = max_weights = MAX_WEIGHT * np.array(list(candidates.values()))
    trials = np.bincount(terms, minlength=len(weights)) + 1 - max_weights
    for _ in range(_EM_ITERATIONS):
        clean_probs = np.exp(row_sums(np.log1p(-weights[terms]), offsets))
        attribution = np.bincount(
            terms, toxic[rows] / (1 + 1e-9 - clean_probs[rows]), len(weights)
        )
        weights = np.minimum(weights * attribution / trials, max_weights)
    extra_matches = np.maximum(
        row_sums(1 * (weights >= _MIN_WEIGHT)[terms], offsets) - 1, 0
    )

    def log_likelihood(cooccurrence_weight: float) -> float:
        return np.log(
            np.abs(toxic - clean_probs * (1 - cooccurrence_weight) ** extra_matches)
            + 1e-9
        ).sum()

    clean_rates = np.bincount(terms, ~toxic[rows], len(weights)) / trials
    fitted_terms = map(Term.of, candidates, weights.tolist(), clean_rates.tolist())
    return Lexicon(
        [term for term in fitted_terms if term.weights[0] >= _MIN_WEIGHT],
        company=max((tenths / 10 for tenths in range(10)), key=log_likelihood),
        usual_length=pc.mean(matches["length"]).as_py(),
    )


def _suppress_false_positives(lexicon: Lexicon, clean_examples: DataFrame) -> Lexicon:
    """Allowlist fuzzy matches in clean texts and lower the fuzzy weights of terms with many."""
    automaton = lexicon.automaton()

    def find_fuzzy_matches(texts: pa.Array) -> tuple:
        spellings, term_edit_pairs = [], []
        for words in tokenize_with_masks(texts):
            matched, terms, edits = automaton.match(words)
            spellings += words.spellings(matched[edits > 0])
            term_edit_pairs.append((terms[edits > 0], edits[edits > 0]))
        return spellings, *np.hstack(term_edit_pairs)

    matches = flat_map(
        clean_examples.select("text"),
        find_fuzzy_matches,
        "spelling string, term int, edits int",
    )
    match_counts = (
        matches.groupBy(*matches.columns).count().orderBy(desc("count"), "spelling")
    )
    false_positives = match_counts.take(MAX_HARMLESS_SPELLINGS)
    false_positive_counts = Counter((row.term, row.edits) for row in false_positives)
    terms = []
    for term_index, term in enumerate(lexicon.terms):
        cumulative_counts = np.cumsum(
            [
                false_positive_counts[term_index, edits]
                for edits in range(len(term.weights))
            ]
        )
        weights = term.weights / (1 + cumulative_counts)
        terms.append(
            replace(term, weights=tuple(weights[weights >= _MIN_WEIGHT].tolist()))
        )
    return replace(
        lexicon,
        terms=terms,
        harmless=frozenset(row.spelling for row in false_positives),
    )
