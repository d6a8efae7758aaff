"""Language identification by averaged subword embeddings (based on Joulin et al., EACL 2017).

A text is represented by the mean embedding of its words' hashed character n-grams, and a linear
softmax classifier predicts the language. The model is trained by stochastic gradient descent on a
bounded sample of short passages. Passages from held-out documents are then used to calibrate its
confidence and set the rejection threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    explode,
    lit,
    pmod,
    regexp_extract_all,
    xxhash64,
)

from martwright.llm.arrays import (
    PrefixHashes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from martwright.llm.tasks import (
    PIECE_BYTES,
    annotate,
    sanitized_text,
    repartition_if_small,
)
from martwright.llm.words import Section, Words, is_letter, split_into_sections

UNDETERMINED = "und"
DOCUMENTS_PER_LANGUAGE = 2_000
MAX_PASSAGES = 30_000
BUCKETS, DIMENSIONS, LONGEST_NGRAM = 2**17, 16, 4

# Up to eight words, or 240 characters for scripts written without spaces.
_PASSAGE_PATTERN = r"(?:\S{1,30}\s?){1,8}"
_CALIBRATION_FOLDS = 8
_STEPS, _BATCH, _LEARNING_RATE = 1_500, 32, 0.25
_TEMPERATURES = np.geomspace(0.5, 8, 33)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Holds `embeddings` (dimension x bucket), `weights` (dimension x language) and calibration."""

    languages: Sequence[str]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    min_confidence: float = 0.5

    def logits(self, texts: Sequence[str]) -> np.ndarray:
        """Compute one row of logits per text from its mean n-gram embedding."""
        *sums, counts = sum(
            self._totals(Words(section, is_letter))
            for section in split_into_sections(texts)
        )
        return (np.array(sums) / np.maximum(counts, 1)).T @ self.weights

    def _totals(self, words: Words) -> np.ndarray:
        """Return embedding sums followed by n-gram counts per text, embedding each word once."""
        unique_indices, inverse = words.distinct()
        buckets, offsets = _hash_subwords(words, unique_indices)
        per_word = [
            row_sums(values.take(buckets), offsets) for values in self.embeddings
        ]
        per_word.append(np.diff(offsets))
        return np.array(
            [row_sums(values.take(inverse), words.offsets) for values in per_word]
        )


def train_language_model(
    docs: DataFrame,
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
    max_passages: int = MAX_PASSAGES,
    precision: float = 0.999,
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns, ignoring rows where either is null.

    About `documents_per_language` documents per language are split into passages, and at most
    `max_passages`, sampled from anywhere in the texts, are collected to the driver. Both samples
    are based on text hashes. The rejection threshold is the lowest confidence at which the held-out
    calibration passages reach the target `precision`, and is never below 0.5.
    """
    sample = _sample_passages(docs, documents_per_language, max_passages)
    passages = np.array(sample["passage"].to_pylist(), object)
    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    held_out = sample["kept_back"].to_numpy()
    held_out = held_out & np.isin(labels, labels[~held_out])
    model = _fit_sgd(languages.tolist(), passages[~held_out], labels[~held_out])
    if not held_out.any():
        return model
    return _calibrate(model, passages[held_out], labels[held_out], precision)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its calibrated `score` and `rejected` based on `text`, in a single pass.

    Rejected rows still report the most likely language, with ties broken alphabetically. Text that
    is null or has no letters gets `und` with score 0, as does all text if the training set was
    empty. Duplicate rows are preserved. Existing columns with the output names are overwritten.
    """
    lang_codes = np.array([*model.languages, UNDETERMINED], object)

    def predict_batch(texts: pa.Array) -> tuple:
        texts = texts.to_pylist()
        predictions = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        has_letters = np.array([any(map(str.isalpha, text)) for text in texts])
        if model.languages:
            probs = _softmax(model.logits(texts)[has_letters] / model.temperature)
            predictions[has_letters], scores[has_letters] = probs.argmax(
                axis=1
            ), probs.max(axis=1)
        return lang_codes[predictions], scores, scores < model.min_confidence

    schema = "lang_pred string, score double, rejected boolean"
    return annotate(
        repartition_if_small(docs),
        predict_batch,
        [sanitized_text()],
        schema,
        2 * PIECE_BYTES,
    )


def _sample_passages(
    docs: DataFrame, docs_per_language: int, max_passages: int
) -> pa.Table:
    labelled_df = docs.select("lang", "text").dropna()
    counts = labelled_df.groupBy("lang").agg(approx_count_distinct("text")).collect()
    fractions = [
        lit(item) for lang, n in counts for item in (lang, docs_per_language / n)
    ]
    uniform_hash = pmod(xxhash64("text"), 2**40) / 2**40
    if fractions:
        labelled_df = labelled_df.filter(
            uniform_hash < create_map(*fractions)[col("lang")]
        )
    return (
        labelled_df.select(
            "lang",
            explode(
                regexp_extract_all(sanitized_text(), lit(_PASSAGE_PATTERN), 0)
            ).alias("passage"),
            (pmod(F.hash("text"), _CALIBRATION_FOLDS) == 0).alias("kept_back"),
        )
        .filter(col("passage").rlike(r"\p{L}"))
        .groupBy("lang", "passage")
        .agg(F.min("kept_back").alias("kept_back"))
        .orderBy(xxhash64("passage"), "lang", "passage")
        .limit(max_passages)
        .toArrow()
    )


def _hash_subwords(
    words: Words, word_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hash buckets and offsets for the selected words, each padded on both sides."""
    lengths = words.stops[word_indices] - words.starts[word_indices] + 2
    positions = concat_ranges(words.starts[word_indices] - 1, lengths)
    remaining_chars = np.repeat(words.stops[word_indices] + 1, lengths) - positions
    padded = np.pad(
        words.lower[positions] * words.inside[positions], (0, LONGEST_NGRAM)
    )
    hashes = PrefixHashes(padded)
    buckets = np.empty((len(positions), LONGEST_NGRAM), np.intp)
    for size in range(1, LONGEST_NGRAM + 1):
        buckets[:, size - 1] = mix64(
            hashes.windows(size)[: len(positions)]
        ) % np.uint64(BUCKETS)
    is_valid = remaining_chars[:, None] > np.arange(LONGEST_NGRAM)
    is_valid[:, 0] = words.inside[positions]
    return (
        buckets[is_valid],
        lengths_to_offsets(is_valid.ravel())[
            LONGEST_NGRAM * lengths_to_offsets(lengths)
        ],
    )


def _fit_sgd(
    languages: list[str], passages: np.ndarray, labels: np.ndarray
) -> LanguageModel:
    """Minimise cross-entropy loss on class-balanced mini-batches.

    Embeddings are initialised to zero, so n-grams unseen in training do not favour any language.
    """
    rng = np.random.default_rng(0)
    embeddings = np.zeros((DIMENSIONS, BUCKETS), np.float32)
    weights = rng.standard_normal((DIMENSIONS, len(languages))).astype(np.float32)
    if not languages:
        return LanguageModel(languages, embeddings, weights)
    words = Words(Section.whole(passages), is_letter)
    buckets, offsets = _hash_subwords(words, np.arange(len(words.starts)))
    offsets = offsets[words.offsets]
    sample_probs = 1 / np.bincount(labels)[labels] / len(languages)
    for step, batch in enumerate(
        rng.choice(len(labels), (_STEPS, _BATCH), p=sample_probs)
    ):
        counts = offsets[batch + 1] - offsets[batch]
        features, bounds = buckets[
            concat_ranges(offsets[batch], counts)
        ], lengths_to_offsets(counts)
        divisors = np.maximum(counts, 1).astype(np.float32)
        means = (
            np.array([row_sums(values[features], bounds) for values in embeddings])
            / divisors
        )
        errors = _softmax(means.T @ weights)
        errors[np.arange(_BATCH), labels[batch]] -= 1
        errors *= _LEARNING_RATE * (1 - step / _STEPS)
        for values, gradient in zip(embeddings, weights @ errors.T / divisors):
            np.subtract.at(values, features, np.repeat(gradient, counts))
        weights -= means @ errors
    return LanguageModel(languages, embeddings, weights)


def _calibrate(
    model: LanguageModel, passages: np.ndarray, labels: np.ndarray, min_precision: float
) -> LanguageModel:
    logits = model.logits(passages)

    def log_loss(temperature: float) -> float:
        return -np.log(
            _softmax(logits / temperature)[np.arange(len(labels)), labels] + 1e-12
        ).sum()

    temperature = float(min(_TEMPERATURES, key=log_loss))
    confidence = _softmax(logits / temperature).max(axis=1)
    order = np.argsort(-confidence, kind="stable")
    precision = np.cumsum(logits.argmax(axis=1)[order] == labels[order]) / np.arange(
        1, len(order) + 1
    )
    threshold = confidence[order][precision >= min_precision].min(initial=1.0)
    return replace(
        model, temperature=temperature, min_confidence=max(float(threshold), 0.5)
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
