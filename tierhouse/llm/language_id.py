"""Language identification using averaged embeddings of hashed subwords and a linear softmax.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017), with an
extra "unknown" class whose logit is fixed at zero. Embeddings are zero-initialized, so for a text
of unseen subwords no language outscores that class and all get low scores. Language probabilities
are calibrated on held-out texts, using a temperature that depends on text length.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from tierhouse.llm.arrays import (
    GOLDEN_GAMMA,
    log_softmax,
    offsets_to_segment_ids,
    slice_by_size,
    sum_segments,
)
from tierhouse.llm.batches import BATCH_BYTES, Columns, with_computed_columns
from tierhouse.llm.filtering import filter_preserving_schema
from tierhouse.llm.sampling import collect_stratified_sample
from tierhouse.llm.words import WORD_BOUNDARY, Words, alphabetic, split_words

UNDETERMINED = "und"
MIN_CONFIDENCE = 0.5
MAX_SUBWORD = 4
# The embeddings are 16 rows of 2**18 floats (16 MiB), regardless of corpus size.
BUCKET_BITS = 18
DIMENSIONS = 16
_NO_SUBWORD = 0
_HOLDOUT_INTERVAL = 5


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    Logits are scaled by ``sharpness * words / (words + half_trust_words)``. ``noise`` is the
    fraction of texts whose label is independent of their content, which caps the confidence.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_trust_words: float = 1.0
    noise: float = 0.0

    def logits(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the raw logits (one column per text) and each text's word count."""
        words = split_words(texts, alphabetic)
        buckets, offsets = _hash_subwords(words)

        def sum_by_text(values: np.ndarray) -> np.ndarray:
            word_sums = sum_segments(values.sum(axis=0), offsets).astype(np.float64)
            return sum_segments(word_sums[words.codes], words.offsets)

        sums = np.array(
            [sum_by_text(dimension.take(buckets)) for dimension in self.embeddings]
        )
        means = sums / np.maximum(sum_by_text(buckets != _NO_SUBWORD), 1)
        return self.weights @ means, np.diff(words.offsets)

    def probabilities(self, logits: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return calibrated probabilities, assuming each text is in a known language."""
        length_scale = word_counts / (word_counts + self.half_trust_words)
        probs = np.exp(log_softmax(logits[:-1] * self.sharpness * length_scale))
        return (1 - self.noise) * probs + self.noise / len(self.languages)


def fit_language_model(
    docs: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 12 * 2**20,
    epochs: int = 5,
    seed: int = 0,
) -> LanguageModel:
    """Fit and calibrate a model on a sample of the documents' ``text`` and ``lang``.

    The sample contains untruncated texts, capped by ``max_rows`` and ``max_bytes``, with an equal
    budget per language. Duplicates count once. Rows with a null ``lang`` or no letters are ignored.
    """
    sample = collect_stratified_sample(docs, "lang", max_rows, max_bytes)
    texts_by_language: dict[str, list[str]] = {}
    rng = np.random.default_rng(seed)
    for text, language in (sample[index] for index in rng.permutation(len(sample))):
        if _has_letter(text):
            texts_by_language.setdefault(language, []).append(text)
    languages = tuple(sorted(texts_by_language))
    training, holdout = [], []
    for label, language in enumerate(languages):
        for position, text in enumerate(texts_by_language[language], 1):
            (training if position % _HOLDOUT_INTERVAL else holdout).append(
                (text, label)
            )
    return _calibrate_model(_train_model(languages, training, epochs, rng), holdout)


def with_language(
    docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected``, based only on the full ``text``.

    ``score`` is the calibrated probability of the most likely language; ties are broken
    alphabetically. A text is rejected if its score is below ``min_confidence``. A null text or
    one without letters is labelled ``und``, scores 0 and is rejected. A model fitted on no rows
    labels every text ``und`` but rejects only those without letters. Duplicate rows get identical
    results, and existing columns with the same names as the outputs are overwritten.
    """

    def predict_batch(texts: list[str]) -> Columns:
        has_letters = np.array([_has_letter(text) for text in texts])
        if not model.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), ~has_letters
        logits, word_counts = model.logits(texts)
        max_probs = model.probabilities(logits, word_counts).max(axis=0)
        scores = (max_probs * np.tanh(logits.max(axis=0)) * has_letters).round(6)
        predictions = np.array(model.languages, object)[logits[:-1].argmax(axis=0)]
        predictions[~has_letters] = UNDETERMINED
        return predictions, scores, ~has_letters | (scores < min_confidence)

    return with_computed_columns(
        docs, predict_batch, "lang_pred string, score double, rejected boolean"
    )


def keep_identified(
    docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return the rows not rejected by :func:`with_language`, preserving the schema."""

    def drop_rejected(df: DataFrame) -> DataFrame:
        return with_language(df, model, min_confidence).filter("NOT rejected")

    return filter_preserving_schema(docs, ["text"], drop_rejected)


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _hash_subwords(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary's subword buckets, indexed by length and position, and word offsets."""
    chars, offsets = words.with_edges(np.arange(words.vocabulary_size))
    remaining_chars = offsets[1:][offsets_to_segment_ids(offsets)] - np.arange(
        len(chars)
    )
    buckets = np.empty((MAX_SUBWORD, len(chars)), np.intp)
    hashes = np.zeros(len(chars), np.uint64)
    for shift in range(MAX_SUBWORD):
        hashes = (hashes ^ np.roll(chars, -shift)) * GOLDEN_GAMMA
        is_valid = remaining_chars > shift if shift else chars != WORD_BOUNDARY
        buckets[shift] = np.where(
            is_valid, hashes >> np.uint64(64 - BUCKET_BITS), _NO_SUBWORD
        )
    return buckets, offsets


def _bag_of_subwords(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct subword buckets and their relative frequencies."""
    words = split_words([text], alphabetic)
    buckets, offsets = _hash_subwords(words)
    counts = np.broadcast_to(
        np.bincount(words.codes)[offsets_to_segment_ids(offsets)], buckets.shape
    )
    is_valid = buckets != _NO_SUBWORD
    unique_buckets, inverse = np.unique(buckets[is_valid], return_inverse=True)
    totals = np.bincount(inverse, counts[is_valid])
    return unique_buckets.astype(np.int32), (totals / totals.sum()).astype(np.float32)


def _train_model(
    languages: tuple[str, ...],
    examples: list[tuple[str, int]],
    epochs: int,
    rng: np.random.Generator,
) -> LanguageModel:
    """Minimize cross-entropy with SGD, using one text per step and linear learning rate decay."""
    embeddings = np.zeros((2**BUCKET_BITS, DIMENSIONS), np.float32)
    weights = rng.normal(0, DIMENSIONS**-0.5, (len(languages) + 1, DIMENSIONS))
    weights[-1] = 0
    bags = [(*_bag_of_subwords(text), label) for text, label in examples]
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    for learning_rate, index in zip(
        np.linspace(0.5, 0, len(order), endpoint=False), order
    ):
        buckets, freqs, label = bags[index]
        vectors = embeddings[buckets]
        mean = freqs @ vectors
        error = np.exp(log_softmax(weights @ mean))
        error[label] -= 1
        # Divide by the squared norm so the mean moves equally far for short and long texts.
        step = (learning_rate / (freqs @ freqs) * (error @ weights)).astype(np.float32)
        embeddings[buckets] = vectors - np.outer(freqs, step)
        weights[:-1] -= 0.1 * learning_rate * np.outer(error[:-1], mean)
    return LanguageModel(languages, np.ascontiguousarray(embeddings.T), weights)


def _calibrate_model(
    model: LanguageModel, examples: list[tuple[str, int]]
) -> LanguageModel:
    """Grid-search the temperature and label noise that minimize log-loss on held-out texts."""
    if not examples:
        return model
    texts, labels = zip(*examples)
    batch_outputs = (
        model.logits(texts[batch])
        for batch in slice_by_size(list(map(len, texts)), BATCH_BYTES)
    )
    logits, word_counts = map(np.hstack, zip(*batch_outputs))
    # As in Platt scaling, smooth the targets to account for the limited sample size.
    smoothing = 1 / (len(examples) + 2)
    num_languages = len(model.languages)
    targets = (1 - smoothing) * np.eye(num_languages)[
        :, labels
    ] + smoothing / num_languages
    grid = product(
        np.geomspace(0.125, 8, 31), (0.5, 2, 8), np.geomspace(0.001, 0.7, 40)
    )
    candidates = (
        replace(model, sharpness=s, half_trust_words=h, noise=n) for s, h, n in grid
    )

    def log_likelihood(candidate: LanguageModel) -> float:
        return np.vdot(targets, np.log(candidate.probabilities(logits, word_counts)))

    return max(candidates, key=log_likelihood)
