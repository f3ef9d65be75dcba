"""Toxicity scoring with a string-kernel support vector machine (SVM), trained on sentences.

The kernel between two sentences is the sum of the subsequence kernel over all pairs of their
distinct words. The Nyström method (Williams and Seeger, 2001) projects it onto landmark words,
where the SVM is linear. A sentence's margin is then a sum of per-word weights, so scoring
evaluates the kernel once per distinct word, and interactions between words are not modelled.
A document's score is the maximum of its sentence scores.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress, cycle

import numpy as np
from pyspark.sql import DataFrame

from tierhouse.llm.arrays import (
    find_run_offsets,
    offsets_to_segment_ids,
    slice_by_size,
    sum_segments,
)
from tierhouse.llm.batches import Columns, with_computed_columns
from tierhouse.llm.sampling import collect_stratified_sample
from tierhouse.llm.sentences import split_sentences, deduplicate_words
from tierhouse.llm.subsequence_kernel import Landmarks
from tierhouse.llm.words import Words, alphabetic, split_words

# Sigmoid slope that maps the target training margin of 1 to a score of 0.95.
_SCORE_SLOPE = 3.0
_CHUNK_CHARACTERS = 2**18
_NUM_VARIANTS = 4_000
# Approximate kernel value between a word and a variant with one inserted letter.
_VARIANT_SIMILARITY = 0.3
_NEIGHBOUR_THRESHOLD = 2
_WORD_CACHE_SIZE = 2**21


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted SVM. A sentence's margin is ``bias`` plus each word's kernel row times ``weights``."""

    landmarks: Landmarks
    weights: np.ndarray
    bias: float

    def word_weights(self, words: Words, codes: np.ndarray) -> np.ndarray:
        weights = np.empty(len(codes))
        for row_slice, rows in self.landmarks.kernel_rows(words, codes):
            weights[row_slice] = rows @ self.weights
        return weights


def fit_toxicity_model(
    sentences: DataFrame,
    max_rows: int = 200_000,
    max_bytes: int = 12 * 2**20,
    n_landmarks: int = 512,
    cost: float = 10.0,
    seed: int = 0,
) -> ToxicityModel:
    """Fit the model on a sample of ``text`` and ``toxic`` rows, each a sentence or short comment.

    The sample is capped at ``max_rows`` and ``max_bytes``, with an equal budget for each class.
    Rows are deduplicated, and those with a null are ignored. ``cost`` is the SVM error penalty C.
    If either class is missing, the model predicts every text as clean.

    The landmarks include the most toxic word of each toxic sentence in the sample, plus an equal
    number of clean words, or more to reach ``n_landmarks``. Memory is quadratic in their number.
    """
    labeled_df = sentences.select(
        "text", sentences["toxic"].cast("boolean").alias("toxic")
    )
    sample = collect_stratified_sample(labeled_df, "toxic", max_rows, max_bytes)
    return _fit_on_sample(sample, n_landmarks, cost, np.random.default_rng(seed))


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5) for each full text.

    A text that is null or has no words is scored as an empty sentence. Duplicate rows get the same
    score. Existing columns with the same names are replaced. Requires no shuffle.
    """
    return with_computed_columns(
        docs, _Scorer(model).score_columns, "score double, predicted int"
    )


class _Scorer:
    """Scores the batches of one task, keeping word weights in a fixed-size cache."""

    def __init__(self, model: ToxicityModel):
        self._model = model
        self._cache = None

    def score_columns(self, texts: list[str]) -> Columns:
        sentences, offsets = split_sentences(texts)
        word_sets = deduplicate_words(sentences)
        sentence_sums = sum_segments(
            self._weights(word_sets)[word_sets.codes], word_sets.offsets
        )
        max_sums = np.zeros(len(texts))
        non_empty = np.flatnonzero(np.diff(offsets))
        max_sums[non_empty] = np.maximum.reduceat(sentence_sums, offsets[non_empty])
        scores = (
            (1 + np.tanh((max_sums + self._model.bias) * _SCORE_SLOPE / 2)) / 2
        ).round(9)
        return scores, (scores >= 0.5).astype(np.int32)

    def _weights(self, words: Words) -> np.ndarray:
        if self._cache is None:
            self._cache = np.zeros(
                _WORD_CACHE_SIZE, [("word", np.uint64), ("weight", np.float64)]
            )
        hashes = words.hashes()
        slots = (hashes % np.uint64(_WORD_CACHE_SIZE)).astype(np.intp)
        entries = self._cache[slots]
        cache_misses = np.flatnonzero(entries["word"] != hashes)
        entries["word"] = hashes
        entries["weight"][cache_misses] = self._model.word_weights(words, cache_misses)
        self._cache[slots[cache_misses]] = entries[cache_misses]
        return entries["weight"]


@dataclass(frozen=True)
class _TrainingChunk:
    """A batch of training sentences as word sets, labelled +1 for toxic and -1 for clean."""

    words: Words
    signs: np.ndarray

    @classmethod
    def of(cls, examples: Sequence[tuple[str, bool]]) -> _TrainingChunk:
        texts, labels = zip(*examples)
        sentences, offsets = split_sentences(texts)
        words = Words(
            sentences.codes,
            sentences.letters,
            sentences.letter_offsets,
            sentences.offsets[offsets],
        )
        return cls(deduplicate_words(words), np.where(labels, 1.0, -1.0))

    def kernel_matrix(self, landmarks: Landmarks) -> np.ndarray:
        """Return the sentence-by-landmark kernel matrix."""
        words = self.words
        n_landmarks = len(landmarks.spellings)
        word_kernel = np.empty((n_landmarks, words.vocabulary_size), np.float32)
        for row_slice, rows in landmarks.kernel_rows(
            words, np.arange(words.vocabulary_size)
        ):
            word_kernel[:, row_slice] = rows.T
        return np.array(
            [sum_segments(row[words.codes], words.offsets) for row in word_kernel]
        ).T


def _fit_on_sample(
    sample: list[tuple[str, bool]],
    n_landmarks: int,
    cost: float,
    rng: np.random.Generator,
) -> ToxicityModel:
    """Fit the SVM, using the most toxic words and similar clean words as landmarks."""
    sample = [sample[index] for index in rng.permutation(len(sample))]
    sizes = [len(text) + 1 for text, _ in sample]
    chunks = [
        _TrainingChunk.of(sample[rows])
        for rows in slice_by_size(sizes, _CHUNK_CHARACTERS)
    ]
    toxic_counts, clean_counts = Counter(), Counter()
    for chunk in chunks:
        tokens = np.array(chunk.words.spellings(), object)[chunk.words.codes]
        is_toxic = chunk.signs[offsets_to_segment_ids(chunk.words.offsets)] > 0
        toxic_counts.update(tokens[is_toxic])
        clean_counts.update(tokens[~is_toxic])
    if not (toxic_counts and clean_counts):
        return ToxicityModel(Landmarks([]), np.zeros(0), -1.0)
    top_words = [
        word
        for chunk in chunks
        for word in _find_most_toxic_words(chunk, toxic_counts, clean_counts)
    ]
    toxic_words = [word for word, _ in Counter(top_words).most_common()]
    hard_negatives, distinctive = _find_hard_negatives(toxic_words, clean_counts)
    variants = _augment_with_insertions(
        [word for word in top_words if word in distinctive], rng
    )
    clean_texts = cycle(text for text, is_toxic in sample if not is_toxic)
    if augmented := [
        (f"{word} {text}", True) for word, text in zip(variants, clean_texts)
    ]:
        chunks.insert(1, _TrainingChunk.of(augmented))
    landmark_words = (toxic_words + hard_negatives)[
        : max(n_landmarks, 2 * len(toxic_words))
    ]
    return _train_svm(Landmarks(landmark_words), chunks, cost)


def _find_most_toxic_words(
    chunk: _TrainingChunk, toxic_counts: Counter, clean_counts: Counter
) -> list[str]:
    """Return the word with the highest smoothed odds of being toxic in each toxic sentence."""
    vocabulary = chunk.words.spellings()
    codes = chunk.words.codes
    odds = np.array(
        [toxic_counts[word] / (clean_counts[word] + 2) for word in vocabulary]
    )
    sentence_ids = offsets_to_segment_ids(chunk.words.offsets)
    top_indices = np.lexsort((-odds[codes], sentence_ids))[
        find_run_offsets(sentence_ids)[:-1]
    ]
    return [
        vocabulary[code]
        for code in codes[top_indices[chunk.signs[sentence_ids[top_indices]] > 0]]
    ]


def _find_hard_negatives(
    toxic_words: list[str], clean_counts: Counter
) -> tuple[list[str], set[str]]:
    """Return the clean words ranked as hard negatives, and the distinctive toxic words.

    Clean words that are frequent and similar to a toxic word rank first. A toxic word is
    distinctive if few clean words are as similar to it as its variants are. Variants of the
    other toxic words could collide with clean words.
    """
    clean_words = sorted(clean_counts.keys() - set(toxic_words))
    words = split_words(clean_words, alphabetic)
    max_similarity = np.zeros(len(clean_words))
    neighbour_counts = np.zeros(len(toxic_words))
    for row_slice, rows in Landmarks(toxic_words).kernel_rows(words, words.codes):
        max_similarity[row_slice] = rows.max(axis=1)
        neighbour_counts += (rows >= _VARIANT_SIMILARITY).sum(axis=0)
    hardness = max_similarity**2 * np.log1p(
        [clean_counts[word] for word in clean_words]
    )
    ranked = [clean_words[index] for index in np.argsort(-hardness, kind="stable")]
    return ranked, set(compress(toxic_words, neighbour_counts <= _NEIGHBOUR_THRESHOLD))


def _augment_with_insertions(
    words: list[str], rng: np.random.Generator
) -> Iterator[str]:
    """Yield words with one random letter inserted, so the SVM generalises to spelling variants."""
    for _ in range(min(_NUM_VARIANTS, 8 * len(words))):
        target_index, source_index = rng.integers(len(words), size=2)
        letters = list(words[target_index])
        letters.insert(
            rng.integers(len(letters) + 1), rng.choice(list(words[source_index]))
        )
        yield "".join(letters)


def _train_svm(
    landmarks: Landmarks, chunks: Sequence[_TrainingChunk], cost: float
) -> ToxicityModel:
    """Train incrementally, retaining only the examples in or near the margin between chunks."""
    eigvals, eigvecs = np.linalg.eigh(landmarks.gram_matrix())
    above_cutoff = eigvals > 1e-6 * eigvals.max()
    projection = (eigvecs[:, above_cutoff] / np.sqrt(eigvals[above_cutoff])).astype(
        np.float32
    )
    solution = np.zeros(projection.shape[1] + 1)
    working_set = np.zeros((0, len(solution)), np.float32)
    for chunk in chunks:
        projected = chunk.kernel_matrix(landmarks) @ projection
        features = np.pad(projected, ((0, 0), (0, 1)), constant_values=1)
        signed_features = np.vstack(
            [working_set, features * chunk.signs[:, None].astype(np.float32)]
        )
        solution = _minimize_squared_hinge(signed_features, cost, solution)
        margins = signed_features @ solution.astype(np.float32)
        working_set = signed_features[
            np.argsort(margins, kind="stable")[: (margins < 1).sum() + len(features)]
        ]
    return ToxicityModel(landmarks, projection @ solution[:-1], float(solution[-1]))


def _minimize_squared_hinge(
    signed_features: np.ndarray, cost: float, solution: np.ndarray
) -> np.ndarray:
    """Minimise ``|w|² + cost * Σ max(0, 1 - row · w)²`` by Newton steps (Keerthi and DeCoste)."""

    def hinge_losses(weights: np.ndarray) -> np.ndarray:
        return np.maximum(1 - signed_features @ weights.astype(np.float32), 0).astype(
            np.float64
        )

    def loss(weights: np.ndarray) -> float:
        return weights @ weights + cost * (hinge_losses(weights) ** 2).sum()

    while True:
        support_vectors = signed_features[hinge_losses(solution) > 0].astype(np.float64)
        hessian = support_vectors.T @ support_vectors + np.eye(len(solution)) / cost
        step = np.linalg.solve(hessian, support_vectors.sum(axis=0)) - solution
        target_loss = loss(solution) * (1 - 1e-4)
        trials = (solution + step / 2**halvings for halvings in range(12))
        next_solution = next(
            (trial for trial in trials if loss(trial) < target_loss), None
        )
        if next_solution is None:
            return solution
        solution = next_solution
