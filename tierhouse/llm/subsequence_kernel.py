"""The string subsequence kernel of Lodhi et al. (2002), between words and a set of landmarks.

A word's features are its three-character subsequences, including its boundary markers. Each
occurrence is weighted by a factor of ``DECAY`` per skipped character, so an inserted letter weakens
a match but does not break it. Occurrences that skip more than ``MAX_SKIPPED`` characters are
dropped (lambda pruning), which makes the cost linear in word length. The kernel is the cosine
similarity of two feature vectors, raised to ``DEGREE`` so that weak similarities do not accumulate.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierhouse.llm.arrays import (
    GOLDEN_GAMMA,
    find_run_offsets,
    mix_hash,
    offsets_to_segment_ids,
    slice_by_size,
    concat_ranges,
)
from tierhouse.llm.words import Words, alphabetic, split_words

DECAY = 0.8
MAX_SKIPPED = 3
DEGREE = 3

# Each occurrence is packed into one sort key: word index, 45-bit subsequence hash, skip count.
_SKIP_BITS = 3
_WORD_SHIFT = 48
_LETTERS_PER_BATCH = 2**12


class Landmarks:
    """Up to 65,536 landmark words, with an inverted index from subsequences to landmarks."""

    def __init__(self, spellings: Sequence[str]):
        if len(spellings) > 2 ** (64 - _WORD_SHIFT):
            raise ValueError(
                f"{len(spellings)} landmarks are more than can be indexed."
            )
        self.spellings = tuple(spellings)
        words = split_words(spellings, alphabetic)
        landmark_ids, features, values = _features(words, words.codes)
        order = np.argsort(features, kind="stable")
        self._offsets = find_run_offsets(features[order])
        self._features = features[order][self._offsets[:-1]]
        self._holders = landmark_ids[order]
        self._values = values[order]

    def kernel_rows(
        self, words: Words, codes: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the word-by-landmark kernel matrix in blocks, each with its slice of ``codes``."""
        n_landmarks = len(self.spellings)
        lengths = words.letter_offsets[codes + 1] - words.letter_offsets[codes]
        for batch in slice_by_size(lengths, 16 * _LETTERS_PER_BATCH):
            rows, features, values = _features(words, codes[batch])
            indices = (
                pc.index_in(features, pa.array(self._features)).fill_null(-1).to_numpy()
            )
            matched = np.flatnonzero(indices >= 0)
            rows = rows[matched]
            values = values[matched]
            starts = self._offsets[indices[matched]]
            sizes = self._offsets[indices[matched] + 1] - starts
            for block in slice_by_size(lengths[batch], _LETTERS_PER_BATCH):
                entries = slice(*np.searchsorted(rows, (block.start, block.stop)))
                postings = concat_ranges(starts[entries], sizes[entries])
                row_offsets = np.repeat(
                    (rows[entries] - block.start) * n_landmarks, sizes[entries]
                )
                products = (
                    np.repeat(values[entries], sizes[entries]) * self._values[postings]
                )
                n_rows = block.stop - block.start
                cosines = np.bincount(
                    row_offsets + self._holders[postings],
                    products,
                    n_rows * n_landmarks,
                )
                row_slice = slice(batch.start + block.start, batch.start + block.stop)
                yield row_slice, reduce(
                    np.multiply, [cosines.reshape(n_rows, n_landmarks)] * DEGREE
                )

    def gram_matrix(self) -> np.ndarray:
        """Return the pairwise kernel matrix of the landmarks."""
        words = split_words(self.spellings, alphabetic)
        return np.vstack([rows for _, rows in self.kernel_rows(words, words.codes)])


def _features(
    words: Words, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised feature vectors as COO arrays (rows, features, values), sorted by row."""
    letters, offsets = words.with_edges(codes)
    rows = offsets_to_segment_ids(offsets)
    remaining = offsets[1:][rows] - np.arange(len(letters))
    prefixes = rows.astype(np.uint64) << np.uint64(_WORD_SHIFT)
    letter_hashes = mix_hash(letters)
    occurrences = []
    for skipped in range(MAX_SKIPPED + 1):
        starts = np.flatnonzero(remaining > skipped + 2)
        endpoint_hashes = (
            letter_hashes[starts] ^ letters[starts + skipped + 2]
        ) * GOLDEN_GAMMA
        base_keys = prefixes[starts] | np.uint64(skipped)
        for middle in range(1, skipped + 2):
            hashes = (endpoint_hashes ^ letters[starts + middle]) * GOLDEN_GAMMA
            hashes >>= np.uint64(64 - _WORD_SHIFT + _SKIP_BITS)
            occurrences.append(base_keys | (hashes << np.uint64(_SKIP_BITS)))
    sorted_occurrences = np.sort(np.concatenate(occurrences))
    skips = (sorted_occurrences & np.uint64(2**_SKIP_BITS - 1)).astype(np.intp)
    keys = (sorted_occurrences >> np.uint64(_SKIP_BITS)).astype(np.int64)
    starts = find_run_offsets(keys)[:-1]
    values = np.add.reduceat((DECAY ** np.arange(MAX_SKIPPED + 1))[skips], starts)
    feature_bits = _WORD_SHIFT - _SKIP_BITS
    rows = keys[starts] >> feature_bits
    features = keys[starts] & (2**feature_bits - 1)
    return rows, features, values / np.sqrt(np.bincount(rows, values**2))[rows]
