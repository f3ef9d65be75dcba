"""Shingle sets and their min-max signatures (Ji et al., "Min-Max Hash for Jaccard Similarity").

Under a random permutation, two sets have the same minimum with probability equal to their
Jaccard similarity, and the same holds for the maximum. Keeping both gives two unbiased estimates
per permutation. They cannot be the same element, which slightly reduces the variance.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise

import numpy as np

from tierhouse.llm.arrays import (
    to_list_array,
    distinct,
    mix_hash,
    lengths_to_offsets,
    concat_ranges,
)
from tierhouse.llm.batches import Columns
from tierhouse.llm.words import non_blank, split_words

SKETCH_FIELDS = "n_shingles bigint, fingerprint binary, bands array<bigint>"
SET_FIELDS = "shingles array<bigint>"


@dataclass(frozen=True)
class MinMaxHasher:
    """Convert texts to shingle sets, signatures and LSH band keys.

    The defaults give 48 bands of five values from 120 permutations. The probability that two sets
    share no band is then about 2e-6 at a similarity of 0.75, and 5e-9 at 0.8.
    """

    shingle_words: int = 5
    permutations: int = 120
    band_values: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if self.permutations % self.band_values:
            raise ValueError("The permutations must fill whole bands.")

    def shingle_sets(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, and per-text offsets.

        A text shorter than ``shingle_words`` produces a single shingle of all its words.
        """
        words = split_words(texts, non_blank)
        lengths = np.diff(words.offsets)
        # Zero-pad each text so that short texts still fill one shingle.
        starts = lengths_to_offsets(lengths + self.shingle_words)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], lengths)] = words.hashes()[words.codes]
        hashes = padded
        for shift in range(1, self.shingle_words):
            hashes = mix_hash(hashes[:-1]) + padded[shift:]
        counts = np.minimum(lengths, np.maximum(lengths - self.shingle_words + 1, 1))
        sets = [
            distinct(hashes[start : start + count])
            for start, count in zip(starts, counts)
        ]
        return np.concatenate(sets), lengths_to_offsets(list(map(len, sets)))

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row per set: its minimum under every permutation, followed by its maxima."""
        rng = np.random.default_rng(self.seed)
        factors, shifts = rng.integers(
            2**32, size=(2, self.permutations), dtype=np.uint32
        )
        non_empty = np.flatnonzero(np.diff(offsets))
        values = mix_hash(shingles).astype(np.uint32)
        permuted = np.empty_like(values)
        extrema = np.zeros((2, self.permutations, len(offsets) - 1), np.uint32)
        for i, (factor, shift) in enumerate(zip(factors | 1, shifts)):
            np.add(np.multiply(values, factor, out=permuted), shift, out=permuted)
            extrema[0, i, non_empty] = np.minimum.reduceat(permuted, offsets[non_empty])
            extrema[1, i, non_empty] = np.maximum.reduceat(permuted, offsets[non_empty])
        return extrema.reshape(2 * self.permutations, -1).T

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band to a key. No band contains both the min and max of one permutation."""
        bands = signatures.reshape(len(signatures), -1, self.band_values)
        keys = mix_hash(np.arange(bands.shape[1]))
        for i in range(self.band_values):
            keys = mix_hash(keys + bands[:, :, i])
        return keys.astype(np.int64)

    def sketch_columns(self, texts: Sequence[str]) -> Columns:
        """Compute the ``SKETCH_FIELDS`` columns. Equal shingle sets share a 128-bit fingerprint."""
        shingles, offsets = self.shingle_sets(texts)
        keys = self.band_keys(self.signatures(shingles, offsets))
        fingerprints = [
            blake2b(shingles[start:end], digest_size=16).digest()
            for start, end in pairwise(offsets)
        ]
        bands = to_list_array(keys.ravel(), np.arange(len(offsets)) * keys.shape[1])
        return np.diff(offsets), fingerprints, bands

    def set_columns(self, texts: Sequence[str]) -> Columns:
        """Compute the shingle set column described by ``SET_FIELDS``."""
        shingles, offsets = self.shingle_sets(texts)
        return [to_list_array(shingles.astype(np.int64), offsets)]
