"""Token hashing for batches of texts, without building a vocabulary.

Produces the same tokens and hashes as ``split_words(texts, alphanumeric)``. That function spends
most of its time dictionary-encoding the tokens, which models that use feature hashing do not need.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from tierhouse.llm.arrays import (
    mix_hash,
    lengths_to_offsets,
    concat_ranges,
    sum_segments,
)
from tierhouse.llm.words import (
    alphanumeric,
    to_code_points,
    is_single_large_text,
    iter_text_chunks,
)

SUFFIX_LENGTH = 2
# Leading characters of a token hashed via per-position lookup tables. The rest are hashed directly.
_PRECOMPUTED_POSITIONS = 16
_LATIN_1_SIZE = 256


class Tokens(NamedTuple):
    """A 64-bit hash of each token, and a 16-bit hash of its last ``SUFFIX_LENGTH`` characters.

    Text ``i`` consists of the tokens from ``offsets[i]`` up to ``offsets[i + 1]``.
    """

    hashes: np.ndarray
    endings: np.ndarray
    offsets: np.ndarray


def tokenize(texts: Sequence[str]) -> Tokens:
    """Split each full text into lowercase runs of letters, marks and digits, and hash them."""
    if not is_single_large_text(texts):
        return _tokenize_batch(texts)
    chunk_tokens = (
        _tokenize_batch([chunk]) for chunk in iter_text_chunks(*texts, gap=r"[ \n]")
    )
    hashes, suffix_hashes, _ = map(np.concatenate, zip(*chunk_tokens))
    return Tokens(hashes, suffix_hashes, lengths_to_offsets([len(hashes)]))


def _tokenize_batch(texts: Sequence[str]) -> Tokens:
    code_points, offsets = to_code_points(texts)
    characters, alphabet = _normalize_code_points(code_points)
    boundaries = np.flatnonzero(np.diff(characters != 0, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    suffix_hashes = np.zeros(len(ends), np.uint64)
    for offset_from_end in range(1, SUFFIX_LENGTH + 1):
        suffix_hashes += characters[np.maximum(ends - offset_from_end, starts)]
        suffix_hashes = mix_hash(suffix_hashes)
    hashes = _hashes(characters, alphabet, starts, ends - starts)
    return Tokens(
        hashes, suffix_hashes.astype(np.uint16), np.searchsorted(starts, offsets)
    )


def _normalize_code_points(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points in the smallest dtype (0 for separators), and their alphabet."""
    non_latin1_counts = np.bincount(code_points[code_points >= _LATIN_1_SIZE])
    table_keys = np.append(np.arange(_LATIN_1_SIZE), np.flatnonzero(non_latin1_counts))
    alphabet = np.maximum(
        [alphanumeric(chr(code_point)) for code_point in table_keys.tolist()], 0
    )
    table = np.zeros(table_keys[-1] + 1, np.min_scalar_type(alphabet.max()))
    table[table_keys] = alphabet
    return _entries(table, code_points), alphabet


def _hashes(
    characters: np.ndarray,
    alphabet: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Hash each token by summing a position-dependent hash of each character.

    Tokens are sorted by length, so those with a character at a given position form one slice.
    """
    buckets = np.minimum(lengths, _PRECOMPUTED_POSITIONS + 1).astype(np.uint8)
    order = np.argsort(buckets, kind="stable")
    *bucket_starts, overflow_start = buckets.searchsorted(
        np.arange(_PRECOMPUTED_POSITIONS + 1, dtype="u1"), "right", order
    )
    starts = starts[order]
    sums = np.zeros(len(order), np.uint64)
    char_hashes = np.empty(alphabet.max() + 1, np.uint64)
    for position, bucket_start in enumerate(bucket_starts):
        char_hashes[alphabet] = mix_hash(alphabet + (position << 21))
        sums[bucket_start:] += _entries(
            char_hashes, characters[position:][starts[bucket_start:]]
        )
    tail_lengths = lengths[order[overflow_start:]] - _PRECOMPUTED_POSITIONS
    tail_chars = characters[
        concat_ranges(starts[overflow_start:] + _PRECOMPUTED_POSITIONS, tail_lengths)
    ]
    sums[overflow_start:] += sum_segments(
        mix_hash(
            tail_chars + (concat_ranges(_PRECOMPUTED_POSITIONS, tail_lengths) << 21)
        ),
        lengths_to_offsets(tail_lengths),
    )
    hashes = np.empty_like(sums)
    hashes[order] = mix_hash(sums)
    return hashes.view(np.int64)


def _entries(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``table[indices]`` without bounds checks, avoiding NumPy's 64-bit index upcast."""
    return pc.take(table, indices, boundscheck=False).to_numpy()
