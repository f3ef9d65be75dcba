"""Split a batch of texts into words within a task, without creating a Python object per word.

Words are dictionary-encoded per batch, so anything derived from spelling alone is computed once.
Very large texts are processed in chunks to bound the size of the character arrays.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np

from tierhouse.llm.arrays import (
    deduplicate_segments,
    mix_hash,
    lengths_to_offsets,
    concat_ranges,
    sum_segments,
)

SEPARATOR = -1
WORD_BOUNDARY = ord(" ")
STRETCH_CHARACTERS = 2**20

# Maps a character to its normalized code point or SEPARATOR. Spaces and newlines must be separators.
CharNormalizer = Callable[[str], int]


def non_blank(character: str) -> int:
    """Treat only ASCII whitespace as a separator, and lowercase A to Z."""
    if character in " \t\n\v\f\r":
        return SEPARATOR
    return ord(character.lower() if character.isascii() else character)


def alphabetic(character: str) -> int:
    """Keep letters and combining marks, lowercased; treat anything else as a separator."""
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else SEPARATOR
    )


def alphanumeric(character: str) -> int:
    """Keep letters, combining marks and digits, lowercased; treat anything else as a separator."""
    return ord(character) if character.isdigit() else alphabetic(character)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts.

    Text ``i`` consists of ``codes[offsets[i]:offsets[i + 1]]``. The word with code ``c`` consists
    of the code points ``letters[letter_offsets[c]:letter_offsets[c + 1]]``.
    """

    codes: np.ndarray
    letters: np.ndarray
    letter_offsets: np.ndarray
    offsets: np.ndarray

    @property
    def vocabulary_size(self) -> int:
        return len(self.letter_offsets) - 1

    def spellings(self) -> list[str]:
        """Return the distinct words as strings, indexed by code."""
        joined = self.letters.tobytes().decode("utf-32-le")
        return [
            joined[start:end] for start, end in pairwise(self.letter_offsets.tolist())
        ]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each code. A word's hash is stable across batches."""
        positions = concat_ranges(0, np.diff(self.letter_offsets))
        return mix_hash(
            sum_segments(
                mix_hash(self.letters + (positions << 21)), self.letter_offsets
            )
        )

    def with_edges(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pad words with ``WORD_BOUNDARY`` on both sides; return their code points and offsets."""
        starts = self.letter_offsets[codes]
        lengths = self.letter_offsets[codes + 1] - starts
        offsets = lengths_to_offsets(lengths + 2)
        padded = np.full(offsets[-1], WORD_BOUNDARY, np.uint64)
        padded[concat_ranges(offsets[:-1] + 1, lengths)] = self.letters[
            concat_ranges(starts, lengths)
        ]
        return padded, offsets


def split_words(texts: Sequence[str], normalizer: CharNormalizer) -> Words:
    """Split each text into normalized words."""

    def split_batch(batch: Sequence[str]) -> Words:
        code_points, offsets = to_code_points(batch)
        return extract_words(normalize_characters(code_points, normalizer), offsets)

    if not is_single_large_text(texts):
        return split_batch(texts)
    words = concat_words(
        [split_batch([chunk]) for chunk in iter_text_chunks(*texts, gap=r"[ \n]")]
    )
    return replace(words, offsets=words.offsets[[0, -1]])


def is_single_large_text(texts: Sequence[str]) -> bool:
    """Return whether a batch is one text that needs chunking. Multi-text batches are size-bounded."""
    return len(texts) == 1 and len(texts[0]) > STRETCH_CHARACTERS


def iter_text_chunks(text: str, gap: str) -> Iterator[str]:
    """Cut a text at the first match of ``gap`` after every ``STRETCH_CHARACTERS``, omitting it."""
    pattern, start = re.compile(gap), 0
    while match := pattern.search(text, start + STRETCH_CHARACTERS):
        yield text[start : match.start()]
        start = match.end()
    yield text[start:]


def concat_words(parts: Sequence[Words]) -> Words:
    """Concatenate the texts or sentences of all parts, re-encoding them with one vocabulary."""
    letters = np.concatenate([part.letters for part in parts])
    word_lengths = np.concatenate([np.diff(part.letter_offsets) for part in parts])
    merged_codes, *vocabulary = deduplicate_segments(
        letters, lengths_to_offsets(word_lengths)
    )
    code_offsets = lengths_to_offsets([part.vocabulary_size for part in parts])
    codes = np.concatenate(
        [merged_codes[offset + part.codes] for offset, part in zip(code_offsets, parts)]
    )
    lengths = np.concatenate([np.diff(part.offsets) for part in parts])
    return Words(codes, *vocabulary, lengths_to_offsets(lengths))


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts, each newline-terminated, and the text offsets."""
    code_points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.int32)
    return code_points, lengths_to_offsets([len(text) + 1 for text in texts])


def normalize_characters(
    code_points: np.ndarray, normalizer: CharNormalizer
) -> np.ndarray:
    """Apply ``normalizer`` to all code points, calling it once per distinct character."""
    lookup = np.bincount(code_points).astype(np.int32)
    distinct_points = np.flatnonzero(lookup)
    lookup[distinct_points] = [
        normalizer(chr(code_point)) for code_point in distinct_points
    ]
    return lookup.take(code_points)


def extract_words(characters: np.ndarray, offsets: np.ndarray) -> Words:
    """Extract words from segments of normalized characters; each must end with a separator."""
    is_word_char = characters != SEPARATOR
    boundaries = np.flatnonzero(np.diff(is_word_char, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    encoded = deduplicate_segments(
        characters[is_word_char], lengths_to_offsets(ends - starts)
    )
    return Words(*encoded, np.searchsorted(starts, offsets))
