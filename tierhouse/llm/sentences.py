"""Sentence and word segmentation that normalises common word obfuscations.

Case is ignored, digits and symbols inside a word are skipped (``i.d.i.o.t``, ``id*iot``), single
letters one space apart are joined (``i d i o t``), and runs of three or more identical letters
are collapsed to one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np

from tierhouse.llm.arrays import (
    distinct,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from tierhouse.llm.words import (
    SEPARATOR,
    Words,
    alphabetic,
    to_code_points,
    concat_words,
    normalize_characters,
    is_single_large_text,
    iter_text_chunks,
    extract_words,
)

# Longer sentences are split so that a word has a similar influence wherever it appears.
MAX_SENTENCE_WORDS = 16
_SKIPPED = -2
_SENTENCE_BOUNDARY_PATTERN = r"\n|(?<=[.!?]) "


def split_sentences(texts: Sequence[str]) -> tuple[Words, np.ndarray]:
    """Return the words of each non-empty sentence, and the sentence offsets of each text."""
    if not is_single_large_text(texts):
        return _split_batch(texts)
    sentences = concat_words(
        [
            _split_batch([chunk])[0]
            for chunk in iter_text_chunks(*texts, _SENTENCE_BOUNDARY_PATTERN)
        ]
    )
    return sentences, lengths_to_offsets([len(sentences.offsets) - 1])


def _split_batch(texts: Sequence[str]) -> tuple[Words, np.ndarray]:
    code_points, text_offsets = to_code_points(texts)
    characters = normalize_characters(code_points, _normalize_character)
    previous = np.roll(code_points, 1)
    follows_terminator = (
        (previous == ord(".")) | (previous == ord("!")) | (previous == ord("?"))
    )
    is_boundary = (code_points == ord("\n")) | (
        follows_terminator & (characters == SEPARATOR)
    )
    offsets = np.append(0, np.flatnonzero(is_boundary) + 1)
    first_sentences = np.searchsorted(offsets, text_offsets)

    characters, offsets = _remove_characters(
        characters == _SKIPPED, characters, offsets
    )
    is_separator = characters == SEPARATOR
    is_single_letter = (
        ~is_separator & np.roll(is_separator, 1) & np.roll(is_separator, -1)
    )
    is_letter_spacing = np.roll(is_single_letter, 1) & np.roll(is_single_letter, -1)
    is_letter_spacing[offsets[1:] - 1] = False
    characters, offsets = _remove_characters(is_letter_spacing, characters, offsets)
    is_repeat = (characters == np.roll(characters, 1)) & (characters != SEPARATOR)
    is_elongated = is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))
    words = extract_words(*_remove_characters(is_elongated, characters, offsets))

    counts = -(-np.diff(words.offsets) // MAX_SENTENCE_WORDS)
    starts = (
        np.repeat(words.offsets[:-1], counts)
        + concat_ranges(0, counts) * MAX_SENTENCE_WORDS
    )
    sentences = replace(words, offsets=np.append(starts, len(words.codes)))
    return sentences, lengths_to_offsets(counts)[first_sentences]


def deduplicate_words(words: Words) -> Words:
    """Remove duplicate words within each sentence or text."""
    vocab_size = max(words.vocabulary_size, 1)
    keys = distinct(offsets_to_segment_ids(words.offsets) * vocab_size + words.codes)
    offsets = np.searchsorted(keys, np.arange(len(words.offsets)) * vocab_size)
    return replace(words, codes=keys % vocab_size, offsets=offsets)


def _normalize_character(character: str) -> int:
    if character.isspace() or character in ',;:/()"':
        return SEPARATOR
    letter = alphabetic(character)
    return _SKIPPED if letter == SEPARATOR else letter


def _remove_characters(
    is_removed: np.ndarray, characters: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return characters[~is_removed], offsets - np.searchsorted(
        np.flatnonzero(is_removed), offsets
    )
