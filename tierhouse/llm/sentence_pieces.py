"""SentencePiece encoding by unigram Viterbi search (Kudo, 2018), and decoding.

Each text is segmented into the pieces with the highest total log score. Out-of-vocabulary
characters fall back to UTF-8 byte pieces. Texts are not normalised, so decoding is lossless.
The ``sentencepiece`` package is only used to read the model file, in the calling process.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tierhouse.llm.arrays import (
    to_list_array,
    deduplicate_segments,
    find_run_offsets,
    lengths_to_offsets,
    offsets_to_segment_ids,
    slice_by_size,
    concat_ranges,
    sum_segments,
)
from tierhouse.llm.batches import BATCH_BYTES, Columns, with_computed_columns
from tierhouse.llm.double_array import NOT_FOUND, DoubleArrayTrie, build_trie
from tierhouse.llm.words import is_single_large_text, iter_text_chunks

WHITESPACE_MARKER = "▁"
UNKNOWN_SURFACE = " ⁇ "
# Subtracted from the lowest piece score to get the score of an out-of-vocabulary character.
FALLBACK_PENALTY = 10.0
# The space before a word. Chunking drops it, and the next chunk's leading marker restores it.
_WORD_BOUNDARY_PATTERN = r"(?<=[^ ]) (?!\Z)"
_IDS_AT_ONCE = 2**19


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model. ``trie`` and ``surfaces`` store the whitespace marker as a space."""

    trie: DoubleArrayTrie
    scores: np.ndarray
    fallback_score: float
    byte_ids: np.ndarray
    surfaces: np.ndarray
    surface_offsets: np.ndarray
    spans_words: bool

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token ids and per-text offsets.

        Each non-empty text is prefixed with a whitespace marker. Each distinct word in the
        batch is segmented once. Ties go to the segmentation with the longer last piece.
        """
        if self.spans_words or not is_single_large_text(texts):
            return self._encode(texts)
        ids = np.concatenate(
            [
                self._encode([chunk])[0]
                for chunk in iter_text_chunks(*texts, _WORD_BOUNDARY_PATTERN)
            ]
        )
        return ids, lengths_to_offsets([len(ids)])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each id sequence. Whitespace markers become spaces; a leading one is dropped."""
        vocab_size = len(self.scores)
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, vocab_size)
        starts = self.surface_offsets
        lengths = np.diff(self.surface_offsets)
        chunks = np.array_split(ids, len(ids) // _IDS_AT_ONCE + 1)
        data = b"".join(
            self.surfaces[concat_ranges(starts[chunk], lengths[chunk])]
            for chunk in chunks
        )
        bounds = pairwise(
            lengths_to_offsets(sum_segments(lengths[ids], offsets)).tolist()
        )
        return [
            data[start:end].removeprefix(b" ").decode(errors="replace")
            for start, end in bounds
        ]

    def _encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [f" {text}".encode() if text else b"" for text in texts]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        text_offsets = lengths_to_offsets(list(map(len, encoded)))
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self.spans_words:
            is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        codes, *distinct_words = deduplicate_segments(data, boundaries)
        ids, id_offsets = self._search(*distinct_words)
        token_counts = np.diff(id_offsets)[codes]
        offsets = lengths_to_offsets(token_counts)[
            np.searchsorted(boundaries, text_offsets)
        ]
        return ids[concat_ranges(id_offsets[codes], token_counts)], offsets

    def _search(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the highest-scoring token ids for each byte segment, and their offsets."""
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        char_ends = np.append(char_starts, len(data))[1:]
        segment_ends = offsets[1:][offsets_to_segment_ids(offsets)[char_starts]]
        starts, ends, piece_ids = self.trie.matches(data, char_starts, segment_ends)
        min_match_ends = np.full(len(data), len(data) + 1)
        np.minimum.at(min_match_ends, starts, ends)
        oov_indices = np.flatnonzero(min_match_ends[char_starts] != char_ends)
        starts = np.append(char_starts[oov_indices], starts)
        ends = np.append(char_ends[oov_indices], ends)
        scores = np.append(
            np.full(len(oov_indices), self.fallback_score), self.scores[piece_ids]
        )
        piece_ids = np.append(np.full(len(oov_indices), NOT_FOUND), piece_ids)

        path = _find_viterbi_path(starts, ends, scores, len(data))
        ids_by_position = np.full(len(data), NOT_FOUND, np.int32)
        ids_by_position[starts[path]] = piece_ids[path]
        oov_edges = path[piece_ids[path] == NOT_FOUND]
        oov_positions = concat_ranges(
            starts[oov_edges], ends[oov_edges] - starts[oov_edges]
        )
        ids_by_position[oov_positions] = self.byte_ids[data[oov_positions]]
        token_starts = np.flatnonzero(ids_by_position != NOT_FOUND)
        return ids_by_position[token_starts], np.searchsorted(token_starts, offsets)


def load_piece_model(path: str) -> PieceModel:
    """Load a SentencePiece model file. The model must support byte fallback.

    Unigram log scores are used unchanged. BPE models store merge ranks instead, which are
    converted to log-probabilities using Zipf's law: the n-th piece is 1/n as likely as the first.
    """
    sp = SentencePieceProcessor(model_file=path)
    byte_ids = np.array(
        [sp.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
    )
    if not all(map(sp.is_byte, byte_ids.tolist())):
        raise ValueError(f"{path} has no byte pieces to fall back on.")
    surfaces, normal_pieces = [], {}
    for piece_id in range(len(sp)):
        piece = sp.id_to_piece(piece_id)
        if sp.is_byte(piece_id):
            surfaces.append(bytes.fromhex(piece[3:5]))
        elif sp.is_unknown(piece_id):
            surfaces.append(UNKNOWN_SURFACE.encode())
        elif sp.is_control(piece_id) or sp.is_unused(piece_id):
            surfaces.append(b"")
        else:
            surfaces.append(piece.replace(WHITESPACE_MARKER, " ").encode())
            normal_pieces[surfaces[-1]] = piece_id
    # All out-of-range ids decode to this extra surface.
    surfaces.append(UNKNOWN_SURFACE.encode())

    normal_ids = list(normal_pieces.values())
    scores = np.array([sp.get_score(piece_id) for piece_id in range(len(sp))])
    if np.array_equal(scores, scores.round()):
        zipf_weights = 1 / np.arange(1, len(normal_ids) + 1)
        # Round to float32 so that the float64 sums are exact and tied segmentations compare equal.
        scores[normal_ids] = np.log(zipf_weights / zipf_weights.sum()).astype(
            np.float32
        )
    return PieceModel(
        trie=build_trie(normal_pieces),
        scores=scores,
        fallback_score=scores[normal_ids].min(initial=0) - FALLBACK_PENALTY,
        byte_ids=byte_ids,
        surfaces=np.frombuffer(b"".join(surfaces), np.uint8),
        surface_offsets=lengths_to_offsets(list(map(len, surfaces))),
        spans_words=any(re.search(b"[^ ] ", piece) for piece in normal_pieces),
    )


def with_token_ids(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``token_ids``, ``n_tokens``, ``n_byte_tokens`` and ``round_trips`` for each full text.

    ``round_trips`` is true if decoding the ids reproduces the text. A null or empty text has no
    tokens. Literal control tokens and whitespace markers in the input are treated as plain text.
    Duplicate rows get the same ids. Existing columns with the same names are replaced.
    """

    def encode(texts: list[str]) -> Columns:
        ids, offsets = model.encode(texts)
        n_byte_tokens = sum_segments(
            np.isin(ids, model.byte_ids).astype(np.int64), offsets
        )
        round_trips = [
            decoded == text for decoded, text in zip(model.decode(ids, offsets), texts)
        ]
        return to_list_array(ids, offsets), np.diff(offsets), n_byte_tokens, round_trips

    schema = "token_ids array<int>, n_tokens bigint, n_byte_tokens bigint, round_trips boolean"
    return with_computed_columns(docs, encode, schema)


def with_decoded_text(df: DataFrame, model: PieceModel) -> DataFrame:
    """Add or replace ``text``, decoded from ``token_ids``.

    A null list decodes to an empty string. Control tokens are dropped, null and unknown ids decode
    to ``UNKNOWN_SURFACE``, and byte pieces that are not valid UTF-8 decode to U+FFFD.
    """

    def decode(id_lists: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        texts = []
        for batch in slice_by_size(lengths, BATCH_BYTES // 4):
            ids = id_lists[batch].flatten().fill_null(NOT_FOUND).to_numpy()
            texts += model.decode(ids, lengths_to_offsets(lengths[batch]))
        return pa.array(texts, pa.string())

    return df.withColumn("text", F.arrow_udf(decode, "string")("token_ids"))


def _find_viterbi_path(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, size: int
) -> np.ndarray:
    """Return the edge indices of the highest-scoring path from 0 to ``size``.

    Ties between edges into a node go to the highest edge index. Every path passes through the cut
    points, the nodes that no edge spans. The segments between them are independent and searched
    together, so the number of vectorised steps equals the length of the longest segment.
    """
    max_ends = np.zeros(size + 1, np.int64)
    np.maximum.at(max_ends, starts + 1, ends)
    is_cut_point = np.maximum.accumulate(max_ends) <= np.arange(size + 1)
    cut_points = np.flatnonzero(is_cut_point)
    steps = concat_ranges(0, np.diff(cut_points))[starts]
    order = np.argsort(
        steps.astype(np.min_scalar_type(steps.max(initial=0))), kind="stable"
    )

    best_scores = np.full(size + 1, -np.inf)
    path_scores = np.empty(len(starts))
    for lo, hi in pairwise(find_run_offsets(steps[order]).tolist()):
        edges = order[lo:hi]
        path_scores[edges] = candidates = scores[edges] + (
            best_scores[starts[edges]] if lo else 0
        )
        np.maximum.at(best_scores, ends[edges], candidates)
    best_edges = np.flatnonzero(path_scores == best_scores[ends])
    backpointers = np.zeros(size + 1, np.int64)
    np.maximum.at(backpointers, ends[best_edges], best_edges)

    is_on_path = np.zeros(len(starts), bool)
    nodes = cut_points[1:]
    while len(nodes):
        is_on_path[backpointers[nodes]] = True
        nodes = starts[backpointers[nodes]]
        nodes = nodes[~is_cut_point[nodes]]
    return np.flatnonzero(is_on_path)
