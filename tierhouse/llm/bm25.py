"""A BM25 inverted index that uses block-max WAND to find every entry above a score threshold.

Blocks are ranges of entry IDs, as in Dimopoulos et al., "Optimizing Top-k Document Retrieval
Strategies for Block-Max Indexes" (2013). A query first sums its terms' block maxima, which prunes
most blocks without reading a posting. In the remaining live blocks, WAND advances cursors from
pivot to pivot. Each step is vectorized over all queries in a batch, so the loops run inside NumPy.

A common term occurs in nearly every block, so reading its maxima would cost each query a full index
scan. The maxima therefore have two tiers. The first excludes each entry's most common terms, up to
a known fraction of its weight. Only blocks whose first-tier bound is within that fraction of the
threshold are looked up in the second tier, which is complete. There are no false negatives.

An entry's score is normalized by the score that its own text would get as a query, so a single
threshold works for both short and long entries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierhouse.llm.arrays import (
    find_run_offsets,
    lengths_to_offsets,
    offsets_to_segment_ids,
    slice_by_size,
    concat_ranges,
    sum_segments,
)

# Standard BM25 parameters: term frequency saturation and length normalization.
K1 = 1.2
B = 0.75
NOT_INDEXED = -1
_MAX_CELLS_PER_BATCH = 2**18
# Prevents rounding errors in summed upper bounds from pruning an entry exactly at the threshold.
_SCORE_TOLERANCE = 1e-7


@dataclass(frozen=True)
class CollectionStatistics:
    """Entry count, mean entry length and document frequencies of a whole collection.

    ``holders`` has the document frequency of each term in the subset being indexed, in ascending
    order of term hash.
    """

    size: int
    mean_length: float
    holders: np.ndarray


@dataclass(frozen=True)
class BlockMaxima:
    """The maximum impact of each posting list, with one list per term and block.

    The list IDs of term ``t`` are ``term_offsets[t]:term_offsets[t + 1]``. ``keys`` holds
    ``term * block_count + block`` for each list.
    """

    block_count: int
    term_offsets: np.ndarray
    keys: np.ndarray
    maxima: np.ndarray
    posting_offsets: np.ndarray

    def reaching(
        self, terms: np.ndarray, offsets: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of query-block pairs whose summed maxima reach a positive ``threshold``."""
        starts = self.term_offsets[terms]
        lengths = self.term_offsets[terms + 1] - starts
        queries = offsets_to_segment_ids(offsets)
        for batch in slice_by_size(
            sum_segments(lengths, offsets) + self.block_count, _MAX_CELLS_PER_BATCH
        ):
            term_slice = slice(offsets[batch.start], offsets[batch.stop])
            list_ids = concat_ranges(starts[term_slice], lengths[term_slice])
            term_to_query = (
                queries[term_slice] - batch.start - terms[term_slice]
            ) * self.block_count
            cells = self.keys[list_ids] + np.repeat(term_to_query, lengths[term_slice])
            live_cells = np.flatnonzero(
                np.bincount(cells, self.maxima[list_ids]) >= threshold
            )
            yield batch.start + live_cells // self.block_count, live_cells % self.block_count

    def list_numbers(self, terms: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Return the posting list ID of each term-block pair, or ``NOT_INDEXED``."""
        lookup_keys = terms.astype(np.int64) * self.block_count + blocks
        list_ids = np.searchsorted(self.keys, lookup_keys)
        return np.where(
            self.keys.take(list_ids, mode="clip") == lookup_keys, list_ids, NOT_INDEXED
        )


@dataclass(frozen=True)
class InvertedIndex:
    """Postings sorted by term and entry, with both tiers of their block maxima.

    ``keys`` holds ``term * size + entry`` for each posting. The postings excluded from ``rare``
    contribute at most ``common_share`` to any entry's score.
    """

    size: int
    terms: np.ndarray
    keys: np.ndarray
    impacts: np.ndarray
    common_share: float
    rare: BlockMaxima
    complete: BlockMaxima

    def term_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the term ID of each word hash, or ``NOT_INDEXED``."""
        return (
            pc.index_in(hashes, pa.array(self.terms)).fill_null(NOT_INDEXED).to_numpy()
        )

    def search(
        self, terms: np.ndarray, offsets: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(query, entry, score)`` for every score at or above ``threshold``.

        Each query is a segment of distinct term IDs. The threshold must exceed ``common_share``.
        """
        rare_threshold = threshold - self.common_share - _SCORE_TOLERANCE
        query_lengths = np.diff(offsets)
        if rare_threshold <= 0:
            raise ValueError(
                f"This index serves only thresholds above {self.common_share}."
            )
        for queries, blocks in self.rare.reaching(terms, offsets, rare_threshold):
            for batch in slice_by_size(query_lengths[queries], _MAX_CELLS_PER_BATCH):
                query_ids = queries[batch]
                cells = np.repeat(
                    np.arange(batch.start, batch.stop), query_lengths[query_ids]
                )
                query_terms = terms[
                    concat_ranges(offsets[query_ids], query_lengths[query_ids])
                ]
                list_ids = self.complete.list_numbers(query_terms, blocks[cells])
                cells = cells[list_ids != NOT_INDEXED]
                list_ids = list_ids[list_ids != NOT_INDEXED]
                is_live = (
                    np.bincount(cells, self.complete.maxima[list_ids])
                    >= threshold - _SCORE_TOLERANCE
                )
                live = np.flatnonzero(is_live[cells])
                for cell, entry, score in self._wand(
                    cells[live], list_ids[live], threshold
                ):
                    yield int(queries[cell]), entry, score

    def _wand(
        self, cells: np.ndarray, list_ids: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Run WAND with one cursor per posting list. Each cell is one query-block pair."""
        maxima = self.complete.maxima
        posting_offsets = self.complete.posting_offsets
        cursors = posting_offsets[list_ids]
        while len(cursors):
            entries = self.keys[cursors] % self.size
            order = np.argsort(cells * self.size + entries)
            cells, list_ids, cursors, entries = (
                a[order] for a in (cells, list_ids, cursors, entries)
            )
            run_offsets = find_run_offsets(cells)
            starts, run_ids = run_offsets[:-1], offsets_to_segment_ids(run_offsets)

            # No entry before the pivot occurs in enough posting lists to reach the threshold.
            bounds = np.append(0, np.cumsum(maxima[list_ids]))
            pivots = (
                np.searchsorted(bounds, bounds[starts] + threshold - _SCORE_TOLERANCE)
                - 1
            )
            has_pivot = pivots < run_offsets[1:]
            pivot_entries = entries[np.clip(pivots, starts, run_offsets[1:] - 1)]
            is_aligned = has_pivot & (entries[starts] == pivot_entries)
            scores = sum_segments(
                self.impacts[cursors] * (entries == pivot_entries[run_ids]), run_offsets
            ).round(9)
            is_match = is_aligned & (scores >= threshold)
            yield from zip(
                *(a[is_match].tolist() for a in (cells[starts], pivot_entries, scores))
            )

            skip_distances = np.maximum(
                (pivot_entries + is_aligned)[run_ids] - entries, 0
            )
            cursors = np.searchsorted(self.keys, self.keys[cursors] + skip_distances)
            is_active = has_pivot[run_ids] & (cursors < posting_offsets[list_ids + 1])
            cells, list_ids, cursors = (
                cells[is_active],
                list_ids[is_active],
                cursors[is_active],
            )


def build_index(
    entries: Sequence[np.ndarray],
    block_size: int = 4,
    common_share: float = 0.25,
    statistics: CollectionStatistics | None = None,
) -> InvertedIndex:
    """Build an index of one or more entries, each a non-empty array of word hashes.

    ``common_share`` affects only search speed; half the search threshold works well.
    When indexing a subset of a collection, pass the collection's ``statistics`` for weighting.
    """
    size = len(entries)
    lengths = np.array(list(map(len, entries)))
    terms, token_ids = np.unique(np.concatenate(entries), return_inverse=True)
    keys, term_freqs = np.unique(
        token_ids * size + offsets_to_segment_ids(lengths_to_offsets(lengths)),
        return_counts=True,
    )
    term_ids, entry_ids = np.divmod(keys, size)

    statistics = statistics or CollectionStatistics(
        size, lengths.mean(), np.bincount(term_ids)
    )
    doc_freqs = statistics.holders[term_ids]
    idf = np.log(1 + (statistics.size - doc_freqs + 0.5) / (doc_freqs + 0.5))
    length_norm = K1 * (1 - B + B * lengths[entry_ids] / statistics.mean_length)
    weights = idf * term_freqs * (K1 + 1) / (term_freqs + length_norm)
    impacts = weights / np.bincount(entry_ids, weights)[entry_ids]

    def build_block_maxima(postings: np.ndarray | slice) -> BlockMaxima:
        block_count = ceil(size / block_size)
        term_block_keys = (term_ids * block_count + entry_ids // block_size)[postings]
        offsets = find_run_offsets(term_block_keys)
        starts = offsets[:-1]
        list_keys = term_block_keys[starts]
        maxima = np.maximum.reduceat(impacts[postings], starts)
        term_offsets = np.searchsorted(
            list_keys, np.arange(len(terms) + 1) * block_count
        )
        return BlockMaxima(block_count, term_offsets, list_keys, maxima, offsets)

    rare = build_block_maxima(
        _compute_cumulative_impacts(entry_ids, doc_freqs, impacts) > common_share
    )
    return InvertedIndex(
        size, terms, keys, impacts, common_share, rare, build_block_maxima(slice(None))
    )


def _compute_cumulative_impacts(
    entry_ids: np.ndarray, doc_freqs: np.ndarray, impacts: np.ndarray
) -> np.ndarray:
    """Return each posting's cumulative impact within its entry, most common terms first."""
    order = np.lexsort((-doc_freqs, entry_ids))
    prefix_sums = np.append(0, np.cumsum(impacts[order]))
    cumulative = np.empty(len(order))
    offsets = find_run_offsets(entry_ids[order])
    cumulative[order] = prefix_sums[1:] - np.repeat(
        prefix_sums[offsets[:-1]], np.diff(offsets)
    )
    return cumulative
