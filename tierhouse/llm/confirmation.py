"""Verify candidate links within neighbourhoods using exact Jaccard similarity of shingle sets.

Every document is first compared with its pivot. Documents that match the pivot are already
connected and need no pairwise comparison. Each unmatched document is compared with the whole
neighbourhood, in tiles of bounded size that emit at most one link per document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.arrays import (
    find_run_offsets,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from tierhouse.operators.joins import lookup_join, salted_join
from tierhouse.operators.skew import find_hot_keys, with_group_aggregates
from tierhouse.sources.scratch import materialize

# A document with more shingles than this occupies multiple slots in a tile.
_SHINGLES_PER_SLOT = 1_000
_COLUMNS_PER_BATCH = 2_048


def verify_candidate_links(
    candidates: DataFrame, shingle_sets: DataFrame, threshold_pct: int, tile_side: int
) -> DataFrame:
    """Return ``(doc_id, partner)`` edges spanning each neighbourhood's connected components."""
    hot_keys = find_hot_keys(candidates, ["pivot"])
    pivot_sets = shingle_sets.select(
        F.col("doc_id").alias("pivot"), F.col("shingles").alias("centre")
    )
    sizes = (F.size(c).cast("bigint") for c in ("shingles", "centre"))
    overlap = F.size(F.array_intersect("shingles", "centre")).cast("bigint")
    pivot_comparisons = materialize(
        salted_join(candidates, pivot_sets, ["pivot"], "doc_id", hot=hot_keys)
        .join(shingle_sets, "doc_id")
        .select(
            "pivot",
            "doc_id",
            F.ceil(F.size("shingles") / _SHINGLES_PER_SLOT).alias("places"),
            _is_similar(overlap, *sizes, threshold_pct).alias("linked"),
        )
    )
    grid_aggregates = {
        "documents": F.count("*"),
        "all_places": F.sum("places"),
        "outside_places": F.sum(F.when(~F.col("linked"), F.col("places"))),
    }
    tiles = materialize(
        with_group_aggregates(pivot_comparisons, ["pivot"], grid_aggregates, hot_keys)
        .filter("documents > 1 AND outside_places > 0")
        .select(
            "pivot",
            "doc_id",
            F.explode(_assign_document_tiles(tile_side)).alias("tile"),
        )
    )
    tile_links = (
        lookup_join(shingle_sets, tiles, ["doc_id"], "doc_id")
        .groupBy("pivot", "tile")
        .applyInArrow(
            lambda tile: _compute_tile_links(tile, threshold_pct),
            "doc_id bigint, partner bigint",
        )
    )
    pivot_links = pivot_comparisons.filter("linked").select(
        "doc_id", F.col("pivot").alias("partner")
    )
    return pivot_links.unionByName(tile_links)


def _is_similar(overlap, size, other_size, threshold_pct: int):
    """Check ``100 * overlap >= threshold_pct * union`` on Spark columns or NumPy arrays."""
    return (100 + threshold_pct) * overlap >= threshold_pct * (size + other_size)


def _assign_document_tiles(tile_side: int) -> Column:
    """Return a document's tile ids in a grid of unmatched documents (rows) by all (columns)."""
    num_rows, num_columns = (
        F.ceil(F.col(name) / tile_side) for name in ("outside_places", "all_places")
    )
    row, column = (
        F.pmod(F.xxhash64("doc_id"), count) for count in (num_rows, num_columns)
    )
    column_tiles = F.transform(
        F.sequence(F.lit(0), num_rows - 1), lambda i: i * num_columns + column
    )
    row_tiles = F.sequence(row * num_columns, (row + 1) * num_columns - 1)
    return F.when(F.col("linked"), column_tiles).otherwise(
        F.array_union(column_tiles, row_tiles)
    )


def _compute_tile_links(tile: pa.Table, threshold_pct: int) -> pa.Table:
    """Link each document to the first member of its connected component within the tile."""
    ids = tile["doc_id"].to_numpy()
    shingle_sets = tile["shingles"].combine_chunks()
    sizes = pc.list_value_length(shingle_sets).to_numpy().astype(np.int64)
    overlaps = _compute_pairwise_overlaps(
        shingle_sets.flatten().to_numpy(), lengths_to_offsets(sizes)
    )
    adjacency = _is_similar(overlaps, sizes[:, None], sizes, threshold_pct)
    partners = ids.copy()
    unvisited = adjacency.any(axis=0)
    while unvisited.any():
        root = unvisited.argmax()
        frontier = np.array([root])
        while len(frontier):
            partners[frontier], unvisited[frontier] = ids[root], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return pa.table({"doc_id": ids, "partner": partners}).filter(ids != partners)


def _compute_pairwise_overlaps(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count shingles shared by each pair of sets, as the incidence matrix times its transpose."""
    num_sets = len(offsets) - 1
    order = np.argsort(shingles)
    set_ids = offsets_to_segment_ids(offsets)[order]
    run_offsets = find_run_offsets(shingles[order])
    shared_runs = np.flatnonzero(np.diff(run_offsets) > 1)
    overlaps = np.zeros((num_sets, num_sets), np.int64)
    for start in range(0, len(shared_runs), _COLUMNS_PER_BATCH):
        columns = shared_runs[start : start + _COLUMNS_PER_BATCH]
        lengths = run_offsets[columns + 1] - run_offsets[columns]
        incidence = np.zeros((num_sets, len(columns)), np.float32)
        incidence[
            set_ids[concat_ranges(run_offsets[columns], lengths)],
            offsets_to_segment_ids(lengths_to_offsets(lengths)),
        ] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
