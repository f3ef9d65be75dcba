"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and in practice the number of iterations is logarithmic in the length of the longest
path. Each edge is stored as a ``node`` and a smaller ``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.operators.skew import HotKeys, find_hot_keys, with_group_aggregates
from tierhouse.sources.scratch import IterationCheckpointer


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of a two-column edge list to the smallest node in its component.

    Returns ``node`` and ``root``. The smallest node of each component has no row of its own.
    """
    src_col, dst_col = edges.columns
    current_edges = edges.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    checkpointer = IterationCheckpointer()
    while True:
        current_edges = checkpointer.advance(current_edges.distinct())
        neighbours = current_edges.selectExpr(
            "stack(2, node, root, root, node) AS (centre, neighbour)"
        )
        if _is_star_forest(neighbours):
            return current_edges
        # Large-star never raises a node's count of smaller neighbours, so both steps share hot keys.
        hot_keys = find_hot_keys(neighbours, ["centre"])
        current_edges = _small_star(_large_star(neighbours, hot_keys), hot_keys)


def _is_star_forest(neighbours: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one neighbour."""
    has_smaller = F.bool_or(F.col("neighbour") < F.col("centre"))
    nodes = neighbours.groupBy("centre").agg(
        (has_smaller & (F.count("*") > 1)).alias("can_move")
    )
    return nodes.filter("can_move").isEmpty()


def _large_star(neighbours: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        with_group_aggregates(
            neighbours, ["centre"], {"smallest": F.min("neighbour")}, hot_keys
        )
        .filter(F.col("neighbour") > F.col("centre"))
        .select(
            F.col("neighbour").alias("node"),
            F.least("centre", "smallest").alias("root"),
        )
    )


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min_root = with_group_aggregates(
        edges, ["node"], {"smallest": F.min("root")}, hot_keys
    )
    new_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return with_min_root.select(new_node.alias("node"), F.col("smallest").alias("root"))
