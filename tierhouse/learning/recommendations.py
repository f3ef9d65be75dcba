"""Personalized product recommendations from an item-based nearest-neighbour model.

The affinity between two products (the ``tie`` column) is based on direct user transitions between
them (after Deshpande and Karypis, "Item-Based Top-N Recommendation Algorithms", 2004). No affinity
is discarded, every product has a score for every user, and the result is the exact top N by that
score. Popular products have long tails of weak affinities, which are scanned only as deep as they
could affect a user's top N.
"""

from __future__ import annotations

from datetime import datetime
from math import ceil, isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.analytics.sessions import EVENT_ORDER
from tierhouse.functions.text import is_non_empty
from tierhouse.models.gold import ADD_TO_CART, PRODUCT_VIEW, PURCHASE
from tierhouse.operators.frames import union_all
from tierhouse.operators.joins import grid_join, lookup_join
from tierhouse.operators.latest import top_n_per_key
from tierhouse.operators.sequences import (
    explode_sequence,
    with_lag_or_lead,
    with_global_row_number,
    with_row_number,
)
from tierhouse.sources.scratch import materialize

# Smoothing added to a product's transition count, so a few chance transitions get a low affinity.
PRIOR_TRANSITIONS = 10
# Spark sizes tasks by a join's input bytes, but scoring needs memory for its output rows.
TIES_PER_TASK = 1_000_000
# Factor by which each pass increases the search depth for unresolved users.
_DEPTH_GROWTH_FACTOR = 4


def interactions(events: DataFrame) -> DataFrame:
    """Return the view, add-to-cart and purchase events that have both a user and a product ID."""
    is_interaction = F.col("event_name").isin(PRODUCT_VIEW, ADD_TO_CART, PURCHASE)
    valid_df = events.filter(
        is_interaction & is_non_empty("user_id") & is_non_empty("product_id")
    )
    return valid_df.select("user_id", "product_id", *EVENT_ORDER)


def recommend(
    events: DataFrame, trained_before: datetime, count: int = 10, head: int = 50
) -> DataFrame:
    """Return the top ``count`` unseen products for each user active before ``trained_before``.

    A product's score is the sum of its affinities from the products in the user's history.
    Products with no such affinity rank last, by popularity, with scores of 0 and below. A user gets
    fewer results only after interacting with nearly the whole catalogue. ``head`` is the number of
    neighbours per product scanned for all users; it affects performance but never the results.
    """
    history = materialize(
        interactions(events).filter(F.col("event_ts") < trained_before)
    )
    user_items = materialize(history.select("user_id", "product_id").distinct())
    candidates = [
        _get_candidate_affinities(
            user_items, compute_item_affinities(history), count, head
        ),
        _get_popular_candidates(user_items, count),
        user_items.withColumn("is_known", F.lit(True)),
    ]
    scored = (
        union_all(candidates)
        .groupBy("user_id", "product_id")
        .agg(
            F.coalesce(F.sum("tie"), 1 / F.min("popularity_rank") - 1).alias("score"),
            F.max("is_known").alias("is_known"),
        )
        .filter(F.col("is_known").isNull())
    )
    top_n = top_n_per_key(
        scored, ["user_id"], [F.desc("score"), "product_id"], count, "pick_rank"
    )
    return top_n.select("user_id", "pick_rank", "product_id", "score")


def compute_item_affinities(history: DataFrame) -> DataFrame:
    """Return each product's neighbours with their smoothed share of its transitions."""
    symmetric_pairs = (
        "stack(2, product_id, before, before, product_id) AS (product_id, neighbour)"
    )
    transitions = materialize(
        with_lag_or_lead(history, ["user_id"], EVENT_ORDER, "product_id", "before")
        .filter(F.col("product_id") != F.col("before"))
        .selectExpr(symmetric_pairs)
        .groupBy("product_id", "neighbour")
        .count()
    )
    totals = materialize(
        transitions.groupBy("product_id").agg(F.sum("count").alias("total"))
    )
    # Quantize to multiples of 2**-24 so that sums are exact and results do not depend on row order.
    affinity = (
        F.ceil(F.col("count") / (F.col("total") + PRIOR_TRANSITIONS) * 2**24) / 2**24
    )
    with_totals = lookup_join(transitions, totals, ["product_id"], "neighbour")
    return materialize(
        with_totals.select("product_id", "neighbour", affinity.alias("tie"))
    )


def _get_candidate_affinities(
    user_items: DataFrame, affinities: DataFrame, count: int, head: int
) -> DataFrame:
    """Return all affinities (``user_id``, ``product_id``, ``tie``) to each user's top-N candidates.

    Uses iterative deepening: each pass resolves most pending users, and the next searches deeper
    for the rest. The final pass scans full neighbour lists, once that at most doubles the cost.
    """
    rank_order = [F.desc("tie"), "neighbour"]
    neighbours = materialize(
        with_row_number(affinities, ["product_id"], rank_order, "place")
    )
    lengths = materialize(
        neighbours.groupBy("product_id").agg(F.count("*").alias("length"))
    )
    pending = lookup_join(user_items, lengths, ["product_id"], "user_id")
    results = []
    depth = max(head, 1)
    total_rows = 0
    is_last = False
    while not is_last:
        pending = materialize(pending)
        size_aggs = (
            F.sum(F.least("length", F.lit(depth))),
            F.sum("length"),
            F.max("length"),
        )
        scan_rows, full_scan_rows, max_length = pending.agg(
            *map(F.zeroifnull, size_aggs)
        ).first()
        total_rows += scan_rows
        if is_last := full_scan_rows <= total_rows:
            depth, scan_rows = max_length, full_scan_rows
        num_tasks = max(
            ceil(scan_rows / TIES_PER_TASK),
            user_items.sparkSession.sparkContext.defaultParallelism,
        )
        resolved, pending = _search_to_depth(
            pending, neighbours, depth, count, num_tasks
        )
        results.append(resolved)
        depth *= _DEPTH_GROWTH_FACTOR
    return union_all(results).select(
        "user_id", F.col("neighbour").alias("product_id"), "tie"
    )


def _search_to_depth(
    user_items: DataFrame, neighbours: DataFrame, depth: int, count: int, num_tasks: int
) -> tuple[DataFrame, DataFrame]:
    """Return candidate affinities for users resolved at ``depth``, and ``user_items`` for the rest.

    The heads of the neighbour lists give each user partial scores. The *slack*, the sum of each
    tail's highest affinity, is an upper bound on what the tails can add to any product. If it is
    below the ``count``-th partial score, only products within the slack of that score remain
    candidates. Only their affinities are then fetched from the tails, unless that requires more
    lookups than the heads had rows.
    """
    heads = neighbours.filter(F.col("place") <= depth)
    tails = neighbours.filter(F.col("place") > depth)
    tail_bounds = neighbours.filter(F.col("place") == depth + 1).select(
        "product_id", "tie"
    )
    user_stats = materialize(
        lookup_join(user_items, tail_bounds, ["product_id"], "user_id", "left")
        .groupBy("user_id")
        .agg(
            F.sum(F.least("length", F.lit(depth))).alias("size"),
            F.count("tie").alias("tails"),
            F.zeroifnull(F.sum("tie")).alias("slack"),
        )
        .withColumn("lots", F.ceil(F.col("size") / TIES_PER_TASK))
    )
    with_stats = lookup_join(
        user_items,
        user_stats.select("user_id", "slack", "lots"),
        ["user_id"],
        "product_id",
    )
    candidates = materialize(
        _prune_candidates(materialize(with_stats), heads, count, num_tasks)
    )
    unresolved_users = materialize(
        user_stats.filter("tails > 0")
        .join(candidates.groupBy("user_id").count(), "user_id", "left")
        .filter("count IS NULL OR lots > 1 OR count * tails > size")
        .select("user_id")
    )
    partial_scores = lookup_join(
        candidates, unresolved_users, ["user_id"], "neighbour", "anti"
    )
    tail_affinities = (
        partial_scores.drop("tie")
        .repartition(num_tasks, "user_id")
        .join(user_items.filter(F.col("length") > depth), "user_id")
        .join(tails, ["product_id", "neighbour"])
    )
    pending = lookup_join(
        user_items, unresolved_users, ["user_id"], "product_id", "semi"
    )
    return (
        partial_scores.unionByName(tail_affinities.select(*partial_scores.columns)),
        pending,
    )


def _prune_candidates(
    user_items: DataFrame, heads: DataFrame, count: int, num_tasks: int
) -> DataFrame:
    """Keep partial scores within ``slack`` of the ``count``-th, or none if the slack reaches it.

    Scores are aggregated and filtered in the same task, so pruned scores are never materialized.
    If a user has too many affinities for one task, the candidates are hashed into ``lots``
    buckets, each of which is pruned independently.
    """
    # A self-affinity of -inf excludes the products that a user has already interacted with.
    self_affinities = heads.filter("place = 1").withColumns(
        {"neighbour": F.col("product_id"), "tie": F.lit(float("-inf"))}
    )
    affinities = heads.unionByName(self_affinities).drop("place")
    bucket = F.xxhash64("user_id", F.pmod(F.hash("neighbour"), "lots"))
    by_score = Window.partitionBy("lot", "user_id").orderBy(F.desc("tie"))
    bucket_window = by_score.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        grid_join(
            user_items, affinities, ["product_id"], isqrt(TIES_PER_TASK), num_tasks
        )
        .select(bucket.alias("lot"), "user_id", "slack", "neighbour", "tie")
        .repartition(num_tasks, "lot")
        .groupBy("lot", "user_id", "neighbour")
        .agg(F.sum("tie").alias("tie"), F.max("slack").alias("slack"))
        .filter("tie > 0")
        .withColumn(
            "last_pick",
            F.zeroifnull(F.nth_value("tie", max(count, 1)).over(bucket_window)),
        )
        .filter("(slack = 0 OR slack < last_pick) AND tie >= last_pick - slack")
        .select("user_id", "neighbour", "tie")
    )


def _get_popular_candidates(user_items: DataFrame, count: int) -> DataFrame:
    """Return the n + ``count`` most popular products for each user with n seen products.

    This always leaves enough candidates after the seen products are excluded.
    """
    user_counts = user_items.groupBy("product_id").count()
    ranking = with_global_row_number(
        user_counts, [F.desc("count"), "product_id"], "popularity_rank"
    )
    user_ranks = explode_sequence(
        user_items.groupBy("user_id").count(), F.col("count") + count, "popularity_rank"
    )
    return lookup_join(
        user_ranks.drop("count"), ranking.drop("count"), ["popularity_rank"], "user_id"
    )
