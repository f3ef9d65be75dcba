"""Exact top-N item co-occurrence, without enumerating the pairs of large baskets.

A small basket contributes a bounded number of pairs per item. Large baskets, typically crawler
sessions, are handled through *profiles*: groups of items that appear in exactly the same large
baskets and so have identical overlaps. Overlaps are computed once per profile instead of per item,
and only a profile's few smallest items (its candidates) can reach the top N on that overlap alone.
A single basket of a million items is one profile, and costs a few rows per item.

Profiles are compared with one block of candidates at a time, and only each block's top N are
emitted as rows. Probing one block first gives a lower bound on the required overlap, which prunes
most other baskets and blocks without affecting the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.operators.joins import grid_join, lookup_join, salted_join
from tierhouse.operators.latest import top_n_per_key
from tierhouse.sources.scratch import materialize

SMALL_BASKET_SIZE = 200
BLOCK_ITEMS = 256

_OTHER_ITEM_RENAMES = {"item": "other", "baskets": "other_baskets"}


def top_cooccurring_items(
    basket_items: DataFrame, n: int, small_basket_size: int = SMALL_BASKET_SIZE
) -> DataFrame:
    """Return the top ``n`` other items for each ``item``, by number of shared ``basket`` values.

    Returns ``item``, ``rank``, ``other``, ``shared`` and ``baskets`` (the item's own basket
    count). Ties go to the smaller other item, and duplicate rows count once. ``small_basket_size``
    only selects the execution strategy for a basket and never affects the result.
    """
    deduplicated = materialize(basket_items.select("basket", "item").distinct())
    large_baskets = (
        deduplicated.groupBy("basket")
        .count()
        .filter(F.col("count") > small_basket_size)
        .drop("count")
    )
    if large_baskets.isEmpty():
        pair_counts = _count_small_basket_pairs(deduplicated)
    else:
        large_baskets = materialize(large_baskets)
        small_basket_items = lookup_join(
            deduplicated, large_baskets, ["basket"], "item", "left_anti"
        )
        large_basket_items = lookup_join(
            deduplicated, large_baskets, ["basket"], "item", "left_semi"
        )
        pair_counts = _add_large_basket_counts(
            materialize(_count_small_basket_pairs(small_basket_items)),
            materialize(large_basket_items),
            n,
        )
    top_pairs = top_n_per_key(
        pair_counts, ["item"], [F.desc("shared"), "other"], n, "rank"
    )
    return top_pairs.join(
        deduplicated.groupBy("item").agg(F.count("*").alias("baskets")), "item"
    )


def _count_small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    """Count item pairs in baskets known to be small. Each pair is counted once, then mirrored."""
    baskets = basket_items.groupBy("basket").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    later_items = F.slice("items", F.col("place") + 2, F.size("items"))
    return (
        baskets.select("items", F.posexplode("items").alias("place", "item"))
        .select("item", F.explode(later_items).alias("other"))
        .groupBy("item", "other")
        .agg(F.count("*").alias("shared"))
        .selectExpr("stack(2, item, other, other, item) AS (item, other)", "shared")
    )


def _add_large_basket_counts(
    pair_counts: DataFrame, basket_items: DataFrame, n: int
) -> DataFrame:
    """Add large-basket overlaps to the pair counts, plus top pairs found only in large baskets."""
    basket_sizes = materialize(basket_items.groupBy("basket").count())
    baskets_by_size = F.sort_array(F.collect_list(F.struct("count", "basket")))[
        "basket"
    ]
    # Identify each basket list by two independent 64-bit hashes.
    hashes = (F.xxhash64(F.lit(seed), "baskets").alias(f"d{seed}") for seed in (1, 2))
    profiles = materialize(
        lookup_join(basket_items, basket_sizes, ["basket"], "item")
        .groupBy("item")
        .agg(baskets_by_size.alias("baskets"))
        .withColumn("profile", F.struct(*hashes))
    )
    # Keep one extra candidate, since self-pairs are filtered out below.
    candidates = materialize(
        top_n_per_key(profiles, ["profile"], ["item"], n + 1, "place")
    )
    top_overlaps = _find_top_overlaps(candidates, n + 1)
    large_basket_pairs = (
        salted_join(profiles.drop("baskets"), top_overlaps, ["profile"], "item")
        .filter(F.col("item") != F.col("other"))
        .select("item", "other", F.col("overlap").alias("shared"))
    )
    candidate_pairs = _with_overlaps(pair_counts, profiles.drop("profile")).unionByName(
        large_basket_pairs
    )
    return candidate_pairs.groupBy("item", "other").agg(F.max("shared").alias("shared"))


def _find_top_overlaps(candidates: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` candidates with the highest ``overlap`` per ``profile``, as ``other``.

    Uses size and prefix filtering: to share k of a profile's baskets, a candidate must have at
    least k baskets, and must appear in one of those left after dropping any k - 1 of the profile's.
    The largest are dropped, so only the smallest are searched.
    """
    blocks = _build_candidate_blocks(candidates)
    profiles = candidates.filter("place = 1").select("profile", "baskets")
    probe_blocks = top_n_per_key(
        blocks, ["basket"], [F.desc("richest"), F.desc(F.size("block")), "lot"]
    )
    probes = profiles.withColumn("basket", F.col("baskets")[0])
    top_in_block = _top_candidates_in_block(F.col("block"), n)
    thresholds = materialize(
        salted_join(probes, probe_blocks, ["basket"], "profile").select(
            *profiles.columns,
            F.coalesce(-F.get(top_in_block, n - 1)["loss"], F.lit(1)).alias("needed"),
        )
    )
    basket_prefix = F.slice("baskets", 1, F.size("baskets") - F.col("needed") + 1)
    matches = (
        grid_join(
            thresholds.withColumn("basket", F.explode(basket_prefix)),
            blocks,
            ["basket"],
            BLOCK_ITEMS,
        )
        .filter("richest >= needed")
        .select("profile", "needed", F.inline(top_in_block))
        .filter("-loss >= needed")
    )
    # A candidate can match through several baskets, so duplicate matches must share a rank.
    rank = F.dense_rank().over(Window.partitionBy("profile").orderBy("loss", "other"))
    top_matches = matches.withColumn("rank", rank).filter(F.col("rank") <= n)
    return materialize(
        top_matches.selectExpr("profile", "other", "-loss AS overlap").distinct()
    )


def _build_candidate_blocks(candidates: DataFrame) -> DataFrame:
    """Group each basket's candidates into blocks of about ``BLOCK_ITEMS`` by similar basket count."""
    exploded = candidates.select(
        F.explode("baskets").alias("basket"),
        F.floor(F.log2(F.size("baskets")) * 2).alias("grade"),
        F.struct("item", "baskets").alias("leader"),
    )
    num_blocks = F.ceil(F.count("*") / BLOCK_ITEMS).alias("lots")
    block_counts = materialize(exploded.groupBy("basket", "grade").agg(num_blocks))
    return materialize(
        lookup_join(exploded, block_counts, ["basket", "grade"], "leader")
        .groupBy("basket", "grade", F.pmod(F.hash("leader.item"), "lots").alias("lot"))
        .agg(
            F.collect_list("leader").alias("block"),
            F.max(F.size("leader.baskets")).alias("richest"),
        )
    )


def _top_candidates_in_block(block: Column, n: int) -> Column:
    """Return a block's top ``n`` candidates by overlap with ``baskets``, negated as ``loss``."""

    def score_candidate(candidate: Column) -> Column:
        overlap = F.size(F.array_intersect("baskets", candidate["baskets"]))
        return F.struct((-overlap).alias("loss"), candidate["item"].alias("other"))

    return F.slice(F.sort_array(F.transform(block, score_candidate)), 1, n)


def _with_overlaps(pair_counts: DataFrame, item_baskets: DataFrame) -> DataFrame:
    """Add the number of shared large baskets to each small-basket pair count."""
    with_item_baskets = lookup_join(
        pair_counts, item_baskets, ["item"], "other", "left"
    )
    joined = lookup_join(
        with_item_baskets,
        item_baskets.withColumnsRenamed(_OTHER_ITEM_RENAMES),
        ["other"],
        "item",
        "left",
    )
    overlap = F.zeroifnull(F.array_size(F.array_intersect("baskets", "other_baskets")))
    return joined.select("item", "other", (F.col("shared") + overlap).alias("shared"))
