"""Build candidate groups from buckets of similar documents without enumerating all pairs.

A candidate group consists of a ``pivot`` document and the ``doc_id`` rows assigned to it. Any two
documents that share a bucket appear together in at least one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.operators.joins import lookup_join
from tierhouse.operators.skew import find_hot_keys, with_group_aggregates
from tierhouse.sources.scratch import materialize


def build_candidate_groups(bucket_members: DataFrame) -> DataFrame:
    """Build ``(pivot, doc_id)`` rows from distinct ``(bucket, doc_id)`` rows.

    A bucket's pivot is the member with the most collisions across all of its buckets, i.e. the
    most central document in a cluster of near duplicates. It becomes the pivot of nearly all the
    cluster's buckets, which merges them into one group, and most other members link to it directly.
    """
    shared_buckets = materialize(
        bucket_members.groupBy("bucket").count().filter("count > 1")
    )
    colliding_members = materialize(
        lookup_join(bucket_members, shared_buckets, ["bucket"], "doc_id")
    )
    collision_count = F.sum("count").over(Window.partitionBy("doc_id"))
    pivot = F.max_by("doc_id", F.struct("collisions", "doc_id"))
    assignments = with_group_aggregates(
        colliding_members.withColumn("collisions", collision_count),
        ["bucket"],
        {"pivot": pivot},
        find_hot_keys(colliding_members, ["bucket"]),
    )
    return materialize(
        assignments.filter("doc_id != pivot").select("pivot", "doc_id").distinct()
    )


def get_candidate_doc_ids(groups: DataFrame) -> DataFrame:
    """Return the distinct ``doc_id`` values of all pivots and group members."""
    return materialize(
        groups.selectExpr("stack(2, pivot, doc_id) AS doc_id").distinct()
    )


def split_oversized_groups(
    groups: DataFrame, shingle_sets: DataFrame, threshold_percent: int, max_size: int
) -> DataFrame:
    """Split groups of more than ``max_size`` documents by their members' rarest shingles.

    Pairs that meet the similarity threshold still share a group afterwards. A group whose members
    share only boilerplate is eliminated and needs no comparisons.
    """
    oversized_groups = materialize(
        groups.groupBy("pivot").count().filter(F.col("count") > max_size)
    )
    if oversized_groups.isEmpty():
        return groups
    member_ids = get_candidate_doc_ids(
        lookup_join(groups, oversized_groups, ["pivot"], "doc_id", "semi")
    )
    prefixes = _get_prefix_shingles(
        lookup_join(shingle_sets, member_ids, ["doc_id"], "doc_id", "semi"),
        threshold_percent,
    )
    small_groups = lookup_join(groups, oversized_groups, ["pivot"], "doc_id", "anti")
    return materialize(
        small_groups.unionByName(build_candidate_groups(prefixes)).distinct()
    )


def _get_prefix_shingles(shingle_sets: DataFrame, threshold_percent: int) -> DataFrame:
    """Apply the prefix filter of Xiao et al. (2008) and return ``(bucket, doc_id)`` rows.

    With shingles ordered by ascending document frequency, the overlap of two sets is bounded by
    the length of each set's suffix starting at their first shared shingle. A shingle is kept only
    if its suffix could meet the similarity threshold against the smallest set containing it.
    """
    postings = shingle_sets.selectExpr(
        "doc_id", "bigint(size(shingles)) size", "explode(shingles) bucket"
    )
    aggregates = {"holders": F.count("*"), "smallest": F.min("size")}
    shared_shingles = with_group_aggregates(postings, ["bucket"], aggregates).filter(
        "holders > 1"
    )
    frequency_window = Window.partitionBy("doc_id", "size").orderBy(
        F.desc("holders"), "bucket"
    )
    suffix_length = F.col("rest")
    set_size = F.col("size")
    return materialize(
        shared_shingles.withColumn(
            "rest", F.row_number().over(frequency_window).cast("bigint")
        )
        .filter(100 * suffix_length >= threshold_percent * set_size)
        .filter(
            (100 + threshold_percent) * suffix_length
            >= threshold_percent * (set_size + F.col("smallest"))
        )
        .select("bucket", "doc_id")
        .distinct()
    )
