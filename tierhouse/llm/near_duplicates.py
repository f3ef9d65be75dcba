"""Near-duplicate detection using min-max hash LSH, verified against full shingle sets.

1. Scan the texts once and write a sketch of about 400 bytes per document.
2. Link documents with identical shingle sets to the smallest id, which represents them from then on.
3. Group documents that share a band into candidate groups, and split oversized groups losslessly.
4. Scan again to build full shingle sets for the candidates only, and verify links against them.
5. Compute connected components in Spark.

Every step is materialized in the shared folder, so losing an executor costs only its running tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.batches import with_computed_columns
from tierhouse.llm.confirmation import verify_candidate_links
from tierhouse.llm.filtering import filter_preserving_schema
from tierhouse.llm.minmax_hashing import SET_FIELDS, SKETCH_FIELDS, MinMaxHasher
from tierhouse.llm.neighbourhoods import (
    build_candidate_groups,
    get_candidate_doc_ids,
    split_oversized_groups,
)
from tierhouse.operators.components import connected_components
from tierhouse.operators.joins import lookup_join
from tierhouse.operators.skew import with_group_aggregates
from tierhouse.sources.scratch import materialize


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold_percent: int = 75,
    hasher: MinMaxHasher = MinMaxHasher(),
    tile_side: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``threshold_percent``. ``component_id`` is the smallest id in the connected component, and that
    document is marked ``kept``. There are no false positives; see :class:`MinMaxHasher` for the
    false negative rate. ``tile_side`` bounds how much a task compares at once and does not affect
    recall.

    Texts that are null or have no words are never linked. Rows that share an id are treated as one
    document, which can be linked through any of its texts. Rows with a null id are never linked,
    have a null component and are kept. Other columns are ignored. ``docs`` is scanned twice.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    sketches = materialize(
        with_computed_columns(docs, hasher.sketch_columns, SKETCH_FIELDS).drop("text")
    )
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    exact_matches = with_group_aggregates(
        valid_sketches.select("doc_id", "fingerprint"),
        ["fingerprint"],
        {"partner": F.min("doc_id")},
    )
    representatives = valid_sketches.groupBy("fingerprint", "bands").agg(
        F.min("doc_id").alias("doc_id")
    )
    doc_bands = materialize(representatives.select("doc_id", "bands"))
    groups = build_candidate_groups(
        doc_bands.select("doc_id", F.explode("bands").alias("bucket"))
    )

    candidates = lookup_join(
        docs, get_candidate_doc_ids(groups), ["doc_id"], "text", "semi"
    ).distinct()
    shingle_sets = materialize(
        with_computed_columns(candidates, hasher.set_columns, SET_FIELDS).drop("text")
    )
    groups = split_oversized_groups(groups, shingle_sets, threshold_percent, tile_side)
    links = verify_candidate_links(groups, shingle_sets, threshold_percent, tile_side)
    roots = connected_components(
        links.unionByName(exact_matches.select("doc_id", "partner"))
    )

    shingle_counts = sketches.select("doc_id", "n_shingles")
    joined = lookup_join(
        shingle_counts, roots.toDF("doc_id", "root"), ["doc_id"], "n_shingles", "left"
    )
    component_id = F.coalesce("root", "doc_id").alias("component_id")
    return joined.select(
        "doc_id", "n_shingles", component_id, F.isnull("root").alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one row of ``docs`` per group from :func:`find_near_duplicate_groups`.

    The schema is unchanged. If several rows share a kept id, the one with the greatest text is
    retained, with ties broken by the greatest JSON representation. All rows with a null id are kept.
    """
    id_counts = groups.filter("doc_id IS NOT NULL").groupBy("doc_id", "kept").count()
    affected_ids = materialize(
        id_counts.filter("NOT kept OR count > 1").select("doc_id", "kept")
    )
    repeated_ids = affected_ids.filter("kept")

    def deduplicate(df: DataFrame) -> DataFrame:
        unique_rows = lookup_join(df, affected_ids, ["doc_id"], "text", "anti").select(
            "row"
        )
        if repeated_ids.isEmpty():
            return unique_rows
        selected_row = F.max_by("row", F.struct("text", F.to_json("row"))).alias("row")
        duplicate_rows = lookup_join(df, repeated_ids, ["doc_id"], "text", "semi")
        return unique_rows.union(
            duplicate_rows.groupBy("doc_id").agg(selected_row).select("row")
        )

    return filter_preserving_schema(docs, ["doc_id", "text"], deduplicate)
