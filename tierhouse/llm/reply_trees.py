"""Select conversations from reply trees.

Paths are computed by pointer jumping. Each self-join doubles the number of ancestors covered per
message, so a depth of d takes log2(d) joins. Trees are excluded from these joins as early as
possible, so one deep thread adds no shuffles for the others. The joins carry only ids and sums.
Texts are never materialized in intermediate results, and those of small trees are shuffled once, to
attach them to the selected paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.operators.frames import union_all
from tierhouse.operators.joins import salted_join
from tierhouse.operators.sequences import with_row_number
from tierhouse.operators.skew import find_hot_keys, with_group_aggregates
from tierhouse.sources.scratch import materialize

# The tree key is a struct so that joins on ``conv_id`` are null-safe.
_NODE_KEYS = ["tree", "node"]
_PATH_COLUMNS = ["branch", "branch_score", "n_turns"]


def to_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert ``(conv_id, turn, role, text)`` rows to messages that each reply to the previous one.

    All rows are preserved: null turns sort last, and ties on turn are broken by role and text.
    Very large conversations are numbered in slices across many tasks. Other columns are ignored.
    """
    content_columns = "turn", "role", "text"
    sort_order = list(map(F.asc_nulls_last, content_columns))
    numbered = with_row_number(
        turns.select("conv_id", *content_columns), ["conv_id"], sort_order, "message_id"
    )
    return numbered.select("conv_id", "message_id", "role", "text").withColumns(
        {"parent_id": F.nullif(F.col("message_id") - 1, F.lit(0)), "score": F.lit(0.0)}
    )


def select_top_branches(
    messages: DataFrame, max_branches: int = 1, edges: DataFrame | None = None
) -> DataFrame:
    """Return the turns of the top ``max_branches`` root-to-leaf paths in each tree.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
    The result has ``conv_id``, ``branch`` (1-based rank), ``branch_score``, ``n_turns``,
    ``turn`` (0-based), ``role`` and ``text``. Paths are ranked by highest mean message score, then
    greatest length, then smallest leaf id.

    Null and NaN scores are treated as 0, and rows with a null ``conv_id`` form their own tree. A
    message whose parent is null or missing is a root. Rows with the same id are deduplicated by
    highest score. Messages that have no id, or are in or below a cycle, belong to no path and are
    dropped. Other columns are ignored.

    ``messages`` is scanned twice, first without ``role`` and ``text``. If it is not materialized,
    pass the same rows computed without those columns as ``edges``.
    """
    versions = _build_message_versions(messages if edges is None else edges)
    tree_key = F.struct("conv_id")
    large_trees = find_hot_keys(versions.withColumn("tree", tree_key), ["tree"])
    deduplicated = (
        versions.groupBy("conv_id", "node")
        .agg(F.max("version").alias("version"))
        .select(tree_key.alias("tree"), "node", "version.*")
    )
    nodes = materialize(
        with_group_aggregates(
            deduplicated, ["tree"], {"size": F.count("*")}, large_trees
        )
    )
    paths, jump_tables = _compute_root_paths(nodes, bool(large_trees))
    parents = nodes.select("tree", F.col("ancestor").alias("node")).distinct()
    rank_window = Window.partitionBy("tree").orderBy(
        *map(F.desc, ("branch_score", "length")), "node"
    )
    leaves = materialize(
        paths.join(parents, _NODE_KEYS, "anti")
        .withColumn("branch_score", F.round(F.col("total") / F.col("length"), 9))
        .withColumn("branch", F.row_number().over(rank_window))
        .filter(F.col("branch") <= max_branches)
        .withColumns({"n_turns": F.col("length"), "turn": F.col("length") - 1})
        .select(*_NODE_KEYS, *_PATH_COLUMNS, "turn")
    )
    return _with_message_texts(
        materialize(_expand_ancestors(leaves, jump_tables)), messages, bool(large_trees)
    )


def _expand_ancestors(leaves: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Return the leaves and all their ancestors, starting each path at the longest jump that fits.

    A turn's distance from its leaf is a unique sum of distinct powers of two, so each turn is
    emitted exactly once.
    """
    turns = leaves.limit(0)
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        ancestor = F.struct(
            F.col("ancestor").alias("node"), (F.col("turn") - 2**level).alias("turn")
        )
        node_and_ancestor = F.inline(F.array(F.struct("node", "turn"), ancestor))
        starting_leaves = leaves.filter(F.shiftright("turn", level) == 1)
        joined = turns.unionByName(starting_leaves).join(jump_table, _NODE_KEYS, "left")
        turns = joined.select("tree", *_PATH_COLUMNS, node_and_ancestor).filter(
            "turn >= 0"
        )
    return turns.unionByName(leaves.filter("turn = 0"))


def _build_message_versions(messages: DataFrame, *content_columns: str) -> DataFrame:
    """Return ``conv_id``, ``node`` and a ``version`` struct whose maximum is used to deduplicate."""
    score = F.nanvl(F.coalesce(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0))
    version = F.struct(
        score.alias("total"), F.col("parent_id").alias("ancestor"), *content_columns
    )
    return messages.filter(F.col("message_id").isNotNull()).select(
        "conv_id", F.col("message_id").alias("node"), version.alias("version")
    )


def _with_message_texts(
    turns: DataFrame, messages: DataFrame, has_large_tree: bool
) -> DataFrame:
    """Attach ``role`` and ``text`` to turns by grouping each message with its path positions.

    A message has at most one position per selected path. Unlike a join, this can keep each tree in
    one partition, so formatting needs no further shuffle. The inputs are repartitioned separately,
    so messages that are already partitioned by tree are not shuffled again.
    """
    positions = turns.select(
        "tree.conv_id", "node", F.struct(*_PATH_COLUMNS, "turn").alias("place")
    )
    inputs = positions, _build_message_versions(messages, "role", "text")
    return (
        union_all(df if has_large_tree else df.repartition("conv_id") for df in inputs)
        .groupBy("conv_id", "node")
        .agg(F.collect_list("place").alias("places"), F.max("version").alias("version"))
        .select("conv_id", F.inline("places"), "version.role", "version.text")
    )


def _compute_root_paths(
    nodes: DataFrame, has_large_tree: bool
) -> tuple[DataFrame, list[DataFrame]]:
    """Return each root path's ``length`` and ``total`` score, and jump tables for 1, 2, 4, ... hops."""
    # Only a large tree can have an ancestor with enough descendants to skew the join.
    hot_keys = None if has_large_tree else {}
    paths = nodes.select(*_NODE_KEYS, "ancestor", "total", "size").withColumn(
        "length", F.expr("1L")
    )
    resolved = []
    jump_tables = []
    previous_count = None
    while True:
        resolved.append(paths.filter("ancestor IS NULL"))
        # A path longer than its tree's node count contains a cycle.
        pending = paths.filter("ancestor IS NOT NULL AND length <= size")
        pending_count = pending.count()
        # Each iteration resolves at least one path as long as any can still reach a root.
        if pending_count in (0, previous_count):
            return union_all(resolved), jump_tables
        active_trees = union_all([pending, *resolved]).filter(
            F.col("size") >= 2 ** len(jump_tables)
        )
        ancestor_paths = active_trees.select(
            *_NODE_KEYS, "ancestor", "total", "length"
        ).toDF("tree", "ancestor", "next", "total_above", "length_above")
        extended_paths = salted_join(
            pending, ancestor_paths, ["tree", "ancestor"], "node", "left", hot_keys
        ).select(
            *_NODE_KEYS,
            "size",
            F.col("next").alias("ancestor"),
            *(
                (F.col(c) + F.zeroifnull(f"{c}_above")).alias(c)
                for c in ("total", "length")
            ),
        )
        jump_tables.append(pending.select(*_NODE_KEYS, "ancestor"))
        paths = materialize(extended_paths)
        previous_count = pending_count
