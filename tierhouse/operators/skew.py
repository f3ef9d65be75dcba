"""Hot key detection, and group aggregates that avoid sending a hot key to a single task.

A store terminal, guest account or faulty client can make up a third of a table, and adaptive query
execution does not split window partitions. Keys are therefore counted first, and hot keys are
processed separately. This reads the input more than once: pass a stored table or the result of
:func:`tierhouse.sources.scratch.materialize`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierhouse.operators.frames import alias_columns

HOT_KEY_ROWS_SETTING = "spark.tierhouse.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
MAX_HOT_KEYS = 10_000
# A key below the threshold is still hot if it exceeds both this and the mean rows per partition.
MIN_HOT_KEY_ROWS = 200

# Maps each hot key's 64-bit hash to its row count.
HotKeys = Mapping[int, int]


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is hot, regardless of table size."""
    return max(int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))), 1)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Count rows per key and return the hot keys. They affect only the plan, never the result.

    At most the ``MAX_HOT_KEYS`` largest are returned, so any key beyond that limit has under 0.01%
    of the rows. A key whose hash collides with a hot key is simply treated as hot.
    """
    spark, count = df.sparkSession, F.col("count")
    configured_threshold = get_hot_key_threshold(spark)
    candidate_hash = F.when(
        count > min(configured_threshold, MIN_HOT_KEY_ROWS), F.col("hash")
    )
    key_counts = df.groupBy(F.xxhash64(*keys).alias("hash")).count()
    # Sum all small keys under a null hash so the same job also yields the total row count.
    candidate_counts = key_counts.groupBy(candidate_hash).agg(
        F.sum(count).alias("count")
    )
    top_counts = dict(
        candidate_counts.orderBy(count.desc()).limit(MAX_HOT_KEYS).collect()
    )
    mean_partition_rows = sum(top_counts.values()) / int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    threshold = min(configured_threshold, mean_partition_rows)
    return {
        key: size
        for key, size in top_counts.items()
        if key is not None and size > threshold
    }


def split_by_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_keys: HotKeys | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split into regular-key rows and hot-key rows. The latter is None if no key is hot.

    Pass precomputed ``hot_keys`` to avoid counting again.
    """
    hot_hashes = ", ".join(
        map(str, find_hot_keys(df, keys) if hot_keys is None else hot_keys)
    )
    if not hot_hashes:
        return df, None
    is_hot = F.expr(
        f"xxhash64({', '.join(f'`{key}`' for key in keys)}) IN ({hot_hashes})"
    )
    return df.filter(~is_hot), df.filter(is_hot)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add per-key aggregates to every row. Keys must not be null.

    Regular keys use a window. Hot keys use map-side partial aggregation and a broadcast join
    with one row per hot key, so their rows are never shuffled.
    """
    regular_rows, hot_rows = split_by_hot_keys(df, keys, hot_keys)
    window = Window.partitionBy(*keys)
    result = regular_rows.withColumns(
        {name: agg.over(window) for name, agg in aggregates.items()}
    )
    if hot_rows is None:
        return result
    hot_aggregates = hot_rows.groupBy(*keys).agg(*alias_columns(aggregates))
    return result.unionByName(hot_rows.join(F.broadcast(hot_aggregates), list(keys)))
