"""Per-key maximum and top-N selection.

Both operators reduce each input partition before the shuffle, so every task shuffles only a few
rows per key, regardless of skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def greatest_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key with the maximum non-null value of each non-key column.

    Structs compare field by field, so a leading timestamp selects the latest value with
    deterministic tie-breaking. The result can be re-aggregated with new rows, regardless of
    order or duplicates.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    return rows.groupBy(*keys).agg(*(F.max(name).alias(name) for name in value_cols))


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, with an optional 1-based ``rank_col``."""
    row_number_col = rank_col or "_position"
    window = Window.partitionBy(*keys).orderBy(*order_by)
    top_rows = rows.withColumn(row_number_col, F.row_number().over(window)).filter(
        F.col(row_number_col) <= n
    )
    return top_rows if rank_col else top_rows.drop(row_number_col)
