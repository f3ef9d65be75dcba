"""Filter rows while preserving the input schema."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_preserving_schema(
    df: DataFrame,
    required_columns: Sequence[str],
    filter_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the rows that pass ``filter_fn``, with exactly their original columns.

    ``filter_fn`` receives ``required_columns`` and a ``row`` struct that it must pass through.
    Any columns it adds therefore cannot collide with the caller's.
    """
    return filter_fn(df.select(*required_columns, F.struct("*").alias("row"))).select(
        "row.*"
    )
