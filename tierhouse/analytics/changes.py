"""Change data capture from merge results and table versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.sources.keyed import PREVIOUS_COLUMN
from tierhouse.sources.schemas import TableSpec

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
UNCHANGED = "unchanged"


def change_feed(upserts: DataFrame, spec: TableSpec) -> DataFrame:
    """Return inserted and updated rows, with their previous values in ``old_*`` columns.

    Values are compared after conversion, so redeliveries and formatting differences are ignored.
    """
    cols = [name for name in spec.columns if name != spec.key]
    old_values = (F.col(PREVIOUS_COLUMN)[name].alias(f"old_{name}") for name in cols)
    changes = upserts.select(
        spec.key, _classify_change(spec).alias("outcome"), *cols, *old_values
    )
    return changes.filter(F.col("outcome") != UNCHANGED)


def with_change_type(df: DataFrame, upserts: DataFrame, spec: TableSpec) -> DataFrame:
    """Label every row of a merged table as inserted, updated or unchanged."""
    change_types = change_feed(upserts, spec).select(spec.key, "outcome")
    return df.join(change_types, spec.key, "left").fillna({"outcome": UNCHANGED})


def diff_versions(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Diff two table versions, returning old and new values. Keys must be non-null."""
    value_cols = [name for name in after.columns if name not in keys]
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), INSERTED).when(new.isNull(), DELETED).otherwise(UPDATED)
    )
    old_values = (old[name].alias(f"old_{name}") for name in value_cols)
    return (
        before.select(*keys, F.struct(*value_cols).alias("old"))
        .join(after.select(*keys, F.struct(*value_cols).alias("new")), keys, "full")
        .filter(~old.eqNullSafe(new))
        .select(*keys, change_type.alias("outcome"), *old_values, "new.*")
    )


def _classify_change(spec: TableSpec) -> Column:
    previous = F.col(PREVIOUS_COLUMN)
    is_unchanged = F.struct(*spec.columns) == previous
    return (
        F.when(previous.isNull(), INSERTED)
        .when(is_unchanged, UNCHANGED)
        .otherwise(UPDATED)
    )
