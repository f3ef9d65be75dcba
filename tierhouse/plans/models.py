"""The base model for a derived table: its source, refresh logic and data quality checks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.models.quality import Check, CheckResults, evaluate_checks
from tierhouse.sources.schemas import INGEST_TIME_COLUMNS, TableSpec
from tierhouse.sources.tables import ConcurrentModificationError
from tierhouse.sources.versions import Marks, Version
from tierhouse.sources.warehouse import Warehouse

CATCH_UP_ATTEMPTS = 3

_SOURCE_VERSION = "source_version"
_VARIANT = "variant"


class Backlog(NamedTuple):
    """The source folders added since version ``target`` of a derived table was built."""

    target: Version
    source: Version
    added: Sequence[str]

    @property
    def marks(self) -> Marks:
        """The metadata to commit with the derived table once the backlog is processed."""
        return {_SOURCE_VERSION: self.source.number}


@dataclass(frozen=True)
class Model:
    """A table derived by applying ``build`` to its source.

    The processed source version is committed atomically with the table's rows. :meth:`catch_up`
    relies only on that version, so it is correct after any interrupted, repeated or skipped run.
    The subclasses in :mod:`tierhouse.plans.incremental` catch up without a full rebuild.
    ``variant`` names an optional way to build the table; changing it forces a rebuild.
    """

    table: TableSpec
    source: TableSpec
    build: Callable[[DataFrame], DataFrame]
    checks: tuple[Check, ...]
    variant: str | None = field(default=None, kw_only=True)

    def rebuild(
        self, warehouse: Warehouse, landed_before: datetime | None = None
    ) -> None:
        """Overwrite the table with a full build from its source.

        If ``landed_before`` is given, a silver table is built as of that time.
        """
        version = warehouse[self.source].version()
        source_df = warehouse[self.source].read(version.folders)
        processed_version = version.number
        if landed_before and self.source in INGEST_TIME_COLUMNS:
            source_df = source_df.filter(
                F.col(INGEST_TIME_COLUMNS[self.source]) < landed_before
            )
            processed_version = None
        marks = {_SOURCE_VERSION: processed_version, _VARIANT: self.variant}
        self._publish_build(warehouse, source_df, marks)

    def catch_up(self, warehouse: Warehouse) -> None:
        """Apply any new source data, or rebuild if the source was overwritten.

        If a concurrent job commits first, retry with the remaining backlog.
        A rebuild cannot hit such a write conflict, so it is the final fallback.
        """
        for _ in range(CATCH_UP_ATTEMPTS):
            target = warehouse[self.table].version()
            source = warehouse[self.source].version()
            added_folders = warehouse[self.source].added_since(
                target.marks.get(_SOURCE_VERSION), source
            )
            if added_folders is None or target.marks.get(_VARIANT) != self.variant:
                break
            with suppress(ConcurrentModificationError):
                if added_folders:
                    self.apply(warehouse, Backlog(target, source, added_folders))
                return
        self.rebuild(warehouse)

    def apply(self, warehouse: Warehouse, backlog: Backlog) -> None:
        """Process a backlog. Defaults to a full rebuild; incremental models override this."""
        self.rebuild(warehouse)

    def test(self, warehouse: Warehouse) -> CheckResults:
        """Return the published table's row count and the failure count of each check."""
        return evaluate_checks(warehouse[self.table].read(), self.checks)

    def _publish_build(
        self, warehouse: Warehouse, source_df: DataFrame, marks: Marks
    ) -> None:
        warehouse[self.table].replace(self.build(source_df), marks)


def with_check(models: Sequence[Model], table: TableSpec, check: Check) -> list[Model]:
    """Return the models with ``check`` added to the model for ``table``."""
    return [
        replace(model, checks=(*model.checks, check)) if model.table is table else model
        for model in models
    ]
