"""The batch pipeline: load CSV deliveries into bronze, then refresh silver and gold.

A missing or rejected delivery fails only its own load and adds no rows. Each delivery's
validation result is logged by file name and recorded in ``ops.csv_loads``.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from tierhouse.plans.models import Model
from tierhouse.plans.parallel import run_in_parallel
from tierhouse.plans.refresh import Run, refresh
from tierhouse.plans.shop import ALL_MODELS
from tierhouse.sources import deliveries as csv_source
from tierhouse.sources.deliveries import LANDING_TABLE, Delivery, Load
from tierhouse.sources.schemas import CSV_LOADS
from tierhouse.sources.tables import Table
from tierhouse.sources.warehouse import Warehouse

DATASETS = tuple(LANDING_TABLE)

log = logging.getLogger(__name__)


class RejectedDelivery(RuntimeError):
    """Raised when a strict batch run cannot load a delivery. No delivered data is published."""


def run_batch(
    warehouse: Warehouse,
    deliveries: Sequence[Delivery],
    strict: bool = False,
    models: Sequence[Model] = ALL_MODELS,
) -> tuple[list[Load], Run]:
    """Run the full batch job: create missing tables, reload both landing tables, refresh and test.

    A reload overwrites all existing rows, so a missing delivery leaves a gap in the data. With
    ``strict``, the job raises :class:`RejectedDelivery` instead.
    """
    warehouse.create()
    with reloading(warehouse, deliveries) as loads:
        rejected_files = [
            load.delivery.file_name for load in loads if not load.verdict.is_loadable
        ]
        if strict and rejected_files:
            raise RejectedDelivery(
                f"Nothing was loaded because of {', '.join(rejected_files)}"
            )
    return loads, refresh(warehouse, models)


def reload_landing_tables(
    warehouse: Warehouse,
    deliveries: Sequence[Delivery],
    datasets: Collection[str] = DATASETS,
) -> list[Load]:
    """Overwrite the datasets' landing tables with the loadable deliveries."""
    with reloading(warehouse, deliveries, datasets) as loads:
        return loads


@contextmanager
def reloading(
    warehouse: Warehouse,
    deliveries: Sequence[Delivery],
    datasets: Collection[str] = DATASETS,
) -> Iterator[list[Load]]:
    """Reload like :func:`reload_landing_tables`, staging files on entry and publishing on exit.

    Until then, readers (including a running refresh) see the complete previous version. An
    exception inside the block, such as for a rejected delivery, leaves the landing tables unchanged.
    """
    loads, staged_writes = _validate_and_write(warehouse, deliveries, datasets)
    yield loads
    for table, folders in staged_writes:
        table.publish_whole(folders)


def add(warehouse: Warehouse, deliveries: Sequence[Delivery]) -> list[Load]:
    """Append the loadable deliveries to their landing tables, to be merged into silver.

    Adding the same delivery again duplicates its rows in bronze but leaves silver unchanged.
    """
    loads, staged_writes = _validate_and_write(
        warehouse, deliveries, {delivery.dataset for delivery in deliveries}
    )
    for table, folders in staged_writes:
        table.publish_added(folders)
    return loads


def _validate_and_write(
    warehouse: Warehouse, deliveries: Sequence[Delivery], datasets: Collection[str]
) -> tuple[list[Load], list[tuple[Table, list[str]]]]:
    spark = warehouse.spark
    loads = csv_source.check(
        spark, [delivery for delivery in deliveries if delivery.dataset in datasets]
    )
    _record_loads(warehouse, loads)

    def write_dataset(dataset: str) -> tuple[Table, list[str]]:
        table = warehouse[LANDING_TABLE[dataset]]
        return table, table.write(csv_source.read(spark, loads, dataset))

    return loads, run_in_parallel(spark, write_dataset, datasets)


def _record_loads(warehouse: Warehouse, loads: Sequence[Load]) -> None:
    for load in loads:
        if not load.verdict.is_loadable:
            log.warning(
                "Not loading %s: %s", load.delivery.file_name, load.verdict.status
            )
    warehouse[CSV_LOADS].append_rows(
        (load_id, delivery.file_name, delivery.delivered_at, delivery.dataset, *verdict)
        for load_id, delivery, _, verdict in loads
    )
