"""Streaming upserts of landing rows into a silver table, with incremental updates to its marts.

A correction can arrive arbitrarily late, so no watermark could safely evict a key. The silver table
itself therefore serves as the state, stored in Parquet rather than the executors' state store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tierhouse.plans.incremental import KeyedModel
from tierhouse.plans.models import Model
from tierhouse.sources.versions import Batch
from tierhouse.sources.warehouse import Warehouse
from tierhouse.streaming import batches


def start_upserts(
    warehouse: Warehouse,
    landed: DataFrame,
    model: KeyedModel,
    marts: Sequence[Model] = (),
    interval: str | None = batches.REFRESH_INTERVAL,
) -> StreamingQuery:
    """Merge each batch of landing rows into a silver ``model``, then update ``marts`` from it.

    Arrival order, batch sizes and duplicate rows do not affect the result, so ``landed`` can be
    any at-least-once source. To read from a landing table, use :func:`start_upsert_stream`.
    """

    def upsert_batch(batch_df: DataFrame, _batch: Batch) -> None:
        model.merge(warehouse, batch_df)
        for mart in marts:
            mart.catch_up(warehouse)

    return batches.start(warehouse, model.table.name, landed, upsert_batch, interval)


def start_upsert_stream(
    warehouse: Warehouse,
    models: Sequence[Model],
    interval: str | None = batches.REFRESH_INTERVAL,
) -> StreamingQuery:
    """Refresh ``models`` in order whenever the first model's source table commits a version.

    The models read only committed data, including adopted data, and process each row exactly once.
    Interrupted writes are never visible to them, and a source compaction is a no-op.
    """
    source = warehouse[models[0].source]
    source.create()

    def refresh_models(_commits: DataFrame, _batch: Batch) -> None:
        for model in models:
            model.catch_up(warehouse)

    stream_name = f"{models[0].table.name}.following"
    return batches.start(
        warehouse, stream_name, source.publications(), refresh_models, interval
    )
