"""Failure and concurrency scenarios around a refresh, showing what readers see at each step."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions import utc
from tierhouse.models.quality import not_null
from tierhouse.operators.frames import create_local_df
from tierhouse.plans import shop
from tierhouse.plans.batch import reloading
from tierhouse.plans.compaction import compact
from tierhouse.plans.events import build_seed_events
from tierhouse.plans.models import with_check
from tierhouse.plans.parallel import run_in_parallel
from tierhouse.plans.refresh import Run, refresh
from tierhouse.plans.shop import ALL_MODELS
from tierhouse.queries.inputs import LAST_CLOSE_DATE, InputTables
from tierhouse.sources.schemas import EVENTS, FCT_EVENTS, LANDING_TABLES
from tierhouse.streaming.realtime import start_landing
from tierhouse.streaming.upserts import start_upsert_stream


class SimulatedInterrupt(BaseException):
    """Aborts a run like a signal would, bypassing its ``except Exception`` handlers."""


def build_gate_skips_dependants(
    spark: SparkSession, data_dir: str, first_run_on: date = LAST_CLOSE_DATE
) -> DataFrame:
    """Refresh, then rerun with a failing ``user_id`` check; downstream marts must be skipped."""
    warehouse = InputTables(spark, data_dir).warehouse(*LANDING_TABLES)
    first_run = refresh(warehouse, landed_before=utc.midnight(first_run_on))
    second_run = refresh(
        warehouse, with_check(ALL_MODELS, FCT_EVENTS, not_null("user_id"))
    )
    row_counts_df = _build_row_counts_df(
        spark,
        rows_before=_get_row_counts(first_run),
        rows_after=_get_row_counts(second_run),
    )
    return (
        second_run.tables()
        .select("table_name", "status")
        .join(row_counts_df, "table_name")
    )


def refresh_resume_after_stop(
    spark: SparkSession, data_dir: str, first_run_on: date = LAST_CLOSE_DATE
) -> DataFrame:
    """Refresh, interrupt a second refresh between silver and gold, then resume incrementally."""
    warehouse = InputTables(spark, data_dir).warehouse(*LANDING_TABLES)
    first_run = refresh(warehouse, landed_before=utc.midnight(first_run_on))

    def interrupt(_source_df: DataFrame) -> DataFrame:
        raise SimulatedInterrupt

    interrupting_models = [
        replace(m, build=interrupt) if m.table.layer == "gold" else m
        for m in ALL_MODELS
    ]
    with suppress(SimulatedInterrupt):
        refresh(warehouse, interrupting_models)
    interrupted_counts = run_in_parallel(
        spark, lambda model: warehouse[model.table].read().count(), ALL_MODELS
    )
    resumed_run = refresh(warehouse, incremental=True)
    return _build_row_counts_df(
        spark,
        rows_first=_get_row_counts(first_run),
        rows_stopped=interrupted_counts,
        rows_resumed=_get_row_counts(resumed_run),
    )


def refresh_during_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh before, during and after a reload; the first two runs must see the same rows.

    The second run is a full rebuild that happens while the reload's files are staged in the
    landing tables' folders but not yet published.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = inputs.warehouse(*LANDING_TABLES)
    run_before = refresh(warehouse)
    with inputs.deliveries() as deliveries, reloading(warehouse, deliveries):
        run_during = refresh(warehouse)
    run_after = refresh(warehouse, incremental=True)
    return _build_row_counts_df(
        spark,
        rows_before=_get_row_counts(run_before),
        rows_during=_get_row_counts(run_during),
        rows_after=_get_row_counts(run_after),
    )


def compact_during_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abort an append and compact the landing table while one stream writes and another reads it.

    Both happen after the first micro-batch. Returns bronze and silver row counts per month.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = inputs.loaded_warehouse(EVENTS)

    @cache
    def abort_and_compact_once() -> None:
        with suppress(SimulatedInterrupt), warehouse[EVENTS].appending(
            build_seed_events(spark)
        ):
            raise SimulatedInterrupt
        compact(warehouse[EVENTS])

    upsert_query = start_upsert_stream(warehouse, [shop.FCT_EVENTS], "1 second")
    try:
        with inputs.stream("event_messages") as messages_df:
            start_landing(
                warehouse, messages_df, None, abort_and_compact_once
            ).awaitTermination()
        abort_and_compact_once()
        upsert_query.processAllAvailable()
    finally:
        upsert_query.stop()
    month = utc.month_number(utc.day("event_ts")).alias("event_month")
    bronze_df = (
        warehouse[EVENTS].read().groupBy(month).agg(F.count("*").alias("bronze_rows"))
    )
    aggregations = F.count("*").alias("silver_events"), F.max("ingest_ts").alias(
        "last_ingest_ts"
    )
    silver_df = warehouse[FCT_EVENTS].read().groupBy(month).agg(*aggregations)
    return bronze_df.join(silver_df, "event_month", "left").fillna({"silver_events": 0})


def _get_row_counts(run: Run) -> list[int]:
    """Return the row counts that a run recorded for the published tables."""
    return [result.findings.row_count for result in run.outcomes]


def _build_row_counts_df(spark: SparkSession, **sizes: Sequence[int]) -> DataFrame:
    rows = zip((model.table.name for model in ALL_MODELS), *sizes.values())
    return create_local_df(
        spark, rows, {"table_name": "string", **dict.fromkeys(sizes, "bigint")}
    )
