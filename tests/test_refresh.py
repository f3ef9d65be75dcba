"""Test that full and incremental refreshes produce the same tables, even after interruptions."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta
from random import Random
from unittest.mock import patch

import pytest

from tests import awkward
from tests.support import (
    InjectedFailure,
    assert_same_rows,
    at,
    list_scanned_files,
    create_df,
    plan_of,
    recorded_writes,
    collect_sorted_rows,
)
from tierhouse.models import silver
from tierhouse.models.quality import not_null
from tierhouse.operators.joins import bloom_filter_matches
from tierhouse.plans import incremental, shop
from tierhouse.plans.compaction import compact
from tierhouse.plans.models import Model, with_check
from tierhouse.plans.refresh import refresh
from tierhouse.plans.shop import ALL_MODELS, EVENT_MODELS
from tierhouse.sources import schemas
from tierhouse.sources.catalog import register_views
from tierhouse.sources.keyed import is_correction
from tierhouse.sources.schemas import (
    CUSTOMERS_RAW,
    EVENTS,
    FCT_EVENTS,
    FUNNEL_DAILY,
    ORDERS_RAW,
)
from tierhouse.sources.tables import month_of_folder
from tierhouse.sources.warehouse import Warehouse


def land_rows(warehouse, table, rows) -> None:
    warehouse[table].append(create_df(warehouse.spark, table.columns, rows).coalesce(1))


def land_events(warehouse, seed: int) -> None:
    land_rows(warehouse, EVENTS, awkward.events(Random(seed), 150))


def land_all_tables(warehouse, seed: int) -> None:
    land_events(warehouse, seed)
    land_rows(
        warehouse, CUSTOMERS_RAW, awkward.landed(Random(seed), awkward.customer, 30)
    )
    land_rows(warehouse, ORDERS_RAW, awkward.landed(Random(seed), awkward.order, 200))


def assert_matches_full_rebuild(warehouse, models=ALL_MODELS) -> None:
    for model in models:
        rebuilt_df = model.build(warehouse[model.source].read()).select(
            *model.table.columns
        )
        assert_same_rows(warehouse[model.table].read(), rebuilt_df)


def get_table_statuses(run) -> dict[str, str]:
    return {outcome.table_name: outcome.status for outcome in run.outcomes}


def test_merges_match_full_rebuild_and_stay_incremental_after_compaction(
    warehouse, monkeypatch
):
    land_all_tables(warehouse, 1)
    refresh(warehouse)
    monkeypatch.setattr(Model, "rebuild", lambda *_: pytest.fail("rebuilt"))

    land_all_tables(warehouse, 2)
    refresh(warehouse, incremental=True)
    land_all_tables(warehouse, 3)
    for table in (EVENTS, FCT_EVENTS):
        compact(warehouse[table])
    assert not any(map(is_correction, warehouse[FCT_EVENTS].version().folders))
    refresh(warehouse, incremental=True)
    assert_matches_full_rebuild(warehouse)

    register_views(warehouse)
    for name in schemas.TABLES:
        assert_same_rows(warehouse.spark.table(name), warehouse[name].read())


def test_overwriting_landing_table_triggers_rebuild(warehouse):
    land_events(warehouse, 1)
    refresh(warehouse, EVENT_MODELS)
    warehouse[EVENTS].replace(
        create_df(warehouse.spark, EVENTS.columns, awkward.events(Random(2), 20))
    )
    refresh(warehouse, EVENT_MODELS, incremental=True)
    assert_matches_full_rebuild(warehouse, EVENT_MODELS)


def test_point_in_time_refresh_is_not_treated_as_up_to_date(warehouse):
    land_events(warehouse, 1)
    refresh(warehouse, EVENT_MODELS, landed_before=at("2025-06-01"))
    refresh(warehouse, EVENT_MODELS, incremental=True)
    assert_matches_full_rebuild(warehouse, EVENT_MODELS)


def test_merging_unchanged_rows_writes_nothing(warehouse):
    land_all_tables(warehouse, 1)
    for model in (shop.FCT_EVENTS, shop.FCT_ORDERS):
        model.rebuild(warehouse)
        model.merge(warehouse, warehouse[model.source].read())
        assert warehouse[model.table].version().added == []


def test_catch_up_rebuilds_when_retention_has_removed_backlog(warehouse, monkeypatch):
    land_events(warehouse, 1)
    shop.FCT_EVENTS.rebuild(warehouse)
    land_events(warehouse, 2)
    compact(warehouse[EVENTS])
    expired = warehouse[EVENTS].obsolete_folders(at("2100-01-01"))
    original_exists = warehouse.files.exists
    monkeypatch.setattr(
        warehouse.files,
        "exists",
        lambda path: path not in expired and original_exists(path),
    )

    shop.FCT_EVENTS.catch_up(warehouse)
    assert warehouse[FCT_EVENTS].version().added is None
    assert_matches_full_rebuild(warehouse, [shop.FCT_EVENTS])


def test_duplicate_keys_added_after_clean_run_keep_failing_unique_check(warehouse):
    land_events(warehouse, 1)
    assert refresh(warehouse, [shop.FCT_EVENTS]).status == "ok"
    warehouse[FCT_EVENTS].append(warehouse[FCT_EVENTS].read_stored().limit(2))
    for _ in range(2):
        failed_checks_df = (
            refresh(warehouse, [shop.FCT_EVENTS], incremental=True)
            .tests()
            .filter("NOT passed")
        )
        assert collect_sorted_rows(
            failed_checks_df.select("test_name", "failures")
        ) == [("unique", 2)]


def test_custom_model_builds_after_source_and_is_skipped_if_source_check_fails(
    warehouse,
):
    totals_model = Model(
        table=schemas.TableSpec("gold.event_total", {"events": "bigint"}),
        source=FUNNEL_DAILY,
        build=lambda funnel_df: funnel_df.selectExpr("sum(event_count) AS events"),
        checks=(not_null("events"),),
    )
    models = [totals_model, shop.FUNNEL_DAILY, shop.FCT_EVENTS]
    for seed in (1, 2):
        land_events(warehouse, seed)
        refresh(warehouse, models, incremental=True)
        assert collect_sorted_rows(warehouse[totals_model.table].read()) == [
            (warehouse[FCT_EVENTS].read().count(),)
        ]
    failed_run = refresh(
        warehouse, with_check(models, FCT_EVENTS, not_null("user_id")), incremental=True
    )
    assert get_table_statuses(failed_run)[totals_model.table.name] == "skipped"


def test_correction_rewrites_only_affected_partitions_and_removes_empty_group(
    warehouse,
):
    def make_event_row(event_id: int, event_date: str, ingest_date: str) -> tuple:
        return (
            str(event_id),
            at(event_date),
            "page_view",
            "u",
            "s",
            "",
            at(ingest_date),
            "app",
            None,
        )

    land_rows(
        warehouse,
        EVENTS,
        [make_event_row(n, f"2025-0{n}-10", "2025-04-01") for n in (1, 2, 3)],
    )
    refresh(warehouse, EVENT_MODELS)
    folders_before = warehouse[FUNNEL_DAILY].version().folders
    land_rows(warehouse, EVENTS, [make_event_row(1, "2025-02-10", "2025-04-02")])
    refresh(warehouse, EVENT_MODELS, incremental=True)

    unchanged_folders = set(folders_before) & set(
        warehouse[FUNNEL_DAILY].version().folders
    )
    assert list(map(month_of_folder, unchanged_folders)) == [202503]
    counts_df = (
        warehouse[FUNNEL_DAILY]
        .read()
        .selectExpr("month(event_date)", "users", "event_count")
    )
    assert collect_sorted_rows(counts_df) == [(2, 1, 2), (3, 1, 1)]


def test_superseded_nan_or_huge_total_does_not_affect_revenue(warehouse):
    def make_order_rows(load_date: str, *totals: str) -> list[tuple]:
        lineage = ("l", "f", at(load_date))
        return [
            (*lineage, str(n), "1", total, "2025-01-01", "USD")
            for n, total in enumerate(totals)
        ]

    for rows in (
        make_order_rows("2025-01-02", "nan", "1e300", "0.25"),
        make_order_rows("2025-01-03", "1", "2"),
    ):
        land_rows(warehouse, ORDERS_RAW, rows)
        shop.FCT_ORDERS.catch_up(warehouse)
        shop.SALES_DAILY.catch_up(warehouse)
    assert warehouse[schemas.SALES_DAILY].read().first()["revenue"] == 3.25


@pytest.mark.parametrize("model", EVENT_MODELS, ids=lambda model: model.table.name)
def test_changes_are_applied_once_when_concurrent_job_commits_first(warehouse, model):
    land_events(warehouse, 1)
    for event_model in EVENT_MODELS:
        event_model.rebuild(warehouse)
    land_events(warehouse, 2)
    if model is not shop.FCT_EVENTS:
        shop.FCT_EVENTS.catch_up(warehouse)
    table = warehouse[model.table]
    original_exchange = warehouse[model.table].exchange

    def exchange_after_concurrent_commit(*args, **kwargs) -> None:
        model.catch_up(Warehouse(warehouse.spark, warehouse.root))
        original_exchange(*args, **kwargs)

    with patch.object(table, "exchange", exchange_after_concurrent_commit):
        model.catch_up(warehouse)
    assert_matches_full_rebuild(warehouse, [model])


def test_backfill_is_idempotent(warehouse):
    land_events(warehouse, 1)
    refresh(warehouse, EVENT_MODELS)
    for _ in range(2):
        shop.FUNNEL_DAILY.backfill_month(warehouse, 2025, 5)
    assert_matches_full_rebuild(warehouse, [shop.FUNNEL_DAILY])


def test_marts_are_skipped_on_failed_check_and_catch_up_later(warehouse):
    land_events(warehouse, 1)
    refresh(warehouse, EVENT_MODELS)
    last_good_version = warehouse[FUNNEL_DAILY].version()

    land_events(warehouse, 2)
    strict_models = with_check(EVENT_MODELS, FCT_EVENTS, not_null("user_id"))
    run = refresh(warehouse, strict_models, incremental=True)
    assert (run.status, *get_table_statuses(run).values()) == (
        "failed",
        "failed",
        "skipped",
        "skipped",
    )
    assert warehouse[FUNNEL_DAILY].version() == last_good_version

    land_events(warehouse, 3)
    assert refresh(warehouse, EVENT_MODELS, incremental=True).status == "ok"
    assert_matches_full_rebuild(warehouse, EVENT_MODELS)


def test_build_error_is_recorded_and_raised_without_blocking_independent_tables(
    warehouse,
):
    def fail_build(_df):
        raise InjectedFailure

    land_all_tables(warehouse, 1)
    with pytest.raises(InjectedFailure):
        refresh(
            warehouse, [replace(shop.FCT_EVENTS, build=fail_build), *ALL_MODELS[1:]]
        )
    run_log_df = warehouse[schemas.REFRESH_RUNS].read().filter("run_status = 'error'")
    assert dict(run_log_df.select("table_name", "status").collect()) == {
        "silver.fct_events": "error",
        "silver.dim_customer": "ok",
        "silver.fct_orders": "ok",
        "gold.mart_funnel_daily": "skipped",
        "gold.mart_sales_daily": "failed",
        "gold.mart_product_popularity": "skipped",
    }


def view(
    event_id: int,
    event_date: str,
    ingest_date: str = "2025-04-01",
    user: str | None = None,
) -> tuple:
    user_id = user or f"u{event_id}"
    return (
        str(event_id),
        at(event_date),
        "page_view",
        user_id,
        user_id,
        "{}",
        at(ingest_date),
        "app",
        None,
    )


def test_rebuild_shuffles_only_keys_with_multiple_versions(warehouse):
    corrections = [view(n, "2025-02-10", "2025-04-02") for n in range(10)]
    land_rows(
        warehouse, EVENTS, [view(n, "2025-01-10") for n in range(1_000)] + corrections
    )
    with patch.object(
        silver, "greatest_per_key", wraps=silver.greatest_per_key
    ) as dedup_spy:
        shop.FCT_EVENTS.rebuild(warehouse)
    assert [call.args[0].count() for call in dedup_spy.call_args_list] == [2 * 10]
    assert_matches_full_rebuild(warehouse, [shop.FCT_EVENTS])


def test_merge_reads_full_rows_only_from_files_with_matching_keys(warehouse):
    land_rows(warehouse, EVENTS, [view(n, f"2025-0{n}-10") for n in (1, 2, 3)])
    shop.FCT_EVENTS.rebuild(warehouse)
    for event_id, expected_months in ((9, []), (2, ["202502"])):
        land_rows(warehouse, EVENTS, [view(event_id, "2025-03-11", "2025-04-02")])
        with recorded_writes() as writes:
            shop.FCT_EVENTS.catch_up(warehouse)
        scanned_files = list_scanned_files(
            writes.values(), warehouse[FCT_EVENTS].data_path
        )
        assert [file.split("/")[-2][-6:] for file in scanned_files] == expected_months
    assert_matches_full_rebuild(warehouse, [shop.FCT_EVENTS])


def test_backfill_scans_only_target_month_partition(warehouse):
    land_rows(warehouse, EVENTS, [view(n, f"2025-0{n}-10") for n in (1, 2, 3)])
    refresh(warehouse, EVENT_MODELS)
    with recorded_writes() as writes:
        shop.FUNNEL_DAILY.backfill_month(warehouse, 2025, 2)
    (file,) = list_scanned_files(writes.values(), warehouse[FCT_EVENTS].data_path)
    assert "partition_month=202502" in file


def test_catch_up_does_not_reapply_backfilled_changes(warehouse):
    land_events(warehouse, 1)
    refresh(warehouse, EVENT_MODELS)
    land_events(warehouse, 2)
    shop.FCT_EVENTS.catch_up(warehouse)
    shop.FUNNEL_DAILY.backfill_month(warehouse, 2025, 5)
    shop.FUNNEL_DAILY.catch_up(warehouse)
    assert_matches_full_rebuild(warehouse, [shop.FUNNEL_DAILY])


def test_funnel_applies_repeated_corrections_without_joining_all_facts(warehouse):
    land_rows(
        warehouse, EVENTS, [view(n, "2025-01-10", user=f"u{n // 2}") for n in range(4)]
    )
    for model in (shop.FCT_EVENTS, shop.FUNNEL_DAILY):
        model.rebuild(warehouse)
    for event_date, ingest_date in (
        ("2025-02-10", "2025-04-02"),
        ("2025-01-10", "2025-04-03"),
    ):
        land_rows(
            warehouse,
            EVENTS,
            [view(n, event_date, ingest_date, "u0") for n in range(3)],
        )
        shop.FCT_EVENTS.catch_up(warehouse)
        with recorded_writes() as writes:
            shop.FUNNEL_DAILY.catch_up(warehouse)
        (plan,) = map(plan_of, writes.values())
        assert "LeftAnti" not in plan
        assert_matches_full_rebuild(warehouse, [shop.FUNNEL_DAILY])


def test_merging_thousands_of_dates_preserves_unaffected_partitions(warehouse):
    def make_order_rows(days) -> list[tuple]:
        lineage = ("l", "f", at("2025-07-01"))
        return [
            (*lineage, str(day.toordinal()), "1", "1", str(day), "USD") for day in days
        ]

    def land_and_merge(days) -> set[str]:
        land_rows(warehouse, ORDERS_RAW, make_order_rows(days))
        shop.FCT_ORDERS.catch_up(warehouse)
        shop.SALES_DAILY.catch_up(warehouse)
        return set(warehouse[schemas.SALES_DAILY].version().folders)

    folders_before = land_and_merge([date(2025, 6, 1)])
    assert folders_before < land_and_merge(
        date(2010, 1, 1) + timedelta(n) for n in range(2_010)
    )
    assert warehouse[schemas.SALES_DAILY].read().count() == 2_011


def test_opt_in_lenient_timestamp_parsing_reduces_null_order_dates(warehouse):
    timestamps = ["2025-01-10", "Fri, 10 Jan 2025 23:30:00 EST-05:00", "soon"]
    rows = [
        ("l", "f", at("2025-02-01"), str(n), "1", "1", ts, "USD")
        for n, ts in enumerate(timestamps)
    ]
    land_rows(warehouse, ORDERS_RAW, rows)
    default_counts = [(None, 2), (date(2025, 1, 10), 1)]
    lenient_counts = [(None, 1), (date(2025, 1, 10), 1), (date(2025, 1, 11), 1)]
    base_models = [shop.FCT_ORDERS, shop.SALES_DAILY]
    for models, expected in (
        (base_models, default_counts),
        (shop.with_best_effort_times(base_models), lenient_counts),
    ):
        refresh(warehouse, models, incremental=True)
        sales_df = warehouse[schemas.SALES_DAILY].read()
        assert (
            collect_sorted_rows(sales_df.select("order_date", "order_count"))
            == expected
        )


def test_views_reflect_all_writes_to_registered_warehouse_only(warehouse, tmp_path):
    register_views(warehouse, [EVENTS.name, FCT_EVENTS.name])
    reader = warehouse.spark.newSession()
    writer = Warehouse(warehouse.spark, warehouse.root)
    for count in (1, 2):
        land_rows(writer, EVENTS, [view(count, "2025-01-10")])
        shop.FCT_EVENTS.catch_up(writer)
        assert (
            reader.table(EVENTS.name).count()
            == reader.table(FCT_EVENTS.name).count()
            == count
        )
    register_views(Warehouse(warehouse.spark, str(tmp_path / "other")), [EVENTS.name])
    land_rows(writer, EVENTS, [view(3, "2025-01-10")])
    assert reader.table(EVENTS.name).isEmpty()
