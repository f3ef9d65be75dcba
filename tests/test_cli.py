"""End-to-end CLI tests, from initial load to table maintenance, using synthetic shop data."""

from __future__ import annotations

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests import awkward
from tests.support import data_dir, collect_sorted_rows
from tierhouse.cli import main

CUSTOMERS_CSV = (
    "customer_id,email,country_code,created_at,signup_date\n5,e@x.test,nl,2025-03-01,\n"
)
ORDERS_CSV_HEADER = "order_id,customer_id,order_total,order_ts,currency\n"


@pytest.fixture
def run(spark, tmp_path):
    return lambda command, *args: main(
        [command, str(tmp_path / "shop"), *map(str, args)], spark
    )


@pytest.fixture
def file(tmp_path):
    def write_file(name: str, text: str):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
        return tmp_path / name

    return write_file


@pytest.fixture
def sql(run, tmp_path_factory):
    def run_query(statement: str) -> list[tuple]:
        output_path = tmp_path_factory.mktemp("result") / "rows"
        run("sql", statement, "--output", output_path)
        return collect_sorted_rows(pq.read_table(output_path))

    return run_query


def make_event_line(event_number: int, **overrides) -> str:
    event = {
        "event_id": awkward.event_id(event_number),
        "event_ts": "2025-03-02 08:00:00",
    }
    return json.dumps(event | {"event_name": "purchase"} | overrides) + "\n"


def test_batch_pipeline_end_to_end(run, file, sql):
    customers_path = file("customers.csv", CUSTOMERS_CSV)
    export_path = file(
        "export.csv",
        ORDERS_CSV_HEADER + "1,5,90,2025-03-02,EUR\n2,5,7.5,2025-03-02,EUR\n",
    )
    update_path = file("update.csv", ORDERS_CSV_HEADER + "1,5,20,2025-03-02,EUR\n")
    assert (
        run(
            "batch", "--customers", customers_path, "--orders", export_path, update_path
        )
        == 0
    )
    assert (
        run(
            "batch",
            "--strict",
            "--customers",
            customers_path,
            "--orders",
            update_path,
            "typo.csv",
        )
        == 1
    )
    assert sql("SELECT count(*) FROM bronze.orders_raw") == [(3,)]
    assert sql("SELECT * FROM gold.mart_sales_daily") == [
        (date(2025, 3, 2), "EUR", 2, 27.5)
    ]

    assert (
        run(
            "merge",
            "--orders",
            file("late.csv", ORDERS_CSV_HEADER + "2,5,8,2025-03-02,EUR\n"),
        )
        == 0
    )
    assert run("merge", "--orders", customers_path.with_name("absent.csv")) == 1
    assert run("backfill", "gold.mart_sales_daily", "2025-03") == 0
    assert sql("SELECT order_count, revenue FROM gold.mart_sales_daily") == [(2, 28.0)]

    assert (
        run(
            "merge", "--orders", file("undated.csv", ORDERS_CSV_HEADER + "3,5,1,,EUR\n")
        )
        == 1
    )
    failed_tables = sql(
        "SELECT table_name FROM ops.refresh_runs WHERE status = 'failed'"
    )
    assert failed_tables == [("gold.mart_sales_daily",)]


def test_streaming_pipeline_end_to_end(run, file, sql, capsys):
    messages_path = file(
        "inbox/1.json",
        make_event_line(1) + make_event_line(2, event_ts="02/03/2025") + "{\n",
    )
    line_with_metadata = make_event_line(
        3, ingest_ts="2025-03-02 08:00:01", ingest_source="app"
    )
    assert (
        run("init") == run("seed") == run("stream", messages_path.parent, "--once") == 0
    )
    assert sql("SELECT count(*) FROM silver.fct_events") == [(3,)]

    assert (
        run(
            "insert",
            file("faulty.json", line_with_metadata + make_event_line(4) + "{\n"),
        )
        == 1
    )
    assert run("replay") == run("insert", file("direct.json", line_with_metadata)) == 0
    assert run("compact") == run("refresh", "--incremental") == run("inspect") == 0
    assert sql("SELECT * FROM gold.mart_product_popularity") == [
        ("SKU-1", 1, 0),
        ("unknown", 0, 3),
    ]
    stdout = capsys.readouterr().out
    assert "no_ingest_stamp" in stdout and "bad_json" in stdout
    assert (
        "Inserted lines: 1" in stdout and "bronze.events 202503: 3 -> 1 files" in stdout
    )

    assert run("stream", messages_path.parent, "--job", "monitor", "--once") == 0
    assert sql("SELECT accepted, rejected FROM ops.ingest_monitor") == [(1, 2)]

    assert run("obsolete") == 0 and capsys.readouterr().out == ""
    assert (
        run("obsolete", "--days", 0) == 0
        and "/bronze/events/data/" in capsys.readouterr().out
    )


def test_adopted_data_can_be_queried(run, sql):
    path = f"{data_dir('sf0.001')}/orders_raw.parquet"
    assert run("init") == run("adopt", "bronze.orders_raw", path) == 0
    assert sql("SELECT count(*) FROM bronze.orders_raw") == [
        (pq.read_table(path).num_rows,)
    ]


def test_refresh_fails_without_creating_missing_warehouse(run, tmp_path, caplog):
    assert run("refresh") == 1
    assert "No warehouse" in caplog.text and not any(tmp_path.iterdir())


def test_runs_named_query(spark, capsys):
    assert main(["query", "inspect_layer_counts", data_dir("sf0.001")], spark) == 0
    assert "silver_events" in capsys.readouterr().out
