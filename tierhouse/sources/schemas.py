"""Warehouse table definitions: names, schemas and file layout."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema and storage layout.

    Attributes:
        name: the qualified name, ``layer.table``.
        columns: the column names and SQL types exposed to readers.
        month_of: the timestamp or date column used to partition the table by UTC month.
        sort_by: the sort columns within each file.
        key: the unique key column, for tables that support upserts.
        merge_columns: internal columns stored alongside ``columns`` so that later merges are exact.
    """

    name: str
    columns: Mapping[str, str]
    month_of: str | None = None
    sort_by: tuple[str, ...] = ()
    key: str | None = None
    merge_columns: Mapping[str, str] = field(default_factory=dict)

    @property
    def layer(self) -> str:
        return self.name.partition(".")[0]

    @property
    def stored_columns(self) -> dict[str, str]:
        return {**self.columns, **self.merge_columns}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format columns as a DDL string for ``schema(...)`` or ``struct<...>``."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


def _string_columns(names: tuple[str, ...]) -> dict[str, str]:
    return dict.fromkeys(names, "string")


def _struct_type(columns: Mapping[str, str]) -> str:
    return f"struct<{to_ddl(columns)}>"


CUSTOMER_FIELDS = ("customer_id", "email", "country_code", "created_at", "signup_date")
ORDER_FIELDS = ("order_id", "customer_id", "order_total", "order_ts", "currency")
LINEAGE_COLUMNS = {"load_id": "string", "file_name": "string", "loaded_at": "timestamp"}

# Columns that rank the versions of an event, in order of precedence. The highest version is kept.
EVENT_RANK_COLUMNS = {
    "ingest_ts": "timestamp",
    "event_ts": "timestamp",
    "event_name": "string",
    "properties": "string",
    "ingest_source": "string",
}

EVENTS = TableSpec(
    "bronze.events",
    {
        "event_id": "string",
        "event_ts": "timestamp",
        "event_name": "string",
        "user_id": "string",
        "session_id": "string",
        "properties": "string",
        "ingest_ts": "timestamp",
        "ingest_source": "string",
        "_raw": "string",
    },
    month_of="event_ts",
    sort_by=("event_ts", "event_name", "event_id"),
)
CUSTOMERS_RAW = TableSpec(
    "bronze.customers_raw",
    {**LINEAGE_COLUMNS, **_string_columns(CUSTOMER_FIELDS)},
    month_of="loaded_at",
    sort_by=("load_id", "customer_id"),
)
ORDERS_RAW = TableSpec(
    "bronze.orders_raw",
    {**LINEAGE_COLUMNS, **_string_columns(ORDER_FIELDS)},
    month_of="loaded_at",
    sort_by=("load_id", "order_id"),
)

MESSAGE_COLUMNS = {"message_id": "bigint", "received_at": "timestamp", "body": "string"}
QUARANTINE = TableSpec(
    "bronze.events_quarantine",
    {**MESSAGE_COLUMNS, "reason": "string"},
    month_of="received_at",
)

FCT_EVENTS = TableSpec(
    "silver.fct_events",
    {
        "event_id": "string",
        "event_ts": "timestamp",
        "event_name": "string",
        "user_id": "string",
        "session_id": "string",
        "product_id": "string",
        "page_path": "string",
        "revenue": "double",
        "properties": "string",
        "ingest_ts": "timestamp",
    },
    month_of="event_ts",
    sort_by=("event_ts",),
    key="event_id",
    merge_columns={
        "_ingest_source": "string",
        "_user_id_rank": _struct_type(EVENT_RANK_COLUMNS),
        "_session_id_rank": _struct_type(EVENT_RANK_COLUMNS),
    },
)
DIM_CUSTOMER = TableSpec(
    "silver.dim_customer",
    {
        "customer_id": "bigint",
        "email": "string",
        "country_code": "string",
        "created_at": "timestamp",
        "signup_date": "date",
    },
    key="customer_id",
    merge_columns={
        "_rank": _struct_type(
            {"loaded_at": "timestamp", **_string_columns(CUSTOMER_FIELDS)}
        )
    },
)
FCT_ORDERS = TableSpec(
    "silver.fct_orders",
    {
        "order_id": "bigint",
        "customer_id": "bigint",
        "order_total": "double",
        "order_ts": "timestamp",
        "currency": "string",
    },
    month_of="order_ts",
    sort_by=("order_ts",),
    key="order_id",
    merge_columns={
        "_rank": _struct_type(
            {"loaded_at": "timestamp", **_string_columns(ORDER_FIELDS)}
        )
    },
)

FUNNEL_DAILY = TableSpec(
    "gold.mart_funnel_daily",
    {
        "event_date": "date",
        "event_name": "string",
        "sessions": "bigint",
        "users": "bigint",
        "event_count": "bigint",
    },
    month_of="event_date",
    sort_by=("event_date", "event_name"),
)
SALES_DAILY = TableSpec(
    "gold.mart_sales_daily",
    {
        "order_date": "date",
        "currency": "string",
        "order_count": "bigint",
        "revenue": "double",
    },
    month_of="order_date",
    sort_by=("order_date", "currency"),
)
PRODUCT_POPULARITY = TableSpec(
    "gold.mart_product_popularity",
    {"product_id": "string", "product_views": "bigint", "purchases": "bigint"},
    merge_columns={"_events": "bigint"},
)

CART_STEPS = TableSpec(
    "silver.cart_steps",
    {
        "session_id": "string",
        "product_id": "string",
        "event_name": "string",
        "event_id": "string",
        "event_ts": "timestamp",
    },
    month_of="event_ts",
    sort_by=("event_name", "event_ts"),
)
CART_PURCHASES = TableSpec(
    "gold.cart_purchases",
    _string_columns(("session_id", "product_id", "cart_event_id", "purchase_event_id")),
    month_of="_purchased_at",
    merge_columns={"_purchased_at": "timestamp"},
)
AUDIENCE_SKETCHES = TableSpec(
    "gold.audience_sketches",
    {
        "event_date": "date",
        "event_name": "string",
        "users": "binary",
        "sessions": "binary",
        "event_count": "bigint",
    },
    sort_by=("event_date", "event_name"),
)

INGEST_MONITOR = TableSpec(
    "ops.ingest_monitor",
    {
        "window_start": "timestamp",
        "messages": "bigint",
        "accepted": "bigint",
        "rejected": "bigint",
        "late": "bigint",
        "body_bytes": "bigint",
    },
    sort_by=("window_start",),
)
REFRESH_RUNS = TableSpec(
    "ops.refresh_runs",
    {
        "run_id": "string",
        "started_at": "timestamp",
        "finished_at": "timestamp",
        "run_status": "string",
        "table_name": "string",
        "row_count": "bigint",
        "tests_run": "bigint",
        "tests_failed": "bigint",
        "status": "string",
    },
)
CSV_LOADS = TableSpec(
    "ops.csv_loads",
    {
        **LINEAGE_COLUMNS,
        "dataset": "string",
        "status": "string",
        "records": "bigint",
        "short_records": "bigint",
        "surplus_records": "bigint",
    },
)

LANDING_TABLES = (EVENTS, CUSTOMERS_RAW, ORDERS_RAW)
INGEST_TIME_COLUMNS = {
    EVENTS: "ingest_ts",
    CUSTOMERS_RAW: "loaded_at",
    ORDERS_RAW: "loaded_at",
}
TABLES = {
    spec.name: spec
    for spec in (
        *LANDING_TABLES,
        QUARANTINE,
        FCT_EVENTS,
        DIM_CUSTOMER,
        FCT_ORDERS,
        CART_STEPS,
        FUNNEL_DAILY,
        SALES_DAILY,
        PRODUCT_POPULARITY,
        CART_PURCHASES,
        AUDIENCE_SKETCHES,
        INGEST_MONITOR,
        REFRESH_RUNS,
        CSV_LOADS,
    )
}
