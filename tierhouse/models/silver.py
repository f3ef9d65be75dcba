"""The silver layer: typed tables, deduplicated to the latest version of each key.

Each table is built in three steps. *Versions* packs the landed rows into structs that sort by
version precedence. The maximum struct per key is then selected in one shuffle. *Conform* converts
that version to typed columns, so superseded raw values are never parsed.

Conformed rows keep their rank in underscore-prefixed columns. These let stored rows be compared
with newly landed ones, so an incremental merge gives exactly the same result as a full rebuild.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions import json_text, text
from tierhouse.functions.conversions import (
    amount_or_zero,
    date_or_null,
    id_or_zero,
    timestamp_or_null,
)
from tierhouse.functions.free_form_time import best_effort_time
from tierhouse.operators.frames import alias_columns, with_pushdown_barrier
from tierhouse.operators.latest import greatest_per_key
from tierhouse.sources.schemas import CUSTOMER_FIELDS, EVENT_RANK_COLUMNS, ORDER_FIELDS

Transform = Callable[[DataFrame], DataFrame]
TimestampParser = Callable[[Column], Column]

RANK = "_rank"
# These columns keep their latest non-null value; a null in a later version does not overwrite it.
STICKY_EVENT_COLUMNS = ("user_id", "session_id")


@dataclass(frozen=True)
class DeduplicationRule:
    """Defines how a silver table is deduplicated and conformed to its schema."""

    key: str
    landed_versions: Transform
    stored_versions: Transform
    conform: Transform

    def resolve(self, versions: DataFrame) -> DataFrame:
        return self.conform(greatest_per_key(versions, [self.key]))

    def current(self, landed: DataFrame) -> DataFrame:
        return self.resolve(self.landed_versions(landed))

    def unrivalled(self, landed: DataFrame) -> DataFrame:
        """Like :meth:`current`, but skips the shuffle. Keys must already be unique."""
        return self.conform(self.landed_versions(landed))


def current_events(landed: DataFrame) -> DataFrame:
    """Return one row per ``event_id``, with product, page and revenue parsed from its properties.

    The version with the latest ``ingest_ts`` is kept, however late it arrived. ``user_id`` and
    ``session_id`` each come from the highest-ranked version in which they are not null.
    """
    return EVENTS.current(landed)


def deduplicated_events(landed: DataFrame) -> DataFrame:
    """Like :func:`current_events`, but skips JSON parsing and omits product, page and revenue."""
    return _resolve_sticky_columns(
        greatest_per_key(_event_versions(landed), ["event_id"])
    )


def current_customers(landed: DataFrame) -> DataFrame:
    """Return one typed row per customer from its latest load. Invalid ids map to customer 0."""
    return CUSTOMERS.current(landed)


def current_orders(landed: DataFrame) -> DataFrame:
    """Return one typed row per order from its latest load. Invalid ids map to order 0."""
    return ORDERS.current(landed)


def with_lenient_timestamps(rule: DeduplicationRule) -> DeduplicationRule:
    """Return a copy of a customer or order rule that parses timestamps in any common format."""
    return replace(rule, conform=partial(rule.conform, read_time=best_effort_time))


def with_properties(rows: DataFrame) -> DataFrame:
    """Add ``product_id``, ``page_path``, ``revenue`` and ``is_object`` from the JSON properties.

    Missing, null or malformed values default to '' or 0.
    """
    properties = F.col("properties")
    parsed = F.col("_parsed")
    fields = json_text.parse_flat_object_fields(
        properties, ["product_id", "page", "revenue"]
    )
    extracted = {
        "is_object": parsed.isNotNull(),
        "product_id": F.coalesce(parsed["product_id"], F.lit("")),
        "page_path": F.coalesce(parsed["page"], F.lit("")),
        "revenue": amount_or_zero(parsed["revenue"]),
    }
    return (
        with_pushdown_barrier(rows, "_parsed", fields)
        .withColumns(extracted)
        .drop("_parsed")
    )


def _event_versions(landed: DataFrame) -> DataFrame:
    rank = F.struct(*EVENT_RANK_COLUMNS)
    candidates = {
        f"_{name}": _sticky_candidate(name, rank) for name in STICKY_EVENT_COLUMNS
    }
    # A non-null candidate already contains the rank, so avoid shuffling another copy of it.
    fallback_rank = F.when(F.coalesce(*STICKY_EVENT_COLUMNS).isNull(), rank)
    return landed.select(
        "event_id", fallback_rank.alias(RANK), *alias_columns(candidates)
    )


def _stored_event_versions(stored: DataFrame) -> DataFrame:
    rank = F.struct(*EVENT_RANK_COLUMNS)
    candidates = {
        f"_{name}": _sticky_candidate(name, F.coalesce(f"_{name}_rank", rank))
        for name in STICKY_EVENT_COLUMNS
    }
    rows = stored.withColumnRenamed("_ingest_source", "ingest_source")
    return rows.withColumns({RANK: rank, **candidates})


def _sticky_candidate(name: str, rank: Column) -> Column:
    """Return a (rank, value) struct for a sticky column, or null if the value is null."""
    return F.when(F.col(name).isNotNull(), F.struct(rank.alias(RANK), name))


def _resolve_sticky_columns(winners: DataFrame) -> DataFrame:
    candidates = {name: F.col(f"_{name}") for name in STICKY_EVENT_COLUMNS}
    rank = F.col(RANK)
    columns = {
        name: rank[name]
        for name in ("event_ts", "event_name", "properties", "ingest_ts")
    }
    columns["_ingest_source"] = rank["ingest_source"]
    for name, candidate in candidates.items():
        columns[name] = candidate[name]
        # The value nearly always comes from the latest version; store a null rank then to save space.
        columns[f"_{name}_rank"] = F.when(candidate[RANK] != rank, candidate[RANK])
    return (
        winners.withColumn(
            RANK,
            F.greatest(rank, *(candidate[RANK] for candidate in candidates.values())),
        )
        .withColumns(columns)
        .drop(RANK, *(f"_{name}" for name in candidates))
    )


def _conform_event(winners: DataFrame) -> DataFrame:
    return with_properties(_resolve_sticky_columns(winners)).drop("is_object")


def _make_version_transform(fields: tuple[str, ...]) -> Transform:
    """Rank rows by ``loaded_at``; ties within a load go to the greater raw fields, key first."""
    key = fields[0]
    return lambda landed: landed.select(
        id_or_zero(F.col(key)).alias(key), F.struct("loaded_at", *fields).alias(RANK)
    )


def _conform_customer(
    winners: DataFrame, read_time: TimestampParser = timestamp_or_null
) -> DataFrame:
    raw = F.col(RANK)
    return winners.withColumns(
        {
            "email": F.trim(raw["email"]),
            "country_code": text.upper(F.trim(raw["country_code"])),
            "created_at": read_time(raw["created_at"]),
            "signup_date": date_or_null(raw["signup_date"]),
        }
    )


def _conform_order(
    winners: DataFrame, read_time: TimestampParser = timestamp_or_null
) -> DataFrame:
    raw = F.col(RANK)
    return winners.withColumns(
        {
            "customer_id": id_or_zero(raw["customer_id"]),
            "order_total": amount_or_zero(raw["order_total"]),
            "order_ts": read_time(raw["order_ts"]),
            "currency": F.trim(raw["currency"]),
        }
    )


def _identity(stored: DataFrame) -> DataFrame:
    return stored


EVENTS = DeduplicationRule(
    "event_id", _event_versions, _stored_event_versions, _conform_event
)
CUSTOMERS = DeduplicationRule(
    "customer_id",
    _make_version_transform(CUSTOMER_FIELDS),
    _identity,
    _conform_customer,
)
ORDERS = DeduplicationRule(
    "order_id", _make_version_transform(ORDER_FIELDS), _identity, _conform_order
)
