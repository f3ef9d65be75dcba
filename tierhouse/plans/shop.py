"""The shop's six derived tables and their ten tests. Declare new tables and tests here."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from tierhouse.models import gold, silver
from tierhouse.models.quality import not_null, unique
from tierhouse.plans.incremental import (
    DailyModel,
    EventsModel,
    FunnelModel,
    KeyedModel,
    PopularityModel,
)
from tierhouse.plans.models import Model
from tierhouse.sources import schemas

FCT_EVENTS = EventsModel(
    table=schemas.FCT_EVENTS,
    source=schemas.EVENTS,
    build=silver.current_events,
    checks=(not_null("event_id"), unique("event_id"), not_null("event_name")),
    rule=silver.EVENTS,
)
DIM_CUSTOMER = KeyedModel(
    table=schemas.DIM_CUSTOMER,
    source=schemas.CUSTOMERS_RAW,
    build=silver.current_customers,
    checks=(not_null("customer_id"), unique("customer_id")),
    rule=silver.CUSTOMERS,
)
FCT_ORDERS = KeyedModel(
    table=schemas.FCT_ORDERS,
    source=schemas.ORDERS_RAW,
    build=silver.current_orders,
    checks=(not_null("order_id"), unique("order_id")),
    rule=silver.ORDERS,
)
FUNNEL_DAILY = FunnelModel(
    table=schemas.FUNNEL_DAILY,
    source=schemas.FCT_EVENTS,
    build=gold.funnel_daily,
    checks=(not_null("event_date"),),
    fact_time="event_ts",
)
SALES_DAILY = DailyModel(
    table=schemas.SALES_DAILY,
    source=schemas.FCT_ORDERS,
    build=gold.sales_daily,
    checks=(not_null("order_date"),),
    fact_time="order_ts",
)
PRODUCT_POPULARITY = PopularityModel(
    table=schemas.PRODUCT_POPULARITY,
    source=schemas.FCT_EVENTS,
    build=gold.product_popularity,
    checks=(not_null("product_id"),),
)

ALL_MODELS = (
    FCT_EVENTS,
    DIM_CUSTOMER,
    FCT_ORDERS,
    FUNNEL_DAILY,
    SALES_DAILY,
    PRODUCT_POPULARITY,
)
EVENT_MODELS = (FCT_EVENTS, FUNNEL_DAILY, PRODUCT_POPULARITY)
CSV_MODELS = (DIM_CUSTOMER, FCT_ORDERS, SALES_DAILY)


def with_best_effort_times(models: Sequence[Model]) -> list[Model]:
    """Return the models with ``created_at`` and ``order_ts`` parsed from any common format.

    Deduplication keeps the same rows, and timestamps in the five fixed formats are unchanged.
    Orders whose timestamps now parse move from the sales mart's null date to their actual date.
    """

    def with_lenient_parsing(model: KeyedModel) -> KeyedModel:
        rule = silver.with_lenient_timestamps(model.rule)
        return replace(
            model, build=rule.current, rule=rule, variant="best-effort times"
        )

    string_timestamp_tables = (schemas.DIM_CUSTOMER, schemas.FCT_ORDERS)
    return [
        with_lenient_parsing(model) if model.table in string_timestamp_tables else model
        for model in models
    ]
