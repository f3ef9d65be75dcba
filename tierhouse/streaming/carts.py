"""Streaming attribution of purchases to the add-to-cart events that preceded them.

Either side can arrive first and arbitrarily late, so a stream-stream join could never evict its
state. Both event types are stored in a narrow table instead, and each batch looks up only its own
sessions and products, on the days around its own events. Both tables are partitioned by month.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierhouse.functions import utc
from tierhouse.functions.text import is_non_empty
from tierhouse.models.gold import ADD_TO_CART, PURCHASE, has_event_name
from tierhouse.models.silver import with_properties
from tierhouse.operators.joins import grid_join, bloom_filter_matches
from tierhouse.sources.messages import filter_accepted, route_messages
from tierhouse.sources.schemas import CART_PURCHASES, CART_STEPS
from tierhouse.sources.tables import MONTH_COLUMN, Table, prune_folders_by_month
from tierhouse.sources.versions import Batch
from tierhouse.sources.warehouse import Warehouse
from tierhouse.streaming import batches

MATCH_WINDOW_MILLIS = 3_600_000

_CART_JOIN_KEYS = ["session_id", "product_id"]


def start_cart_matching(
    warehouse: Warehouse,
    messages: DataFrame,
    interval: str | None = batches.REFRESH_INTERVAL,
) -> StreamingQuery:
    """Start a stream that appends each new match to ``gold.cart_purchases`` exactly once."""

    def process_batch(steps: DataFrame, batch: Batch) -> None:
        warehouse[CART_STEPS].append(steps.distinct(), batch)
        _match_new_steps(warehouse)

    steps = extract_cart_steps(messages)
    return batches.start(warehouse, CART_PURCHASES.name, steps, process_batch, interval)


def extract_cart_steps(messages: DataFrame) -> DataFrame:
    """Return the accepted add-to-cart and purchase events that have session and product IDs."""
    events = filter_accepted(route_messages(messages)).filter(
        F.col("event_name").isin(ADD_TO_CART, PURCHASE) & is_non_empty("session_id")
    )
    return (
        with_properties(events)
        .filter(is_non_empty("product_id"))
        .select(*CART_STEPS.columns)
    )


def matches(steps: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return cart-purchase matches with one event in ``steps`` and the other in ``candidates``.

    A purchase matches add-to-cart events for the same session and product in the preceding hour.
    The join key includes an hour bucket, so only steps in the same or adjacent hours are compared.
    """
    millis = F.unix_millis("event_ts")
    is_purchase = has_event_name(PURCHASE)
    hour = F.floor(millis / MATCH_WINDOW_MILLIS)
    step = F.struct("event_id", millis.alias("at"))
    candidate_hours = F.explode(
        F.array(hour, F.when(is_purchase, hour - 1).otherwise(hour + 1))
    )

    def build_join_side(
        df: DataFrame, alias: str, candidate_is_purchase: Column, candidate_hour: Column
    ) -> DataFrame:
        keys = (
            candidate_is_purchase.alias("partner_buys"),
            candidate_hour.alias("partner_hour"),
        )
        return df.select(*_CART_JOIN_KEYS, *keys, step.alias(alias))

    pairs = grid_join(
        build_join_side(steps, "own", ~is_purchase, candidate_hours),
        build_join_side(candidates, "partner", is_purchase, hour),
        [*_CART_JOIN_KEYS, "partner_buys", "partner_hour"],
    )
    cart = F.when(F.col("partner_buys"), F.col("own")).otherwise(F.col("partner"))
    purchase = F.when(F.col("partner_buys"), F.col("partner")).otherwise(F.col("own"))
    return (
        pairs.filter((purchase["at"] - cart["at"]).between(0, MATCH_WINDOW_MILLIS))
        .groupBy(*_CART_JOIN_KEYS, cart["event_id"], purchase["event_id"])
        .agg(F.timestamp_millis(F.min(purchase["at"])))
        .toDF(*CART_PURCHASES.stored_columns)
    )


def _match_new_steps(warehouse: Warehouse) -> None:
    """Match the steps added since the last run and append only matches not already stored."""
    steps_table = warehouse[CART_STEPS]
    matches_table = warehouse[CART_PURCHASES]
    current_version = steps_table.version()
    last_matched_version = matches_table.version().marks.get(CART_STEPS.name, 0)
    added_folders = steps_table.added_since(last_matched_version, current_version)
    new_steps = steps_table.read(
        current_version.folders if added_folders is None else added_folders
    )
    prior_folders = sorted(set(current_version.folders).difference(added_folders or ()))
    batch_matches = matches(
        new_steps,
        bloom_filter_matches(
            _read_nearby_steps(new_steps, steps_table, current_version.folders),
            new_steps,
            _CART_JOIN_KEYS,
        ),
    )
    try:
        months = _find_prior_purchase_months(
            batch_matches.persist(), steps_table, prior_folders
        )
        stored_matches = matches_table.read(
            prune_folders_by_month(matches_table.version().folders, months)
        )
        existing_matches = bloom_filter_matches(
            stored_matches, new_steps, _CART_JOIN_KEYS
        )
        matches_table.append(
            batch_matches.join(existing_matches, existing_matches.columns, "anti"),
            Batch(CART_STEPS.name, current_version.number),
        )
    finally:
        batch_matches.unpersist()


def _read_nearby_steps(
    new_steps: DataFrame, steps_table: Table, folders: Sequence[str]
) -> DataFrame:
    """Read steps dated within a day of any new step. Only distinct dates are collected."""
    event_days = [
        day for (day,) in new_steps.select(utc.day("event_ts")).distinct().collect()
    ]
    days = {day + timedelta(offset) for day in event_days for offset in (-1, 0, 1)}
    pruned_folders = prune_folders_by_month(
        folders, {day.year * 100 + day.month for day in days}
    )
    return steps_table.read(pruned_folders).filter(utc.on_days("event_ts", days))


def _find_prior_purchase_months(
    batch_matches: DataFrame, steps_table: Table, prior_folders: Sequence[str]
) -> set[int]:
    """Return the months that already contain these purchases and so may contain their matches.

    A duplicate message can have any timestamp, so the IDs of all prior purchases are checked.
    """
    purchase_ids = batch_matches.select(F.col("purchase_event_id").alias("event_id"))
    purchases = (
        steps_table.read_stored(prior_folders)
        .filter(has_event_name(PURCHASE))
        .select("event_id", MONTH_COLUMN)
    )
    matched_purchases = bloom_filter_matches(
        purchases, purchase_ids, ["event_id"]
    ).join(purchase_ids, "event_id", "semi")
    return {
        month
        for (month,) in matched_purchases.select(MONTH_COLUMN).distinct().collect()
    }
