"""Clickstream reports on page transitions within sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.analytics.sessions import (
    EVENT_ORDER,
    filter_session_events,
    event_position_if,
)
from tierhouse.functions.text import is_non_empty
from tierhouse.models.gold import PURCHASE, has_event_name
from tierhouse.operators.joins import is_broadcastable, salted_join
from tierhouse.operators.sequences import with_lag_or_lead
from tierhouse.operators.skew import HotKeys, find_hot_keys, with_group_aggregates
from tierhouse.sources.scratch import IterationCheckpointer, materialize

# Sentinel page path that represents a purchase. Real page paths are never empty.
_PURCHASE_STATE = ""


def transitions(events: DataFrame) -> DataFrame:
    """Return the count and share of transitions from each page; a null ``to_page`` is an exit."""
    visits = filter_session_events(events).filter(is_non_empty("page_path"))
    edges = materialize(
        _count_transitions(visits.select("session_id", *EVENT_ORDER, "page_path"))
    )
    return with_group_aggregates(
        edges, ["from_page"], {"total": F.sum("moves")}
    ).select(
        "from_page",
        "to_page",
        "moves",
        (F.col("moves") / F.col("total")).alias("share"),
    )


def purchase_probability(events: DataFrame, horizon: int = 10) -> DataFrame:
    """Compute each page's probability of a purchase within ``horizon`` steps of a Markov chain.

    Sessions are truncated at their first purchase. Events are aggregated to one row per page
    transition, and each iteration joins that table to the current probability for each page.
    """
    edges = materialize(_count_transitions_until_purchase(events))
    can_broadcast = is_broadcastable(
        edges.select("from_page").distinct(), copies=horizon
    )
    hot_keys = {} if can_broadcast else find_hot_keys(edges, ["to_page"])
    checkpointer = IterationCheckpointer()

    def join_next_page_values(page_values: DataFrame) -> DataFrame:
        lookup = page_values.selectExpr("page_path AS to_page", "probability AS worth")
        if can_broadcast:
            return edges.join(F.broadcast(lookup), "to_page", "left")
        return salted_join(
            edges,
            checkpointer.advance(lookup),
            ["to_page"],
            "from_page",
            "left",
            hot_keys,
        )

    page_values = _compute_page_values(edges.withColumn("worth", F.lit(0.0)))
    for _ in range(horizon - 1):
        page_values = _compute_page_values(join_next_page_values(page_values))
    return page_values


def _count_transitions_until_purchase(events: DataFrame) -> DataFrame:
    state = F.when(has_event_name(PURCHASE), _PURCHASE_STATE).otherwise(
        F.col("page_path")
    )
    steps = (
        filter_session_events(events)
        .filter(has_event_name(PURCHASE) | is_non_empty("page_path"))
        .select("session_id", *EVENT_ORDER, state.alias("page_path"))
    )
    hot_sessions = find_hot_keys(steps, ["session_id"])
    first_purchase = {
        "bought": F.min(event_position_if(F.col("page_path") == _PURCHASE_STATE))
    }
    visits = (
        with_group_aggregates(steps, ["session_id"], first_purchase, hot_sessions)
        .filter(F.col("bought").isNull() | (F.struct(*EVENT_ORDER) <= F.col("bought")))
        .drop("bought")
    )
    return _count_transitions(visits, hot_sessions).filter(
        F.col("from_page") != _PURCHASE_STATE
    )


def _count_transitions(visits: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
    page_pairs = with_lag_or_lead(
        visits,
        ["session_id"],
        EVENT_ORDER,
        "page_path",
        "to_page",
        following=True,
        hot=hot_keys,
    )
    from_page = F.col("page_path").alias("from_page")
    return page_pairs.groupBy(from_page, "to_page").agg(F.count("*").alias("moves"))


def _compute_page_values(edges: DataFrame) -> DataFrame:
    """Average ``worth`` per page, weighted by transition count; a purchase is 1 and an exit 0."""
    value = F.when(F.col("to_page") == _PURCHASE_STATE, 1.0).otherwise(
        F.coalesce("worth", F.lit(0.0))
    )
    return edges.groupBy(F.col("from_page").alias("page_path")).agg(
        F.sum("moves").alias("moves"),
        (F.sum(F.col("moves") * value) / F.sum("moves")).alias("probability"),
    )
