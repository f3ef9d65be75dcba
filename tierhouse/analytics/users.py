"""User reports, built from events whose ``user_id`` is neither null nor empty.

Events can be heavily skewed towards one user, so they are reduced to one row per user and half
hour, day or week before windowing. Partition size is then bounded by the number of time buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.functions import utc
from tierhouse.functions.text import is_non_empty
from tierhouse.models.gold import PURCHASE, has_event_name
from tierhouse.operators.components import connected_components
from tierhouse.operators.latest import top_n_per_key
from tierhouse.operators.skew import find_hot_keys, with_group_aggregates
from tierhouse.sources.scratch import materialize

ACTIVE_WINDOW_DAYS = (1, 7, 30)
VISIT_GAP_SECONDS = 1_800


def latest_events(events: DataFrame, count: int = 3) -> DataFrame:
    """Return the latest ``count`` events for each user, ranked from 1."""
    newest_first = [F.desc("event_ts"), F.desc("event_id")]
    ranked = top_n_per_key(
        _filter_identified_events(events),
        ["user_id"],
        newest_first,
        count,
        "recency_rank",
    )
    event_columns = ("event_id", "event_ts", "event_name", "product_id")
    return ranked.select("user_id", "recency_rank", *event_columns)


def active_users(events: DataFrame) -> DataFrame:
    """Count new users and exact 1-, 7- and 30-day active users for each day with events.

    On any date, a user is counted once, based on their most recent active day. Each active day
    thus starts an interval that lasts until the user's next one. The intervals are aggregated to
    counts before being exploded into dates.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    max_days = max(ACTIVE_WINDOW_DAYS)
    interval_counts = (
        _filter_identified_events(events)
        .select("user_id", utc.day("event_ts").alias("day"))
        .distinct()
        .withColumn("is_first", F.lag("day").over(user_window).isNull())
        .withColumn(
            "stands",
            F.least(
                F.datediff(F.lead("day").over(user_window), "day"), F.lit(max_days)
            ),
        )
        .groupBy("day", "stands")
        .agg(F.count("*").alias("users"), F.count_if("is_first").alias("new"))
    )
    age = F.col("age")
    return (
        interval_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("stands") - 1))
        )
        .groupBy(F.date_add("day", age).alias("event_date"))
        .agg(
            F.sum(F.when(age == 0, F.col("new"))).alias("new_users"),
            *(
                F.sum(F.when(age < n, F.col("users"))).alias(f"users_{n}d")
                for n in ACTIVE_WINDOW_DAYS
            ),
        )
        .filter(F.col("new_users").isNotNull())
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of users grouped by the week they were first seen."""
    weeks_since = (F.datediff("week", "cohort_week") / 7).cast("int")
    return (
        _filter_identified_events(events)
        .select("user_id", utc.week("event_ts").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_week"))
        )
        .select("cohort_week", "weeks_since", "cohort_size", "active_users")
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )


def sessionize_visits(
    events: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Split each user's events into visits at inactivity gaps of at least ``gap_seconds``.

    Such a gap cannot occur within a time bucket of the same length, so events are pre-aggregated
    per bucket and gaps are only checked between buckets.
    """
    time_bucket = F.floor(F.unix_seconds("event_ts") / gap_seconds).alias("interval")
    user_window = Window.partitionBy("user_id").orderBy("interval")
    gap_micros = F.unix_micros("first") - F.unix_micros(F.lag("last").over(user_window))
    return (
        _filter_identified_events(events)
        .groupBy("user_id", time_bucket)
        .agg(
            F.min("event_ts").alias("first"),
            F.max("event_ts").alias("last"),
            F.count("*").alias("events"),
            F.count_if(has_event_name(PURCHASE)).alias("bought"),
        )
        .withColumn("starts", F.when(gap_micros < gap_seconds * 10**6, 0).otherwise(1))
        .withColumn("visit_no", F.sum("starts").over(user_window))
        .groupBy("user_id", "visit_no")
        .agg(
            F.min("first").alias("started_at"),
            F.max("last").alias("ended_at"),
            F.sum("events").alias("event_count"),
            F.sum("bought").alias("purchases"),
        )
    )


def resolve_identities(events: DataFrame) -> DataFrame:
    """Group users that are directly or transitively connected by shared sessions.

    ``identity_id`` is the minimum user id in a group. Each user gets an edge only to the session's
    minimum user id, so a kiosk session with a million users adds just a million edges.
    """
    user_sessions = materialize(
        _filter_identified_events(events).select("user_id", "session_id").distinct()
    )
    valid_sessions = user_sessions.filter(is_non_empty("session_id"))
    edges = with_group_aggregates(
        valid_sessions, ["session_id"], {"smallest": F.min("user_id")}
    )
    components = connected_components(edges.select("user_id", "smallest")).toDF(
        "user_id", "identity_id"
    )
    identities = (
        user_sessions.select("user_id")
        .distinct()
        .join(components, "user_id", "left")
        .withColumn("identity_id", F.coalesce("identity_id", "user_id"))
    )
    hot_keys = find_hot_keys(components, ["identity_id"])
    return with_group_aggregates(
        identities, ["identity_id"], {"group_size": F.count("*")}, hot_keys
    )


def _filter_identified_events(events: DataFrame) -> DataFrame:
    return events.filter(is_non_empty("user_id"))
