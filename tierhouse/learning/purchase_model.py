"""Predict a session's purchase probability from its first three events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.analytics.sessions import EVENT_ORDER, filter_session_events
from tierhouse.models.gold import ADD_TO_CART, PRODUCT_VIEW, PURCHASE, has_event_name
from tierhouse.operators.latest import top_n_per_key
from tierhouse.sources.scratch import materialize

INITIAL_EVENT_COUNT = 3
# L2 regularization strength, in sessions. With little data, predictions stay near the base rate.
PRIOR_SESSIONS = 5.0


def predict_purchases(events: DataFrame, trained_before: datetime) -> DataFrame:
    """Fit a logistic regression on sessions starting before ``trained_before`` and score the rest.

    Only sessions with at least three events and no purchase among the first three are included.
    Returns ``session_id``, ``purchased`` (the observed label) and ``probability``.
    """
    prefix = F.col("opening")
    features = _features(prefix)
    sessions = materialize(
        _get_session_prefixes(events).select(
            "session_id",
            "purchased",
            (prefix[0]["event_ts"] < trained_before).alias("is_training"),
            *(feature.cast("double").alias(name) for name, feature in features.items()),
        )
    )
    probability = _fit_logistic_regression(
        sessions.filter("is_training"), list(features)
    )
    test_sessions = sessions.filter(~F.col("is_training"))
    return test_sessions.select(
        "session_id", "purchased", probability.alias("probability")
    )


def _get_session_prefixes(events: DataFrame) -> DataFrame:
    """Return each eligible session with its ordered initial events and its purchase label.

    Both can be derived from the first three purchases and the first three other events, so at
    most six rows are aggregated per session, regardless of its length.
    """
    flagged = filter_session_events(events).withColumn(
        "is_purchase", has_event_name(PURCHASE)
    )
    event = F.struct(
        *EVENT_ORDER, "event_name", F.col("user_id").isNotNull().alias("has_user")
    )
    return (
        top_n_per_key(
            flagged, ["session_id", "is_purchase"], EVENT_ORDER, INITIAL_EVENT_COUNT
        )
        .groupBy("session_id")
        .agg(
            F.slice(F.sort_array(F.collect_list(event)), 1, INITIAL_EVENT_COUNT).alias(
                "opening"
            ),
            F.bool_or("is_purchase").alias("purchased"),
        )
        .filter(F.size("opening") == INITIAL_EVENT_COUNT)
        .filter(~F.array_contains("opening.event_name", PURCHASE))
    )


def _features(prefix: Column) -> dict[str, Column]:
    first = prefix[0]
    last = prefix[INITIAL_EVENT_COUNT - 1]
    seconds = F.unix_seconds(last["event_ts"]) - F.unix_seconds(first["event_ts"])
    indicators = {
        f"{name}_{position}": prefix[position]["event_name"] == name
        for position in range(INITIAL_EVENT_COUNT)
        for name in (PRODUCT_VIEW, ADD_TO_CART)
    }
    return {
        **indicators,
        "has_user": last["has_user"],
        "slowness": F.floor(F.log10(seconds + 1)),
    }


def _fit_logistic_regression(train_df: DataFrame, features: Sequence[str]) -> Column:
    """Fit the model and return its predicted probability as an expression over the features."""
    # All features have low cardinality, so train on distinct rows weighted by session count.
    label = F.col("purchased").cast("double").alias("label")
    samples = materialize(train_df.groupBy(label, *features).count())
    label_counts = dict(samples.groupBy("label").sum("count").collect())
    total = sum(label_counts.values())
    if len(label_counts) < 2:
        return F.lit((label_counts.get(1.0, 0) + 1) / (total + 2))

    regression = LogisticRegression(
        weightCol="count", regParam=PRIOR_SESSIONS / total, tol=1e-5
    )
    model = regression.fit(
        samples.withColumn("features", array_to_vector(F.array(*features)))
    )
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
