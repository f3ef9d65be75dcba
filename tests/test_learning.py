"""Test the ML models, evaluating predictions on holdout data after the training cutoff."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date
from itertools import islice
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.support import (
    assert_same_rows,
    at,
    data_dir,
    create_df,
    recorded_writes,
    collect_sorted_rows,
)
from tierhouse.analytics.sessions import filter_session_events
from tierhouse.learning import recommendations
from tierhouse.learning.purchase_model import predict_purchases
from tierhouse.learning.recommendations import (
    interactions,
    recommend,
    compute_item_affinities,
)
from tierhouse.learning.segments import segment_buyers
from tierhouse.queries.tiers import load_tiers
from tierhouse.sources.schemas import FCT_ORDERS
from tierhouse.sources.scratch import materialize

CUT_OFF = at("2025-06-01")
AS_OF = date(2025, 7, 1)


@pytest.fixture(scope="module")
def events(spark):
    return materialize(load_tiers(spark, data_dir("sf0.1")).events())


@pytest.fixture(scope="module")
def awkward_events(strained, tmp_path_factory):
    input_dir = awkward.write_inputs(tmp_path_factory.mktemp("learning"), seed=4)
    return materialize(load_tiers(strained, input_dir).events())


def products_by_user(events_df, before: bool) -> dict[str, set[str]]:
    products = defaultdict(set)
    for user, product, event_ts, _ in collect_sorted_rows(interactions(events_df)):
        if (event_ts < CUT_OFF) == before:
            products[user].add(product)
    return products


def get_validated_recommendations(events_df) -> dict[str, list[str]]:
    """Return each user's recommendations after asserting they are unseen, complete and ranked."""
    history = products_by_user(events_df, before=True)
    recs_by_user = defaultdict(list)
    catalogue = set().union(*history.values())
    for user, *rec in collect_sorted_rows(recommend(events_df, CUT_OFF)):
        recs_by_user[user].append(rec)
    assert set(recs_by_user) <= set(history)
    for user, seen in history.items():
        ranks, products, scores = (
            [rec[index] for rec in recs_by_user[user]] for index in range(3)
        )
        assert ranks == list(range(1, min(10, len(catalogue - seen)) + 1))
        assert len(set(products) & (catalogue - seen)) == len(products)
        assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()
    return {
        user: [product for _, product, _ in recs] for user, recs in recs_by_user.items()
    }


def test_recommendations_outperform_popularity_baseline(events):
    history = products_by_user(events, before=True)
    holdout = products_by_user(events, before=False)
    user_counts = Counter(product for seen in history.values() for product in seen)
    popular_products = sorted(
        user_counts, key=lambda product: (-user_counts[product], product)
    )
    baseline = {
        user: list(
            islice((product for product in popular_products if product not in seen), 10)
        )
        for user, seen in history.items()
    }

    def count_hits(recs_by_user: dict[str, list[str]]) -> int:
        return sum(
            len(holdout[user].intersection(recs)) for user, recs in recs_by_user.items()
        )

    assert count_hits(get_validated_recommendations(events)) >= 1.5 * count_hits(
        baseline
    )


def test_recommendations_ignore_events_after_cutoff_and_handle_small_catalogue(
    awkward_events,
):
    train_df = awkward_events.where(F.col("event_ts") < CUT_OFF)
    assert get_validated_recommendations(
        awkward_events
    ) == get_validated_recommendations(train_df)


@pytest.mark.parametrize("head", [3, 12])
def test_recommendations_match_brute_force_affinity_scoring(spark, head):
    events_df = materialize(load_tiers(spark, data_dir("sf0.01")).events())
    neighbours, expected = defaultdict(dict), []
    for item, neighbour, affinity in collect_sorted_rows(
        compute_item_affinities(
            interactions(events_df).where(F.col("event_ts") < CUT_OFF)
        )
    ):
        neighbours[item][neighbour] = affinity
    for user, seen in products_by_user(events_df, before=True).items():
        scores = Counter()
        for product in seen:
            scores.update(neighbours[product])
        ranked = sorted(
            (-score, product)
            for product, score in scores.items()
            if product not in seen
        )
        expected += [
            (user, rank, candidate, -neg_score)
            for rank, (neg_score, candidate) in enumerate(ranked[:10], 1)
        ]
    assert_same_rows(
        recommend(events_df, CUT_OFF, head=head).where("score > 0"), expected
    )


@pytest.fixture(scope="module")
def wandering(spark):
    """Generate views of 300 products with skewed popularity, from 400 users and one crawler."""
    rng = Random(3)
    weights = [1 / (rank + 3) for rank in range(300)]
    rows = [
        (
            f"u{user}",
            f"p{product}",
            "product_view",
            at("2025-01-01"),
            f"{view_index:04}",
        )
        for user, num_views in enumerate([600] + [10] * 400)
        for view_index, product in enumerate(
            rng.choices(range(300), weights, k=num_views)
        )
    ]
    string_columns = dict.fromkeys(["user_id", "product_id", "event_name"], "string")
    return materialize(
        create_df(
            spark,
            {**string_columns, "event_ts": "timestamp", "event_id": "string"},
            rows,
        )
    )


def test_only_top_k_candidate_scores_are_materialized(spark, wandering):
    with recorded_writes() as written_paths:
        num_recs = recommend(wandering, CUT_OFF).count()
    assert num_recs == 401 * 10
    assert (
        max(spark.read.parquet(path).count() for path in written_paths) < 5 * num_recs
    )


def test_affinity_scoring_bounds_partition_size_and_stays_exact(wandering, monkeypatch):
    joined_dfs = []
    original_grid_join = recommendations.grid_join

    def grid_join_spy(*args):
        joined_dfs.append(original_grid_join(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(recommendations, "grid_join", grid_join_spy)
    monkeypatch.setattr(recommendations, "TIES_PER_TASK", 3_000)
    recs_df = recommend(wandering, CUT_OFF, count=3, head=8).where("score > 0")

    neighbours, expected = defaultdict(dict), []
    for item, neighbour, affinity in collect_sorted_rows(
        compute_item_affinities(interactions(wandering))
    ):
        neighbours[item][neighbour] = affinity
    for user, seen in products_by_user(wandering, before=True).items():
        scores = sum((Counter(neighbours[product]) for product in seen), Counter())
        ranked = sorted(
            (-score, product)
            for product, score in scores.items()
            if product not in seen
        )
        expected += [
            (user, rank, candidate, -neg_score)
            for rank, (neg_score, candidate) in enumerate(ranked[:3], 1)
        ]
    assert_same_rows(recs_df, expected)
    for joined_df in joined_dfs:
        partition_sizes = dict(
            joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        assert max(partition_sizes.values()) < 3 * 3_000


def test_purchase_model_meets_auc_and_calibration_thresholds(events):
    sessions = defaultdict(list)
    session_events_df = filter_session_events(events).select(
        "session_id", "event_ts", "event_id", "event_name"
    )
    for session_id, event_ts, _, event_name in collect_sorted_rows(session_events_df):
        sessions[session_id].append((event_ts, event_name == "purchase"))
    expected = {
        session_id: any(is_purchase for _, is_purchase in rows)
        for session_id, rows in sessions.items()
        if len(rows) >= 3
        and rows[0][0] >= CUT_OFF
        and not any(is_purchase for _, is_purchase in rows[:3])
    }

    scored_pdf = predict_purchases(events, CUT_OFF).toArrow().to_pandas()
    assert dict(zip(scored_pdf.session_id, scored_pdf.purchased)) == expected
    positive_scores, negative_scores = (
        scored_pdf.probability[scored_pdf.purchased == y].to_numpy()
        for y in (True, False)
    )
    roc_auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert roc_auc >= 0.66
    assert abs(scored_pdf.probability.mean() - scored_pdf.purchased.mean()) < 0.02


def test_later_session_events_do_not_leak_into_predictions(events):
    scored_df = predict_purchases(events, CUT_OFF)
    future_events_df = scored_df.selectExpr(
        "session_id",
        "'z' event_id",
        "timestamp '2100-01-01' event_ts",
        "'purchase' event_name",
    )
    rescored_df = predict_purchases(
        events.unionByName(future_events_df, allowMissingColumns=True), CUT_OFF
    )
    assert_same_rows(rescored_df, scored_df.withColumn("purchased", F.lit(True)))


def test_probability_defaults_to_half_without_training_data(awkward_events):
    scored_df = predict_purchases(awkward_events, at("1960-01-01"))
    assert collect_sorted_rows(scored_df.select("probability").distinct()) == [(0.5,)]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, scale):
    orders_df = load_tiers(spark, data_dir(scale)).orders()
    order_ages = defaultdict(list)
    for order_id, customer_id, order_ts in collect_sorted_rows(
        orders_df.select("order_id", "customer_id", "order_ts")
    ):
        if order_id and customer_id and order_ts and order_ts.date() < AS_OF:
            order_ages[customer_id].append((AS_OF - order_ts.date()).days)

    actual = collect_sorted_rows(segment_buyers(orders_df, AS_OF))
    expected = [
        (customer_id, min(ages), max(ages), len(ages))
        for customer_id, ages in order_ages.items()
    ]
    assert_same_rows([row[:4] for row in actual], expected)

    _, recency, tenure, order_count, segment = np.array(actual).T
    features = np.column_stack([recency, tenure, np.log(order_count)])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segment) == set(range(5))
    inertia = sum(
        features[segment == n].var(axis=0).sum() * (segment == n).sum()
        for n in range(5)
    )
    assert inertia <= 0.35 * (features**2).sum()


def test_buyers_with_identical_features_share_a_segment(spark):
    rows = [(n, n, 1.0, at(f"2025-0{1 + n % 2}-01"), "USD") for n in range(1, 9)]
    segments_df = segment_buyers(create_df(spark, FCT_ORDERS.columns, rows), AS_OF)
    assert segments_df.select("recency_days", "segment").distinct().count() == 2
