"""Test operators against brute-force results on both the default and skew-handling code paths."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import pairwise, permutations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, plan_of, recorded_writes
from tierhouse.operators import joins, sequences
from tierhouse.operators.components import connected_components
from tierhouse.operators.cooccurrence import top_cooccurring_items
from tierhouse.operators.latest import top_n_per_key
from tierhouse.operators.percentiles import exact_percentiles
from tierhouse.operators.skew import find_hot_keys, with_group_aggregates

COLUMNS = "key int, place int, value int"


def generate_skewed_rows(count: int = 300, seed: int = 1) -> list[tuple]:
    """Generate rows where about half have key 0 and most values are null."""
    rng = Random(seed)
    return [
        (
            rng.choice([0, rng.randrange(60)]),
            position,
            position if rng.random() < 0.1 else None,
        )
        for position in rng.sample(range(count), count)
    ]


def largest_partition_share(df) -> float:
    sizes = [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_find_hot_keys_returns_row_counts(strained):
    rows = generate_skewed_rows()
    hot_keys = find_hot_keys(create_df(strained, COLUMNS, rows), ["key"])
    assert list(hot_keys.values()) == [sum(key == 0 for key, _, _ in rows)]


def test_top_n_per_key_applies_limit_before_shuffle(spark):
    rows = generate_skewed_rows()
    top_df = top_n_per_key(create_df(spark, COLUMNS, rows), ["key"], ["place"], 2)
    expected = [
        row for row in rows if sum(r[0] == row[0] and r[1] < row[1] for r in rows) < 2
    ]
    assert "2, Partial" in plan_of(top_df)
    assert_same_rows(top_df, expected)


def test_group_aggregates_are_added_to_each_row(any_session):
    rows = generate_skewed_rows()
    sizes = Counter(key for key, _, _ in rows)
    result_df = with_group_aggregates(
        create_df(any_session, COLUMNS, rows), ["key"], {"size": F.count("*")}
    )
    assert_same_rows(result_df, [(*row, sizes[row[0]]) for row in rows])


@pytest.mark.parametrize("following", [False, True])
def test_lag_or_lead_carries_values_across_all_null_ranges(any_session, following):
    rows = [
        (key, n, None if 30 < n < 270 else value)
        for key, n, value in generate_skewed_rows()
    ]
    last_non_null, expected = {}, []
    for key, position, value in sorted(rows, key=lambda row: row[1], reverse=following):
        expected.append((key, position, value, last_non_null.get(key)))
        if value is not None:
            last_non_null[key] = value
    source_df = create_df(any_session, COLUMNS, rows)
    result_df = sequences.with_lag_or_lead(
        source_df, ["key"], ["place"], "value", "neighbour", following
    )
    assert_same_rows(result_df, expected)


def test_global_row_numbers_are_consecutive_across_partitions(strained):
    df = create_df(strained, COLUMNS, generate_skewed_rows())
    numbered_df = sequences.with_global_row_number(df, [F.desc("place")], "n")
    assert_same_rows(
        numbered_df.select("place", "n"),
        [(position, 300 - position) for position in range(300)],
    )


def test_row_number_handles_hot_keys_null_keys_and_ties(any_session):
    rows = (
        generate_skewed_rows()
        + [(0, 7, -1)] * 40
        + [(None, position % 9, None) for position in range(30)]
    )
    positions_by_key = defaultdict(list)
    for key, position, _ in rows:
        positions_by_key[key].append(position)
    expected = [
        (key, position, row_number)
        for key, positions in positions_by_key.items()
        for row_number, position in enumerate(sorted(positions, reverse=True), 1)
    ]
    df = create_df(any_session, COLUMNS, rows)
    numbered_df = sequences.with_row_number(df, ["key"], [F.desc("place")], "n")
    assert_same_rows(numbered_df.select("key", "place", "n"), expected)


def test_explode_sequence_spans_multiple_chunks(spark, monkeypatch):
    monkeypatch.setattr(sequences, "NUMBERS_PER_RUN", 4)
    upper_bounds = [1, 4, 5, 11]
    result_df = sequences.explode_sequence(
        create_df(spark, "last bigint", zip(upper_bounds)), F.col("last"), "n"
    )
    assert_same_rows(
        result_df, [(bound, n + 1) for bound in upper_bounds for n in range(bound)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(any_session, how):
    left = create_df(
        any_session,
        COLUMNS,
        [*generate_skewed_rows(), *[(None, -n, 1) for n in range(1, 30)]],
    )
    right = create_df(
        any_session,
        "key int, label string",
        [(0, "a"), (0, "b"), (3, "c"), (None, "d")],
    )
    joined_df = joins.lookup_join(left, right, ["key"], "place", how)
    assert_same_rows(joined_df, left.join(right, "key", how))


def test_is_broadcastable_checks_bytes_not_rows(spark):
    assert joins.is_broadcastable(spark.range(100_000))
    assert not joins.is_broadcastable(
        spark.range(100).select(F.repeat(F.lit("x"), 2**20).alias("text"))
    )


def test_salted_join_distributes_hot_key_across_partitions(strained):
    left = strained.range(2_000).withColumn("key", F.col("id") * 0)
    joined_df = joins.salted_join(left, strained.range(1).toDF("key"), ["key"], "id")
    assert largest_partition_share(joined_df) < 0.4


@pytest.mark.parametrize(("lefts", "rights"), [(400, 3), (3, 400), (100, 100)])
def test_grid_join_handles_skew_on_either_side(strained, lefts, rights):
    left = create_df(
        strained, "key int, a int", [(0, n) for n in range(lefts)] + [(1, 0), (2, 0)]
    )
    right = create_df(
        strained, "key int, b int", [(0, n) for n in range(rights)] + [(1, 0)] * 2
    )
    joined_df = joins.grid_join(left, right, ["key"], cell_rows=5)
    assert_same_rows(joined_df, left.join(right, "key"))
    assert largest_partition_share(joined_df) < 0.4


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(500_000)
    keys_df = spark.range(0, 500_000, 10)
    matched_df = joins.bloom_filter_matches(df, keys_df, ["id"])
    assert keys_df.subtract(matched_df).isEmpty()
    assert matched_df.count() < 50_100


def test_percentiles_are_exact(any_session):
    rng, values_by_key = Random(2), defaultdict(list)
    for key, _, _ in generate_skewed_rows():
        magnitude = rng.randrange(10 ** rng.randrange(13))
        values_by_key[key].append(rng.choice([-magnitude, 0, magnitude, magnitude]))
    percents = {"low": 1, "median": 50, "high": 95, "top": 100}
    expected = [
        (
            key,
            *(
                sorted(values)[-(-len(values) * percent // 100) - 1]
                for percent in percents.values()
            ),
        )
        for key, values in values_by_key.items()
    ]
    rows = [(key, value) for key, values in values_by_key.items() for value in values]
    source_df = create_df(any_session, "key int, value bigint", rows)
    assert_same_rows(exact_percentiles(source_df, ["key"], "value", percents), expected)


def test_connected_components_of_chain_star_and_cycle(any_session):
    chain = Random(4).sample(range(100), 100)
    star = range(200, 260)
    cycle = range(300, 310)
    edges = [
        *pairwise(chain),
        *((259, leaf) for leaf in star),
        *pairwise([*cycle, 300]),
        (999, 999),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in sorted(component)[1:]
    ]
    assert_same_rows(
        connected_components(create_df(any_session, "a int, b int", edges * 2)),
        expected,
    )


@pytest.mark.parametrize("small_basket", [0, 6, 1_000])
def test_cooccurrence_is_independent_of_basket_size_threshold(
    any_session, small_basket
):
    rng = Random(6)
    baskets = [rng.sample(range(40), rng.randint(1, 6)) for _ in range(40)]
    baskets += [range(60), range(20, 70), range(0, 70, 3)]
    pair_counts = Counter(pair for items in baskets for pair in permutations(items, 2))
    expected = []
    for item, basket_count in Counter(
        item for items in baskets for item in items
    ).items():
        top_items = sorted(
            (-count, other)
            for (first, other), count in pair_counts.items()
            if first == item
        )[:3]
        expected += [
            (item, rank, other, -n, basket_count)
            for rank, (n, other) in enumerate(top_items, 1)
        ]
    rows = [(basket, item) for basket, items in enumerate(baskets) for item in items]
    result_df = top_cooccurring_items(
        create_df(any_session, "basket int, item int", rows * 2), 3, small_basket
    )
    assert_same_rows(
        result_df.select("item", "rank", "other", "shared", "baskets"), expected
    )


def test_cooccurrence_limits_rows_written_for_large_overlapping_baskets(spark):
    num_items = 1_200
    basket_matrix = np.random.default_rng(1).integers(2, size=(20, num_items))
    pair_counts = basket_matrix.T @ basket_matrix * (1 - np.eye(num_items, dtype=int))
    top_items = np.argsort(-pair_counts, axis=1, kind="stable")[:, :5].tolist()
    expected = [
        (a, b, int(pair_counts[a, b]))
        for a in range(num_items)
        for b in top_items[a]
        if pair_counts[a, b]
    ]
    with recorded_writes() as writes:
        result_df = top_cooccurring_items(
            create_df(
                spark, "basket int, item int", np.argwhere(basket_matrix).tolist()
            ),
            5,
        )
    assert_same_rows(result_df.select("item", "other", "shared"), expected)
    assert sum(spark.read.parquet(path).count() for path in writes) < 35 * num_items


def test_bloom_filter_falls_back_to_semi_join_over_capacity(spark, monkeypatch):
    monkeypatch.setattr(joins, "KEY_FILTER_CAPACITY", 2)
    df, keys_df = (
        create_df(spark, "key int", zip(keys))
        for keys in ([1, 2, 2, None], [2, 2, 3, None])
    )
    matched_df = joins.bloom_filter_matches(df, keys_df, ["key"])
    assert "LeftSemi" in plan_of(matched_df)
    assert_same_rows(matched_df, [(2,), (2,), (None,)])


@pytest.mark.parametrize(("filter_bits", "most_suspects"), [(21, 2_100), (5, 20_002)])
def test_duplicate_and_unique_filters_split_rows_regardless_of_saturation(
    spark, monkeypatch, filter_bits, most_suspects
):
    monkeypatch.setattr(joins, "KEY_FILTER_BITS", filter_bits)
    df = create_df(spark, "key int", zip([*range(19_000), *range(1_000), None, None]))
    candidates_df = joins.filter_possible_duplicates(df, "key")
    unique_df = joins.filter_definitely_unique(df, "key")
    assert_same_rows(candidates_df.union(unique_df), df)
    assert unique_df.filter("key < 1000 OR key IS NULL").isEmpty()
    assert 2_002 <= candidates_df.count() <= most_suspects


@pytest.mark.parametrize("how", ["Semi", "Anti"])
def test_bloom_filter_is_applied_before_downstream_join(strained, how):
    df = strained.range(1_000)
    keys_df = strained.range(0, 1_000, 100)
    joined_df = joins.bloom_filter_matches(df, keys_df, ["id"]).join(keys_df, "id", how)
    plan = plan_of(joined_df)
    assert plan.index(f"Left{how}") < plan.index("BroadcastHashJoin")
    assert joined_df.count() == (10 if how == "Semi" else 0)
