"""Tests for text statistics against reference SQL and learned rules against ground-truth rules."""

from __future__ import annotations

from random import Random

from pyspark.sql import functions as F

from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_table,
    data_dir,
    create_df,
    plan_of,
    recorded_writes,
    collect_sorted_rows,
)
from tierhouse.llm.decision_lists import Condition, Rule, first_match, learn_rules
from tierhouse.llm.quality_rules import filter_by_quality
from tierhouse.llm.queries import document_quality
from tierhouse.llm.text_statistics import with_statistics


def test_statistics_match_hand_computed_counts(spark):
    (row,) = collect_sorted_by_id(
        with_statistics(
            create_documents_df(spark, ["a b c d\n\n\n$É1 a b c\na b c d\na b c d "])
        )
    )
    assert list(row.values())[2:] == [16, 18, 1, 1, 15, 4, 1, 1]


def test_statistics_match_reference_sql_for_edge_case_long_and_duplicate_texts(
    spark, tmp_path
):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c a b c",
        "w " * 60_000,
        generate_text(rng, 40_000),
    ]
    texts += [
        "".join(rng.choices("ab#| \n\r", k=size)) for size in range(0, 400, 5)
    ] * 2
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    input_dir = corpus.write_tables(tmp_path, documents=rows)
    actual = document_quality(spark, input_dir).toArrow()
    assert_same_table(
        actual.drop(["kept", "rule"]),
        corpus.run_reference_sql(input_dir, "text_statistics"),
    )
    assert all(row["kept"] is not row["base_failed"] for row in actual.to_pylist())


def test_sample_corpus_quality_matches_labels_without_python_udfs(spark):
    input_dir = data_dir("sf0.01")
    with recorded_writes() as writes:
        quality_df = document_quality(spark, input_dir)
    assert not [df for df in (quality_df, *writes.values()) if "Python" in plan_of(df)]
    expected = corpus.run_reference_sql(input_dir, "text_statistics")
    assert_same_table(quality_df.drop("kept", "rule").toArrow(), expected)
    labelled_df = quality_df.join(
        spark.read.parquet(f"{input_dir}/labels.parquet"), "doc_id"
    )
    matches_label = (F.col("kept") == (F.col("quality") == 1)).cast("int")
    assert (
        labelled_df.filter("NOT base_failed").agg(F.avg(matches_label)).first()[0]
        > 0.97
    )


def test_learns_disjunction_of_conjunctions_from_noisy_labels(spark):
    rng = Random(2)
    points = [(rng.random(), rng.random(), rng.random()) for _ in range(8_000)]
    rows = [(*point, rng.random() < 0.05) for point in points]
    train_df = create_df(
        spark, "a double, b double, c double, flipped boolean", rows[:5_000]
    ).cache()
    true_label = F.expr("a > 0.5 AND b <= 0.25 OR c <= 0.125")
    rules = learn_rules(train_df, ["a", "b", "c"], true_label != F.col("flipped"))
    assert (
        sorted(len(rule.conditions) for rule in rules[:2]) == [1, 2] and len(rules) <= 3
    )

    holdout_df = create_df(spark, "a double, b double, c double", points[5_000:])
    assert holdout_df.filter(first_match(rules).isNotNull() != true_label).count() < 30
    assert holdout_df.filter(F.expr(str(rules[0])) != rules[0].column()).isEmpty()
    assert learn_rules(train_df, ["a", "b", "c"], F.col("flipped")) == []


def test_returns_first_matching_rule_and_null_matches_none(spark):
    rules = [Rule((Condition("a", True, 2.0),)), Rule((Condition("a", True, 1.0),))]
    result_df = create_df(spark, "a int", zip([None, 1, 2, 3])).select(
        "a", first_match(rules)
    )
    assert collect_sorted_rows(result_df) == [
        (None, None),
        (1, None),
        (2, "a > 1.0"),
        (3, "a > 2.0"),
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert document_quality(spark, corpus.write_tables(tmp_path)).isEmpty()


def test_filter_preserves_conflicting_columns(spark):
    clean_text = generate_text(Random(3), 80)
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [clean_text, clean_text.replace(" ", " | "), None]),
        "kept",
        "n_words",
    )
    filtered_df = filter_by_quality(
        docs_df, [Rule((Condition("symbols_per_word", True, 0.2),))]
    )
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df) == [(0, clean_text, *["mine"] * 4)]
