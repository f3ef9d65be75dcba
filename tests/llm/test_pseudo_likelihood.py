"""Tests for the window network's numerics and the masked model trained on a synthetic grammar."""

from __future__ import annotations

from collections import Counter
from math import log
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    BLANK_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import create_df
from tierhouse.llm.pseudo_likelihood import (
    _build_context_windows,
    fit_masked_model,
    with_pseudo_likelihood,
)
from tierhouse.llm.tokens import tokenize
from tierhouse.llm.vocabulary import (
    DEDICATED_SYMBOLS,
    PRIOR_COUNT,
    UNSEEN_PER_SYMBOL,
    UNSEEN_WORDS,
    _count_partition_words,
    lookup_values,
)
from tierhouse.llm.window_network import (
    BOUNDARY,
    NUM_PARAMETERS,
    CONTEXT_RADIUS,
    SYMBOLS,
    WindowNetwork,
)
from tierhouse.llm.words import alphanumeric, split_words


def generate_word_pairs(rng: Random, count: int) -> str:
    """Generate random pairs such as ``a7 b7``, where each word is predictable only from its pair."""
    return " ".join(
        f"a{number} b{number}" for number in rng.choices(range(30), k=count)
    )


def sum_word_probabilities(model) -> np.ndarray:
    """Return the total probability of seen and unseen words for each symbol."""
    dedicated_symbols = dict(zip(model.vocabulary.own, model.vocabulary.own_symbols))
    sums = np.zeros(SYMBOLS)
    sums[len(dedicated_symbols) :] = PRIOR_COUNT
    sums[DEDICATED_SYMBOLS:] *= UNSEEN_PER_SYMBOL
    for word, shared_symbol, token_count in model.counts.collect():
        sums[dedicated_symbols.get(word, shared_symbol)] += token_count + PRIOR_COUNT
    return sums / model.vocabulary.frequencies


@pytest.fixture(scope="module")
def network():
    return WindowNetwork(np.random.default_rng(1).normal(0, 0.3, NUM_PARAMETERS))


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    texts = [*EDGE_CASE_TEXTS, *(generate_word_pairs(rng, 250) for _ in range(1_500))]
    return fit_masked_model(create_documents_df(spark, texts).repartition(20), merges=2)


def test_symbol_probabilities_sum_to_one(network):
    contexts = np.tile([5, 900, SYMBOLS, 17], (SYMBOLS, 1))
    assert np.exp(
        network.log_probabilities(contexts, np.arange(SYMBOLS))
    ).sum() == pytest.approx(1)


@pytest.mark.parametrize("shift", [-500, -25, 25, 500])
def test_probabilities_are_invariant_to_logit_shift(network, shift):
    shifted = WindowNetwork(network.parameters.astype(np.float32))
    shifted.to_group[:, -1] += shift
    shifted.to_member[::2, :, -1] -= shift
    examples = np.tile([5, 900, SYMBOLS, 17], (SYMBOLS, 1)), np.arange(SYMBOLS)[::-1]
    expected = network.log_probabilities(*examples)
    assert shifted.log_probabilities(*examples) == pytest.approx(expected, abs=1e-3)


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    examples = rng.integers(40, size=(200, 2 * CONTEXT_RADIUS)), rng.integers(
        SYMBOLS, size=200
    )
    for direction in rng.normal(0, 1e-6, (3, NUM_PARAMETERS)):
        backward, forward = (
            WindowNetwork(network.parameters + step).log_probabilities(*examples).sum()
            for step in (-direction, direction)
        )
        assert network.gradient(*examples) @ direction == pytest.approx(
            (backward - forward) / 2, 1e-4
        )


def test_prediction_uses_bidirectional_context_without_target_leakage(model):
    log_probs, _ = model.token_log_probabilities([generate_word_pairs(Random(2), 500)])
    right_context_score = log_probs[::2].mean()
    left_context_score = log_probs[1::2].mean()
    assert min(right_context_score, left_context_score) > log(1 / 3)
    shuffled = " ".join(
        Random(3).sample(generate_word_pairs(Random(2), 500).split(), 1_000)
    )
    assert model.token_log_probabilities([shuffled])[0].mean() < log(1 / 60)
    assert np.allclose(sum_word_probabilities(model), 1)


def test_log_likelihood_sums_all_tokens_per_document(spark, model):
    texts = [
        *BLANK_TEXTS,
        "a1",
        "b1",
        "never seen",
        *[generate_word_pairs(Random(4), 20)] * 2,
        "a1 b1 " * 400_000,
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts), "perplexity", "n_tokens"
    )
    rows = collect_sorted_by_id(with_pseudo_likelihood(docs_df, model).drop("text"))
    assert [row["n_tokens"] for row in rows] == [0, 0, 0, 1, 1, 2, 40, 40, 800_000]
    assert [row["perplexity"] for row in rows[:3]] == [None] * 3
    expected = [model.token_log_probabilities([text or ""])[0].sum() for text in texts]
    assert [row["log_likelihood"] for row in rows] == pytest.approx(expected, rel=1e-4)


def test_empty_corpus_yields_uniform_distribution(spark):
    empty_model = fit_masked_model(create_documents_df(spark, []))
    assert with_pseudo_likelihood(create_documents_df(spark, []), empty_model).isEmpty()
    (row,) = collect_sorted_by_id(
        with_pseudo_likelihood(create_documents_df(spark, ["any words"]), empty_model)
    )
    assert row["perplexity"] == pytest.approx(UNSEEN_WORDS, rel=1e-3)


def test_counts_are_exact_for_over_a_million_distinct_words(spark):
    texts = [" ".join(f"w{row}x{n}" for n in range(1_000)) for row in range(1_100)]
    docs_df = create_documents_df(spark, [*texts, "common " * 100_000])
    unigram_model = fit_masked_model(docs_df, epochs=0)
    rows = collect_sorted_by_id(
        with_pseudo_likelihood(
            create_documents_df(spark, [*texts[:50], "unseen"]), unigram_model
        )
    )
    *singleton_perplexities, unseen_perplexity = (row["perplexity"] for row in rows)
    assert singleton_perplexities == pytest.approx(
        [unseen_perplexity * PRIOR_COUNT / (1 + PRIOR_COUNT)] * 50, rel=1e-4
    )
    assert (
        unigram_model.counts.count() == 1_100_001
        and len(unigram_model.vocabulary.head) == 1
    )


def test_joined_and_in_memory_counts_produce_same_scores(strained):
    rng = Random(5)
    texts = [
        " ".join(f"w{rng.randrange(6_000)}" for _ in range(300)) for _ in range(40)
    ]
    in_memory_model, join_model = (
        fit_masked_model(
            create_documents_df(strained, texts), merges=1, head_words=size
        )
        for size in (10_000, 100)
    )
    assert len(join_model.vocabulary.head) <= 100 and np.allclose(
        sum_word_probabilities(join_model), 1
    )
    rows = [
        *enumerate([*texts, *BLANK_TEXTS, *["w1 w1 new"] * 40]),
        (None, texts[0]),
        (1, texts[2]),
    ]
    docs_df = create_df(strained, "doc_id bigint, text string", rows)
    scored_rows = collect_sorted_by_id(with_pseudo_likelihood(docs_df, join_model))
    scored_texts = [row["text"] or "" for row in scored_rows]
    log_probs, offsets = in_memory_model.token_log_probabilities(scored_texts)
    expected = [
        doc_log_probs.sum() for doc_log_probs in np.split(log_probs, offsets[1:-1])
    ]
    assert len(scored_rows) == len(rows)
    assert [row["log_likelihood"] for row in scored_rows] == pytest.approx(
        expected, rel=1e-6
    )
    assert join_model.token_log_probabilities(scored_texts)[0] == pytest.approx(
        log_probs, rel=1e-6
    )


def test_rare_word_scores_lower_when_suffix_mismatches_context(spark):
    rng = Random(6)
    valid_templates = ["is w{}ing", "has w{}ed"]

    def generate_phrases(templates: list[str], stems: range) -> str:
        return " ".join(
            rng.choice(templates).format(rng.choice(stems)) for _ in range(250)
        )

    texts = [generate_phrases(valid_templates, range(50_000)) for _ in range(600)]
    fitted_model = fit_masked_model(create_documents_df(spark, texts), merges=1)
    unseen_stems = range(50_000, 60_000)
    matched_score, mismatched_score = (
        fitted_model.token_log_probabilities(
            [generate_phrases(templates, unseen_stems)]
        )[0][1::2].mean()
        for templates in (valid_templates, ["has w{}ing", "is w{}ed"])
    )
    assert matched_score > mismatched_score + log(10)


def test_scoring_reads_each_text_exactly_twice(spark, model):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def make_text(doc_id):
        read_count.add(1)
        return f"a{doc_id} b{doc_id}"

    docs_df = spark.range(10).select(
        F.col("id").alias("doc_id"), make_text("id").alias("text")
    )
    assert [
        row["n_tokens"]
        for row in collect_sorted_by_id(with_pseudo_likelihood(docs_df, model))
    ] == [2] * 10
    assert (
        read_count.value == 2 * 10
    )  # One read for scoring and one for the output row.


@pytest.mark.parametrize("stretch", [7, 2**20])
def test_token_hashes_match_word_hashes_and_suffix_hashes_are_consistent(
    monkeypatch, stretch
):
    monkeypatch.setattr("tierhouse.llm.words.STRETCH_CHARACTERS", stretch)
    rng = Random(7)
    letters = "abAB9²éÉÿŸİẞЖ中\u0301\U00010400"
    mixed_length_words = " ".join(
        "".join(rng.choices(letters, k=n % 40)) for n in range(400)
    )
    texts = [*EDGE_CASE_TEXTS[1:], "It’s x—y_z\nÀ×b", mixed_length_words]
    suffix_hashes = {}
    for batch in [[], texts, *([text] for text in texts)]:
        tokens = tokenize(batch)
        words = split_words(batch, alphanumeric)
        assert (
            tokens.hashes.tolist()
            == words.hashes().view(np.int64)[words.codes].tolist()
        )
        assert tokens.offsets.tolist() == words.offsets.tolist()
        spellings = words.spellings()
        for code, suffix_hash in zip(words.codes, tokens.endings, strict=True):
            assert (
                suffix_hashes.setdefault((spellings[code] * 2)[-2:], suffix_hash)
                == suffix_hash
            )
    assert len(set(suffix_hashes.values())) == len(suffix_hashes)


@pytest.mark.parametrize(("held", "rows"), [(2**20, 3), (6, 9)])
def test_partition_counts_are_preaggregated_up_to_buffer_limit(monkeypatch, held, rows):
    monkeypatch.setattr("tierhouse.llm.vocabulary._HELD_COUNTS", held)
    batches = [BLANK_TEXTS, *[["a b A", "c a"]] * 5]
    results = _count_partition_words(
        pa.record_batch({"text": texts}) for texts in batches
    )
    word_hashes, _, token_counts = map(np.concatenate, zip(*results))
    assert len(word_hashes) == rows
    assert Counter(word_hashes.repeat(token_counts)) == dict(
        zip(tokenize(["a b c"]).hashes, [15, 5, 5])
    )


@pytest.mark.parametrize("spread", [1_000, 2**52, 2**63 - 1])
def test_lookup_handles_hash_prefix_collisions(spread):
    query_hashes = np.append(
        np.random.default_rng(8).integers(-spread, spread, 50_000), [-(2**63), -1]
    )
    keys = np.unique(query_hashes[query_hashes % 3 > 0])
    query_hashes, values = np.append(query_hashes, 2**63 - 1), np.arange(len(keys))
    values_by_key = dict(zip(keys.tolist(), values.tolist()))
    actual = lookup_values(query_hashes, keys, values, np.full(len(query_hashes), -1))
    assert actual.tolist() == [
        values_by_key.get(key, -1) for key in query_hashes.tolist()
    ]


def test_context_windows_do_not_cross_document_boundaries():
    texts = [[], [1], [2, 3], [], [4, 5, 6, 7, 8, 9], []]
    padded = [
        [BOUNDARY] * CONTEXT_RADIUS + text + [BOUNDARY] * CONTEXT_RADIUS
        for text in texts
    ]
    expected = [
        text[index - CONTEXT_RADIUS : index]
        + text[index + 1 : index + CONTEXT_RADIUS + 1]
        for text in padded
        for index in range(CONTEXT_RADIUS, len(text) - CONTEXT_RADIUS)
    ]
    assert (
        _build_context_windows(
            np.arange(1, 10), np.cumsum([0, *map(len, texts)])
        ).tolist()
        == expected
    )
