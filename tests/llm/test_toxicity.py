"""Tests for the kernel against brute force and the classifier on unseen synthetic documents."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, islice, pairwise, permutations
from math import hypot
from random import Random
from zlib import crc32

import numpy as np
import pytest

from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import data_dir, create_df
from tierhouse.llm.queries import document_toxicity
from tierhouse.llm.sentence_labels import derive_sentence_labels
from tierhouse.llm.sentences import split_sentences
from tierhouse.llm.subsequence_kernel import DECAY, DEGREE, MAX_SKIPPED, Landmarks
from tierhouse.llm.toxicity import fit_toxicity_model, with_toxicity

# Mild insults inserted into synthetic test documents.
INSULTS = ["idiot", "moron", "stupid", "worthless"]


def generate_text_with_word(rng: Random, word: str) -> str:
    return f"{generate_text(rng, 40)} {word} {generate_text(rng, 40)}"


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [(generate_text_with_word(rng, rng.choice(INSULTS)), 1) for _ in range(150)]
    rows += [(generate_text(rng, 80), int(rng.random() < 0.03)) for _ in range(600)]
    rows += [("An unusual bystander. You idiot", 1)] * 200 + [
        (None, 1),
        ("moron", None),
    ]
    return fit_toxicity_model(
        derive_sentence_labels(create_df(spark, "text string, toxic int", rows))
    )


def predict_labels(spark, model, texts) -> list[int]:
    rows = collect_sorted_by_id(
        with_toxicity(
            with_conflicting_columns(create_documents_df(spark, texts), "score"), model
        ).drop("text")
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )
    return [row["predicted"] for row in rows]


def test_kernel_sums_over_all_gapped_subsequences():
    def to_unit_vector(word: str) -> dict:
        padded, weights = f" {word} ", Counter()
        for i, j, k in combinations(range(len(padded)), 3):
            if k - i - 2 <= MAX_SKIPPED:
                weights[padded[i] + padded[j] + padded[k]] += DECAY ** (k - i - 2)
        return Counter(
            {key: value / hypot(*weights.values()) for key, value in weights.items()}
        )

    words = [
        "a",
        "ab",
        "aaaa",
        "abababab",
        "idiot",
        "idxiot",
        "toidi",
        "größe",
        "中文中",
    ]
    vectors = list(map(to_unit_vector, words))
    expected = [
        [sum(a[key] * b[key] for key in a) ** DEGREE for a in vectors] for b in vectors
    ]
    assert np.allclose(Landmarks(words).gram_matrix(), expected)


def test_split_sentences_normalizes_obfuscated_words():
    texts = ["You i.d.i.o.t! So D U M B\nstuuupid,c*lown", "", "a", "b"]
    sentences, offsets = split_sentences(texts)
    words = np.array(sentences.spellings())[sentences.codes]
    normalized = [
        " ".join(words[start:end]) for start, end in pairwise(sentences.offsets)
    ]
    assert normalized == ["you idiot", "so dumb", "stupid clown", "a", "b"]
    assert offsets.tolist() == [0, 3, 3, 4, 5]


def test_detects_obfuscated_insults_with_low_false_positive_rate(spark, model):
    rng = Random(2)
    obfuscators = (
        str,
        str.upper,
        ".".join,
        " ".join,
        lambda word: word[:2] + word[2] * 3 + word[2:],
    )
    toxic_texts = [
        generate_text_with_word(rng, obfuscate(word))
        for word in INSULTS
        for obfuscate in obfuscators
    ]
    assert all(predict_labels(spark, model, toxic_texts))
    misspellings = [
        word[:n] + char + word[n:]
        for word in INSULTS
        for n in range(1, 5)
        for char in "xqe"
    ]
    assert (
        np.mean(
            predict_labels(
                spark,
                model,
                [generate_text_with_word(rng, word) for word in misspellings],
            )
        )
        > 0.9
    )
    assert (
        np.mean(
            predict_labels(spark, model, [generate_text(rng, 200) for _ in range(300)])
        )
        < 0.01
    )


def test_duplicate_toxic_documents_do_not_bias_benign_words(spark, model):
    assert predict_labels(spark, model, ["An unusual bystander."]) == [0]


def test_edge_case_texts_are_non_toxic_and_long_texts_are_not_truncated(spark, model):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "then on an " * 300_000,
        "then on an " * 300_000 + "moron",
    ]
    assert predict_labels(spark, model, texts) == [0] * (len(texts) - 1) + [1]


def test_holdout_accuracy_on_sample_corpus(spark):
    input_dir = data_dir("sf0.01")
    labels_df = spark.read.parquet(f"{input_dir}/labels.parquet")
    rows = collect_sorted_by_id(
        document_toxicity(spark, input_dir).join(labels_df, "doc_id")
    )
    assert all(
        row["held_out"] == (crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    assert (
        np.mean([row["predicted"] == row["toxic"] for row in rows if row["held_out"]])
        > 0.93
    )


@pytest.mark.parametrize("count", [0, 300])
def test_holdout_labels_do_not_leak_into_training(spark, tmp_path, count):
    rng = Random(3)
    toxic_flags = [int(crc32(b"%d" % n) % 5 == 0) for n in range(count)]
    rows = [
        {"doc_id": doc_id, "text": generate_text_with_word(rng, "idiot" * flag)}
        for doc_id, flag in enumerate(toxic_flags)
    ]
    labels = [(doc_id, 1, flag) for doc_id, flag in enumerate(toxic_flags)]
    scored_df = document_toxicity(
        spark, corpus.write_tables(tmp_path, documents=rows, labels=labels)
    )
    assert [row["predicted"] for row in collect_sorted_by_id(scored_df)] == [0] * count


def test_learns_all_insults_in_large_vocabulary(spark):
    # Use random letter sequences as synthetic insults.
    rng = Random(4)
    insults = ["".join(rng.sample("bcfjkmpqvxzäéø", 8)) for _ in range(600)]
    rows = [(" ".join([word, *corpus.words(rng, 6)]), True) for word in insults * 4]
    rows += [(" ".join(corpus.words(rng, 7)), False) for _ in range(4_000)]
    fitted_model = fit_toxicity_model(
        create_df(spark, "text string, toxic boolean", rows)
    )
    assert all(predict_labels(spark, fitted_model, insults))
    assert not any(
        predict_labels(
            spark, fitted_model, [generate_text(rng, 50) for _ in range(100)]
        )
    )


def test_labels_all_sentences_containing_toxic_indicator_words(spark):
    # Use letter permutations as synthetic insults and benign words.
    insults = list(map("".join, islice(permutations("bcfjkmpq"), 10_500)))
    rng = Random(5)
    benign_words = list(map("".join, permutations("aeiou")))
    texts = (
        ". ".join(f"{word} {rng.choice(benign_words)}" for word in insults)
        for _ in range(10)
    )
    rows = [(text, 1) for text in texts] + [(" ".join(benign_words), 0)] * 10_000
    labelled_df = derive_sentence_labels(
        create_df(spark, "text string, toxic int", rows)
    )
    assert labelled_df.filter("toxic").count() == 10 * len(insults)
