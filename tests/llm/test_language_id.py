"""Test language identification on held-out texts."""

from __future__ import annotations

from random import Random
from zlib import crc32

import numpy as np
import pytest

from tests.llm import corpus
from tests.llm.corpus import (
    SYLLABLES,
    BLANK_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import data_dir, create_df, collect_sorted_rows
from tierhouse.llm.language_id import fit_language_model, keep_identified, with_language
from tierhouse.llm.queries import document_languages

LABELLED_SCHEMA = "text string, lang string"


def generate_labelled_texts(
    seed: int, count: int, noise: float = 0.0
) -> list[tuple[str, str]]:
    rng, languages = Random(seed), list(SYLLABLES)
    return [
        (
            generate_text(rng, rng.randint(3, 60), true_lang),
            wrong_lang if rng.random() < noise else true_lang,
        )
        for true_lang, wrong_lang in (rng.sample(languages, 2) for _ in range(count))
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "aa"), ("123", "digits"), ("no label", None)]
    return fit_language_model(
        create_df(
            spark, LABELLED_SCHEMA, generate_labelled_texts(1, 400) + invalid_rows
        )
    )


def test_held_out_accuracy_on_sample_corpus(spark):
    sf_dir = data_dir("sf0.01")
    labels_df = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    rows = collect_sorted_by_id(
        document_languages(spark, sf_dir).join(labels_df, "doc_id")
    )
    assert all(
        row["held_out"] == (crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row["lang_pred"] == row["lang"] for row in rows if row["held_out"]])
        > 0.97
    )
    assert np.mean([row["rejected"] for row in rows]) < 0.01


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rows = [
        {
            "doc_id": n,
            "text": text,
            "lang": "secret" if crc32(b"%d" % n) % 4 == 2 else language,
        }
        for n, (text, language) in enumerate(generate_labelled_texts(2, 60))
    ]
    predictions_df = document_languages(
        spark, corpus.write_tables(tmp_path, documents=rows)
    )
    assert {row["lang_pred"] for row in collect_sorted_by_id(predictions_df)} == set(
        SYLLABLES
    )


def test_scores_are_calibrated_under_label_noise(spark):
    # A fifth of these rows is used for calibration, enough to estimate the noise to about 1%.
    noisy_model = fit_language_model(
        create_df(spark, LABELLED_SCHEMA, generate_labelled_texts(3, 8_000, noise=0.2))
    )
    predictions = with_language(
        create_df(spark, LABELLED_SCHEMA, generate_labelled_texts(4, 2_000, noise=0.2)),
        noisy_model,
    ).toPandas()
    accuracy = (predictions.lang == predictions.lang_pred).mean()
    assert accuracy > 0.72 and predictions.score.mean() == pytest.approx(
        accuracy, abs=0.05
    )


def test_unknown_scripts_and_texts_without_letters_are_rejected(spark, model):
    non_alphabetic_texts = [*BLANK_TEXTS, "12 %!", "\u0301"]
    docs = create_documents_df(spark, [*non_alphabetic_texts, "мы не знаем " * 9])
    *rows, unknown_script_row = collect_sorted_by_id(with_language(docs, model))
    assert {(row["lang_pred"], row["score"], row["rejected"]) for row in rows} == {
        ("und", 0, True)
    }
    assert (
        unknown_script_row["rejected"] and unknown_script_row["lang_pred"] in SYLLABLES
    )


def test_long_text_is_classified_without_truncation(spark, model):
    text = (
        generate_text(Random(5), 5_000, "aa")
        + " "
        + generate_text(Random(5), 400_000, "cc")
    )
    first, second = collect_sorted_by_id(
        with_language(create_documents_df(spark, [text] * 2), model).drop("text")
    )
    assert first["lang_pred"] == "cc" and first["score"] == second["score"]


def test_filtering_preserves_conflicting_columns(spark, model):
    text = generate_text(Random(6), 30)
    docs = with_conflicting_columns(
        create_documents_df(spark, [text, None]), "score", "rejected"
    )
    assert collect_sorted_rows(keep_identified(docs, model)) == [
        (0, text, *["mine"] * 4)
    ]


def test_untrained_model_predicts_undetermined_and_preserves_rows(spark):
    untrained_model = fit_language_model(create_df(spark, LABELLED_SCHEMA, []))
    predictions_df = with_language(
        create_documents_df(spark, ["abc", None]), untrained_model
    ).drop("text")
    assert collect_sorted_rows(predictions_df) == [
        (0, "und", 0.0, False),
        (1, "und", 0.0, True),
    ]
    assert with_language(create_documents_df(spark, []), untrained_model).isEmpty()
