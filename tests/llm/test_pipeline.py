"""Test the corpus pipeline end to end, with synthetic documents targeting each filter stage."""

from __future__ import annotations

from random import Random

import pytest

from corpus_pipeline import STAGES, run
from tests.llm import corpus
from tests.llm.corpus import (
    COLUMNS,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df
from tierhouse.llm.queries import load_default_piece_model
from tierhouse.llm.sentence_pieces import with_decoded_text
from tierhouse.sources.scratch import materialize


def test_pipeline_drops_expected_documents_per_stage_and_tokenizes_the_rest(
    spark, tmp_path
):
    rng = Random(1)
    clean_texts = [generate_text(rng, 120) for _ in range(60)]
    benchmark_text = generate_text(rng, 30)
    rejects_by_stage = {
        "language_id": [None, "1234", "мы не знаем этого языка " * 20],
        "quality_rules": [
            generate_text(rng, 20),
            generate_text(rng, 10) * 9,
            *(generate_text(rng, 90).replace(" ", " | ") for _ in range(20)),
        ],
        "near_dedup": [
            clean_texts[0],
            clean_texts[1].upper(),
            f"{clean_texts[2]} then on",
        ],
        "decontamination": [f"{generate_text(rng, 100)} {benchmark_text}"],
    }
    texts = clean_texts + [
        text for rejects in rejects_by_stage.values() for text in rejects
    ]
    rows = [
        (n, t, "aa" if t and t.isascii() else None, None, None)
        for n, t in enumerate(texts)
    ]
    labels = [
        (n, int("|" not in (text or "")), 0) for n, text in enumerate(texts) if n % 4
    ]
    sf_dir = corpus.write_tables(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, benchmark_text)]
    )

    docs = with_conflicting_columns(
        create_df(spark, COLUMNS["documents"], rows), "kept", "score", "leaks"
    )
    input_columns = docs.columns
    pending_rejects = dict(rejects_by_stage)
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
        del pending_rejects[name]
        assert docs.columns == input_columns
        expected = clean_texts + [
            text for rejects in pending_rejects.values() for text in rejects
        ]
        assert [row["text"] for row in collect_sorted_by_id(docs)] == expected
    decoded_df = with_decoded_text(run(spark, sf_dir), load_default_piece_model())
    assert [row["text"] for row in collect_sorted_by_id(decoded_df)] == clean_texts


@pytest.mark.parametrize(("name", "stage"), STAGES, ids=[name for name, _ in STAGES])
def test_stage_handles_nulls_edge_case_texts_and_duplicate_rows(
    spark, tmp_path, name, stage
):
    rows = [(n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(-1, generate_text(Random(2), 50_000), "aa", "s", 1), (None,) * 5]
    docs = with_conflicting_columns(
        create_df(spark, COLUMNS["documents"], rows * 2), "n_words", "token_ids"
    )
    result_df = stage(spark, docs, corpus.write_tables(tmp_path))
    assert result_df.toArrow()["doc_id"].to_pylist().count(-1) == (
        1 if name == "near_dedup" else 2
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert run(spark, corpus.write_tables(tmp_path)).isEmpty()
