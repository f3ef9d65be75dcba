"""Test the word splitting, text batching and sampling helpers."""

from __future__ import annotations

import re
from itertools import pairwise
from random import Random

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import create_df, plan_of, collect_sorted_rows
from tierhouse.llm.batches import BATCH_BYTES, with_computed_columns
from tierhouse.llm.queries import load_default_piece_model
from tierhouse.llm.sampling import collect_stratified_sample
from tierhouse.llm.sentences import split_sentences
from tierhouse.llm.tables import with_label
from tierhouse.llm.words import Words, alphabetic, non_blank, split_words


def test_split_words_matches_regex_and_hashes_are_stable_across_batches():
    texts = [*EDGE_CASE_TEXTS[1:], "Ab aB\x1cba É\vab", generate_text(Random(1), 500)]
    words = split_words(texts, non_blank)
    vocabulary = words.spellings()
    for text, (start, end) in zip(texts, pairwise(words.offsets), strict=True):
        expected = re.findall(r"[^\x20\x09-\x0D]+", text.encode().lower().decode())
        assert [vocabulary[code] for code in words.codes[start:end]] == expected
    hashes = dict(zip(vocabulary, words.hashes()))
    assert len(set(hashes.values())) == len(hashes)
    assert split_words(["ab"], non_blank).hashes().tolist() == [hashes["ab"]]


@pytest.mark.parametrize("stretch", [1, 7, 50])
def test_chunk_size_does_not_affect_words_sentences_or_tokens(monkeypatch, stretch):
    rng = Random(2)
    tokenizer = load_default_piece_model()
    random_texts = ("".join(rng.choices("aab é*.!   \n\t▁", k=120)) for _ in range(20))
    texts = [
        *EDGE_CASE_TEXTS[1:],
        " " * 99,
        "ends with a blank ",
        generate_text(rng, 300),
        *random_texts,
    ]

    def to_lists(words: Words) -> tuple:
        return words.spellings(), words.codes.tolist(), words.offsets.tolist()

    def run_tokenizers(text: str) -> list:
        (sentences, counts), (token_ids, offsets) = split_sentences(
            [text]
        ), tokenizer.encode([text])
        assert tokenizer.decode(token_ids, offsets) == [text]
        word_splits = (
            to_lists(split_words([text], normalizer))
            for normalizer in (non_blank, alphabetic)
        )
        return [
            *word_splits,
            to_lists(sentences),
            counts.tolist(),
            token_ids.tolist(),
            offsets.tolist(),
        ]

    expected = list(map(run_tokenizers, texts))
    monkeypatch.setattr("tierhouse.llm.words.STRETCH_CHARACTERS", stretch)
    monkeypatch.setattr("tierhouse.llm.sentence_pieces._IDS_AT_ONCE", stretch)
    assert list(map(run_tokenizers, texts)) == expected


def test_udf_is_evaluated_once_on_bounded_batches_of_unsplit_texts(spark):
    lengths = [BATCH_BYTES // 3] * 7 + [2 * BATCH_BYTES]

    def compute_sizes(texts):
        return list(map(len, texts)), [sum(map(len, texts))] * len(texts)

    docs = create_documents_df(spark, ("x" * length for length in lengths)).coalesce(1)
    sizes_df = with_computed_columns(
        docs, compute_sizes, "own int, portion int"
    ).filter("own > 0")
    assert plan_of(sizes_df).count("ArrowEvalPython (") == 1
    sizes = collect_sorted_rows(sizes_df.select("own", "portion"))
    assert [text_size for text_size, _ in sizes] == lengths
    assert all(
        batch_size <= max(text_size, BATCH_BYTES) for text_size, batch_size in sizes
    )


def test_invalid_utf8_is_replaced(spark):
    docs = spark.sql("SELECT CAST(X'61FF' AS string) AS text")
    assert (
        with_computed_columns(docs, lambda texts: [texts], "seen string").first().seen
        == "a\ufffd"
    )


def test_stratified_sample_respects_limits_and_keeps_rare_labels_for_any_partitioning(
    spark,
):
    rows = [(f"text {i:04}", "common") for i in range(3_000)]
    rows += [("flood", "rare")] * 2_000 + [
        ("x" * 9_000, "rare"),
        (None, "rare"),
        ("text", None),
    ]
    df = create_df(spark, "text string, lang string", rows)
    sample = collect_stratified_sample(df, "lang", 400, 10_000)
    assert 180 < len(sample) <= 201 and ("flood", "rare") in sample
    assert sample == collect_stratified_sample(df.repartition(5), "lang", 400, 10_000)
    assert (
        sum(len(text) for text, _ in collect_stratified_sample(df, "lang", 400, 900))
        <= 900
    )


def test_with_label_deduplicates_labels_and_drops_conflicts(spark):
    labels = [(0, 1), (0, 1), (0, None), (1, 0), (1, 1), (2, None), (None, 1)]
    labels_df = create_df(spark, "doc_id bigint, toxic int", labels)
    assert collect_sorted_rows(
        with_label(create_documents_df(spark, "abc"), labels_df, "toxic")
    ) == [(0, "a", 1)]
