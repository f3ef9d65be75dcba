"""Test block-max WAND against exhaustive BM25, and leak detection on synthetic benchmark items."""

from __future__ import annotations

from collections import Counter
from math import log
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, data_dir, create_df
from tierhouse.llm.arrays import lengths_to_offsets
from tierhouse.llm.bm25 import K1, B, build_index
from tierhouse.llm.decontamination import (
    LeakSearchConfig,
    split_questions_and_answers,
    detect_contamination,
    keep_uncontaminated,
)
from tierhouse.llm.queries import benchmark_leaks

ITEM_SCHEMA = "item_id bigint, question string, answer string"


@pytest.mark.parametrize(
    ("block_entries", "threshold"), [(1, 0.5), (4, 0.3), (64, 0.5), (7, 1.0)]
)
@pytest.mark.parametrize("left_out", [0, 0.5, 0.99])
def test_wand_matches_exhaustive_scoring(block_entries, threshold, left_out):
    rng = np.random.default_rng(1)
    entries = [rng.zipf(1.3, rng.integers(1, 40)) % 500 for _ in range(200)]
    queries = [set(rng.zipf(1.3, size) % 500) for size in range(250)] + list(
        map(set, entries)
    )
    doc_freqs = Counter(term for entry in entries for term in set(entry))
    avg_length = np.mean(list(map(len, entries)))
    expected = []
    for entry_id, entry in enumerate(entries):
        length_norm = K1 * (1 - B + B * len(entry) / avg_length)
        weights = {
            term: log(201 / (doc_freqs[term] + 0.5))
            * term_freq
            / (term_freq + length_norm)
            for term, term_freq in Counter(entry).items()
        }
        max_score = sum(weights.values())
        scores = (
            sum(map(weights.get, query & weights.keys())) / max_score
            for query in queries
        )
        expected += [
            (q, entry_id, s) for q, s in enumerate(scores) if round(s, 9) >= threshold
        ]

    index = build_index(entries, block_entries, common_share=left_out * threshold)
    in_vocab_queries = [list(query & doc_freqs.keys()) for query in queries]
    term_ids = index.term_numbers(
        np.array([term for query in in_vocab_queries for term in query])
    )
    assert_same_rows(
        index.search(
            term_ids, lengths_to_offsets(list(map(len, in_vocab_queries))), threshold
        ),
        expected,
    )


def test_terms_common_to_all_entries_yield_no_candidate_blocks():
    index = build_index([np.array([0, 1, 2, 10 + n, 10_000 + n]) for n in range(2_000)])
    common_term_ids = index.term_numbers(np.arange(3))
    assert not np.diff(index.rare.term_offsets)[common_term_ids].any()
    assert list(np.diff(index.complete.term_offsets)[common_term_ids]) == [500] * 3
    query = index.term_numbers(np.array([0, 1, 2, 17, 10_007])), lengths_to_offsets([5])
    assert list(index.search(*query, 1.0)) == [(0, 7, 1.0)]
    with pytest.raises(ValueError, match="only thresholds above"):
        list(index.search(*query, index.common_share))


@pytest.mark.parametrize("index_bytes", [10**6, 2_500])
def test_detects_injected_items_at_any_offset_with_any_index_count(spark, index_bytes):
    rng = Random(2)
    sizes = [(5, 1), (12, 0), (30, 3), (50, 14), (64, 64), (400, 20)]
    items = [
        (n, *(" ".join(words(rng, k)) for k in size)) for n, size in enumerate(sizes)
    ]
    texts = [*EDGE_CASE_TEXTS, *(generate_text(rng, 300) for _ in range(50))]
    expected = []
    for item_id, question, answer in items:
        for word_offset in (0, 1, 63, 64, 100, 127, 30_000):
            expected.append((len(texts), [item_id]))
            texts.append(
                f"{generate_text(rng, word_offset)} {question.upper()}?\nAnswer:  {answer}."
            )
        texts.append(" ".join(sorted(f"{question} {answer}".split())))
    items_df = create_df(
        spark, ITEM_SCHEMA, [*items * 2, (8, None, None), (9, "a b", "c")]
    )
    result_df = detect_contamination(
        create_documents_df(spark, texts),
        items_df,
        LeakSearchConfig(index_bytes=index_bytes),
    )
    assert_same_rows(
        result_df.filter("contaminated").select("doc_id", "item_ids"), expected
    )
    assert result_df.count() == len(texts)


def test_verifies_question_and_answer_separately(spark):
    question = words(Random(3), 40)
    answer = words(Random(4), 10)
    edited_question = [*question[:20], "changed", *question[21:]]
    texts = map(
        " ".join, [question, answer, edited_question + answer[:4], question[:7]]
    )
    items_df = create_df(
        spark, ITEM_SCHEMA, [(1, " ".join(question), " ".join(answer))]
    )
    leaks_per_doc = [
        row["leaks"]
        for row in collect_sorted_by_id(
            detect_contamination(create_documents_df(spark, texts), items_df)
        )
    ]
    overlaps = [
        [(leak["question_overlap"], leak["answer_overlap"]) for leak in leaks]
        for leaks in leaks_per_doc
    ]
    assert overlaps == [[(1.0, 0.0)], [(0.0, 1.0)], [(39 / 40, 0.4)], []]


def test_uses_last_sentence_as_answer(spark):
    benchmark_df = create_df(
        spark, "item_id bigint, text string", enumerate(["A. Why?\nSo.", "One.", None])
    )
    expected = [(0, "A. Why?", "So."), (1, "One.", ""), (2, None, None)]
    assert_same_rows(split_questions_and_answers(benchmark_df), expected)


def test_sample_corpus_leaks_match_substring_search(spark):
    sf_dir = data_dir("sf0.01")
    docs, items = (
        pq.read_table(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark")
    )
    expected = [
        (
            doc["doc_id"],
            [
                item["item_id"]
                for item in items.to_pylist()
                if item["text"] in doc["text"]
            ],
        )
        for doc in docs.to_pylist()
    ]
    assert any(item_ids for _, item_ids in expected)
    assert_same_rows(
        benchmark_leaks(spark, sf_dir).select("doc_id", "item_ids"), expected
    )


def test_rows_with_null_or_duplicate_ids_are_filtered_independently(any_session):
    leaked_text = generate_text(Random(5), 30)
    rows = [
        (doc_id, text) for doc_id in (None, 1) for text in (leaked_text, "clean", None)
    ] * 12
    docs = with_conflicting_columns(
        create_df(any_session, "doc_id bigint, text string", rows), "leaks", "id_key"
    )
    clean_df = keep_uncontaminated(
        docs, create_df(any_session, ITEM_SCHEMA, [(None, leaked_text, None)])
    )
    assert_same_rows(
        clean_df, [(*row, *["mine"] * 4) for row in rows if row[1] != leaked_text]
    )


def test_handles_empty_inputs(spark):
    empty_items_df = create_df(spark, ITEM_SCHEMA, [])
    items_df = create_df(spark, ITEM_SCHEMA, [(1, "a b c d", "e")])
    assert_same_rows(
        detect_contamination(create_documents_df(spark, ["a b c d e"]), empty_items_df),
        [(0, False, [], [])],
    )
    assert detect_contamination(create_documents_df(spark, []), items_df).isEmpty()
    assert (
        detect_contamination(create_documents_df(spark, [None]), items_df).count() == 1
    )


def test_flags_long_verbatim_match_regardless_of_overlap_ratio(spark):
    question, answer = (
        [f"{prefix}{n}" for n in range(k)] for prefix, k in (("q", 400), ("a", 20))
    )
    boundary_cases = (question[:length] + question[56:length:-1] for length in (13, 12))
    texts = map(" ".join, [question[100:290], *boundary_cases])
    items_df = create_df(
        spark, ITEM_SCHEMA, [(1, " ".join(question), " ".join(answer))]
    )
    rows = collect_sorted_by_id(
        detect_contamination(create_documents_df(spark, texts), items_df)
    )
    assert [row["contaminated"] for row in rows] == [True, True, False]
    assert rows[0]["leaks"][0]["question_overlap"] == 190 / 400


def test_partial_leak_scores_are_independent_of_index_count(spark):
    rng = Random(6)
    questions = [words(rng, 30 + 3 * n) for n in range(12)]
    items_df = create_df(
        spark,
        ITEM_SCHEMA,
        [(n, " ".join(question), "so") for n, question in enumerate(questions)],
    )
    docs = create_documents_df(
        spark, (" ".join(question[: len(question) * 3 // 4]) for question in questions)
    )
    single_index_rows, multi_index_rows = (
        collect_sorted_by_id(
            detect_contamination(docs, items_df, LeakSearchConfig(index_bytes=size))
        )
        for size in (10**6, 3_000)
    )
    assert all(0.5 < row["leaks"][0]["bm25_share"] < 1 for row in single_index_rows)
    assert multi_index_rows == single_index_rows
