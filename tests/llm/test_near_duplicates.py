"""Test near-duplicate grouping against brute force, on the default and oversized-group paths."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
    words,
)
from tests.support import (
    assert_same_rows,
    assert_same_table,
    data_dir,
    create_df,
    collect_sorted_rows,
)
from tierhouse.llm.minmax_hashing import MinMaxHasher
from tierhouse.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tierhouse.llm.neighbourhoods import split_oversized_groups
from tierhouse.llm.queries import near_duplicates


def generate_edge_case_texts() -> list[str | None]:
    """Generate matches at or near the threshold, a chain, shared boilerplate and edge cases."""
    rng = Random(1)
    base, chain, boilerplate, boundary, long_doc = (
        words(rng, n) for n in (90, 300, 50, 9, 30_000)
    )

    def perturb(original: list[str], num_edits: int) -> list[str]:
        variant = list(original)
        for _ in range(num_edits):
            variant[rng.randrange(0, len(variant), 6)] = rng.choice("xy")
        return variant[: len(variant) - rng.choice([0, 0, 12])]

    texts = [perturb(base, rng.randrange(8)) for _ in range(220)]
    texts += [chain[start : start + 60] for start in range(0, 240, 8)]
    texts += [boilerplate + words(rng, rng.randrange(4, 30)) for _ in range(80)]
    texts += [
        boundary[:7],
        boundary[:8],
        boundary[1:],
        long_doc,
        perturb(long_doc, 500),
        *[base] * 60,
    ]
    return [*map(" ".join, texts), *EDGE_CASE_TEXTS * 2, "A  B\nC d", "É", "é"]


def test_minmax_hash_similarity_estimate_is_unbiased():
    hasher = MinMaxHasher()
    rng = np.random.default_rng(1)
    shingles = rng.integers(2**63, size=(400, 80), dtype=np.uint64)
    left_signatures, right_signatures = (
        hasher.signatures(subset.ravel(), np.arange(401) * 70)
        for subset in (shingles[:, :70], shingles[:, 10:])
    )
    matches = left_signatures == right_signatures
    assert matches.shape[1] == 2 * hasher.permutations
    assert [half.mean() for half in np.hsplit(matches, 2)] == pytest.approx(
        [0.75] * 2, abs=0.01
    )
    assert (
        matches.mean(axis=1).var()
        < 0.6 * matches[:, : hasher.permutations].mean(axis=1).var()
    )
    collisions = hasher.band_keys(left_signatures) == hasher.band_keys(right_signatures)
    assert (
        collisions.mean() == pytest.approx(0.75**5, abs=0.01)
        and collisions.any(axis=1).all()
    )


def test_sample_corpus_groups_match_brute_force(spark):
    sf_dir = data_dir("sf0.01")
    expected = corpus.run_reference_sql(sf_dir, "near_duplicates")
    assert_same_table(near_duplicates(spark, sf_dir).toArrow(), expected)


@pytest.mark.parametrize(("session", "tile_side"), [("spark", 512), ("strained", 8)])
def test_edge_case_groups_match_brute_force_on_all_code_paths(
    request, tmp_path, session, tile_side
):
    texts = generate_edge_case_texts()
    Random(2).shuffle(texts)
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    expected = corpus.run_reference_sql(
        corpus.write_tables(tmp_path, documents=rows), "near_duplicates"
    )
    docs = create_documents_df(request.getfixturevalue(session), texts)
    assert_same_table(
        find_near_duplicate_groups(docs, tile_side=tile_side).toArrow(), expected
    )


def test_splits_oversized_group_with_shared_boilerplate(spark):
    unique_shingles = {
        doc_id: list(range(100 * doc_id, 100 * doc_id + 20)) for doc_id in range(1, 200)
    }
    rows = [
        (doc_id, [*range(50), *shingles])
        for doc_id, shingles in (unique_shingles | {200: unique_shingles[7]}).items()
    ]
    shingles_df = create_df(spark, "doc_id bigint, shingles array<bigint>", rows)
    oversized_group_df = create_df(
        spark, "pivot bigint, doc_id bigint", [(1, n) for n in range(2, 201)]
    )
    assert collect_sorted_rows(
        split_oversized_groups(oversized_group_df, shingles_df, 75, 50)
    ) == [(200, 7)]


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (None, "a"),
        (None, "a"),
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (3, "B"),
        (4, None),
    ]
    docs = with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows), "kept", "bands", "root"
    )
    groups_df = find_near_duplicate_groups(docs)
    expected_group = [(1, 1, 1, True), (2, 1, 1, False)] * 2 + [(3, 1, 1, False)]
    assert_same_rows(
        groups_df, [*[(None, 1, None, True)] * 2, *expected_group, (4, 0, 4, True)]
    )
    deduplicated_df = drop_near_duplicates(docs, groups_df)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df, [(*row, *["mine"] * 5) for row in (*rows[:3], rows[-1])]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
