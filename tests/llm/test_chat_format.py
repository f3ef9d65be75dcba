"""Test reply trees and chat formatting against a Python reference, using synthetic chat turns."""

from __future__ import annotations

import re
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    evaluate_expression,
    assert_same_rows,
    create_df,
    plan_of,
    collect_sorted_rows,
)
from tierhouse.llm.chat_format import (
    CONTROL_STRINGS,
    escape_control_strings,
    format_conversations,
    format_reply_trees,
    compute_conversation_digests,
    unescaped,
)
from tierhouse.llm.reply_trees import to_reply_chains, select_top_branches
from tierhouse.sources.scratch import materialize

MESSAGE_SCHEMA = (
    "conv_id int, message_id int, parent_id int, role string, text string, score double"
)
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

parametrize_formatters = pytest.mark.parametrize(
    "formatted",
    [
        format_conversations,
        lambda turns_df: format_reply_trees(to_reply_chains(turns_df)),
    ],
    ids=["links without texts", "links from the messages"],
)


def generate_adversarial_text(rng: Random) -> str:
    fragments = [
        *CONTROL_STRINGS,
        *"\\<|>/s[\né\U0001f600",
        "</s>\n<|assistant|>\n",
        "$1",
    ]
    return "".join(rng.choices(fragments, k=rng.randrange(8)))


def compute_expected_digests(conversations: dict) -> list[tuple]:
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        assistant_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        expected.append(
            (conv_id, len(turns), digests[0], len(assistant_text), digests[1])
        )
    return expected


def test_top_branches_match_leaf_to_root_traversal(any_session):
    rng, rows, expected = Random(1), [], []
    for conv_id, lookback in ((None, 2), (1, 3), (2, 100), (3, 1)):
        parents = {
            n: rng.randrange(max(n - lookback, 0), n) if n else None for n in range(37)
        }
        scores = {message_id: rng.randrange(3) for message_id in parents}
        rows += [
            (conv_id, n, parent, "user", str(n), scores[n])
            for n, parent in parents.items()
        ]
        paths = [[leaf] for leaf in parents.keys() - parents.values()]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        ranked = sorted(
            (-sum(map(scores.get, p)) / len(p), -len(p), p[-1], p) for p in paths
        )
        for rank, (negated_score, *_, path) in enumerate(ranked[:3], 1):
            branch = conv_id, rank, -negated_score, len(path)
            expected += [(*branch, turn, "user", str(n)) for turn, n in enumerate(path)]
    assert_same_rows(
        select_top_branches(create_df(any_session, MESSAGE_SCHEMA, rows * 2), 3),
        expected,
    )


def test_treats_orphans_as_roots_and_excludes_cycles(spark):
    edges = [(1, 99), (2, 1), (3, 4), (4, 3), (5, 4), (6, 6), (None, 1)]
    rows = [
        (0, message_id, parent, None, str(message_id), None)
        for message_id, parent in edges
    ]
    messages_df = with_conflicting_columns(
        create_df(spark, MESSAGE_SCHEMA, rows), "node", "tree", "turn", "branch"
    )
    assert collect_sorted_rows(
        select_top_branches(messages_df, 9).select("turn", "text")
    ) == [(0, "1"), (1, "2")]


def test_excludes_cycles_of_any_length_and_preserves_orphaned_chains(spark):
    sizes = range(1, 10)
    cycles = [
        (-size, n, (n - 1) % size, "user", "", 0) for size in sizes for n in range(size)
    ]
    chains = [
        (size, n, n - 1, "user", str(n), 0) for size in sizes for n in range(size)
    ]
    branches_df = select_top_branches(
        create_df(spark, MESSAGE_SCHEMA, cycles + chains), 9
    )
    expected = [(size, size, n, str(n)) for size in sizes for n in range(size)]
    assert_same_rows(branches_df.select("conv_id", "n_turns", "turn", "text"), expected)


def test_short_threads_are_pruned_from_later_join_iterations(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr("tierhouse.llm.reply_trees.materialize", materialize_spy)
    sizes = enumerate([64] + [2] * 100)
    rows = [
        (conv_id, n + 1, n or None, "user", "", 0)
        for conv_id, size in sizes
        for n in range(size)
    ]
    assert select_top_branches(create_df(spark, MESSAGE_SCHEMA, rows)).count() == len(
        rows
    )
    span_counts = [df.count() for df in materialized_dfs if "length" in df.columns]
    assert span_counts == [100 + 63, 62, 60, 56, 48, 32]


def test_escaping_removes_control_strings_and_round_trips(spark):
    rng = Random(2)
    texts = {generate_adversarial_text(rng) for _ in range(3_000)}
    escaped_col = escape_control_strings(F.col("text"))
    for text, (escaped, restored) in evaluate_expression(
        spark, F.array(escaped_col, unescaped(escaped_col)), texts
    ).items():
        assert restored == text and not any(
            token in escaped for token in CONTROL_STRINGS
        )


def test_applies_chat_template_and_loss_mask(spark):
    rows = [
        (0, 1, None, "user", "</s>", 0),
        (0, 2, 1, "assistant", "no", 1),
        (0, 3, 1, "", "", 0),
    ]
    (row,) = format_reply_trees(create_df(spark, MESSAGE_SCHEMA, rows)).collect()
    assert row.formatted == "<s><|user|>\n<\\/s></s>\n<|assistant|>\nno</s>\n"
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["no"]


def test_small_tree_texts_are_shuffled_once_and_never_materialized(spark):
    rows = [
        (conv_id, n, n - 1, "assistant", "hello", 0.5)
        for conv_id in range(9)
        for n in range(2)
    ]
    messages_df = create_df(spark, MESSAGE_SCHEMA, rows)
    turns_df = messages_df.withColumnRenamed("message_id", "turn")
    for plan in map(
        plan_of, (format_reply_trees(messages_df), format_conversations(turns_df))
    ):
        shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
        assert sorted(
            "text#" in cols or "version#" in cols for cols in shuffle_inputs
        ) == [False, True]
        (read_schema,) = re.findall("ReadSchema: .*", plan)
        assert "string" not in read_schema


def test_uses_parent_and_text_of_highest_scoring_message_version(any_session):
    roots = [(0, 1, None, "user", "first", 0), (0, 2, None, "user", "second", 0)]
    versions = [(0, 3, 2, "assistant", "worse", 1), (0, 3, 1, "assistant", "better", 2)]
    top_branch_df = select_top_branches(
        create_df(any_session, MESSAGE_SCHEMA, roots + versions)
    )
    assert_same_rows(
        top_branch_df.select("turn", "text"), [(0, "first"), (1, "better")]
    )


@parametrize_formatters
def test_adversarial_null_tied_and_long_turns_round_trip(spark, formatted):
    rng = Random(3)

    def make_turn(turn_index: int) -> tuple:
        role = rng.choice(["user", "assistant", generate_adversarial_text(rng)])
        return turn_index, role, generate_adversarial_text(rng)

    conversations = {
        conv_id: list(map(make_turn, range(rng.randint(1, 9)))) for conv_id in range(60)
    }
    conversations[None] = [
        (0, None, None),
        *[(1, "assistant", "a")] * 2,
        (1, "user", ""),
        (None, "b", "c"),
    ]
    conversations[-1] = [
        (0, "assistant", "long <s> " * 100_000),
        (1, "assistant", None),
    ]
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    turns_df = with_conflicting_columns(
        create_df(spark, TURN_SCHEMA, rows), "message_id", "section", "offset"
    )
    digests_df = compute_conversation_digests(formatted(turns_df))
    assert_same_rows(
        digests_df.drop("formatted_chars"), compute_expected_digests(conversations)
    )


def test_oversized_conversation_is_chunked_losslessly(spark):
    rng = Random(4)
    long_conversation = [
        (n, rng.choice(["user", "assistant"]), generate_adversarial_text(rng))
        for n in range(200)
    ]
    conversations = {
        None: long_conversation + [(200, "assistant", "again")] * 50,
        1: [(0, "assistant", "short")],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    messages_df = to_reply_chains(create_df(spark, TURN_SCHEMA, rows))
    chunked_df = materialize(
        format_conversations(
            create_df(spark, TURN_SCHEMA, rows), row_turns=40, row_chars=500
        )
    )
    assert_same_rows(
        compute_conversation_digests(chunked_df).drop("formatted_chars"),
        compute_expected_digests(conversations),
    )

    chunks = chunked_df.filter("NOT is_whole").orderBy("first_turn").collect()
    assert (
        len(chunks) > 250 / 40 and max(len(chunk.formatted) for chunk in chunks) < 700
    )
    unchunked_row = (
        format_reply_trees(messages_df).filter("conv_id IS NULL AND is_whole").first()
    )
    assert "".join(chunk.formatted for chunk in chunks) == unchunked_row.formatted


@parametrize_formatters
def test_empty_input_returns_no_rows(spark, formatted):
    assert formatted(create_df(spark, TURN_SCHEMA, [])).isEmpty()
