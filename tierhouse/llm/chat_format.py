"""Format conversations as training text with a loss mask, and parse that text back into turns.

::

    <s><|user|>
    What is <\\/s>?</s>
    <|assistant|>
    The end of a turn.</s>

Roles and texts are escaped by inserting a backslash after the first character of every control
string and after every backslash. Escaped text contains no control strings, so a message cannot
inject a turn, and unescaping restores it exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import add, itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.llm.batches import Columns, map_partitions, records
from tierhouse.llm.reply_trees import to_reply_chains, select_top_branches

START = "<s>"
ROLE_START = "<|"
ROLE_END = "|>\n"
TURN_END = "</s>\n"
# This template's delimiters, plus instruction markers that tokenizers treat as special tokens.
CONTROL_STRINGS = ("<s>", "</s>", "<|", "|>", "[INST]", "[/INST]")
TRAINED_ROLE = "assistant"


def format_conversations(turns: DataFrame, **row_limits: int) -> DataFrame:
    """Convert turns with :func:`to_reply_chains` and format them with :func:`format_reply_trees`.

    A chain's links do not depend on message content, so they are computed without reading any text.
    """
    links = to_reply_chains(turns.withColumns({"role": F.lit(""), "text": F.lit("")}))
    return format_reply_trees(to_reply_chains(turns), links=links, **row_limits)


def format_reply_trees(
    messages: DataFrame,
    num_branches: int = 1,
    row_turns: int = 10_000,
    row_chars: int = 2**22,
    links: DataFrame | None = None,
) -> DataFrame:
    """Format each branch returned by :func:`select_top_branches` as a conversation.

    Returns ``conv_id``, ``branch``, ``branch_score``, ``first_turn``, ``is_whole``, ``formatted``
    and ``loss_spans``. Each span holds the zero-based ``start`` and the ``length``, in code points,
    of one assistant text in ``formatted``, excluding its delimiters. Null roles and texts are
    written as empty strings, and empty input produces no rows.

    A conversation is a single row with ``is_whole`` set, unless it exceeds ``row_turns`` turns or
    about ``row_chars`` characters. It is then split at turn boundaries into several rows to bound
    task memory. Concatenating those rows in ``first_turn`` order gives the full text.
    """
    header = F.concat(
        F.lit(ROLE_START), escape_control_strings(F.col("role")), F.lit(ROLE_END)
    )
    bos_token = F.when(F.col("turn") == 0, START).otherwise("")
    keys = "conv_id", "branch", "n_turns", "section"
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    span = F.struct(
        (F.col("end") - len(TURN_END) - F.col("length")).alias("start"), "length"
    )
    rendered = F.sort_array(F.collect_list(F.struct("turn", "rendered"))).rendered
    relative_spans = F.transform(
        "spans", lambda s: s.withField("start", s.start - F.col("offset"))
    )
    return (
        select_top_branches(messages, num_branches, links)
        .withColumns(
            {
                "text": escape_control_strings(F.col("text")),
                "section": F.expr(f"turn div {row_turns:d}"),
            }
        )
        .select(
            *keys,
            "branch_score",
            "turn",
            (F.col("role") == TRAINED_ROLE).alias("is_trained"),
            F.concat(bos_token, header, "text", F.lit(TURN_END)).alias("rendered"),
            F.length("text").cast("bigint").alias("length"),
        )
        .withColumn("end", F.sum(F.length("rendered")).over(running_window))
        .withColumn("offset", F.col("end") - F.length("rendered"))
        .groupBy(*keys, F.floor(F.col("offset") / row_chars))
        .agg(
            F.max("branch_score").alias("branch_score"),
            F.min("turn").alias("first_turn"),
            F.min("offset").alias("offset"),
            (F.count("*") == F.col("n_turns")).alias("is_whole"),
            F.array_join(rendered, "").alias("formatted"),
            F.sort_array(F.collect_list(F.when(F.col("is_trained"), span))).alias(
                "spans"
            ),
        )
        .withColumn("loss_spans", relative_spans)
        .select(
            *keys[:2],
            "branch_score",
            "first_turn",
            "is_whole",
            "formatted",
            "loss_spans",
        )
    )


def escape_control_strings(text: Column) -> Column:
    """Escape control strings and backslashes. Null becomes an empty string."""
    patterns = (
        f"{re.escape(token[0])}(?={re.escape(token[1:])})" for token in CONTROL_STRINGS
    )
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), "|".join([r"\\", *patterns]), r"$0\\"
    )


def unescaped(text: Column) -> Column:
    """Reverse :func:`escape_control_strings`."""
    return F.regexp_replace(text, r"\\(.)", "$1")


def parse_turns(formatted: Column) -> Column:
    """Parse the ``role`` and ``text`` of each turn using only the formatted conversation."""

    def parse_turn(turn: Column) -> Column:
        role, text = (
            F.split_part(turn, F.lit(ROLE_END), F.lit(part)) for part in (1, 2)
        )
        return F.struct(unescaped(role).alias("role"), unescaped(text).alias("text"))

    pattern = f"(?s){re.escape(ROLE_START)}(.*?){re.escape(TURN_END)}"
    return F.transform(F.regexp_extract_all(formatted, F.lit(pattern), 1), parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss spans, unescaped and concatenated in order."""
    parts = F.transform(
        loss_spans, lambda span: formatted.substr(span.start + 1, span.length)
    )
    return F.array_join(F.transform(parts, unescaped), "")


def compute_conversation_digests(conversations: DataFrame) -> DataFrame:
    """Compute sizes and SHA-256 digests for validating formatted conversations against a source.

    ``turns_sha256`` covers the role and text of each parsed turn, each followed by a line feed.
    ``loss_sha256`` covers the output of :func:`extract_loss_text`. Rows are parsed before any
    shuffle. Partial SHA-256 digests cannot be merged, so the rows of a split conversation are then
    streamed through a single task in order.
    """
    formatted = F.col("formatted")
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    parsed_df = conversations.withColumns(
        {
            "turns": parse_turns(formatted),
            "trained": extract_loss_text(formatted, F.col("loss_spans")),
        }
    ).withColumns(
        {
            "lines": F.array_join(lines, ""),
            "n_turns": F.size("turns").cast("bigint"),
            "loss_chars": F.length("trained").cast("bigint"),
            "formatted_chars": F.length(formatted).cast("bigint"),
        }
    )
    unsplit_digests = parsed_df.filter("is_whole").select(
        "conv_id",
        "n_turns",
        F.sha2("lines", 256).alias("turns_sha256"),
        "loss_chars",
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    contents = F.array("lines", "trained").cast("array<binary>").alias("contents")
    sizes = F.array("n_turns", "loss_chars", "formatted_chars").alias("sizes")
    split_parts = (
        parsed_df.filter("NOT is_whole")
        .select("conv_id", "branch", "first_turn", contents, sizes)
        .repartition("conv_id", "branch")
        .sortWithinPartitions("conv_id", "branch", "first_turn")
    )
    fields = ", ".join(map(" ".join, unsplit_digests.dtypes))
    return unsplit_digests.union(map_partitions(split_parts, _digest_parts, fields))


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for (conv_id, _), parts in groupby(records(batches), itemgetter(0, 1)):
        turns_hash = sha256()
        loss_hash = sha256()
        totals = (0, 0, 0)
        for *_, (lines, loss_text), sizes in parts:
            turns_hash.update(lines)
            loss_hash.update(loss_text)
            totals = tuple(map(add, totals, sizes))
        n_turns, loss_chars, formatted_chars = totals
        row = (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )
        yield [[value] for value in row]
