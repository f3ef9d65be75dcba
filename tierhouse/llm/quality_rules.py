"""Filter by quality using two fixed base rules, then a decision list learned from labelled documents.

Training and inference use only built-in Spark functions, and inference requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.decision_lists import Rule, first_match, learn_rules
from tierhouse.llm.filtering import filter_preserving_schema
from tierhouse.llm.text_statistics import fails_base_rules, with_statistics
from tierhouse.sources.scratch import materialize

# Features available to rules besides the word count, as (numerator, denominator) columns.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}
FEATURES = (*RATIOS, "n_words")


def learn_quality_rules(
    labelled: DataFrame, max_rules: int = 12, max_conditions: int = 3
) -> list[Rule]:
    """Learn rejection rules from ``with_statistics`` rows that have a ``quality`` label.

    A label of 0 means low quality; any other number means acceptable. Rows that have a null label
    or already fail the base rules are ignored. Returns an empty list if there are no low-quality
    examples.
    """
    passed_base_rules = _with_ratios(labelled.filter(~fails_base_rules()))
    examples = materialize(passed_base_rules.select(*FEATURES, "quality"))
    return learn_rules(
        examples, FEATURES, F.col("quality") == 0, max_rules, max_conditions
    )


def with_quality_verdict(statistics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``RATIOS``, ``base_failed``, ``rule`` and ``kept`` columns to ``with_statistics`` rows.

    For rows that pass the base rules, ``rule`` is the first learned rule that rejects the row.
    Null and empty texts fail the base rules. Rows are evaluated independently, so duplicates get
    identical results. Existing columns with these names are overwritten.
    """
    matched_rule = F.when(~fails_base_rules(), first_match(rules))
    evaluated = _with_ratios(statistics).withColumns(
        {"base_failed": fails_base_rules(), "rule": matched_rule}
    )
    return evaluated.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def filter_by_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows whose ``text`` passes all quality rules, preserving the schema."""

    def apply_rules(df: DataFrame) -> DataFrame:
        return with_quality_verdict(with_statistics(df), rules).filter("kept")

    return filter_preserving_schema(docs, ["text"], apply_rules)


def _with_ratios(statistics: DataFrame) -> DataFrame:
    ratios = {
        name: F.col(num) / F.greatest(denom, F.lit(1))
        for name, (num, denom) in RATIOS.items()
    }
    return statistics.withColumns(ratios)
