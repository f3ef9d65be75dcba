"""Learn an ordered list of threshold rules by sequential covering.

Implements incremental reduced-error pruning (Fürnkranz and Widmer, 1994). Each rule is grown on
two thirds of the rows, one threshold at a time by information gain, and pruned on the held-out
third. The rows it covers are then removed and the next rule is learned from the rest.

All counts are aggregated in Spark over every labelled row. Each step collects only a histogram
with at most ``2 * _OCTAVES * _BINS_PER_OCTAVE + 1`` bins per feature.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from math import log2, sqrt
from operator import and_, attrgetter, itemgetter

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

_BINS_PER_OCTAVE = 8
_OCTAVES = 32
# Minimum z-score of a rule's precision against a 50% chance baseline.
_SIGNIFICANCE = 2.0


@dataclass(frozen=True)
class Condition:
    """A predicate of the form ``feature > threshold`` or ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions whose string form is valid Spark SQL."""

    conditions: tuple[Condition, ...]

    def column(self) -> Column:
        """Return the rule as a boolean column. A null feature satisfies no condition."""
        conjunction = reduce(and_, map(Condition.column, self.conditions), F.lit(True))
        return F.coalesce(conjunction, F.lit(False))

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_match(rules: Sequence[Rule]) -> Column:
    """Build one ``CASE`` expression that returns the first matching rule's text, or null."""
    if not rules:
        return F.lit(None).cast("string")
    first, *rest = rules
    first_branch = F.when(first.column(), str(first))
    return reduce(
        lambda acc, rule: acc.when(rule.column(), str(rule)), rest, first_branch
    )


def learn_rules(
    df: DataFrame,
    features: Sequence[str],
    target: Column,
    max_rules: int = 12,
    max_conditions: int = 3,
) -> list[Rule]:
    """Learn rules that match the rows where ``target`` is true.

    Features must be non-negative numbers. Rows with a null target or feature are ignored. Returns
    an empty list if no rule is significant, e.g. for empty input. Ties between conditions go to
    the earlier feature. ``df`` is scanned several times per rule, so pass a materialized table.
    """
    is_holdout = (F.pmod(F.xxhash64(*features), F.lit(3)) == 0).alias("_held")
    remaining = df.select(*features, target.alias("_target"), is_holdout).dropna()
    rules = []
    while len(rules) < max_rules:
        rule = _prune_rule(
            _grow_rule(remaining.filter("NOT _held"), features, max_conditions),
            remaining,
        )
        if rule is None:
            break
        rules.append(rule)
        remaining = remaining.filter(~rule.column())
    return rules


def _grow_rule(df: DataFrame, features: Sequence[str], max_conditions: int) -> Rule:
    rule = Rule(())
    while len(rule.conditions) < max_conditions:
        histograms = groupby(
            _build_histogram(df.filter(rule.column()), features), attrgetter("pos")
        )
        candidates = (
            split
            for index, bins in histograms
            for split in _iter_candidate_splits(features[index], list(bins))
        )
        gain, condition = max(candidates, key=itemgetter(0), default=(0, None))
        if gain <= 0:
            break
        rule = Rule((*rule.conditions, condition))
    return rule


def _build_histogram(df: DataFrame, features: Sequence[str]) -> list[Row]:
    values = F.array(*(F.col(name).cast("double") for name in features))
    octave = F.least(F.greatest(F.log2("col"), F.lit(-_OCTAVES)), F.lit(_OCTAVES))
    return sorted(
        df.select("_target", F.posexplode(values))
        .groupBy("pos", F.floor(octave * _BINS_PER_OCTAVE))
        .agg(
            F.count_if("_target").alias("hits"),
            F.count("*").alias("rows"),
            F.min("col").alias("lowest"),
            F.max("col").alias("highest"),
        )
        .collect()
    )


def _iter_candidate_splits(
    feature: str, bins: list[Row]
) -> Iterator[tuple[float, Condition]]:
    """Yield the FOIL gain and condition for each side of a bin boundary that has positives."""
    total_positives = sum(b.hits for b in bins)
    total_rows = sum(b.rows for b in bins)
    positives_below = rows_below = 0
    for lower, upper in pairwise(bins):
        positives_below = positives_below + lower.hits
        rows_below = rows_below + lower.rows
        threshold = _round_number_between(lower.highest, upper.lowest)
        sides = (positives_below, rows_below), (
            total_positives - positives_below,
            total_rows - rows_below,
        )
        for above, (positives, row_count) in zip((False, True), sides):
            if positives:
                gain = positives * (
                    log2(positives / row_count) - log2(total_positives / total_rows)
                )
                yield gain, Condition(feature, above, threshold)


def _round_number_between(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle half of the interval."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (value for value in rounded if abs(value - midpoint) <= (high - low) / 4), low
    )


def _prune_rule(rule: Rule, df: DataFrame) -> Rule | None:
    """Return the rule prefix with the best holdout score, or None if it fails validation."""
    lengths = range(1, len(rule.conditions) + 1)
    prefixes = [Rule(rule.conditions[:length]) for length in lengths]
    if not prefixes:
        return None
    signed_label = F.when(F.col("_target"), 1).otherwise(-1)
    stats = (
        F.struct(
            F.sum(signed_label * (prefix.column() & F.col("_held")).cast("int")).alias(
                "held_lead"
            ),
            F.sum(signed_label * prefix.column().cast("int")).alias("lead"),
            F.count_if(prefix.column()).alias("rows"),
        )
        for prefix in prefixes
    )
    has_holdout_positives, *stats = df.agg(
        F.bool_or(F.col("_target") & F.col("_held")), *stats
    ).first()
    best_rule, best_stats = max(
        zip(prefixes, stats), key=lambda pair: pair[1].held_lead
    )
    passes_holdout = (
        best_stats.held_lead > 0 if has_holdout_positives else best_stats.held_lead == 0
    )
    return (
        best_rule
        if passes_holdout and best_stats.lead >= _SIGNIFICANCE * sqrt(best_stats.rows)
        else None
    )
