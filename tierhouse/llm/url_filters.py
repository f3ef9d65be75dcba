"""URL filtering with explicit allow and block rules, falling back to host reputation.

Uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.host_reputation import host_reputation
from tierhouse.llm.text_statistics import fails_base_rules, with_statistics
from tierhouse.llm.urls import (
    MULTI_LABEL_SUFFIXES,
    host_name,
    extract_host,
    extract_path,
)
from tierhouse.operators.joins import lookup_join
from tierhouse.sources.scratch import materialize

MAX_SYMBOLS_PER_WORD = 0.1

# Matches comments, scripts, styles, tags and entities. Unclosed markup extends to the end of input.
_MARKUP_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z)|[a-z/!?][^>]*+>?)|&#?\w{1,32};"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, on paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def fits(self, host: Column, path: Column) -> Column:
        host_matches = (host == self.host) | host.endswith(f".{self.host}")
        return host_matches & path.startswith(self.path)

    def __str__(self) -> str:
        return self.host + self.path


def label_page_quality(pages: DataFrame) -> DataFrame:
    """Label each ``url`` as ``bad`` if its visible text is short, repetitive or symbol-heavy.

    Use this heuristic when no labelled pages are available. A null ``html`` gives a null label.
    """
    text_df = pages.select(
        "url", F.regexp_replace("html", _MARKUP_PATTERN, " ").alias("text")
    )
    stats_df = with_statistics(text_df, ("n_words", "n_repeat_words", "n_symbols"))
    is_bad = fails_base_rules() | (
        F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * F.col("n_words")
    )
    return stats_df.select(
        "url", F.when(F.col("text").isNotNull(), is_bad).alias("bad")
    )


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    multi_label_suffixes: Collection[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and host rates for each page.

    The longest matching rule applies, and block rules win ties. If no rule matches, a page is
    blocked when its host's bad-page rate exceeds ``max_bad_rate`` at the given ``confidence``.
    Rates are estimated from ``labels``, which has ``url`` and ``bad`` columns and may cover
    other pages. If there are no labels, only rules can block a page.

    A URL that is null or lacks ``://`` has an empty host and path. Duplicate rows get the same
    verdict, and extra columns are ignored.
    """
    unlabeled_df = pages.select("url", F.lit(None).cast("boolean").alias("bad"))
    labeled_df = labels.select("url", F.col("bad").cast("boolean"))
    hosts_df = host_reputation(
        labeled_df.union(unlabeled_df), confidence, multi_label_suffixes
    )
    rate_cols = (
        F.round(name, 6).alias(name) for name in ("bad_rate", "bad_rate_bound")
    )
    reputation_df = materialize(hosts_df.select("host_name", *rate_cols))

    url = F.col("url")
    host = F.col("host")
    path = F.col("path")
    parsed_df = pages.select(
        "page_id", extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    keyed_df = parsed_df.withColumn("host_name", host_name(host))
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != "block", str(rule))
    )
    rule_matches = (
        F.when(r.fits(host, path), F.lit([str(r), r.verdict])) for r in sorted_rules
    )
    matched_rule = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    reputation_verdict = F.when(
        F.col("bad_rate_bound") > max_bad_rate, "block"
    ).otherwise("allow")
    return lookup_join(keyed_df, reputation_df, ["host_name"], "page_id").select(
        "page_id",
        "host",
        "path",
        matched_rule[0].alias("rule"),
        F.coalesce(matched_rule[1], reputation_verdict).alias("verdict"),
        "bad_rate",
        "bad_rate_bound",
    )
