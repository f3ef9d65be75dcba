"""Estimate host reputation, the probability that a host's page is bad, using empirical Bayes.

Rates follow a hierarchy of beta-binomial priors: a host's rate is distributed around that of its
registered domain, a domain's around that of its suffix, and a suffix's around the global rate.
The dispersion at each level is estimated from the data by the method of moments
(Kleinman, 1973).

Counts are first aggregated up the hierarchy. A child's pages are correlated, so they are
down-weighted in its parent and one large host cannot dominate its suffix. Priors are then
propagated down, excluding each child's own counts. A host with no labelled pages gets its
domain's prior.

Pages are pre-aggregated by host within each partition. All later steps use one row per host.
"""

from __future__ import annotations

from collections.abc import Collection
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.urls import (
    MULTI_LABEL_SUFFIXES,
    host_name,
    extract_host,
    extract_registered_domain,
    extract_public_suffix,
)
from tierhouse.operators.joins import lookup_join
from tierhouse.sources.scratch import materialize

_LEVELS = ("host_name", "domain", "suffix", "web")
# Prior strength as a pseudo-count of pages. The default applies when there is too little data.
MIN_STRENGTH = 2.0
DEFAULT_STRENGTH = 10.0
MAX_STRENGTH = 200.0


def host_reputation(
    outcomes: DataFrame,
    confidence: float = 0.95,
    multi_label_suffixes: Collection[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Compute one reputation row per ``host_name`` from rows of ``url`` and a boolean ``bad``.

    The bad rate has a beta posterior with parameters ``alpha`` and ``beta``. ``bad_rate`` is its
    mean, and ``bad_rate_bound`` is an approximate lower bound at the given ``confidence``. A row
    with a null outcome adds its host to the output without affecting the counts. Rows are not
    deduplicated. URLs without a host are grouped under the empty string.
    """
    host, suffix = F.col("host_name"), F.col("suffix")
    page_counts = (
        outcomes.groupBy(host_name(extract_host(F.col("url"))).alias("host_name"))
        .agg(F.count("bad").alias("pages"), F.count_if("bad").alias("bad_pages"))
        .withColumn("suffix", extract_public_suffix(host, multi_label_suffixes))
        .withColumns(
            {"domain": extract_registered_domain(host, suffix), "web": F.lit("")}
        )
    )
    levels = []
    for depth, parent in enumerate(_LEVELS[1:], 1):
        page_counts = materialize(page_counts)
        strength = _estimate_prior_strength(page_counts, parent)
        levels.append((page_counts, parent, strength))
        aggregates = (
            F.sum(_effective_count(c, strength)).alias(c)
            for c in ("pages", "bad_pages")
        )
        page_counts = page_counts.groupBy(*_LEVELS[depth:]).agg(*aggregates)

    posterior = _with_posterior(page_counts, F.lit(0.5), MIN_STRENGTH)
    for page_counts, parent, strength in reversed(levels):
        parent_posterior = materialize(posterior.select(parent, "alpha", "beta"))
        leave_one_out_bad = F.col("alpha") - _effective_count("bad_pages", strength)
        leave_one_out_total = (
            F.col("alpha") + F.col("beta") - _effective_count("pages", strength)
        )
        joined = lookup_join(
            page_counts, parent_posterior, [parent], page_counts.columns[0]
        )
        posterior = _with_posterior(
            joined, leave_one_out_bad / leave_one_out_total, strength
        )

    alpha, beta = F.col("alpha"), F.col("beta")
    return posterior.select(
        *_LEVELS[:-1],
        "pages",
        "bad_pages",
        "alpha",
        "beta",
        (alpha / (alpha + beta)).alias("bad_rate"),
        beta_quantile(alpha, beta, 1 - confidence).alias("bad_rate_bound"),
    )


def beta_quantile(alpha: Column, beta: Column, probability: float) -> Column:
    """Approximate a beta distribution quantile from its first three moments (Cornish-Fisher)."""
    z = NormalDist().inv_cdf(probability)
    total = alpha + beta
    stddev = F.sqrt(alpha * beta / (total + 1)) / total
    skewness = (
        2 * (beta - alpha) * F.sqrt(total + 1) / ((total + 2) * F.sqrt(alpha * beta))
    )
    # The expansion holds only for moderate skew.
    skewness = F.greatest(F.least(skewness, F.lit(2.0)), F.lit(-2.0))
    quantile = alpha / total + stddev * (z + (z * z - 1) / 6 * skewness)
    return F.greatest(F.least(quantile, F.lit(1.0)), F.lit(0.0))


def _effective_count(count_column: str, strength: float) -> Column:
    """Divide a count by its design effect. The result never exceeds ``strength + 1``."""
    return F.col(count_column) * (strength + 1) / (strength + F.col("pages"))


def _with_posterior(
    page_counts: DataFrame, prior_rate: Column, strength: float
) -> DataFrame:
    rate = F.greatest(F.least(prior_rate, F.lit(1 - 1e-9)), F.lit(1e-9))
    bad = F.col("bad_pages")
    good = F.greatest(F.col("pages") - F.col("bad_pages"), F.lit(0))
    alpha = strength * rate + bad
    beta = strength * (1 - rate) + good
    return page_counts.withColumns({"alpha": alpha, "beta": beta})


def _estimate_prior_strength(children: DataFrame, parent: str) -> float:
    """Estimate the prior strength from the overdispersion of rates within each parent."""
    pages = F.col("pages").cast("double")
    bad = F.col("bad_pages").cast("double")
    parent_stats = (
        children.filter(pages > 0)
        .groupBy(parent)
        .agg(
            (F.count("*") - 1).alias("freedom"),
            F.sum(pages).alias("pages"),
            F.sum(bad).alias("bad_pages"),
            F.sum(pages**2).alias("squared_pages"),
            F.sum(bad**2 / pages).alias("squared_rates"),
        )
        .filter("freedom > 0")
    )
    variance = bad * (pages - bad) / pages**2
    dof = F.col("freedom")
    excess = F.col("squared_rates") - bad**2 / pages - variance * dof
    max_excess = variance * (pages - F.col("squared_pages") / pages - dof)
    total_excess, total_max_excess = parent_stats.agg(
        F.sum(excess), F.sum(max_excess)
    ).first()
    if total_max_excess is None or total_max_excess < 1:
        return DEFAULT_STRENGTH
    strength = total_max_excess / total_excess - 1 if total_excess > 0 else MAX_STRENGTH
    return round(min(max(strength, MIN_STRENGTH), MAX_STRENGTH), 6)
