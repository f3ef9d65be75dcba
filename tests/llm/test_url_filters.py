"""Tests for URL rules against reference SQL and reputation on synthetic hosts with known rates."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import (
    evaluate_expression,
    assert_same_rows,
    create_df,
    plan_of,
    recorded_writes,
    collect_sorted_rows,
)
from tierhouse.llm.host_reputation import beta_quantile, host_reputation
from tierhouse.llm.queries import page_verdicts
from tierhouse.llm.url_filters import UrlRule, label_page_quality, classify_urls
from tierhouse.llm.urls import (
    host_name,
    extract_host,
    extract_registered_domain,
    extract_public_suffix,
)

OUTCOMES = "url string, bad boolean"
PAGES = "page_id bigint, url string"


def outcomes(host: str, bad_count: int, good_count: int) -> list[tuple]:
    return [(f"http://{host}/", True)] * bad_count + [
        (f"http://{host}/", False)
    ] * good_count


def test_url_parsing_and_rules_match_reference_sql_without_python_udfs(spark, tmp_path):
    hosts = [
        "com",
        "EXAMPLE.com",
        "a.www.example.com",
        "notexample.com",
        "x.net",
        "x.net:80",
        "É",
    ]
    suffixes = [
        "",
        "/",
        "/en",
        "/en/a?b/",
        "/es/#x",
        "?/en/",
        "/fr/://y",
        "/" + "long" * 50_000,
    ]
    urls = [None, "", "example.com/en/", "://"]
    urls += [f"h://{host}{suffix}" for host in hosts for suffix in suffixes]
    input_dir = corpus.write_tables(
        tmp_path, pages=[(n, url, None) for n, url in enumerate(urls)]
    )
    with recorded_writes() as writes:
        verdicts_df = page_verdicts(spark, input_dir)
    assert not [df for df in (verdicts_df, *writes.values()) if "Python" in plan_of(df)]
    reference_rows = collect_sorted_rows(
        corpus.run_reference_sql(input_dir, "url_rules")
    )
    expected = [(*row, verdict or "allow") for *row, verdict in reference_rows]
    assert_same_rows(verdicts_df.select(verdicts_df.columns[:5]), expected)


def test_extracts_registered_domain(spark):
    expected = {
        "http://me:secret@A.B.Example.com.:8080/": "example.com",
        "http://shop.example.co.uk": "example.co.uk",
        "http://10.0.0.1:80/": "10.0.0.1",
        "http://[::1]/": "[::1]",
        "http://localhost": "localhost",
        None: "",
    }
    hostname = host_name(extract_host(F.col("text")))
    assert (
        evaluate_expression(
            spark,
            extract_registered_domain(hostname, extract_public_suffix(hostname)),
            expected,
        )
        == expected
    )


def test_reputation_is_pooled_by_domain_and_large_host_does_not_skew_others(
    any_session,
):
    outcome_rows = [
        row for n in range(40) for row in outcomes(f"h{n % 4}.fine{n // 4}.org", 2, 18)
    ]
    outcome_rows += [row for n in range(6) for row in outcomes(f"h{n}.spam.org", 19, 1)]
    outcome_rows += outcomes("huge.org", 5_000, 0) + outcomes("unlucky.fine0.org", 2, 0)
    expected = {
        "h0.spam.org": "block",
        "unseen.spam.org": "block",
        "huge.org": "block",
        "unlucky.fine0.org": "allow",
        "unseen.org": "allow",
        "unseen.test": "allow",
        "h1.spam.org": "allow",
        "tied.org": "block",
    }
    rules = [UrlRule("allow", "h1.spam.org")]
    rules += [UrlRule("allow", "tied.org"), UrlRule("block", "tied.org")]
    pages_df = create_df(
        any_session, PAGES, [(None, f"http://{host}/") for host in expected] * 2
    )
    conflicting_df = with_conflicting_columns(
        pages_df, "host", "bad", "verdict", "alpha"
    )
    verdicts_df = classify_urls(
        conflicting_df, create_df(any_session, OUTCOMES, outcome_rows), rules
    )
    assert_same_rows(verdicts_df.select("host", "verdict"), [*expected.items()] * 2)


def test_shrinkage_reduces_mse_and_lower_bounds_are_calibrated(spark):
    rng = np.random.default_rng(1)
    true_rate_by_host = {}
    outcome_rows = []
    for domain, mean in enumerate(rng.beta(2, 4, 80)):
        for host, rate in enumerate(rng.beta(30 * mean, 30 * (1 - mean), 8)):
            true_rate_by_host[f"h{host}.d{domain}.com"], bad_count = rate, rng.binomial(
                6, rate
            )
            outcome_rows += outcomes(f"h{host}.d{domain}.com", bad_count, 6 - bad_count)
    hosts_pdf = host_reputation(create_df(spark, OUTCOMES, outcome_rows)).toPandas()
    true_rates = hosts_pdf.host_name.map(true_rate_by_host)
    shrinkage_mse, raw_mse = (
        ((estimate - true_rates) ** 2).mean()
        for estimate in (hosts_pdf.bad_rate, hosts_pdf.bad_pages / 6)
    )
    assert shrinkage_mse < 0.4 * raw_mse
    assert 0.92 < (hosts_pdf.bad_rate_bound <= true_rates).mean() < 0.99


def test_beta_quantiles_match_simulation(spark):
    shapes_df = create_df(
        spark, "a double, b double", [(2, 2), (9, 1.5), (3, 40), (300, 100)]
    )
    for a, b, actual in shapes_df.select(
        "*", beta_quantile(F.col("a"), F.col("b"), 0.05)
    ).collect():
        simulated = np.quantile(np.random.default_rng(0).beta(a, b, 200_000), 0.05)
        assert actual == pytest.approx(simulated, abs=0.01)


def test_page_quality_uses_only_visible_text(spark):
    text = generate_text(Random(2), 80)
    pages = [
        (
            "good",
            f"<style>{'#a>b*c ' * 200}</style><p>{text} &amp;<!-- {'$ ' * 200}",
            False,
        ),
        ("hidden", f"<SCRIPT>'</p>{text}'</script>short", True),
        ("symbols", text.replace(" ", " | "), True),
        ("unclosed", "<a " * 50_000, True),
        ("null", None, None),
    ]
    labelled_df = label_page_quality(
        create_df(spark, "url string, html string", (page[:2] for page in pages))
    )
    assert_same_rows(labelled_df, [page[::2] for page in pages])


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert page_verdicts(spark, corpus.write_tables(tmp_path)).isEmpty()
