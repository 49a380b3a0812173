"""Tests for URL rules and host reputation scoring. All hosts and labels are synthetic."""

import numpy as np
import pytest

from skyledger.llm import queries
from skyledger.llm.host_reputation import (
    ReputationPolicy,
    UrlRule,
    classify_urls,
    compute_site_reputations,
)
from tests.llm.corpus import (
    uses_python_workers,
    load_sample_rows,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def make_pages_df(spark, rows):
    return with_clashing_columns(
        table(spark, "page_id long, url string, bad boolean", rows)
    )


def test_longest_matching_rule_wins_and_malformed_urls_have_empty_parts(spark):
    cases = [
        (
            1,
            "https://WWW.Example.COM/en/A?x=/fr/",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        (
            2,
            "http://m.example.com/en/#top",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            2,
            "http://m.example.com/en/#top",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (3, "http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        (4, "http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        (
            5,
            "http://example.com?next=http://a.net/es/",
            "example.com",
            "",
            None,
            "allow",
        ),
        (
            6,
            "x://net/fr/\n" + "a" * 100_000,
            "net",
            "/fr/\n" + "a" * 100_000,
            "net/fr/",
            "block",
        ),
        (7, "http://Ä.example.net:80/es/", "Ä.example.net:80", "/es/", None, "allow"),
        (8, "example.com/en/", "", "", None, "allow"),
        (9, "", "", "", None, "allow"),
        (None, None, "", "", None, "allow"),
    ]
    classified_df = classify_urls(
        make_pages_df(spark, [case[:2] for case in cases]), queries.URL_RULES
    )
    assert_same_rows(
        classified_df.select(classified_df.columns[:5]),
        [(case[0], *case[2:]) for case in cases],
    )
    assert not uses_python_workers(classified_df)


@pytest.mark.parametrize(
    ("rogue_pages", "also_blocked"),
    [(0, "me@new.farm.co.uk.:8080"), (200, "rogue.fine1.test")],
)
def test_domain_reputation_blocks_new_host_only_when_hosts_correlate_with_domains(
    spark, rogue_pages, also_blocked
):
    page_counts = {
        f"h{host}.fine{domain}.test": (2, 30)
        for domain in range(8)
        for host in range(3)
    }
    page_counts |= {f"h{host}.farm.co.uk": (28, 30) for host in range(4)}
    page_counts |= {
        "unlucky.fine0.test": (2, 2),
        "rogue.fine1.test": (190, rogue_pages),
        "big.fine2.test": (20, 400),
    }
    rows = [
        (0, f"http://{host}/", page < bad)
        for host, (bad, total) in page_counts.items()
        for page in range(total)
    ]
    rows += [
        (1, f"http://{host}/")
        for host in ("me@new.farm.co.uk.:8080", "new.fine3.test", "10.0.0.1")
    ]
    rules = [
        UrlRule("allow", "h0.farm.co.uk"),
        UrlRule("allow", "h0.fine4.test"),
        UrlRule("block", "h0.fine4.test"),
    ]
    by_host = {
        row.host: row
        for row in classify_urls(make_pages_df(spark, rows), rules).collect()
    }

    blocked = {host for host, row in by_host.items() if row.verdict == "block"}
    assert blocked == {f"h{host}.farm.co.uk" for host in (1, 2, 3)} | {
        "h0.fine4.test",
        also_blocked,
    }
    assert (
        by_host["new.fine3.test"].bad_rate
        < by_host["unlucky.fine0.test"].bad_rate
        < 0.6
    )
    assert (by_host["me@new.farm.co.uk.:8080"].domain, by_host["10.0.0.1"].domain) == (
        "farm.co.uk",
        "10.0.0.1",
    )


def test_single_site_posterior_matches_beta_distribution(spark):
    pages_df = table(
        spark,
        "site string, bad boolean",
        [("a.pages.test", page < 10) for page in range(40)],
    )
    site = compute_site_reputations(
        pages_df, ReputationPolicy(suffixes=["pages.test"])
    ).first()
    alpha = 10 + 200 * 11 / 42
    assert (site.suffix, site.domain, site.bad_rate) == (
        "pages.test",
        "a.pages.test",
        pytest.approx(alpha / 240),
    )
    samples = np.random.default_rng(0).beta(alpha, 240 - alpha, 200_000)
    assert site.bad_rate_low == pytest.approx(np.quantile(samples, 0.05), abs=0.003)


def test_empty_input(spark):
    assert classify_urls(make_pages_df(spark, [])).collect() == []


def test_query_classifies_every_page(spark, sample_dir):
    verdicts = queries.url_verdicts(spark, sample_dir).collect()
    assert sorted(row.page_id for row in verdicts) == sorted(
        row["page_id"] for row in load_sample_rows(sample_dir, "pages")
    )
    assert len({row.bad_rate for row in verdicts}) > 10
