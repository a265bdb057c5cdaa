"""Test URL rules and host reputation. All URLs are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.host_reputation import (
    fit_host_reputation,
    classify_urls,
    derive_page_labels,
)
from tallyhouse.llm.queries import URL_RULES
from tests.llm.support import make_documents_df, make_df, labels
from tests.support import get_physical_plan, values


def make_pages_df(spark, urls):
    return make_df(spark, list(enumerate(urls)), page_id=pa.int64(), url=pa.string())


def fit_model(spark, host_counts):
    rows = [
        (f"https://{host}/", i < bad_count)
        for host, (bad_count, total_count) in host_counts.items()
        for i in range(total_count)
    ]
    edge_case_rows = [
        (None, True),
        ("no scheme", True),
        ("https://unlabelled.test/", None),
    ]
    return fit_host_reputation(
        make_df(spark, rows + edge_case_rows, url=pa.string(), bad=pa.bool_())
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://A.Example.NET/en/1?x=/de/": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/#/en/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?to=http://a.org/fr/": ("example.net", "", None, "allow"),
        "x://É.magnet/\n": ("É.magnet", "/\n", None, "allow"),
        "://net/": ("net", "/", "net/", "block"),
        "example.com/de/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    reputation = fit_model(spark, {})
    classified_df = classify_urls(make_pages_df(spark, expected), reputation, URL_RULES)
    assert [
        row[1:]
        for row in values(classified_df, "page_id", "host", "path", "rule", "verdict")
    ] == list(expected.values())
    assert "Python" not in get_physical_plan(classified_df)
    assert classify_urls(make_pages_df(spark, []), reputation, {}).collect() == []


def test_hosts_with_few_samples_fall_back_to_domain_reputation(spark):
    host_counts = {
        f"h{host}.site{site}.co.uk": (host, 20)
        for site in range(8)
        for host in range(4)
    }
    host_counts |= {f"h{host}.spam.co.uk": (19, 20) for host in range(6)}
    host_counts |= {"rogue.site0.co.uk": (2_900, 3_000), "unlucky.site1.co.uk": (1, 1)}
    expected = {
        "new.spam.co.uk": "block",
        "user@rogue.site0.co.uk.:8080": "block",
        "new.site0.co.uk": "allow",
        "unlucky.site1.co.uk": "allow",
        "unknown.test": "allow",
        "192.0.2.1": "allow",
        "h1.spam.co.uk": "allow",
    }
    pages_df = make_pages_df(spark, [f"https://{host}/" for host in expected])
    classified_rows = (
        classify_urls(
            pages_df, fit_model(spark, host_counts), {"h1.spam.co.uk/": "allow"}
        )
        .sort("page_id")
        .collect()
    )
    assert [row.verdict for row in classified_rows] == list(expected.values())
    assert all(0 <= row.bad_rate_bound < row.bad_rate < 1 for row in classified_rows)


def test_fit_recovers_prior_strength(spark):
    rng = np.random.default_rng(0)
    host_counts = {
        f"h{i}.site{i % 5}.test": (int(rng.binomial(30, rng.beta(3, 7))), 30)
        for i in range(600)
    }
    assert fit_model(spark, host_counts).levels["host"].strength == pytest.approx(
        10, rel=0.2
    )


def test_page_inherits_label_of_matching_document(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, "Hi\nFish & chips for all"),
            (2, "A fine long text"),
            (3, None),
            (4, "Unlabelled"),
        ],
    )
    html = [
        "<p>Hi<p>Fish &amp; chips for all</p>",
        "<b>A fine long text</b>",
        None,
        "<p>Unlabelled",
    ]
    pages_df = make_df(
        spark, list(zip("abcd", html)), url=pa.string(), html=pa.string()
    )
    page_labels_df = derive_page_labels(
        pages_df,
        docs_df,
        labels(spark, [(1, 1, 1), (2, 1, 0), (3, 0, 0), (4, None, None)]),
    )
    assert values(page_labels_df.dropna(), "url", "bad") == [("a", True), ("b", False)]
