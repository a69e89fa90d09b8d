import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from studbook.llm.beta_bound import beta_lower_bound
from studbook.llm.queries import URL_RULES
from studbook.llm.url_filters import (
    filter_urls,
    extract_host_levels,
    compute_host_reputation,
)
from tests.llm.support import frame, has_same_rows

LABELLED_URL_SCHEMA = "url string, bad boolean"


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        ("http://a.com/x", "a.com", "/x", "com/", "allow"),
        ("http://a.com?/x", "a.com", "", None, "allow"),
        (
            "HTTP://É.Example.COM/en/A#b",
            "É.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        (
            "x://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://net/fr/\n?u=http://a.com/", "net", "/fr/\n", "net/fr/", "block"),
        ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = frame(spark, [row[:1] for row in expected], "url string")
    result_df = filter_urls(pages_df, frame(spark, [], LABELLED_URL_SCHEMA), URL_RULES)
    assert has_same_rows(
        result_df.select("url", "host", "path", "rule", "verdict"), expected
    )


def test_extracts_suffix_and_registered_domain_from_host(spark):
    expected = [
        ("a.b.co.uk", "co.uk", "b.co.uk"),
        ("me@www.b.org.:8080", "org", "b.org"),
        ("10.0.0.1:80", "", "10.0.0.1"),
        ("", "", ""),
    ]
    hosts_df = frame(spark, [row[:1] for row in expected], "host string")
    assert has_same_rows(
        hosts_df.withColumns(extract_host_levels(F.col("host"))), expected
    )


def test_host_inherits_domain_reputation_until_it_has_enough_labels(spark, as_if_huge):
    label_counts = {f"h{h}.good{d}.org": (0, 20) for h in range(4) for d in range(8)}
    label_counts |= {
        f"h{h}.{name}.org": (19, 1) for h in range(6) for name in ("spam", "farm")
    }
    label_counts |= {"clean.spam.org": (0, 300), "hacked.good0.org": (3000, 0)}
    label_counts |= {"unlucky.good1.org": (1, 0)}
    labels = [
        (f"http://{host}/", is_bad)
        for host, (n_bad, n_good) in label_counts.items()
        for is_bad in [True] * n_bad + [False] * n_good + [None]
    ]
    blocked = ["h0.spam.org", "new.farm.org", "hacked.good0.org"]
    allowed = [
        "new.good0.org",
        "clean.spam.org",
        "unlucky.good1.org",
        "new.org",
        "new.example",
    ]
    urls = [(f"http://{host}/",) for host in [*blocked, *allowed, "new.spam.org"]]
    result_rows = filter_urls(
        frame(spark, urls, "url string"), frame(spark, labels, LABELLED_URL_SCHEMA)
    ).collect()
    rows_by_host = {row.host: row for row in result_rows}
    assert [rows_by_host[host].verdict for host in blocked + allowed] == [
        "block"
    ] * 3 + ["allow"] * 5
    # A single high-volume host must not dominate its domain's bad rate.
    assert (
        rows_by_host["new.good0.org"].bad_rate
        < 0.5
        < rows_by_host["new.spam.org"].bad_rate
    )


@pytest.mark.parametrize("confidence", [0.9, 0.95, 0.99])
def test_lower_bound_approximates_posterior_quantile_even_with_few_labels(
    spark, confidence
):
    betas = [0.01, 0.06, 0.2, 0.5, 1.0, 3.0, 100.0]
    shape_params = list(product([0.01, 0.3, 1.0, 1.5, 3.0, 300.0], betas))
    lower_bound = beta_lower_bound(F.col("alpha"), F.col("beta"), confidence)
    posteriors_df = frame(spark, shape_params, "alpha double, beta double")
    rng = np.random.default_rng(0)
    for alpha, beta, actual in posteriors_df.select("*", lower_bound).collect():
        quantile = np.quantile(rng.beta(alpha, beta, 200_000), 1 - confidence)
        assert 0 <= actual <= quantile + 0.03
        assert actual >= quantile - 0.03 or min(alpha, beta) < 0.5 and quantile < 0.1


def test_shrinkage_estimates_have_lower_error_than_observed_rates(spark):
    rng, true_rates = random.Random(0), {}
    for domain in range(40):
        mean = rng.betavariate(2, 5)
        for host in range(8):
            true_rates[f"h{host}.d{domain}.com"] = rng.betavariate(
                20 * mean, 20 - 20 * mean
            )
    labels = {
        host: [rng.random() < rate for _ in range(5)]
        for host, rate in true_rates.items()
    }
    labels_df = frame(
        spark,
        [(h, is_bad) for h in labels for is_bad in labels[h]],
        "host string, bad boolean",
    )
    estimates = compute_host_reputation(labels_df).collect()

    observed_error = sum(
        (sum(labels[host]) / 5 - rate) ** 2 for host, rate in true_rates.items()
    )
    assert (
        sum((row.bad_rate - true_rates[row.host]) ** 2 for row in estimates)
        < observed_error / 2
    )
    assert sum(
        row.bad_rate_bound <= true_rates[row.host] for row in estimates
    ) >= 0.88 * len(true_rates)
