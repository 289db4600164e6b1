"""Tests for URL rules and host reputation scoring. All hosts are fictitious."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockcast.llm import urls
from stockcast.llm.reputation import beta_lower_bound, classify_urls
from tests.compare import index_by_key, collect_records


def score_pages(spark, pages, host_counts=None, rules=()):
    """Classify ``pages`` given ``host_counts``, a mapping of host to (bad, good) page counts."""
    outcomes = [
        (f"http://{host}/{page}", page < bad)
        for host, (bad, good) in (host_counts or {}).items()
        for page in range(bad + good)
    ]
    return collect_records(
        classify_urls(
            spark.createDataFrame(
                [(*page, 1, 2) for page in pages],
                "page_id long, url string, host int, site int",
            ),
            spark.createDataFrame([*outcomes, (None, None)], "url string, bad boolean"),
            rules,
        )
    )


def test_parse_host_extracts_suffix_domain_and_hostname(spark):
    expected = {
        "u:p@a.b.shop.co.uk.:8080": ("co.uk", "shop.co.uk", "a.b.shop.co.uk"),
        "www.example.com": ("com", "example.com", "www.example.com"),
        "www.shop.com.pl": ("com.pl", "shop.com.pl", "www.shop.com.pl"),
        "10.0.0.1:80": ("", "10.0.0.1", "10.0.0.1"),
        "[::1]:80": ("", "[::1]", "[::1]"),
        "": ("", "", ""),
    }
    hosts_df = spark.createDataFrame([(host,) for host in expected], "host string")
    parts = urls.parse_host(F.col("host"), urls.PUBLIC_SUFFIXES)
    assert {
        row[0]: row[1:] for row in hosts_df.withColumns(parts).collect()
    } == expected


def test_public_suffix_list_supports_wildcards_and_exceptions(spark, tmp_path):
    suffix_text = (
        "// comment\n\njp\n*.kobe.jp\n!city.kobe.jp\n*.ck remark\n!www.ck\n公司.cn\n"
    )
    (tmp_path / "suffixes.dat").write_text(suffix_text, encoding="utf-8")
    domains = {
        "a.b.c.kobe.jp": "b.c.kobe.jp",
        "www.city.kobe.jp": "city.kobe.jp",
        "a.b.test.ck": "b.test.ck",
        "a.www.ck": "www.ck",
        "a.b.公司.cn": "b.公司.cn",
        "a.b.xn--55qx5d.cn": "b.xn--55qx5d.cn",
        "a.b.unlisted": "b.unlisted",
    }
    suffixes = urls.read_public_suffixes(spark, f"{tmp_path}/suffixes.dat")
    parts = urls.parse_host(F.col("host"), suffixes)
    hosts_df = spark.createDataFrame([(host,) for host in domains], "host string")
    assert dict(hosts_df.select("host", parts["domain"]).collect()) == domains


def reference_posterior_means(host_counts):
    """Compute each host's posterior mean using pairwise moments at each level of the hierarchy."""
    pages = [
        (host, n < bad)
        for host, (bad, good) in host_counts.items()
        for n in range(bad + good)
    ]
    posteriors = {}
    for depth in (1, 2, 3):
        groups, priors, covariance, variance = defaultdict(list), {}, 0.0, 0.0
        for host, is_bad in pages:
            groups[tuple(host.split(".")[-depth:])].append(is_bad)
        for name, outcomes in groups.items():
            if depth == 1:
                priors[name] = (sum(is_bad for _, is_bad in pages) + 1) / (
                    len(pages) + 2
                )
            else:
                priors[name] = (posteriors[name[1:]][0] - sum(outcomes)) / (
                    posteriors[name[1:]][1] - len(outcomes)
                )
            if len(outcomes) > 1:
                mean, weight = priors[name], (len(outcomes) - 1) / (len(outcomes) + 10)
                products = [
                    (a - mean) * (b - mean) for a, b in combinations(outcomes, 2)
                ]
                covariance += weight * np.mean(products)
                variance += weight * mean * (1 - mean)
        prior_strength = max(1 / max(covariance / variance, 1 / 201) - 1, 2)
        posteriors |= {
            n: (prior_strength * priors[n] + sum(g), prior_strength + len(g))
            for n, g in groups.items()
        }
    return {
        ".".join(name): bad / total
        for name, (bad, total) in posteriors.items()
        if len(name) == 3
    }


def test_bad_rates_match_reference(spark):
    rng = np.random.default_rng(7)
    host_counts = {
        f"h{n}.d{n % 11}.s{n % 11 % 3}": rng.integers([0, 1], [1 + n % 11, 6]).tolist()
        for n in range(40)
    }
    rows = score_pages(
        spark, [(0, f"http://{host}/") for host in host_counts], host_counts
    )
    assert {row["host"]: row["bad_rate"] for row in rows} == pytest.approx(
        reference_posterior_means(host_counts)
    )


def test_first_rule_breaks_ties_and_bound_at_threshold_is_allowed(spark):
    rows = [(1, "http://a.b/cd"), (2, "http://c.d/")]
    pages_df = spark.createDataFrame(rows, "page_id long, url string").withColumn(
        "bad", F.lit(True)
    )
    rules = [urls.Rule("allow", "a.b", "/"), urls.Rule("block", "b", "/cd")]
    lower_bound = classify_urls(pages_df, pages_df).first().bad_rate_low
    verdicts_df = classify_urls(
        pages_df, pages_df, rules, max_bad_rate=lower_bound
    ).select("rule", "verdict")
    assert dict(verdicts_df.collect()) == {"a.b/": "allow", None: "allow"}


def test_priors_propagate_from_suffix_to_domain_to_host(spark):
    host_counts = {f"h{n}.good{d}.com": (1, 19) for n in range(4) for d in range(60)}
    host_counts |= {f"h{n}.spam{d}.com": (19, 1) for n in range(4) for d in range(12)}
    host_counts |= {f"h.junk{d}.biz": (18, 2) for d in range(8)}
    host_counts |= {
        "unlucky.good0.com": (2, 0),
        "lucky.spam0.com": (0, 1),
        "hacked.good1.com": (150, 0),
    }
    expected = {
        "h0.good2.com": "allow",
        "unlucky.good0.com": "allow",
        "hacked.good1.com": "block",
        "lucky.spam0.com": "block",
        "unseen.spam1.com": "block",
        "unseen.com": "allow",
    }
    hosts = [*expected, "unseen.biz"]
    rows = index_by_key(
        score_pages(spark, [(0, f"http://{host}/") for host in hosts], host_counts),
        "host",
    )
    assert {host: rows[host]["verdict"] for host in expected} == expected
    assert rows["unseen.biz"]["bad_rate"] > 0.8 > 0.4 > rows["unseen.com"]["bad_rate"]


def test_prior_is_estimated_from_variance_between_hosts(spark):
    rng = np.random.default_rng(4)
    bad_counts = rng.binomial(10, rng.beta(2, 6, 1500))
    host_counts = {
        f"h{n}.farm.org": (int(count), 10 - int(count))
        for n, count in enumerate(bad_counts)
    }
    for row in score_pages(
        spark,
        [(n, f"http://h{n}.farm.org") for n in range(len(bad_counts))],
        host_counts,
    ):
        assert row["bad_rate"] == pytest.approx(
            (2 + bad_counts[row["page_id"]]) / 18, abs=0.03
        )


def test_lower_bound_matches_simulated_quantiles(spark):
    shape_params = [
        (a, b) for a in (0.05, 1.0, 3.0, 40.0, 1e6) for b in (1.0, 5.0, 900.0)
    ]
    bound_col = beta_lower_bound(F.col("a"), F.col("b"), 0.95)
    for a, b, lower_bound in (
        spark.createDataFrame(shape_params, "a double, b double")
        .select("*", bound_col)
        .collect()
    ):
        draws = np.random.default_rng(0).beta(a, b, 100_000)
        assert lower_bound == pytest.approx(np.quantile(draws, 0.05), abs=0.015)


def test_empty_input(spark):
    assert score_pages(spark, []) == []
