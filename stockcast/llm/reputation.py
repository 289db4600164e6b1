"""URL filtering based on empirical-Bayes host reputation.

Each host's bad-page rate has a beta prior centred on the rate of the other hosts in its registered
domain. That mean is shrunk in the same way towards the rest of the suffix, and the suffix towards
the whole crawl. The shrinkage strength at each level is estimated from the data, and a host is
blocked only if the lower credible bound of its rate exceeds the threshold.
"""

from collections.abc import Collection, Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.llm import urls
from stockcast.llm.frames import lookup
from stockcast.storage import materialize_table

_LEVELS = ("suffix", "domain", "site")
# Bounds on the prior strength, as a pseudo-count of labelled pages.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 200.0


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[urls.Rule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Collection[str] = urls.PUBLIC_SUFFIXES,
) -> DataFrame:
    """Classify ``pages`` (``page_id, url``) using ``rules`` and ``labels`` (``url, bad``).

    Returns ``page_id, host, path, rule, verdict, labelled, bad_rate, bad_rate_low`` for every row.
    The longest matching rule takes precedence. If none matches, the page is blocked when its host's
    bad-page rate exceeds ``max_bad_rate`` with the given ``confidence``; a page whose lower bound
    equals the threshold is allowed.

    A host without labels falls back to its domain and suffix. A URL that is null or has no ``://``
    gets an empty host and path, and all such URLs count as one host. Labels with a null ``bad``
    are ignored, and duplicates are all counted. With no labels, every rate is 0.5. Null ids and
    duplicate pages pass through, other columns are ignored, and empty ``pages`` returns no rows.
    """
    parsed = pages.select(
        "page_id",
        urls.extract_host(F.col("url")).alias("host"),
        urls.extract_path(F.col("url")).alias("path"),
    )
    observations = parsed.select(
        "host", F.lit(None).cast("boolean").alias("bad")
    ).union(
        labels.select(urls.extract_host(F.col("url")), F.col("bad").cast("boolean"))
    )
    sites = materialize_table(_site_posteriors(observations, suffixes, confidence))
    keyed = parsed.withColumn(
        "site", F.xxhash64(urls.parse_host(F.col("host"), suffixes)["site"])
    )
    rule = urls.match_longest_rule(F.col("host"), F.col("path"), rules)
    reputation_verdict = F.when(
        F.col("bad_rate_low") > max_bad_rate, urls.BLOCK
    ).otherwise(urls.ALLOW)
    return lookup(keyed, sites, "site", "sightings").select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        F.coalesce(rule["verdict"], reputation_verdict).alias("verdict"),
        "labelled",
        "bad_rate",
        "bad_rate_low",
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Approximate the ``1 - confidence`` quantile of a Beta(alpha, beta) distribution.

    The odds are a ratio of two gamma variables, whose cube roots are close to normal (Wilson and
    Hilferty, 1931). This breaks down for tiny shape parameters, where it underestimates the bound.
    """
    z = NormalDist().inv_cdf(confidence)
    beta = F.greatest(beta, F.lit(0.5))
    a, b = 1 / (9 * alpha), 1 / (9 * beta)
    margin = (1 - a) ** 2 - z**2 * a
    root = margin / ((1 - a) * (1 - b) + z * F.sqrt(a * (1 - b) ** 2 + b * margin))
    odds = root**3 * alpha / beta
    return F.when((a < 1) & (margin > 0), odds / (1 + odds)).otherwise(0.0)


def _site_posteriors(
    observations: DataFrame, suffixes: Collection[str], confidence: float
) -> DataFrame:
    host_parts = urls.parse_host(F.col("host"), suffixes)
    sum_exprs = [F.sum(name).alias(name) for name in ("sightings", "labelled", "bad")]
    hosts = materialize_table(
        observations.groupBy("host")
        .agg(
            F.count("*").alias("sightings"),
            F.count("bad").alias("labelled"),
            F.count_if("bad").alias("bad"),
        )
        .withColumns({level: F.xxhash64(host_parts[level]) for level in _LEVELS})
        .drop("host")
    )
    _, labelled_count, bad_count = (
        total or 0 for total in hosts.agg(*sum_exprs).first()
    )

    groups = hosts.groupBy(_LEVELS[0]).agg(*sum_exprs)
    groups = materialize_table(
        groups.withColumn("prior", F.lit((bad_count + 1) / (labelled_count + 2)))
    )
    for depth, parent_level in enumerate(_LEVELS[:-1], 2):
        alpha, beta = _posterior(groups)
        parents = groups.select(
            parent_level,
            alpha.alias("alpha"),
            beta.alias("beta"),
            F.col("sightings").alias("weight"),
        )
        # Subtract the group's own pages from its parent to avoid double counting.
        prior = (F.col("alpha") - F.col("bad")) / (
            F.col("alpha") + F.col("beta") - F.col("labelled")
        )
        groups = materialize_table(
            lookup(
                hosts.groupBy(*_LEVELS[:depth]).agg(*sum_exprs),
                parents,
                parent_level,
                "weight",
            )
            .withColumn(
                "prior", F.least(F.greatest(prior, F.lit(1e-6)), F.lit(1 - 1e-6))
            )
            .drop("alpha", "beta", "weight")
        )
    alpha, beta = _posterior(groups)
    return groups.withColumns({"alpha": alpha, "beta": beta}).select(
        "site",
        "sightings",
        "labelled",
        (F.col("alpha") / (F.col("alpha") + F.col("beta"))).alias("bad_rate"),
        beta_lower_bound(F.col("alpha"), F.col("beta"), confidence).alias(
            "bad_rate_low"
        ),
    )


def _posterior(groups: DataFrame) -> tuple[Column, Column]:
    """Return each group's beta posterior shape parameters.

    The prior strength is fitted by the method of moments. Under a beta-binomial with a prior
    strength of ``w`` pages, the intraclass correlation is ``1 / (w + 1)``. It is measured in each
    group around its ``prior`` mean. Groups are weighted by label count, but the weight saturates so
    that one very large group cannot dominate the estimate.
    """
    n = F.col("labelled").cast("double")
    bad_count = F.col("bad")
    mean = F.col("prior")
    pair_products = (
        (bad_count - n * mean) ** 2
        - bad_count * (1 - mean) ** 2
        - (n - bad_count) * mean**2
    )
    weight = (n - 1) / (n + 10)
    covariance, variance = (
        groups.filter(n > 1)
        .agg(
            F.sum(weight * pair_products / (n * (n - 1))),
            F.sum(weight * mean * (1 - mean)),
        )
        .first()
    )
    if variance is None:
        prior_strength = _WEAKEST_PRIOR
    else:
        correlation = max(covariance / variance, 1 / (_STRONGEST_PRIOR + 1))
        prior_strength = round(max(1 / correlation - 1, _WEAKEST_PRIOR), 6)
    return (
        prior_strength * mean + bad_count,
        prior_strength * (1 - mean) + n - bad_count,
    )
