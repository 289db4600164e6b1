"""Column expressions for parsing URLs and matching manually defined allow and block rules."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from stockcast.llm.strings import ascii_lower
from stockcast.storage import read_text

ALLOW, BLOCK = "allow", "block"

# Fallback suffixes for use without the Public Suffix List. ``??`` matches any country code.
PUBLIC_SUFFIXES = (
    *(f"{label}.??" for label in ("ac", "co", "com", "edu", "gov", "net", "org")),
    "blogspot.com",
    "github.io",
)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for ``host`` and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


def read_public_suffixes(spark: SparkSession, path: str) -> list[str]:
    """Read the rules from a file in Public Suffix List format and add their Punycode forms."""

    def to_ascii(label: str) -> str:
        return label if label.isascii() else f"xn--{label.encode('punycode').decode()}"

    lines = (line.split() for line in read_text(spark, path).lower().splitlines())
    rules = {line[0] for line in lines if line and not line[0].startswith("//")}
    return sorted(rules | {".".join(map(to_ascii, rule.split("."))) for rule in rules})


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from after the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def parse_host(host: Column, suffixes: Collection[str]) -> dict[str, Column]:
    """Parse a host into its public ``suffix``, registered ``domain`` and ``site``.

    The site is the host without user info, port or trailing dot. An IP address is its own domain
    and has an empty suffix. For other hosts, the suffix is the longest match in ``suffixes``,
    falling back to the last label. As in the Public Suffix List, the wildcard ``*.ck`` matches any
    single label before ``ck``, and the exception ``!www.ck`` makes that name a registered domain.
    """
    site = F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*+)?\z", "")
    n_suffix_labels = _count_suffix_labels(site, suffixes)

    def take_last_labels(count: Column) -> Column:
        return F.call_function("substring_index", site, F.lit("."), -count)

    is_ip_address = site.rlike(r"^([0-9.]+|\[.*\])\z")
    return {
        "suffix": F.when(is_ip_address, "").otherwise(
            take_last_labels(n_suffix_labels)
        ),
        "domain": F.when(is_ip_address, site).otherwise(
            take_last_labels(n_suffix_labels + 1)
        ),
        "site": site,
    }


def match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null if none matches.

    Ties go to the rule listed first.
    """
    matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _count_suffix_labels(site: Column, suffixes: Collection[str]) -> Column:
    """Count the labels in a site's public suffix."""
    exceptions, matches = [], []
    for count in sorted({rule.count(".") + 1 for rule in suffixes} - {1}, reverse=True):
        rules = [rule for rule in suffixes if rule.count(".") + 1 == count]
        candidate, parent = (
            F.substring_index(site, ".", -n) for n in (count, count - 1)
        )
        matches_wildcard = parent.isin(
            [rule[2:] for rule in rules if rule.startswith("*.")]
        )
        country_pattern = F.regexp_replace(candidate, r"\.[a-z]{2}\z", ".??")
        matches_country = country_pattern.isin(
            [rule for rule in rules if rule.endswith(".??")]
        )
        matches.append(
            F.when(candidate.isin(rules) | matches_wildcard | matches_country, count)
        )
        is_exception = candidate.isin(
            [rule[1:] for rule in rules if rule.startswith("!")]
        )
        exceptions.append(F.when(is_exception, count - 1))
    return F.coalesce(*exceptions, *matches, F.lit(1))
