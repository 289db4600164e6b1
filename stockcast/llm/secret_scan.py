"""Credential detection in text, including multi-part credentials.

A user name, a host or a random-looking string is weak evidence alone. Each is reported only if a
complementary part occurs nearby in the same scope. All logic uses Spark SQL expressions.
"""

import operator
import string
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockcast.llm.strings import substrings
from stockcast.storage import materialize_table

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialPattern:
    """A pattern for one kind of credential part: ``value`` preceded by the prefix ``lead``.

    The reported span covers the value, and values shorter than ``min_length`` are dropped. A part
    with empty ``needs`` is strong and always reported; any other is weak and requires a nearby part
    with one of those roles. ``hint`` is a cheap prefilter regex that must match every text
    containing such a part. None of the regexes may contain capturing groups.
    """

    kind: str
    role: str
    lead: str
    value: str
    min_length: int = 1
    needs: tuple[str, ...] = ()
    hint: str = ""

    @property
    def pattern(self) -> str:
        """The full regular expression, with the value as its only capturing group."""
        return f"{self.lead}({self.value})"


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_OPERATOR = "[:=]"
# Java matches an enumerated character class several times faster than one made of ranges.
_KEY_CHARS = f"{string.ascii_letters}{string.digits}+/_-"
_KEY_CHAR = f"[{_KEY_CHARS}]"
# Skips shorter runs from the start of the text, scanning each character once.
_LONG_RUN = rf"\A(?:{_KEY_CHAR}{{0,19}}+[^{_KEY_CHARS}])*+{_KEY_CHAR}{{20}}"
_MIXED_CHARS_LOOKAHEAD = "".join(
    f"(?={_KEY_CHAR}*?{char_class})" for char_class in ("[a-z]", "[A-Z]", "[0-9]")
)

_SECRET_NAME = "(?i:password|passwd|secret|token|api_?key)" + _ASSIGNMENT
_PHRASE_NAME = (
    "(?<![A-Za-z])(?i:pass(?:word|wd|phrase)?|pwd|pin|(?:secret|account)_?key)"
    + _ASSIGNMENT
)
_ACCOUNT_NAME = (
    "(?<![A-Za-z])(?i:user|uid|login|(?:user|client|app|account|key)_?(?:id|name))"
    + _ASSIGNMENT
)
_HOST_NAME = (
    "(?<![A-Za-z])(?i:host(?:name)?|server|endpoint)" + _ASSIGNMENT + r"(?![\w+.-]*://)"
)

CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        _SECRET_NAME,
        "[A-Za-z0-9+/_.=-]+",
        6,
        hint=_ASSIGNMENT_OPERATOR,
    ),
    CredentialPattern("access", IDENTIFIER, "", "AKIA[A-Z0-9]{16,}", hint=_LONG_RUN),
    CredentialPattern("hex", SECRET, "", "[0-9a-f]{24,}", hint=_LONG_RUN),
    CredentialPattern(
        "phrase",
        SECRET,
        _PHRASE_NAME,
        r"""[^\s"',;]+""",
        3,
        (IDENTIFIER, ENDPOINT),
        _ASSIGNMENT_OPERATOR,
    ),
    CredentialPattern(
        "url_password",
        SECRET,
        r"://[^\s/:@]*:",
        r"[^\s/@]+(?=@)",
        1,
        (ENDPOINT,),
        _ASSIGNMENT_OPERATOR,
    ),
    CredentialPattern(
        "opaque",
        SECRET,
        f"(?<!{_KEY_CHAR})(?={_KEY_CHAR}{{20}}){_MIXED_CHARS_LOOKAHEAD}",
        _KEY_CHAR + "+={0,2}",
        needs=(IDENTIFIER,),
        hint=_LONG_RUN,
    ),
    CredentialPattern("account", IDENTIFIER, _ACCOUNT_NAME, r"[\w.@-]+", 2, (SECRET,)),
    CredentialPattern(
        "url_user", IDENTIFIER, "://", r"[^\s/:@]+(?=:[^\s/@]+@)", 1, (SECRET,)
    ),
    CredentialPattern(
        "host",
        ENDPOINT,
        rf"(?:://(?:[^\s/@]*@)?|{_HOST_NAME})",
        r"[\w.-]+(?::\d+)?",
        2,
        (SECRET,),
    ),
)

# A blank line, a [section] header or a document marker ends a scope.
SCOPE_BREAK = r"\n[\x20\t\r]*(?:\n|\[[^\[\]\n]*\]|---)"

_FINDINGS_SCHEMA = (
    "array<struct<kind: string, role: string, start: int, end: int, linked_to: int, "
    "match_start: int>>"
)


def find_secrets(
    docs: DataFrame,
    patterns: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
    reach: int = 200,
) -> DataFrame:
    """Add ``secrets``: the ``kind, role, start, end`` of each finding, sorted by start then kind.

    Offsets are zero-based, in code points and end-exclusive. Matches are leftmost and do not
    overlap within a kind. Two parts are linked if one is a secret, they share a scope and they are
    at most ``reach`` characters apart. ``linked_to`` is then the start of the secret (the nearest,
    with ties going to the earlier); it is null for an unlinked strong part. A weak part inside a
    strong one is not reported. ``start`` is the offset of the value, and ``match_start`` that of
    its prefix, such as the name in ``token = value``.

    Texts are scanned in full. A null or empty text has no findings. Rows are processed
    independently, so duplicate rows and null ids pass through. An existing ``secrets`` column is
    replaced, and empty input returns no rows.
    """
    clean_docs, scanned_docs = _scan(docs.drop("secrets"), patterns, reach)
    empty_findings = F.array().cast(_FINDINGS_SCHEMA)
    return scanned_docs.select("row.*", "secrets").union(
        clean_docs.withColumn("secrets", empty_findings)
    )


def redact_secrets(
    docs: DataFrame,
    mask: str = "[SECRET]",
    patterns: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
    reach: int = 200,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each ``find_secrets`` finding with ``mask``, merging overlapping or adjacent spans.

    All rows are kept, and rows without findings are unchanged. In the others, only ``text`` and
    the optional ``length_column``, which holds the text length, are updated.
    """
    clean_docs, scanned_docs = _scan(docs, patterns, reach)
    # With starts and ends sorted separately, unmasked text runs from an end to the next later start.
    ends = F.concat(F.array(F.lit(0)), F.sort_array("secrets.end"))
    starts = F.concat("secrets.start", F.array(F.length("row.text")))
    gaps = F.zip_with(
        ends, starts, lambda a, b: F.struct(a.alias("start"), b.alias("end"))
    )
    unmasked_spans = F.filter(
        gaps, lambda gap, i: (gap["start"] < gap["end"]) | i.isin(0, F.size("secrets"))
    )
    redacted_text = F.array_join(substrings(F.col("row.text"), unmasked_spans), mask)
    redacted_row = F.col("row").withField("text", F.col("redacted"))
    if length_column:
        length = F.length("redacted").cast(docs.schema[length_column].dataType)
        redacted_row = redacted_row.withField(length_column, length)
    redacted_docs = scanned_docs.withColumn("redacted", redacted_text).select(
        F.when(F.size("secrets") > 0, redacted_row).otherwise(F.col("row")).alias("row")
    )
    return redacted_docs.select("row.*").union(clean_docs)


def _scan(
    docs: DataFrame, patterns: Sequence[CredentialPattern], reach: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows that cannot contain a finding, and ``row, secrets`` for the rest.

    Only the few rows that pass the prefilter are materialized and shuffled.
    """
    passes_prefilter = _may_hold_finding(F.col("text"), patterns)
    candidate_docs = materialize_table(
        docs.filter(passes_prefilter).select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("doc")
        )
    )
    candidates = materialize_table(_find_candidates(candidate_docs, patterns))
    finding = F.struct(
        "kind", "role", "start", "end", "linked_to", "match_start"
    ).alias("finding")
    sorted_findings = F.sort_array(F.collect_list(F.struct("start", "rank", finding)))[
        "finding"
    ]
    findings = (
        _link_candidates(candidates, reach)
        .groupBy("doc")
        .agg(sorted_findings.alias("secrets"))
    )
    secrets = F.coalesce("secrets", F.array().cast(_FINDINGS_SCHEMA))
    scanned_docs = candidate_docs.join(findings, "doc", "left").select(
        "row", secrets.alias("secrets")
    )
    return docs.filter(~passes_prefilter), scanned_docs


def _may_hold_finding(text: Column, patterns: Sequence[CredentialPattern]) -> Column:
    """Check whether the text matches a strong part or a secret, as any finding requires one."""
    regexes_by_hint = defaultdict(list)
    for spec in patterns:
        if spec.role == SECRET or not spec.needs:
            regexes_by_hint[spec.hint].append(spec.pattern)
    conditions = [
        F.when(text.rlike(hint), text.rlike("|".join(regexes))).otherwise(False)
        for hint, regexes in regexes_by_hint.items()
    ]
    return reduce(operator.or_, conditions, F.lit(False))


def _extract_matches(text: Column, regex: str, rank: int) -> Column:
    """Return each match's end offset relative to the previous end, its length and value length."""
    segments = F.arrays_zip(
        F.split(text, regex).alias("before"),
        F.regexp_extract_all(text, F.lit(regex), 0).alias("whole"),
        F.regexp_extract_all(text, F.lit(regex), 1).alias("value"),
    )
    matched = F.filter(segments, lambda segment: segment["whole"].isNotNull())
    return F.transform(
        F.when(text.rlike(regex), matched).otherwise(F.array()),
        lambda segment, i: F.struct(
            F.lit(rank).alias("rank"),
            i.alias("number"),
            (F.length(segment["before"]) + F.length(segment["whole"])).alias("advance"),
            F.length(segment["whole"]).alias("match_length"),
            F.length(segment["value"]).alias("length"),
        ),
    )


def _find_candidates(
    docs: DataFrame, patterns: Sequence[CredentialPattern]
) -> DataFrame:
    """Return one row per candidate credential part, with its offsets and scope index."""
    regexes = [*(spec.pattern for spec in patterns), f"({SCOPE_BREAK})"]
    matches = [
        _extract_matches(F.col("row.text"), regex, rank)
        for rank, regex in enumerate(regexes)
    ]
    pattern_metadata = F.array(
        *(
            F.struct(
                F.lit(spec.kind).alias("kind"),
                F.lit(spec.role).alias("role"),
                F.lit(list(spec.needs)).cast("array<string>").alias("needs"),
                F.lit(spec.min_length).alias("min_length"),
            )
            for spec in patterns
        )
    )
    pattern_window = Window.partitionBy("doc", "rank").orderBy("number")
    doc_window = Window.partitionBy("doc").orderBy("start")
    meets_min_length = F.col("length") >= F.col("part.min_length")
    is_strong = meets_min_length & (F.size("part.needs") == 0)
    return (
        docs.select("doc", F.inline(F.concat(*matches)))
        .repartition("doc")
        .withColumn("end", F.sum("advance").over(pattern_window).cast("int"))
        .withColumns(
            {
                "start": F.col("end") - F.col("length"),
                "part": F.get(pattern_metadata, "rank"),
            }
        )
        .withColumns(
            {
                "scope": F.count_if(F.isnull("part")).over(doc_window),
                "strong_to": F.max(F.when(is_strong, F.col("end")).otherwise(0)).over(
                    doc_window
                ),
            }
        )
        .filter(is_strong | (meets_min_length & (F.col("end") > F.col("strong_to"))))
        .select(
            *(
                "doc",
                "scope",
                "rank",
                "start",
                "end",
                "part.kind",
                "part.role",
                "part.needs",
            ),
            (F.col("end") - F.col("match_length")).alias("match_start"),
        )
    )


def _link_candidates(candidates: DataFrame, reach: int) -> DataFrame:
    """Range-join secrets to the other parts, and keep parts that are strong or confirmed by a link.

    Each interval is exploded into the offset bins that it overlaps, so this runs as an equi-join
    and each part is only compared with the few parts near it.
    """
    fields = ["rank", "start", "end", "kind", "role", "needs", "match_start"]

    def explode_bins(df: DataFrame, name: str, margin: int) -> DataFrame:
        bounds = (F.col("start") - margin, F.col("end") + margin)
        bins = F.sequence(*(F.floor(bound / (reach + 1)) for bound in bounds))
        return df.select(
            "doc", "scope", F.struct(*fields).alias(name), F.explode(bins).alias("bin")
        )

    is_secret = F.col("role") == SECRET
    gap = F.greatest(
        F.col("other.start") - F.col("secret.end"),
        F.col("secret.start") - F.col("other.end"),
    )
    confirms_secret = (F.size("secret.needs") == 0) | F.array_contains(
        "secret.needs", F.col("other.role")
    )
    linked_parts = (
        explode_bins(candidates.filter(is_secret), "secret", reach)
        .join(
            explode_bins(candidates.filter(~is_secret), "other", 0),
            ["doc", "scope", "bin"],
        )
        .filter(gap.between(0, reach))
        .withColumn(
            "confirmed",
            F.max(confirms_secret).over(Window.partitionBy("doc", "secret")),
        )
        .filter("confirmed")
        .select(
            "doc",
            F.struct(gap.alias("gap"), F.col("secret.start")).alias("link"),
            F.inline(F.array("secret", "other")),
        )
    )
    strong_parts = candidates.filter(F.size("needs") == 0).select("doc", *fields)
    return (
        linked_parts.unionByName(strong_parts, allowMissingColumns=True)
        .groupBy("doc", "rank", "start", "end", "kind", "role", "match_start")
        .agg(F.min("link")["start"].alias("linked_to"))
    )
