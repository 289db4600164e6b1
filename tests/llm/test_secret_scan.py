"""Tests for credential detection and redaction. All credentials in this module are fake."""

import hashlib
import random
import re
from bisect import bisect
from stockcast.llm.secret_scan import (
    CREDENTIAL_PATTERNS,
    SCOPE_BREAK,
    SECRET,
    find_secrets,
    redact_secrets,
)
from tests.compare import collect_records
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, has_extra_columns

KEY_ID = "AKIA" + "EXAMPLE0" * 2
OPAQUE_TOKEN = "madeUp0ForThisTest1Only2xyz"
HEX_TOKEN = "0123456789abcdef" * 2
SECRET_NAME_PATTERN = "(password|passwd|secret|token|api_?key)"
ASSIGNMENT_PATTERN = (
    rf"""(?ai){SECRET_NAME_PATTERN}["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
HIGH_CONFIDENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def reference_secret_spans(text):
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(HIGH_CONFIDENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [span for _, _, span in spans]


def test_low_confidence_matches_require_nearby_supporting_match_in_same_scope(spark):
    cases = {
        f"build {OPAQUE_TOKEN} at https://ci.example": [],
        "user=ann host=db.example": [],
        "pwd=abc1": [],
        f"{KEY_ID} {OPAQUE_TOKEN}": [
            ("access", KEY_ID, 21),
            ("opaque", OPAQUE_TOKEN, 21),
        ],
        f"{KEY_ID}{' ' * 200}{OPAQUE_TOKEN}": [
            ("access", KEY_ID, 220),
            ("opaque", OPAQUE_TOKEN, 220),
        ],
        f"{KEY_ID}{' ' * 201}{OPAQUE_TOKEN}": [("access", KEY_ID, None)],
        f"{KEY_ID}\n\n{OPAQUE_TOKEN}": [("access", KEY_ID, None)],
        "[a]\nuser=ann\n[b]\npwd=abc1": [],
        "user=ann;pwd=abc1;host=db:1": [
            ("account", "ann", 13),
            ("phrase", "abc1", 13),
            ("host", "db:1", 13),
        ],
        "db://ann:pw@db.example/x": [
            ("url_user", "ann", 9),
            ("url_password", "pw", 9),
            ("host", "db.example", 9),
        ],
        "login: bo password=abcdefg": [
            ("account", "bo", 19),
            ("assign", "abcdefg", 19),
        ],
    }
    docs_df = make_documents_df(
        spark, [(None, text) for text in cases] * 2
    ).withColumnRenamed("key", "secrets")
    rows = collect_records(find_secrets(docs_df))
    assert len(rows) == 2 * len(cases)
    for row in rows:
        actual = [
            (s["kind"], row["text"][s["start"] : s["end"]], s["linked_to"])
            for s in row["secrets"]
        ]
        assert actual == cases[row["text"]]


def reference_findings(text, max_distance):
    """Compute expected findings by comparing every secret match with every non-secret match."""
    candidates = [
        (match.start(1), match.end(1), rule)
        for rule in CREDENTIAL_PATTERNS
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(match[1]) >= rule.min_length
    ]
    links = {candidate: [] for candidate in candidates if not candidate[2].needs}
    candidates = [
        c
        for c in candidates
        if c in links or not any(a <= c[0] < c[1] <= b for a, b, _ in links)
    ]
    scope_breaks = [match.start() for match in re.finditer(SCOPE_BREAK, text)]
    for secret in (
        candidate for candidate in candidates if candidate[2].role == SECRET
    ):
        nearby_matches = {
            other: gap
            for other in candidates
            if other[2].role != SECRET
            and bisect(scope_breaks, other[0]) == bisect(scope_breaks, secret[0])
            and 0
            <= (gap := max(other[0] - secret[1], secret[0] - other[1]))
            <= max_distance
        }
        if not secret[2].needs or any(
            other[2].role in secret[2].needs for other in nearby_matches
        ):
            for other, gap in nearby_matches.items():
                for candidate in (secret, other):
                    links.setdefault(candidate, []).append((gap, secret[0]))
    return {
        (rule.kind, a, b, min(match_links, default=(0, None))[1])
        for (a, b, rule), match_links in links.items()
    }


def test_linking_matches_brute_force_reference(spark):
    fragments = [
        "user=ann",
        "pwd=abc1",
        "host=db:1",
        "db://bo:pw@db.example",
        "token=abcdefg",
        "\n\n",
    ]
    rng, fragments = random.Random(2), [
        *fragments,
        KEY_ID,
        OPAQUE_TOKEN,
        "and",
        "and so on",
        "and so on",
    ]
    equidistant_text = "pwd=abc1 user=ann  pwd=abc2"
    texts = [
        equidistant_text,
        *(" ".join(rng.choices(fragments, k=12)) for _ in range(200)),
    ]
    assert ("account", 14, 17, 4) in reference_findings(equidistant_text, 25)
    for row in collect_records(
        find_secrets(make_documents_df(spark, list(enumerate(texts))), reach=25)
    ):
        actual = {
            (s["kind"], s["start"], s["end"], s["linked_to"]) for s in row["secrets"]
        }
        assert actual == reference_findings(row["text"], 25)


def test_redaction_masks_only_detected_secrets(spark):
    padding = "😀 é" * 50_000
    cases = [
        *((text, text) for text in [*EDGE_CASE_TEXTS, "token=abc", OPAQUE_TOKEN]),
        (HEX_TOKEN, "*"),
        (f'a token = "{HEX_TOKEN}" b', 'a token = "*" b'),
        (f"secret=x{HEX_TOKEN}y{HEX_TOKEN}z.\n{HEX_TOKEN}{KEY_ID}!", "secret=*\n*!"),
        (
            f"{padding} user=ann pwd=abc1 {padding}{HEX_TOKEN}",
            f"{padding} user=* pwd=* {padding}*",
        ),
    ]
    docs_df = make_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    )
    redacted_df = redact_secrets(docs_df, mask="*")
    assert redacted_df.dtypes == docs_df.dtypes
    texts = {
        row["doc_id"]: row["text"]
        for row in collect_records(redacted_df)
        if has_extra_columns(row)
    }
    assert texts == {doc_id: masked for doc_id, (_, masked) in enumerate(cases)}


def test_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    assert find_secrets(empty_df).collect() == redact_secrets(empty_df).collect() == []
