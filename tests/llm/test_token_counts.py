"""Tests comparing token attribution with a token-by-token reference implementation."""

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F
from stockcast.llm.token_counts import (
    ATTRIBUTION_RULES,
    Vocabulary,
    count_tokens,
    join_fields,
    split_sections,
)
from tests.compare import collect_records
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, has_extra_columns

SECTIONED_TEXT_SCHEMA = "text string, sections array<struct<name string, start long, end long>>, n_tokens int"


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )


@pytest.fixture(scope="module")
def encoding(vocabulary):
    ranks = vocabulary.ranks
    return tiktoken.Encoding(
        "t", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )


def reference_token_spans(encoding, text):
    byte_to_char = [
        offset for offset, character in enumerate(text) for _ in character.encode()
    ]
    for token in encoding.decode_tokens_bytes(encoding.encode_ordinary(text)):
        yield byte_to_char[0], byte_to_char[len(token) - 1] + 1
        byte_to_char = byte_to_char[len(token) :]


def reference_section_share(rule, start, end, section):
    in_section = [offset in section for offset in range(start, end)]
    share_by_rule = {
        "first": in_section[0],
        "last": in_section[-1],
        "majority": in_section[(len(in_section) - 1) // 2],
    }
    return share_by_rule.get(rule, sum(in_section) / len(in_section))


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_section_token_attribution_matches_reference(spark, vocabulary, encoding, rule):
    rng = random.Random(2)
    fragments = ["information", " the", "😀", "漢é", "\n", "  ", "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=12)) for _ in range(80)),
    ] * 2
    boundaries_per_text = [
        [None, *sorted(rng.choices(range(-3, 70), k=4)), None] for _ in texts
    ]
    rows = [
        (
            text,
            [
                *(("part", a, b) for a, b in zip(boundaries, boundaries[1:])),
                ("nested", 2, 9),
            ],
            0,
        )
        for text, boundaries in zip(texts, boundaries_per_text, strict=True)
    ]
    counts_df = count_tokens(
        spark.createDataFrame(rows, SECTIONED_TEXT_SCHEMA),
        vocabulary,
        F.col("sections"),
        rule,
    )
    results = collect_records(counts_df)
    assert len(results) == len(rows)
    for row in results:
        spans = list(reference_token_spans(encoding, row["text"] or ""))
        boundaries = {
            section[field] for section in row["sections"] for field in ("start", "end")
        }
        assert row["n_tokens"] == len(spans)
        assert row["n_crossing"] == sum(
            any(a < boundary < b for boundary in boundaries) for a, b in spans
        )
        assert sum(
            section["tokens"] for section in row["sections"][:-1]
        ) == pytest.approx(len(spans))
        for section in row["sections"]:
            section_range = range(section["start"], section["end"])
            assert section["tokens"] == pytest.approx(
                sum(reference_section_share(rule, *s, section_range) for s in spans)
            )


def test_fields_are_encoded_together(spark, vocabulary):
    text, sections = join_fields(
        {"a": F.lit("Hello"), "b": F.lit("world"), "c": F.lit(None)}, " "
    )
    [row] = collect_records(
        count_tokens(spark.range(1).withColumn("text", text), vocabulary, sections)
    )
    assert [(s["name"], s["tokens"]) for s in row["sections"]] == [
        ("a", 1),
        ("b", 1),
        ("c", 0),
    ]
    assert (row["n_tokens"], row["n_crossing"]) == (3, 1)


def test_very_long_texts_and_missing_sections(spark, vocabulary):
    docs_df = make_documents_df(
        spark, [(1, " word" * 300_000), (None, " " * 1_100_000 + "x")]
    )
    rows = collect_records(count_tokens(docs_df, vocabulary, F.lit(None)))
    assert {row["doc_id"]: row["n_tokens"] for row in rows} == {
        1: 300_000,
        None: 1_100_000,
    }
    assert all(row["sections"] == [] and has_extra_columns(row) for row in rows)
    assert (
        count_tokens(
            make_documents_df(spark, []), vocabulary, split_sections(F.col("text"))
        ).collect()
        == []
    )
