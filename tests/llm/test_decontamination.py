"""Tests for greedy string tiling and benchmark contamination detection."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockcast.llm import decontamination, frames
from stockcast.llm.decontamination import (
    MAX_BROADCAST_BYTES,
    drop_contaminated,
    find_leaks,
)
from stockcast.llm.tiling import greedy_tiles
from tests.compare import index_by_key, collect_records
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    has_extra_columns,
    generate_words,
)

BOTH_JOIN_STRATEGIES = pytest.mark.parametrize(
    "limit", [MAX_BROADCAST_BYTES, -1], ids=["broadcast", "shuffle"]
)
BENCHMARK_WORDS = generate_words(1, 40)


def reference_greedy_tiling(pattern, text, min_match):
    pattern = list(pattern)
    text = list(text)
    tiles = []
    while True:
        longest_match = (0, 0, 0)
        for p in range(len(pattern)):
            for t in range(len(text)):
                length = 0
                for a, b in zip(pattern[p:], text[t:]):
                    if a is None or a != b:
                        break
                    length += 1
                longest_match = max(
                    longest_match, (p, t, length), key=lambda tile: tile[2]
                )
        p, t, length = longest_match
        if length < min_match:
            return tiles
        pattern[p : p + length] = text[t : t + length] = [None] * length
        tiles.append(longest_match)


def make_benchmark_df(spark, *rows):
    return spark.createDataFrame(
        [(*row, 0) for row in rows], "item_id long, text string, seed int"
    )


@settings(max_examples=300, deadline=None)
@given(*[st.lists(st.integers(0, 2), max_size=45)] * 2, st.integers(1, 5))
def test_greedy_tiles_match_brute_force_reference(pattern, text, min_match):
    assert greedy_tiles(pattern, text, min_match) == reference_greedy_tiling(
        pattern, text, min_match
    )


@BOTH_JOIN_STRATEGIES
def test_find_leaks_handles_reordering_partial_matches_and_edge_cases(spark, limit):
    filler = generate_words(2, 30)
    words_by_doc = {
        10: filler + BENCHMARK_WORDS,
        11: BENCHMARK_WORDS[30:]
        + filler
        + BENCHMARK_WORDS[10:30]
        + ["and"]
        + BENCHMARK_WORDS[:10],
        12: [f"({word.upper()}), --" for word in BENCHMARK_WORDS],
        13: BENCHMARK_WORDS[:20],
        14: BENCHMARK_WORDS[:19] * 3,
        15: [
            word
            for start in range(0, 39, 3)
            for word in [*BENCHMARK_WORDS[start : start + 3], "gap"]
        ],
        16: generate_words(3, 300_000) + BENCHMARK_WORDS,
        17: ["la"] * 20_000,
        None: BENCHMARK_WORDS,
    }
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((doc_id, " ".join(words)) for doc_id, words in words_by_doc.items()),
    ]
    item_text = " ".join(BENCHMARK_WORDS)
    benchmark_df = make_benchmark_df(
        spark,
        (2, item_text),
        (2, item_text),
        (1, item_text),
        (3, None),
        (4, "one"),
        (None, "la " * 6),
    )
    docs_df = make_documents_df(spark, rows).withColumnRenamed("key", "leaks")
    results_by_doc = index_by_key(
        collect_records(find_leaks(docs_df, benchmark_df, max_broadcast_bytes=limit)),
        "doc_id",
    )

    assert len(results_by_doc) == len(rows)
    summary = {
        k: [(x["item_id"], x["coverage"]) for x in row["leaks"]]
        for k, row in results_by_doc.items()
    }
    assert {doc_id: leaks for doc_id, leaks in summary.items() if leaks} == {
        **dict.fromkeys([10, 11, 12, 16, None], [(1, 1.0), (2, 1.0)]),
        13: [(1, 0.5), (2, 0.5)],
        17: [(None, 1.0)],
        **dict.fromkeys([3, 4], [(4, 1.0)]),
    }
    tiles = {
        k: [tuple(t.values()) for t in results_by_doc[k]["leaks"][0]["tiles"]]
        for k in (11, 16)
    }
    assert tiles == {
        11: [(0, 61, 10), (10, 40, 20), (30, 0, 10)],
        16: [(0, 300_000, 40)],
    }


@BOTH_JOIN_STRATEGIES
def test_drop_contaminated_preserves_clean_rows(spark, limit):
    item_text = " ".join(BENCHMARK_WORDS)
    docs_df = make_documents_df(
        spark, [(1, item_text), (1, item_text), (1, "clean"), (2, None), (2, None)]
    )

    def collect_clean_rows(df, *items):
        return collect_records(
            drop_contaminated(
                df, make_benchmark_df(spark, *items), max_broadcast_bytes=limit
            )
        )

    assert sorted(
        row["doc_id"]
        for row in collect_clean_rows(docs_df, (1, item_text))
        if has_extra_columns(row)
    ) == [1, 2, 2]
    assert len(collect_clean_rows(docs_df)) == 5
    assert collect_clean_rows(make_documents_df(spark, []), (1, item_text)) == []


@BOTH_JOIN_STRATEGIES
def test_find_leaks_matches_all_pairs_tiling(spark, monkeypatch, limit):
    monkeypatch.setattr(frames, "ROWS_PER_LANE", 5)
    rng = random.Random(4)
    phrases = [" ".join(generate_words(n, 1 + n % 6, 9)) for n in range(14)]
    items = [" ".join(rng.choices(phrases, k=1 + n % 6)) for n in range(30)]
    texts = [" ".join(rng.choices(phrases, k=n % 9)) for n in range(40)]
    items += [
        "小明有三个苹果，又买了五个，一共有几个？",
        "return max(a, b, c, d) - min(a, b)",
        "Name a prime.",
    ]
    texts += [
        "题目：小明有三个苹果,又买了五个,一共有几个?答",
        "return max(a,b,c,d)-min(a,b)",
        "name a PRIME",
    ]

    def reference_leaks(text):
        for item_id, item_text in enumerate(items):
            pattern, tokens = (
                re.findall(r"[a-z0-9]+|\w", raw_text.lower())
                for raw_text in (item_text, text)
            )
            tiles = sorted(
                reference_greedy_tiling(pattern, tokens, min(4, len(pattern)))
            )
            if sum(tile[2] for tile in tiles) >= max(
                len(pattern) / 2, min(len(pattern), 10)
            ):
                yield item_id, tiles

    docs_df = make_documents_df(spark, list(enumerate(texts)))
    benchmark_df = make_benchmark_df(spark, *enumerate(items))
    for row in collect_records(
        find_leaks(docs_df, benchmark_df, max_broadcast_bytes=limit)
    ):
        actual = {
            x["item_id"]: [tuple(tile.values()) for tile in x["tiles"]]
            for x in row["leaks"]
        }
        assert actual == dict(reference_leaks(row["text"]))
        assert row["doc_id"] < 40 or list(actual) == [row["doc_id"] - 10]


def test_common_question_prefix_produces_no_candidate_pairs():
    prefix = "Which of the following is the most likely"
    items = [f"{prefix} {' '.join(generate_words(n, 9))}" for n in range(10_000)]
    table = pa.table({"item_id": range(len(items)), "text": items})
    index = decontamination._SeedIndex.of(table, decontamination.TilingConfig())

    def count_hits(text):
        tokens = decontamination._tokenize(pa.array([text]))
        return len(index.hits(decontamination._doc_seeds(*tokens, index.widths)[0]))

    assert count_hits(f"Guess {prefix} winner of the match") == 0 < count_hits(items[5])
