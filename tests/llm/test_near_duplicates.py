"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockcast.llm import frames, near_duplicates
from stockcast.llm.components import connected_components
from stockcast.llm.minhash import MinHash
from stockcast.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.compare import assert_same_rows, collect_records
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    has_extra_columns,
    reference_tokenize,
    generate_words,
)


def brute_force_near_duplicates(rows):
    shingle_sets = []
    for _, text in rows:
        words = reference_tokenize(text)
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}
        )
    groups = [{index} for index in range(len(rows))]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if j not in groups[i] and 0 < 3 * max(len(a), len(b)) <= 4 * min(
            len(a), len(b)
        ):
            overlap = len(a & b)
            if 100 * overlap >= 75 * (len(a) + len(b) - overlap):
                merged = groups[i] | groups[j]
                for member in merged:
                    groups[member] = merged
    result = []
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups, strict=True):
        component_id = min({rows[member][0] for member in group} - {None}, default=None)
        result.append(
            {
                "doc_id": doc_id,
                "n_shingles": len(shingles),
                "component_id": component_id,
                "kept": doc_id == component_id,
            }
        )
    return result


def apply_random_edits(words, rng, num_edits):
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(4)}"
    return words


def assign_doc_ids(texts):
    ids = random.Random(0).sample(range(-500, 10**6), len(texts))
    return [(doc_id, " ".join(words)) for doc_id, words in zip(ids, texts, strict=True)]


def test_edge_cases_transitive_matches_and_threshold_boundary(spark):
    base = generate_words(1, 44)
    long_words = generate_words(2, 150_000)
    chain = generate_words(3, 400)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS, 20),
        (3, "one"),
        (3, "another text"),
    ]
    rows += [(None, "one"), (None, "nobody's text"), (None, None), (2**62, "One")]
    rows += [
        (50, " ".join(base)),
        (51, " ".join(base[:34])),
        (52, " ".join(base[-33:])),
    ]
    rows += [(60, " ".join(long_words)), (61, "\n".join(["new", *long_words[9000:]]))]
    rows += [(62, " ".join(long_words[:100_000] + generate_words(4, 50_000)))]
    rows += [
        (900 - start, " ".join(chain[start : start + 100]))
        for start in range(0, 300, 10)
    ]
    expected = brute_force_near_duplicates(rows)
    component_ids = {row["doc_id"]: row["component_id"] for row in expected}
    assert [component_ids[doc_id] for doc_id in (51, 52, 61, 62, 900)] == [
        50,
        52,
        60,
        62,
        610,
    ]
    assert_same_rows(
        collect_records(near_duplicate_groups(make_documents_df(spark, rows))), expected
    )


@pytest.mark.parametrize(("crowd_size", "broadcast_bytes"), [(2, 1 << 20), (16, -1)])
def test_oversized_buckets_preserve_all_matches(
    spark, monkeypatch, crowd_size, broadcast_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(frames, "HEAVY_KEYS", 200)
    rng = random.Random(crowd_size)
    passage = generate_words(5, 60)
    original = generate_words(6, 120)
    texts = [
        apply_random_edits(original, rng, rng.randrange(7))[rng.randrange(12) :]
        for _ in range(250)
    ]
    texts += [apply_random_edits(original, rng, 2) + passage for _ in range(60)]
    texts += [
        passage + generate_words(100 + n, rng.choice([2, 9, 15, 18, 25, 80]))
        for n in range(200)
    ]
    rows = assign_doc_ids(texts)
    groups_df = near_duplicate_groups(
        make_documents_df(spark, rows), MinHash(crowd_size=crowd_size)
    )
    assert_same_rows(collect_records(groups_df), brute_force_near_duplicates(rows))


@pytest.fixture
def compared(monkeypatch):
    """Record the number of distinct candidate pairs passed to each ``_verify`` call."""
    counts = []
    original_verify = near_duplicates._verify

    def count_and_verify(candidates_df, *args):
        counts.append(candidates_df.distinct().count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_verify", count_and_verify)
    return counts


def test_templated_texts_are_grouped_without_enumerating_all_pairs(spark, compared):
    choices = np.random.default_rng(1).integers(2, size=(5000, 40))
    template = [generate_words(slot, 8) for slot in range(40)]
    rows = assign_doc_ids(
        [
            [
                word
                for n, segment in enumerate(template)
                for word in (*segment[:4], f"s{n}{row[n]}", *segment[4:])
            ]
            for row in choices
        ]
    )
    # Each differing slot reduces the overlap of two texts by five of their 356 shingles.
    overlap = 356 - 5 * (
        np.float32(choices) @ (1 - choices.T) + np.float32(1 - choices) @ choices.T
    )
    a, b = np.nonzero(100 * overlap >= 75 * (2 * 356 - overlap))
    component_ids = np.array([doc_id for doc_id, _ in rows])
    while (component_ids[a] != component_ids[b]).any():
        np.minimum.at(component_ids, a, component_ids[b])
    groups_df = near_duplicate_groups(make_documents_df(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert dict(groups_df.collect()) == dict(
        zip(dict(rows), component_ids.tolist(), strict=True)
    )
    assert (
        1 < len(set(component_ids)) < 4000 and sum(compared) < 0.1 * len(rows) ** 2 / 2
    )


def test_large_cluster_and_shared_passage_need_few_comparisons(spark, compared):
    rng = random.Random(7)
    original = generate_words(7, 150)
    passage = generate_words(8, 100)
    texts = [apply_random_edits(original, rng, n % 6) for n in range(2000)]
    texts += [passage + generate_words(1000 + n, 60) for n in range(2000)]
    retained_count = (
        near_duplicate_groups(make_documents_df(spark, assign_doc_ids(texts)))
        .filter("kept")
        .count()
    )
    assert 2000 < retained_count < 2400
    assert sum(compared) < 10 * len(texts)


def test_deduplication_keeps_one_complete_row_per_group(spark):
    text = " ".join(generate_words(9, 50))
    rows = [
        (4, text),
        (4, text),
        (7, text + " more"),
        (None, text),
        (8, None),
        (9, None),
        (5, "a"),
    ]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(
        row["doc_id"]
        for row in collect_records(deduplicated_df)
        if has_extra_columns(row)
    ) == [4, 5, 8, 9]


def test_empty_input(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_half_key_collision_rate_matches_theory(spark):
    minhash = MinHash()
    texts = [generate_words(n, 44) for n in range(1500)]
    pairs_df = spark.createDataFrame(
        [(" ".join(t), " ".join(t[:34])) for t in texts], "a string, b string"
    )
    collision_count = F.size(
        F.array_intersect(*(minhash.sketch(F.col(side))["halves"] for side in "ab"))
    )
    counts = [row[0] for row in pairs_df.select(collision_count).collect()]
    assert sum(counts) / len(counts) == pytest.approx(24 * 0.75**3, rel=0.03)
    assert min(counts) >= 2 and minhash.miss_probability(0.75) < 4e-5


def test_connected_components_across_multiple_tasks(spark):
    path = random.Random(3).sample(range(1000), 120)
    edges = [*zip(path, path[1:]), *((5000, leaf) for leaf in range(2000, 2100))]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task=60
    )
    expected = dict.fromkeys(set(path) - {min(path)}, min(path))
    expected |= dict.fromkeys([*range(2001, 2100), 5000], 2000)
    assert sorted(components_df.collect()) == sorted(expected.items())
