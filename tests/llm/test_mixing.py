"""Tests that weighted fair queueing meets source targets throughout the stream and in total."""

import random
from collections import Counter

import pytest
from stockcast.llm.mixing import plan_mix
from tests.compare import collect_records
from tests.llm.samples import make_documents_df, has_extra_columns, reference_tokenize

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": 13,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def reference_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)}
    capped_targets = {}
    while True:
        rate = (1.5 * sum(source_sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        sources_over_cap = [
            source
            for source in weights
            if weights[source] * rate > 2 * source_sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | {
                source: weight * rate for source, weight in weights.items()
            }
        for source in sources_over_cap:
            capped_targets[source] = 2 * source_sizes[source]
            del weights[source]


def assert_valid_allocation(rows, docs):
    source_sizes = Counter()
    allocated_tokens = Counter()
    for _, text, _, source in docs:
        source_sizes[source] += len(reference_tokenize(text))
    targets = reference_targets(source_sizes)
    assert Counter((row["doc_id"], row["size"]) for row in rows) == Counter(
        (doc[0], len(reference_tokenize(doc[1]))) for doc in docs
    )
    for row in rows:
        assert row["source_size"] == source_sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert 0 <= row["taken"] <= 2 * row["size"]
        allocated_tokens[row["source"]] += row["taken"]
    partial_doc_counts = Counter(
        row["source"] for row in rows if row["taken"] % max(row["size"], 1)
    )
    assert set(partial_doc_counts.values()) <= {1}
    assert all(
        abs(allocated_tokens[source] - target) < 1 for source, target in targets.items()
    )
    assert allocated_tokens.total() <= 1.5 * source_sizes.total()


def test_stream_prefixes_match_source_weights(spark, spark_settings):
    spark_settings(MANY_PARTITIONS_CONF)
    docs_df = make_documents_df(
        spark, [(n, "one two", None, "abcd"[n % 4]) for n in range(400)]
    )
    weights_df = spark.createDataFrame(
        [("a", 2), ("a", 1), ("b", 1), ("c", 0)], "source string, weight int"
    )
    mix = plan_mix(docs_df, weights_df, budget=0.75, max_epochs=2)
    stream = collect_records(mix.stream().orderBy("position"))
    assert [row["position"] for row in stream if has_extra_columns(row)] == list(
        range(1, 301)
    )
    assert Counter(row["source"] for row in stream) == {"a": 200, "b": 100}
    for end in range(4, 264, 4):
        assert sum(row["source"] == "b" for row in stream[:end]) == end // 4
    first_epoch_ids, second_epoch_ids = (
        [r["doc_id"] for r in stream if r["source"] == "a" and r["epoch"] == e]
        for e in (0, 1)
    )
    assert (
        sorted(first_epoch_ids)
        == sorted(second_epoch_ids)
        != first_epoch_ids
        != second_epoch_ids
    )
