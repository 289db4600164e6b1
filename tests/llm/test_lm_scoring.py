"""Tests comparing the Bloom filter language model with an exact-count reference model."""

import math
import zlib
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from stockcast.llm import key_packs, shard_probes, token_streams
from stockcast.llm.bloom_counts import BloomCounts, build_shard, key_mask, shard_of
from stockcast.llm.lm_scoring import fit_ngram_model, score_documents
from tests.compare import assert_same_rows, collect_records
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_tokenize,
    generate_words,
)


class ReferenceLanguageModel:
    def __init__(self, texts, order):
        self.order, self.counts = order, Counter()
        for text in texts:
            tokens = ("<START>", *reference_tokenize(text), "<END>")
            self.counts.update(
                tokens[i : i + n]
                for n in range(1, order + 1)
                for i in range(len(tokens) - n + 1)
            )
        unigram_counts = [
            n
            for ngram, n in self.counts.items()
            if len(ngram) == 1 and ngram != ("<START>",)
        ]
        self.tokens = sum(unigram_counts)
        self.total = sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)

    def quantised(self, ngram):
        lower_bound = 2 ** self.counts[ngram].bit_length() / 2
        return math.sqrt(lower_bound * (2 * lower_bound - 1))

    def check(self, row, text):
        tokens = ("<START>", *reference_tokenize(text), "<END>")
        counts = [self.counts[(token,)] for token in tokens[1:]]
        assert (row["n_tokens"], row["n_known"]) == (
            len(counts),
            np.count_nonzero(counts),
        )
        base_score = math.fsum(
            math.log10((count + 0.1) / self.total) for count in counts
        )
        assert row["base_score"] == pytest.approx(base_score, rel=1e-10)
        score = 0.0
        for end in range(2, len(tokens) + 1):
            prob = (self.quantised(tokens[end - 1 : end]) + 0.1) / self.total
            for start in range(end - 2, max(end - self.order, 0) - 1, -1):
                if context_count := self.quantised(tokens[start : end - 1]):
                    prob = (
                        0.7 * prob
                        + 0.3 * self.quantised(tokens[start:end]) / context_count
                    )
            score += math.log10(prob)
        assert row["score"] == pytest.approx(score, rel=0.03, abs=5)
        return row["score"] - score


def test_bloom_levels_never_underestimate_and_rarely_overestimate():
    rng = np.random.default_rng(1)
    keys, absent_keys = rng.integers(2**64, size=(2, 50_000), dtype=np.uint64)
    counts = rng.zipf(1.8, len(keys))
    bits = build_shard(keys, counts)
    bloom = BloomCounts(bits, np.array([0, len(bits)]))
    level_errors = bloom.levels(keys) - [int(count).bit_length() for count in counts]
    assert level_errors.min() == 0 and np.mean(level_errors > 0) < 0.015
    assert np.mean(level_errors[counts >= 8] > 0) < 0.001
    assert np.mean(bloom.levels(absent_keys) > 0) < 0.015


@pytest.mark.parametrize("keys", [[], [0], [2**64 - 1, 0, 7, 7, 2**63]])
def test_key_packing_round_trips_in_any_order(keys):
    packed = key_packs.pack_keys(np.array(keys, np.uint64))
    assert key_packs.unpack_keys(pa.chunked_array([[packed]]))[0].tolist() == keys


def test_truncated_keys_preserve_shards_rarely_collide_and_compress_well():
    keys = np.sort(
        np.random.default_rng(2).integers(2**64, size=500_000, dtype=np.uint64)
    )
    truncated_keys = keys & key_mask(len(keys))
    assert np.array_equal(
        shard_of(truncated_keys, 12_345_678), shard_of(keys, 12_345_678)
    )
    assert np.mean(np.diff(truncated_keys) == 0) < 0.001
    assert len(key_packs.pack_keys(truncated_keys)) < 2.5 * len(keys)


def test_token_stream_packing_round_trips():
    texts = [*EDGE_CASE_TEXTS, " ".join(generate_words(3, 5000, vocabulary=700))]
    stream = token_streams.tokenise(pa.array(texts))
    restored = token_streams.unpack(token_streams.pack(stream))
    assert np.diff(restored.bounds).tolist() == [
        len(reference_tokenize(text)) + 2 for text in texts
    ]
    assert np.array_equal(restored.keys[restored.codes], stream.keys[stream.codes])


def test_trigram_scores_on_edge_cases_with_and_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(shard_probes, "BYTES_PER_LANE", 8000)
    known_words = generate_words(1, 300, vocabulary=80)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *[" ".join(known_words)] * 3,
        " ".join(generate_words(2, 60_000, vocabulary=400)),
    ]
    texts = dict(
        enumerate([*train_texts, "never seen before", " ".join(known_words[::-1])])
    )
    model = fit_ngram_model(
        make_documents_df(spark, [(None, t) for t in train_texts]),
        3,
        shard_bytes=150_000,
    )
    docs_df = make_documents_df(spark, [*texts.items(), (None, None), (None, None)])
    rows = collect_records(score_documents(docs_df, model))

    assert model.shard_count > 3 and len(rows) == len(texts) + 2
    reference_model = ReferenceLanguageModel(train_texts, 3)
    for row in rows:
        reference_model.check(row, texts.get(row["doc_id"]))
    scores = {texts.get(row["doc_id"]): row["score"] for row in rows}
    assert scores[" ".join(known_words)] > scores[" ".join(known_words[::-1])] / 2
    sharded_df = score_documents(
        docs_df, model, max_broadcast_bytes=0, max_broadcast_words=100
    )
    assert_same_rows(collect_records(sharded_df), rows)


@pytest.mark.parametrize("order", [1, 4])
def test_scores_are_independent_of_batching(spark, monkeypatch, order):
    texts = [
        None,
        "a",
        *(" ".join(generate_words(n % 7, 3 * n, vocabulary=12)) for n in range(30)),
    ]
    docs_df = make_documents_df(spark, list(enumerate(texts))).coalesce(1)
    model = fit_ngram_model(docs_df, order)
    baseline_rows = collect_records(score_documents(docs_df, model))
    reference_model = ReferenceLanguageModel(texts, order)
    for row in baseline_rows:
        reference_model.check(row, texts[row["doc_id"]])
    monkeypatch.setattr(key_packs, "CHUNK_BYTES", 300)
    assert_same_rows(
        collect_records(score_documents(docs_df, model, max_broadcast_bytes=0)),
        baseline_rows,
    )


def test_multistage_shuffle_produces_same_filter_and_scores(spark, monkeypatch):
    docs_df = make_documents_df(
        spark,
        [(n, " ".join(generate_words(n % 40, 300, vocabulary=90))) for n in range(60)],
    )
    baseline_model = fit_ngram_model(docs_df, shard_bytes=12_000)
    monkeypatch.setattr(key_packs, "FAN_OUT", 3)
    multistage_model = fit_ngram_model(docs_df, shard_bytes=12_000)
    assert baseline_model.shard_count > 9
    assert_same_rows(
        collect_records(multistage_model.shards), collect_records(baseline_model.shards)
    )
    assert_same_rows(
        collect_records(multistage_model.vocabulary),
        collect_records(baseline_model.vocabulary),
    )
    multistage_df = score_documents(docs_df, multistage_model, max_broadcast_bytes=0)
    assert_same_rows(
        collect_records(multistage_df),
        collect_records(score_documents(docs_df, baseline_model)),
    )


@pytest.mark.parametrize(
    "max_broadcast_bytes", [1 << 20, -1], ids=["broadcast", "sharded"]
)
def test_empty_input(spark, max_broadcast_bytes):
    empty_df = make_documents_df(spark, [])
    model = fit_ngram_model(empty_df)
    score = partial(
        score_documents, model=model, max_broadcast_bytes=max_broadcast_bytes
    )
    assert score(empty_df).collect() == []
    assert score(make_documents_df(spark, [(1, "a b")])).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]
