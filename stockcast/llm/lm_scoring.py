"""Score texts with an n-gram language model backed by a log-frequency Bloom filter.

A text is tokenised into its words, with A to Z lower-cased, followed by an end token. N-grams are
keyed by 64-bit hashes, of which the filter uses the most significant bytes. Only unigrams, whose
exact counts are also stored, are counted under their full hashes, which are always odd.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.llm import key_packs, shard_probes, token_streams, words
from stockcast.llm.bloom_counts import (
    BloomCounts,
    build_shard,
    expected_count,
    key_mask,
)
from stockcast.llm.frames import broadcast_model
from stockcast.llm.key_counts import count_keys
from stockcast.llm.token_streams import NO_NGRAM, START, TokenStream, tokenise
from stockcast.storage import materialize_table

MAX_BROADCAST_BYTES = 128 << 20
MAX_BROADCAST_WORDS = 2_000_000

_SHARD_SCHEMA = "shard long, bits binary, tokens array<struct<key: long, count: long>>"
_SCORES_SCHEMA = "score double, n_tokens long, gain double, others array<struct<key: long, uses: long>>"
# Most words are rarer than this, and joining their few occurrences is cheaper than broadcasting them.
_MIN_COMMON_COUNT = 4


@dataclass(frozen=True)
class Smoothing:
    """Additive smoothing and interpolation parameters.

    ``added`` is the pseudocount added to every token's count. Each longer context seen in training
    is then interpolated with weight ``context_weight``, and shorter ones get the remaining weight.
    """

    added: float = 0.1
    context_weight: float = 0.3


@dataclass(frozen=True)
class NgramModel:
    """The materialized Bloom filter (``shard, bits``) and exact unigram counts (``key, count``)."""

    order: int
    key_mask: np.uint64
    shard_count: int
    shards: DataFrame
    vocabulary: DataFrame
    tokens: int
    distinct_tokens: int


@dataclass(frozen=True)
class _CommonWords:
    """Sorted keys and their counts, with a trailing zero-count sentinel for lookups past the last key."""

    keys: np.ndarray
    counts: np.ndarray

    def counts_of(self, keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.keys[:-1], keys)
        return self.counts[indices] * (self.keys[indices] == keys)


@dataclass(frozen=True)
class _Scorer:
    """Scores texts inside a task, whether the Bloom filter is broadcast or sharded."""

    order: int
    key_mask: np.uint64
    smoothing: Smoothing
    total: float
    common_words: Callable[[], _CommonWords]

    def probes(self, stream: TokenStream) -> np.ndarray:
        """Return the keys to look up for ``scores``: distinct tokens, then higher-order n-grams."""
        return np.append(stream.keys, stream.longer_ngrams(self.order)) & self.key_mask

    def scores(self, stream: TokenStream, levels: np.ndarray) -> pa.Array:
        """Return ``score, n_tokens, gain, others`` for each text.

        ``gain`` is the log10 probability that common words gain over unknown ones, and ``others``
        holds the occurrence counts of the remaining tokens.
        """
        counts = self.common_words().counts_of(stream.keys.view(np.int64))
        gains = np.log10(1 + counts / self.smoothing.added)
        return words.as_structs(
            score=np.add.reduceat(
                self._log_probabilities(stream, levels), stream.bounds[:-1]
            ),
            n_tokens=np.diff(stream.bounds) - 1,
            gain=np.add.reduceat(gains[stream.codes], stream.bounds[:-1]),
            others=stream.uses((counts == 0) & (stream.keys != START)),
        )

    def _log_probabilities(self, stream: TokenStream, levels: np.ndarray) -> np.ndarray:
        starts = stream.bounds[:-1]
        level = levels[stream.codes]
        probability = (expected_count(level) + self.smoothing.added) / self.total
        for ngram_level in levels[len(stream.keys) :].reshape(
            self.order - 1, len(level)
        ):
            context = np.roll(level, 1)
            context[starts] = 0
            # An n-gram cannot be more frequent than its parts. This cap removes most false positives.
            level = np.minimum(ngram_level, np.minimum(context, level))
            frequency = expected_count(level) / expected_count(np.maximum(context, 1))
            probability += (
                (context > 0)
                * self.smoothing.context_weight
                * (frequency - probability)
            )
        probability[starts] = 1
        return np.log10(np.minimum(probability, 1))


def fit_ngram_model(
    docs: DataFrame, order: int = 2, shard_bytes: int = 16 << 20
) -> NgramModel:
    """Count every n-gram of up to ``order`` tokens, without truncating texts or pruning n-grams.

    Tasks pre-aggregate their counts and shuffle them as packed arrays, so a frequent word costs one
    entry per chunk of text. There is one shard per ``shard_bytes`` of text per order, which bounds
    task memory. Null texts are treated as empty, and duplicate rows are all counted.
    """
    texts = docs.select("text")
    text_bytes = (
        texts.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0]
        or 1
    )
    shard_count = math.ceil(order * text_bytes / shard_bytes)
    # A word and its trailing space take at least two bytes.
    mask = key_mask(order * text_bytes // 2)

    def extract_ngram_keys(chunk: pa.Array) -> np.ndarray:
        stream = tokenise(chunk)
        ngram_keys = stream.longer_ngrams(order)
        return np.append(
            stream.keys[stream.codes], ngram_keys[ngram_keys != NO_NGRAM] & mask
        )

    build_table = partial(_build_shard_table, mask)
    model_df = materialize_table(
        count_keys(texts, extract_ngram_keys, shard_count, build_table, _SHARD_SCHEMA)
    )
    shards = model_df.drop("tokens")
    vocabulary = model_df.select(F.inline("tokens"))
    token_count, vocab_size = vocabulary.agg(F.sum("count"), F.count("*")).first()
    return NgramModel(
        order, mask, shard_count, shards, vocabulary, token_count or 0, vocab_size
    )


def score_documents(
    docs: DataFrame,
    model: NgramModel,
    smoothing: Smoothing = Smoothing(),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, base_score, score`` for the full text of every row.

    ``score`` is the log10 probability under the Bloom filter's counts. ``base_score`` is a baseline
    computed from exact unigram counts, and ``n_known`` is the number of in-vocabulary tokens.

    A filter of up to ``max_broadcast_bytes`` is broadcast. A larger one stays sharded and the
    n-grams are shuffled to it, with the same result. Likewise, only the most frequent words are
    broadcast and the rest are joined. Either way, raw text is tokenised once and never shuffled.

    A null or empty text is scored as just the end token. A model fitted on empty input scores every
    text 0. Duplicate rows and null ids are preserved, other columns are ignored, and empty input
    returns an empty result.
    """
    total = model.tokens + smoothing.added * (model.distinct_tokens + 1)
    filter_bytes = model.shards.agg(F.sum(F.length("bits"))).first()[0] or 0
    common_words = broadcast_model(
        docs.sparkSession, _collect_common_words(model, max_broadcast_words)
    )
    scorer = _Scorer(model.order, model.key_mask, smoothing, total, common_words)
    score_fn = (
        _score_by_broadcast
        if filter_bytes <= max_broadcast_bytes
        else _score_by_shuffle
    )
    scored = materialize_table(
        score_fn(docs.select("doc_id", "text"), model, scorer).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    rare_token_stats = (
        scored.select("row", F.inline("others"))
        .join(model.vocabulary, "key", "left")
        .groupBy("row")
        .agg(
            F.sum(F.when(F.isnull("count"), F.col("uses"))).alias("n_unknown"),
            F.sum(F.col("uses") * F.log10(1 + F.col("count") / smoothing.added)).alias(
                "rare_gain"
            ),
        )
    )
    all_unknown_score = F.col("n_tokens") * math.log10(smoothing.added / total)
    return (
        scored.join(rare_token_stats, "row", "left")
        .fillna(0, ["n_unknown", "rare_gain"])
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_tokens") - F.col("n_unknown")).alias("n_known"),
            (all_unknown_score + F.col("gain") + F.col("rare_gain")).alias(
                "base_score"
            ),
            "score",
        )
    )


def _build_shard_table(
    mask: np.uint64, shard: int, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    is_token = (keys & np.uint64(1)).astype(bool) & (keys != START)
    tokens = words.as_structs(key=keys[is_token].view(np.int64), count=counts[is_token])
    return pa.table(
        {
            "shard": [shard],
            "bits": [build_shard(keys & mask, counts).tobytes()],
            "tokens": words.as_lists(np.array([0, len(tokens)]), tokens),
        }
    )


def _score_by_broadcast(
    rows: DataFrame, model: NgramModel, scorer: _Scorer
) -> DataFrame:
    shard_sizes = np.zeros(model.shard_count, np.int64)
    for shard, byte_count in model.shards.select("shard", F.length("bits")).collect():
        shard_sizes[shard] = byte_count // 8
    offsets = words.lengths_to_offsets(shard_sizes)
    bits = np.empty(offsets[-1], np.uint64)
    for shard, packed_bits in model.shards.toLocalIterator(prefetchPartitions=True):
        bits[offsets[shard] : offsets[shard + 1]] = np.frombuffer(
            packed_bits, np.uint64
        )
    fetch_filter = broadcast_model(rows.sparkSession, BloomCounts(bits, offsets))

    def score_texts(texts: pa.Array) -> pa.Array:
        stream = tokenise(texts)
        probes = pa.array(scorer.probes(stream)).dictionary_encode()
        levels = fetch_filter().levels(probes.dictionary.to_numpy())
        return scorer.scores(stream, levels[probes.indices.to_numpy()])

    scores = words.text_udf(score_texts, _SCORES_SCHEMA)("text")
    return rows.withColumn("scores", scores).select("doc_id", "scores.*")


def _score_by_shuffle(rows: DataFrame, model: NgramModel, scorer: _Scorer) -> DataFrame:
    """Split rows into blocks, query the shards once per block, and score it from the responses.

    A block is keyed by the id of its first row, which holds its requests and packed tokens.
    """
    shard_count = model.shard_count
    spans = key_packs.shard_spans_per_round(shard_count)

    def build_block_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in words.chunk_slices(batch["text"], key_packs.CHUNK_BYTES):
                block = batch[chunk_slice]
                stream = tokenise(block["text"])
                requests = shard_probes.build_requests(
                    scorer.probes(stream), shard_count, spans[0]
                )
                yield (
                    block.drop_columns("text")
                    .append_column("asker", pa.repeat(block["row"][0], len(block)))
                    .append_column(
                        "tokens",
                        _pack_into_first_row(token_streams.pack(stream), block),
                    )
                    .append_column(
                        "questions",
                        _pack_into_first_row(requests.to_struct_array(), block),
                    )
                )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        stream = token_streams.unpack(block["tokens"].combine_chunks().flatten())
        scores = scorer.scores(
            stream, shard_probes.levels_from_responses(scorer.probes(stream), responses)
        )
        doc_ids = block.select(["row", "doc_id"]).sort_by("row")["doc_id"]
        return pa.Table.from_struct_array(scores).add_column(0, "doc_id", doc_ids)

    doc_id_field = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}"
    payload_fields = (
        f"tokens array<binary>, questions array<struct<{shard_probes.REQUEST_SCHEMA}>>"
    )
    blocks = materialize_table(
        rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
            build_block_requests,
            f"{doc_id_field}, row long, asker long, {payload_fields}",
        )
    )
    shard_requests = blocks.select("asker", F.inline("questions"))
    shard_responses = shard_probes.serve_requests(
        shard_requests, model.shards, shard_count, spans
    )
    return (
        blocks.drop("questions")
        .groupBy("asker")
        .cogroup(shard_responses.groupBy("asker"))
        .applyInArrow(score_block, f"{doc_id_field}, {_SCORES_SCHEMA}")
    )


def _pack_into_first_row(values: pa.Array, block: pa.RecordBatch) -> pa.Array:
    """Build a list column with all values in the block's first row and empty lists in the rest."""
    return words.as_lists(np.append(0, np.full(len(block), len(values))), values)


def _collect_common_words(model: NgramModel, max_words: int) -> _CommonWords:
    """Collect up to ``max_words`` of the most frequent tokens, using a power-of-two count threshold."""
    level = F.floor(F.log2("count")).alias("level")
    histogram = model.vocabulary.groupBy(level).agg(F.count("*")).collect()
    min_level = math.inf
    remaining_capacity = max_words
    for bucket_level, bucket_size in sorted(histogram, reverse=True):
        remaining_capacity -= bucket_size
        if remaining_capacity >= 0 and 2**bucket_level >= _MIN_COMMON_COUNT:
            min_level = bucket_level
    common_words = model.vocabulary.filter(level >= min_level).toArrow().sort_by("key")
    return _CommonWords(
        *(np.append(common_words[name].to_numpy(), 0) for name in ("key", "count"))
    )
