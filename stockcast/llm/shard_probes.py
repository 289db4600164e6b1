"""Lookups in a Bloom filter that is too large to broadcast, by shuffling keys to its shards.

A requester (the ``asker`` column), such as a block of texts, sends its distinct keys in sorted,
packed batches, so a frequent n-gram costs one key per requester. Responses contain only the levels,
in request order.

With multi-hop routing, a relay merges the requests it receives and forwards its own. For each
original request it keeps only the indices of its keys in the merged array, which it uses to route
the responses back.
"""

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.llm import key_packs
from stockcast.llm.bloom_counts import BloomCounts
from stockcast.llm.words import lengths_to_offsets
from stockcast.storage import materialize_table

REQUEST_SCHEMA = "shard long, keys binary"
BYTES_PER_LANE = 4 << 20

_RESPONSE_SCHEMA = "asker long, shard long, levels binary"


def build_requests(keys: np.ndarray, shard_count: int, span: int) -> pa.RecordBatch:
    """Build one request for each range of ``span`` shards that holds any of ``keys``."""
    keys = _distinct(keys)
    partitions = key_packs.partition_keys(keys, shard_count, span)
    packed_keys = [
        key_packs.pack_keys(keys[partition]) for partition in partitions.values()
    ]
    return pa.record_batch({"shard": list(partitions), "keys": packed_keys})


def serve_requests(
    questions: DataFrame, shards: DataFrame, shard_count: int, spans: Sequence[int]
) -> DataFrame:
    """Respond to each materialized ``asker, shard, keys`` request built with ``spans[0]``.

    Far more text may be scored than was counted, so each destination's requests are salted across
    enough buckets (the ``lane`` column) to give each bucket about ``BYTES_PER_LANE``.
    """
    request_bytes = questions.agg(F.sum(F.length("keys"))).first()[0] or 0
    bucket_count = request_bytes * spans[0] // (shard_count * BYTES_PER_LANE) + 1
    first_bucket = F.col("shard") * bucket_count
    bucket = first_bucket + F.pmod(F.xxhash64("asker"), F.lit(bucket_count))
    salted_requests = questions.withColumn("lane", bucket).groupBy("lane")
    if len(spans) == 1:
        all_buckets = F.explode(
            F.sequence(first_bucket, first_bucket + bucket_count - 1)
        )
        shard_replicas = shards.withColumn("lane", all_buckets).groupBy("lane")
        return materialize_table(
            salted_requests.cogroup(shard_replicas).applyInArrow(
                _probe_shard, _RESPONSE_SCHEMA
            )
        )

    def relay_requests(requests: pa.Table) -> pa.Table:
        """Return a bucket's merged requests (null ``lane``) and the pending originals (with it)."""
        request_keys = key_packs.unpack_keys(requests["keys"])
        merged_keys = _distinct(np.concatenate(request_keys))
        outgoing = pa.table(build_requests(merged_keys, shard_count, spans[1]))
        outgoing = outgoing.add_column(
            0, "asker", pa.repeat(requests["lane"][0], len(outgoing))
        )
        packed_indices = [
            key_packs.pack_keys(merged_keys.searchsorted(k).view(np.uint64))
            for k in request_keys
        ]
        pending = requests.drop_columns("keys").append_column(
            "keys", pa.array(packed_indices)
        )
        return pa.concat_tables([outgoing, pending], promote_options="default")

    relayed = materialize_table(
        salted_requests.applyInArrow(
            relay_requests, f"asker long, {REQUEST_SCHEMA}, lane long"
        )
    )
    next_hop_requests = relayed.filter(F.isnull("lane")).drop("lane")
    responses = serve_requests(
        next_hop_requests, shards, shard_count, spans[1:]
    ).groupBy("asker")
    pending = relayed.filter(F.isnotnull("lane")).groupBy("lane")
    return materialize_table(
        pending.cogroup(responses).applyInArrow(_relay_responses, _RESPONSE_SCHEMA)
    )


def levels_from_responses(keys: np.ndarray, answers: pa.Table) -> np.ndarray:
    """Return the level of each key passed to ``build_requests``, from all responses to them."""
    return _unpack_in_key_order(answers)[np.unique(keys, return_inverse=True)[1]]


def _unpack_in_key_order(answers: pa.Table) -> np.ndarray:
    packed_levels = answers.sort_by("shard")["levels"].to_pylist()
    return np.concatenate(
        [key_packs.unpack(packed, np.int8) for packed in packed_levels]
    )


def _distinct(keys: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort(keys, axis=None)
    return sorted_keys[np.append(True, sorted_keys[1:] != sorted_keys[:-1])]


def _probe_shard(questions: pa.Table, shard: pa.Table) -> pa.Table:
    bits = np.frombuffer(b"".join(shard["bits"].to_pylist()), np.uint64)
    return _build_responses(
        questions, BloomCounts(bits, np.array([0, len(bits)])).levels
    )


def _relay_responses(waiting: pa.Table, answers: pa.Table) -> pa.Table:
    return _build_responses(
        waiting, lambda indices: _unpack_in_key_order(answers)[indices]
    )


def _build_responses(
    questions: pa.Table, lookup_levels: Callable[[np.ndarray], np.ndarray]
) -> pa.Table:
    """Look up the keys of all requests and pack the levels per request. The input may be empty."""
    request_keys = key_packs.unpack_keys(questions["keys"])
    levels = lookup_levels(np.concatenate([np.zeros(0, np.uint64), *request_keys]))
    offsets = lengths_to_offsets(
        np.array([len(keys) for keys in request_keys], np.int64)
    )
    packed_levels = [
        key_packs.pack(levels[start:end]) for start, end in pairwise(offsets)
    ]
    responses = questions.select(["asker", "shard"])
    return responses.append_column("levels", pa.array(packed_levels, pa.binary()))
