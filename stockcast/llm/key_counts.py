"""Count 64-bit keys across a corpus, shuffling the partial counts as packed arrays."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.llm import key_packs, words

_SHARDS_PER_TASK = 32
_PACK_SCHEMA = "shard long, keys binary, counts binary"


def count_keys(
    texts_df: DataFrame,
    extract_keys: Callable[[pa.Array], np.ndarray],
    num_shards: int,
    finalize_shard: Callable[[int, np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``finalize_shard`` with each shard's ID, distinct keys and counts, and return its rows.

    ``extract_keys`` returns the keys in a chunk of the ``text`` column; there must be at least one.
    """
    spans = key_packs.shard_spans_per_round(num_shards)
    parallelism = texts_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(num_shards, 16 * parallelism), num_shards // _SHARDS_PER_TASK
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in words.chunk_slices(batch["text"], key_packs.CHUNK_BYTES):
                keys_and_counts = np.unique(
                    extract_keys(batch["text"][chunk_slice]), return_counts=True
                )
                yield from _pack_counts(
                    *keys_and_counts, num_shards, spans[0]
                ).to_batches()

    def reshard(packed_df: DataFrame, num_salts: int, span: int) -> DataFrame:
        def merge_and_repack(packed_table: pa.Table) -> pa.Table:
            return _pack_counts(*_merge_counts(packed_table), num_shards, span)

        salt = F.pmod(F.xxhash64("keys", F.spark_partition_id()), F.lit(num_salts))
        salted_df = packed_df.withColumn("lane", salt).repartition(
            num_partitions, "shard", "lane"
        )
        return salted_df.groupBy("shard", "lane").applyInArrow(
            merge_and_repack, _PACK_SCHEMA
        )

    def aggregate_shard(packed_table: pa.Table) -> pa.Table:
        return finalize_shard(
            packed_table["shard"][0].as_py(), *_merge_counts(packed_table)
        )

    packed_df = texts_df.mapInArrow(count_partition, _PACK_SCHEMA)
    for prev_span, span in pairwise(spans):
        packed_df = reshard(packed_df, prev_span, span)
    return (
        packed_df.repartition(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(aggregate_shard, schema)
    )


def _pack_counts(
    keys: np.ndarray, counts: np.ndarray, num_shards: int, span: int
) -> pa.Table:
    """Pack keys and counts into one row per range of ``span`` shards.

    Even keys come first: truncated keys end in zeros, which compress well when adjacent.
    """
    rows = []
    for shard, key_slice in key_packs.partition_keys(keys, num_shards, span).items():
        order = key_slice.start + np.argsort(
            keys[key_slice].astype(np.uint8) & 1, kind="stable"
        )
        packed = {
            "keys": key_packs.pack_keys(keys[order]),
            "counts": key_packs.pack(counts[order]),
        }
        rows.append({"shard": shard, **packed})
    return pa.Table.from_pylist(rows)


def _merge_counts(packed_table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate(key_packs.unpack_keys(packed_table["keys"]))
    counts = np.concatenate(
        [
            key_packs.unpack(packed, np.int64)
            for packed in packed_table["counts"].to_pylist()
        ]
    )
    unique_keys, totals = np.unique(keys, return_counts=True)
    repeated_indices = np.flatnonzero(counts > 1)
    np.add.at(
        totals,
        np.searchsorted(unique_keys, keys[repeated_indices]),
        counts[repeated_indices] - 1,
    )
    return unique_keys, totals
