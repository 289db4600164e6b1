"""Shuffle 64-bit keys as compressed arrays, one per shard range, instead of as individual rows.

Packing is only efficient when a task has many keys per destination. With more than ``FAN_OUT``
shards, keys are therefore shuffled in rounds, first to wide shard ranges and then to narrower ones.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from stockcast.llm.bloom_counts import shard_of

FAN_OUT = 1024
# Larger text chunks allow more map-side aggregation of keys before the shuffle.
CHUNK_BYTES = 4 << 20

_HEADER_BYTES = 4


def shard_spans_per_round(num_shards: int) -> list[int]:
    """Return the number of shards per destination in each shuffle round. The last is always 1."""
    spans = [1]
    while spans[0] * FAN_OUT < num_shards:
        spans.insert(0, spans[0] * FAN_OUT)
    return spans


def partition_keys(keys: np.ndarray, num_shards: int, span: int) -> dict[int, slice]:
    """Partition a sorted, non-empty key array into one slice per range of ``span`` shards."""
    range_ids = shard_of(keys, num_shards) // span
    offsets = [0, *(np.flatnonzero(np.diff(range_ids)) + 1).tolist(), len(keys)]
    return {
        int(range_ids[start]): slice(start, end) for start, end in pairwise(offsets)
    }


def pack(values: np.ndarray) -> bytes:
    """Split integers into byte planes and compress them, so unused bytes take almost no space."""
    byte_planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(values).to_bytes(_HEADER_BYTES) + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def unpack(packed: bytes, kind: type[np.integer]) -> np.ndarray:
    """Decode the output of ``pack`` into an integer array of dtype ``kind``."""
    count = int.from_bytes(packed[:_HEADER_BYTES])
    itemsize = np.dtype(kind).itemsize
    byte_planes = pa.decompress(
        packed[_HEADER_BYTES:], count * itemsize, "zstd", asbytes=True
    )
    return (
        np.frombuffer(byte_planes, np.uint8)
        .reshape(itemsize, count)
        .T.ravel()
        .view(kind)
    )


def pack_keys(keys: np.ndarray) -> bytes:
    """Delta-encode and pack keys. Any order is preserved, but ascending keys compress best."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(packed_column: pa.ChunkedArray) -> list[np.ndarray]:
    """Decode a column of ``pack_keys`` outputs into one key array per row."""
    return [
        np.cumsum(unpack(packed, np.uint64)) for packed in packed_column.to_pylist()
    ]
