"""A log-frequency Bloom filter of n-gram counts (Talbot and Osborne, 2007).

Each count is quantised to its bit length, called its level. An n-gram is inserted once per level up
to its own, and a lookup probes successive levels until one misses. False positives occasionally
cause a small overestimate, but a level is never underestimated.

An incorrect level affects every occurrence of the n-gram, so the high levels, which few n-grams
reach, use two independent entries each.

The filter is sharded by key, and all bits of an entry are stored in a single 64-bit word.
"""

import math
from dataclasses import dataclass

import numpy as np

from stockcast.llm.words import GOLDEN_GAMMA, mix64

# Together these give a false positive rate of about 1% per probe.
_BITS_PER_ENTRY = 12
_NUM_HASHES = 5
_MAX_LEVEL = 63
_EXACT_LEVELS = 4
_SPARE_KEY_BITS = 8


@dataclass(frozen=True)
class BloomCounts:
    """The concatenated bit arrays of all shards, with shard offsets in 64-bit words."""

    bits: np.ndarray
    bounds: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return the level of each key, or 0 if it is not in the filter."""
        shard_ids = shard_of(keys, len(self.bounds) - 1)
        starts = self.bounds[shard_ids]
        sizes = np.diff(self.bounds)[shard_ids]
        levels = np.zeros(len(keys), np.int8)
        active_idx = np.flatnonzero(sizes)
        for level in range(1, _MAX_LEVEL + 1):
            if not len(active_idx):
                break
            for entry in _entries(level):
                word_idx, masks = _bit_locations(
                    keys[active_idx], entry, sizes[active_idx]
                )
                active_idx = active_idx[
                    self.bits[starts[active_idx] + word_idx] & masks == masks
                ]
            levels[active_idx] = level
        return levels


def shard_of(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return each key's shard id by range partitioning on its top 32 bits, preserving key order."""
    return ((keys >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)).view(
        np.int64
    )


def key_mask(max_keys: int) -> np.uint64:
    """Return a mask for the top four to seven key bytes, sized for a filter of ``max_keys`` keys.

    Collisions between masked keys can only increase levels, and are rarer than the filter's own
    false positives.
    """
    num_bytes = min(max(math.ceil((max_keys.bit_length() + _SPARE_KEY_BITS) / 8), 4), 7)
    return np.uint64(2**64 - 2 ** (64 - 8 * num_bytes))


def build_shard(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a shard's bit array from keys and counts, sized for the number of entries."""
    levels = np.frexp(counts)[1]
    num_entries = int(levels.sum() + np.maximum(levels - _EXACT_LEVELS, 0).sum())
    bits = np.zeros(num_entries * _BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        for entry in _entries(level):
            np.bitwise_or.at(bits, *_bit_locations(keys, entry, np.array(len(bits))))
    return bits


def expected_count(levels: np.ndarray) -> np.ndarray:
    """Estimate each level's count as the geometric mean of its minimum and maximum counts."""
    powers = 2.0 ** np.arange(_MAX_LEVEL + 1)
    return np.sqrt(powers / 2 * (powers - 1))[levels]


def _entries(level: int) -> tuple[int, ...]:
    """Return the ids of the entries that encode a level."""
    return (level,) if level <= _EXACT_LEVELS else (level, level + _MAX_LEVEL)


def _bit_locations(
    keys: np.ndarray, entry: int, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index within its shard and its bit mask for the given entry."""
    hashes = mix64(keys + np.uint64(int(GOLDEN_GAMMA) * entry % 2**64))
    masks = np.zeros_like(hashes)
    for shift in range(0, 6 * _NUM_HASHES, 6):
        masks |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
    word_idx = (hashes >> np.uint64(32)) * sizes.astype(np.uint64) >> np.uint64(32)
    return word_idx.view(np.int64), masks
