"""Word shingles and the MinHash half keys used to build tensored LSH table keys."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from stockcast.llm import words


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``min_percent``. A text gets ``half_keys`` keys of ``hashes_per_half`` minhashes, and
    every pair of half keys is a table key (Andoni and Indyk, 2006). The defaults give 276 tables
    of six hashes from 72 minhashes, where standard banding would compute 1,656.

    A half key is a hot key if more than ``crowd_size`` distinct texts share it.
    """

    shingle_words: int = 5
    min_percent: int = 75
    half_keys: int = 24
    hashes_per_half: int = 3
    crowd_size: int = 16

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two texts share no table key (by default 1 in 28,000 at 0.75)."""
        collision_prob = similarity**self.hashes_per_half
        return (1 - collision_prob) ** (self.half_keys - 1) * (
            1 + (self.half_keys - 1) * collision_prob
        )

    def shingles(self, text: Column) -> Column:
        """Return the text's shingle set as an array of 64-bit hashes."""
        return words.text_udf(self._shingle_lists, "array<long>")(text)

    def sketch(self, text: Column) -> Column:
        """Return the shingle set's ``size``, 128-bit ``digest`` and half keys (``halves``)."""
        return_type = "struct<size: long, digest: binary, halves: array<long>>"
        return words.text_udf(self._sketches, return_type)(text)

    def _shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        tokens = words.split_words(texts)
        word_hashes = tokens.hashes()
        shingle_hashes = words.window_hashes(word_hashes, self.shingle_words)
        shingle_sets = []
        for start, end in pairwise(tokens.bounds.tolist()):
            if end - start < self.shingle_words:
                shingle_sets.append(
                    words.window_hashes(word_hashes[start:end], max(end - start, 1))
                )
            else:
                sorted_hashes = np.sort(
                    shingle_hashes[start : end - self.shingle_words + 1]
                )
                shingle_sets.append(
                    sorted_hashes[
                        np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                    ]
                )
        return shingle_sets

    def _shingle_lists(self, texts: pa.Array) -> pa.Array:
        shingle_sets = self._shingle_sets(texts)
        offsets = words.lengths_to_offsets(
            np.array([len(hashes) for hashes in shingle_sets])
        )
        return words.as_lists(offsets, np.concatenate(shingle_sets).view(np.int64))

    def _sketches(self, texts: pa.Array) -> pa.Array:
        shingle_sets = self._shingle_sets(texts)
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        shingles = np.concatenate(shingle_sets)
        starts = words.lengths_to_offsets(sizes)[:-1][sizes > 0]
        # Shingle hashes are already uniform, so multiplying by an odd number is a permutation
        # random enough for a minhash.
        hash_count = self.half_keys * self.hashes_per_half
        multipliers = words.mix64(
            np.arange(1, hash_count + 1, dtype=np.uint64)
        ) | np.uint64(1)
        half_keys = np.zeros((self.half_keys, len(starts)), np.uint64)
        for index, multiplier in enumerate(multipliers):
            key_index = index // self.hashes_per_half
            min_hashes = np.minimum.reduceat(shingles * multiplier, starts)
            half_keys[key_index] = words.mix64(half_keys[key_index] + min_hashes)
        return words.as_structs(
            size=sizes,
            digest=pa.array(
                [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets], pa.binary()
            ),
            halves=words.as_lists(
                words.lengths_to_offsets((sizes > 0) * self.half_keys),
                half_keys.T.ravel().view(np.int64),
            ),
        )
