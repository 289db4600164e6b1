"""Turning Arrow batches of texts into flat arrays of words and 64-bit word hashes."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20

_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Words:
    """The words of several texts: text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """The hash of every word, in order. Each distinct word is hashed once."""
        spellings = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashed = np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )
        return hashed[self.codes]

    def folded(self, characters: str) -> "Words":
        """Lower-case in every script, and strip what is outside a regular-expression class."""
        lowered = pc.utf8_lower(self.vocabulary)
        stripped = pc.replace_substring_regex(lowered, f"[^{characters}]+", "")
        return Words(stripped, self.codes, self.bounds)

    def cut_at_punctuation(self) -> "Words":
        """Lower-case in every script, and keep the runs of letters and digits as words.

        In a script that is written without spaces, every character is a word.
        """
        lowered = pc.utf8_lower(self.vocabulary)
        spaced = pc.replace_substring_regex(
            lowered, rf"[^\pL\pM\pN]+|({_UNSPACED_SCRIPTS})", r" \1 "
        )
        pieces = pc.ascii_split_whitespace(spaced)
        counts = pieces.value_lengths().to_numpy()[self.codes]
        codes = concat_ranges(pieces.offsets.to_numpy()[self.codes], counts)
        return Words(
            pieces.flatten(), codes, lengths_to_offsets(counts)[self.bounds]
        ).without_empty()

    def non_empty(self) -> np.ndarray:
        """Which words have any character."""
        return (pc.binary_length(self.vocabulary).to_numpy() > 0)[self.codes]

    def without_empty(self) -> "Words":
        """Leave out the words that have no character."""
        keep = self.non_empty()
        return Words(
            self.vocabulary, self.codes[keep], lengths_to_offsets(keep)[self.bounds]
        )


def split_words(texts: pa.Array) -> Words:
    """Split at ASCII white space and lower-case A to Z. A null text has no words."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    encoded = lists.flatten().dictionary_encode()
    bounds = lengths_to_offsets(lists.value_lengths().to_numpy())
    return Words(encoded.dictionary, encoded.indices.to_numpy(), bounds).without_empty()


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one, so that every bit depends on all the others."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_FIRST
    values = (values ^ (values >> np.uint64(27))) * _MIX_SECOND
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` successive hashes, by the run's first position."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count].copy()
    for step in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += hashes[step : step + count]
    return mix64(combined)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, end to end."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def as_lists(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Cut ``values`` into an Arrow array of lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def as_structs(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Zip equally long arrays into an Arrow array of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Cut a batch between rows into runs of about ``chunk_bytes``. No text is ever cut."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    cuts = np.flatnonzero(np.diff(starts // chunk_bytes)) + 1
    return [slice(*edges) for edges in pairwise([0, *cuts.tolist(), len(texts)])]


def release_memory() -> None:
    """Hand freed memory back to the system, since a worker lives on after its task."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def text_udf(
    kernel: Callable[..., pa.Array], returns: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Make a column function of an Arrow kernel whose first argument is the text.

    The kernel sees one chunk at a time, so its memory does not depend on Spark's batch size.
    """

    def by_chunk(*columns: pa.Array) -> pa.Array:
        parts = chunk_slices(columns[0], chunk_bytes)
        results = [kernel(*(column[part] for column in columns)) for part in parts]
        release_memory()
        return pa.concat_arrays(results)

    by_chunk.__name__ = kernel.__name__
    return F.arrow_udf(by_chunk, returns)
