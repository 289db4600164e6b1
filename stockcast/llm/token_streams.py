"""Encode texts as streams of token keys, so n-grams can be computed without the original text.

A text's tokens are its ASCII-lowercased words followed by an end token. A leading start marker is
used only as context. The key of each token or marker is a 64-bit hash and is always odd.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from stockcast.llm import key_packs, words

START, END = words.mix64(np.array([1, 2], np.uint64)) | np.uint64(1)
NO_NGRAM = 0


@dataclass(frozen=True)
class TokenStream:
    """Dictionary-encoded token keys for a batch of texts.

    Text ``i``, including its start marker and end token, is
    ``keys[codes[bounds[i]:bounds[i + 1]]]``.
    """

    keys: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray

    def longer_ngrams(self, order: int) -> np.ndarray:
        """Hash the n-gram ending at each position, with one row per n from 2 to ``order``.

        N-grams that would begin before their text's start marker are set to ``NO_NGRAM``.
        """
        tokens = self.keys[self.codes]
        lengths = np.diff(self.bounds)
        positions = words.concat_ranges(np.zeros_like(lengths), lengths)
        ngrams = np.empty((order - 1, len(tokens)), np.uint64)
        for context_length, row in enumerate(ngrams, 1):
            row[context_length:] = words.window_hashes(tokens, context_length + 1)
            row[positions < context_length] = NO_NGRAM
        return ngrams

    def uses(self, key_mask: np.ndarray) -> pa.Array:
        """List the ``keys[key_mask]`` found in each text as ``key`` and ``uses`` (count) structs."""
        positions = np.flatnonzero(key_mask[self.codes])
        text_ids = np.searchsorted(self.bounds, positions, side="right") - 1
        pairs, counts = np.unique(
            text_ids * len(self.keys) + self.codes[positions], return_counts=True
        )
        text_ids, codes = np.divmod(pairs, len(self.keys))
        entries = words.as_structs(key=self.keys[codes].view(np.int64), uses=counts)
        return words.as_lists(
            np.searchsorted(text_ids, np.arange(len(self.bounds))), entries
        )


def tokenise(texts: pa.Array) -> TokenStream:
    """Tokenise a batch of texts. Null or blank text yields only a start marker and an end token."""
    word_batch = words.split_words(texts)
    hashes = replace(word_batch, codes=np.arange(len(word_batch.vocabulary))).hashes()
    keys = np.append(hashes | np.uint64(1), [START, END])
    lengths = np.diff(word_batch.bounds)
    offsets = words.lengths_to_offsets(lengths + 2)
    codes = np.full(offsets[-1], len(keys) - 1, np.int32)
    codes[offsets[:-1]] = len(keys) - 2
    codes[words.concat_ranges(offsets[:-1] + 1, lengths)] = word_batch.codes
    return TokenStream(keys, codes, offsets)


def pack(stream: TokenStream) -> pa.Array:
    """Compress a stream, assigning codes by descending frequency bucket, then by ascending key."""
    buckets = np.frexp(np.bincount(stream.codes, minlength=len(stream.keys)))[1].astype(
        np.int8
    )
    sort_order = np.argsort(stream.keys)
    sort_order = sort_order[np.argsort(-buckets[sort_order], kind="stable")]
    ranks = np.empty(len(sort_order), np.int32)
    ranks[sort_order] = np.arange(len(sort_order))
    keys = key_packs.pack_keys(stream.keys[sort_order])
    return pa.array(
        [keys, key_packs.pack(ranks[stream.codes]), key_packs.pack(stream.bounds)]
    )


def unpack(packed: pa.Array) -> TokenStream:
    """Decompress the output of ``pack`` into a stream with the same tokens as the original."""
    [keys], (codes, offsets) = key_packs.unpack_keys(packed[:1]), packed[1:].to_pylist()
    return TokenStream(
        keys, key_packs.unpack(codes, np.int32), key_packs.unpack(offsets, np.int64)
    )
