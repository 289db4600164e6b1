"""Count tokens per document and attribute them to its fields or sections.

Tokens merge across section boundaries, so tokenising each section separately would not match what
a model sees. Instead, the full text is encoded once and the token character spans are
interval-joined to the sections. Both lists are in the same row, so the join is a sorted merge and
needs no shuffle.
"""

import base64
import os
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.llm import words
from stockcast.llm.frames import broadcast_model

# GPT-2 style pre-tokenisation pattern, applied before the BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each rule maps the fraction of a token's characters left of a boundary to its weight on that side.
ATTRIBUTION_RULES = {
    "first": np.ones_like,
    "last": np.zeros_like,
    "majority": lambda fraction: fraction >= 0.5,
    "proportional": lambda fraction: fraction,
}

MAX_VOCABULARY_BYTES = 64 << 20

_SPANS_SCHEMA = "array<struct<name: string, start: long, end: long>>"
_COUNTS_SCHEMA = (
    "struct<n_tokens: long, n_crossing: long, "
    "sections: array<struct<name: string, start: long, end: long, tokens: double>>>"
)


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary: token ranks and the pre-tokenisation pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a ``.tiktoken`` rank file. The file only needs to exist on the driver."""
        if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is too large to be a vocabulary")
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, sections: Column, rule: str = "majority"
) -> DataFrame:
    """Add the total ``n_tokens``, ``sections`` with per-section ``tokens``, and ``n_crossing``.

    ``sections`` is an array of ``name, start, end``, with code point offsets and an exclusive end.
    Sections may nest, overlap or leave gaps; if they partition the text, their token counts sum to
    ``n_tokens``. ``n_crossing`` counts the tokens that cross a section boundary. ``rule`` assigns
    each such token to the side with its ``first`` or ``last`` character, to the side with the
    ``majority`` of its characters (ties go left), or to both sides with ``proportional`` weights.

    Null or empty text has zero tokens. Null ``sections`` is treated as an empty array, a null start
    or end defaults to the start or end of the text, and offsets are clipped to the text. Special
    tokens are encoded as ordinary text. Duplicate rows and null ids pass through, existing output
    columns are overwritten, and empty input returns an empty DataFrame.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(
            f"Unknown rule {rule!r}; choose from {', '.join(ATTRIBUTION_RULES)}"
        )
    fetch_vocabulary = broadcast_model(docs.sparkSession, vocabulary)
    encoder_cache = []

    def attribute_tokens(texts: pa.Array, spans: pa.Array) -> pa.Array:
        if not encoder_cache:
            encoder_cache.append(_Encoder(fetch_vocabulary()))
        return _attribute_tokens(encoder_cache[0], texts.fill_null(""), spans, rule)

    spans = F.coalesce(sections.cast(_SPANS_SCHEMA), F.array().cast(_SPANS_SCHEMA))
    counts = words.text_udf(attribute_tokens, _COUNTS_SCHEMA)("text", spans)
    return docs.withColumns(
        {name: counts[name] for name in ("n_tokens", "n_crossing", "sections")}
    )


def split_sections(text: Column) -> Column:
    """Split text into ``title`` (first sentence), ``lead`` (rest of that line) and ``body`` spans."""
    title_end = F.length(F.regexp_extract(text, r"^[^.!?\n]*+[.!?]*+\x20*+", 0))
    lead_end = F.length(F.regexp_extract(text, r"^[^\n]*+\n?", 0))
    return F.array(
        _span("title", F.lit(0), title_end),
        _span("lead", title_end, lead_end),
        _span("body", lead_end, F.lit(None)),
    )


def join_fields(
    fields: Mapping[str, Column], separator: str = "\n"
) -> tuple[Column, Column]:
    """Return the concatenated text and one span per field, treating nulls as empty strings."""
    values = [F.coalesce(value, F.lit("")) for value in fields.values()]
    spans, start = [], F.lit(0)
    for name, value in zip(fields, values, strict=True):
        spans.append(_span(name, start, start + F.length(value)))
        start = start + F.length(value) + len(separator)
    return F.concat_ws(separator, *values), F.array(*spans)


def _span(name: str, start: Column, end: Column) -> Column:
    return F.struct(F.lit(name).alias("name"), start.alias("start"), end.alias("end"))


class _Encoder:
    """Encodes texts and maps their tokens back to character offsets."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._encoding = self._with_pattern(vocabulary.pattern)
        self._byte_lengths = np.zeros(max(vocabulary.ranks.values()) + 1, np.int32)
        self._byte_lengths[list(vocabulary.ranks.values())] = list(
            map(len, vocabulary.ranks)
        )

    def token_spans(
        self, texts: list[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-text token counts, and token start and end offsets in the concatenated texts.

        A token that contains only part of a multi-byte character spans that whole character.
        """
        tokens = [self._encode(text) for text in texts]
        byte_offsets = words.lengths_to_offsets(
            self._byte_lengths[np.concatenate(tokens)]
        )
        utf8_bytes = np.frombuffer("".join(texts).encode(), np.uint8)
        char_ends = np.cumsum((utf8_bytes & 0xC0) != 0x80, dtype=np.int32)
        counts = np.array([len(encoded) for encoded in tokens])
        return counts, char_ends[byte_offsets[:-1]] - 1, char_ends[byte_offsets[1:] - 1]

    def _encode(self, text: str) -> np.ndarray:
        try:
            return self._encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # tiktoken's pre-tokeniser fails on a run of about a million similar characters.
            no_split_encoding = self._with_pattern("(?s).+")
            pieces = regex.findall(self._vocabulary.pattern, text)
            return np.concatenate(
                [no_split_encoding.encode_ordinary(piece) for piece in pieces]
            )

    def _with_pattern(self, pattern: str) -> tiktoken.Encoding:
        ranks = self._vocabulary.ranks
        return tiktoken.Encoding(
            "corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )


def _attribute_tokens(
    encoder: _Encoder, texts: pa.Array, spans: pa.Array, rule: str
) -> pa.Array:
    counts, token_starts, token_ends = encoder.token_spans(texts.to_pylist())
    sections_per_text = spans.value_lengths().to_numpy()
    sections = spans.flatten()
    text_lengths = pc.utf8_length(texts).to_numpy()
    lengths = np.repeat(text_lengths, sections_per_text)
    text_offsets = np.repeat(
        words.lengths_to_offsets(text_lengths)[:-1], sections_per_text
    )
    names, starts, ends = sections.flatten()
    starts = np.clip(starts.fill_null(0).to_numpy(), 0, lengths)
    ends = np.clip(ends.fill_null(np.iinfo(np.int64).max).to_numpy(), starts, lengths)

    # Tokens are contiguous, so each boundary follows a prefix of full tokens and splits at most one.
    boundaries = np.concatenate([text_offsets + starts, text_offsets + ends])
    n_full = np.searchsorted(token_ends, boundaries, "right")
    splits = np.flatnonzero(
        np.append(token_starts, text_lengths.sum())[n_full] < boundaries
    )
    crossing = n_full[splits]
    fraction = (boundaries[splits] - token_starts[crossing]) / (
        token_ends[crossing] - token_starts[crossing]
    )
    weights = np.zeros(len(boundaries))
    weights[splits] = ATTRIBUTION_RULES[rule](fraction)
    tokens = (
        np.diff(n_full.reshape(2, -1), axis=0)[0]
        + np.diff(weights.reshape(2, -1), axis=0)[0]
    )

    attributed = words.as_structs(name=names, start=starts, end=ends, tokens=tokens)
    return words.as_structs(
        n_tokens=counts,
        n_crossing=np.diff(
            np.searchsorted(np.unique(crossing), words.lengths_to_offsets(counts))
        ),
        sections=words.as_lists(
            words.lengths_to_offsets(sections_per_text), attributed
        ),
    )
