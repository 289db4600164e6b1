"""Detect benchmark items in documents, even when their sentences have been reordered.

Documents and items are joined on seeds, the shortest word n-grams that can form a tile. Only an
item's *anchors* are used as join keys: enough of its rarest seeds that the rest cannot reach the
coverage threshold alone. A phrase shared by thousands of questions therefore produces no candidate
pairs, and no match is lost. Pairs whose shared seeds cover enough of the item are verified with
greedy string tiling, and match if the tiles also meet the threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.llm import words
from stockcast.llm.frames import salted_join, broadcast_model
from stockcast.llm.tiling import greedy_tiles
from stockcast.storage import materialize_table

MAX_BROADCAST_BYTES = 16 << 20

_TILE_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("item_start", "doc_start", "length")]
)
_LEAK_TYPE = pa.struct(
    [
        ("coverage", pa.float64()),
        ("item_id", pa.int64()),
        ("tiles", pa.list_(_TILE_TYPE)),
    ]
)
_LEAKS_SCHEMA = (
    "array<struct<coverage: double, item_id: long, "
    "tiles: array<struct<item_start: int, doc_start: int, length: int>>>>"
)


@dataclass(frozen=True)
class TilingConfig:
    """Thresholds for deciding that a document contains a benchmark item.

    Tiles have at least ``min_match`` words. Together they must cover ``min_coverage`` of the item
    and ``min_words`` of its words (all, if it has fewer), so that two common phrases in a long
    document do not cause a false positive. An item shorter than ``min_match`` must match in full.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    min_words: int = 10

    def words_needed(self, item_lengths: np.ndarray) -> np.ndarray:
        """Return the number of words that tiles must cover for each item length."""
        floor = np.clip(item_lengths, 1, self.min_words)
        return np.maximum(
            np.ceil(self.min_coverage * item_lengths - 1e-9), floor
        ).astype(np.int64)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tiling: TilingConfig = TilingConfig(),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``leaks``, the items of ``benchmark`` (``item_id, text``) found in each document.

    Each leak has ``coverage``, ``item_id`` and ``tiles``. Leaks are sorted by descending coverage,
    then item id. Full texts are compared case-insensitively. A word is a run of letters and digits,
    or one character of a script written without spaces; tile positions are word offsets.

    A benchmark of up to ``max_broadcast_bytes`` is broadcast to avoid shuffling the corpus. A
    larger one uses a shuffle join, with the same result.

    Matching depends only on the text, so null ids and duplicate rows are kept. Null or empty texts
    have no leaks. Items that are null or have no words never match, and duplicate items are
    reported once. Either table may be empty. An existing ``leaks`` column is overwritten.
    """
    annotated = _match_benchmark(
        docs.drop("leaks"), benchmark, tiling, max_broadcast_bytes
    )
    return annotated.select("row.*", _sort_by_coverage(F.col("leaks")).alias("leaks"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tiling: TilingConfig = TilingConfig(),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop the rows for which ``find_leaks`` reports a leak, leaving all columns unchanged."""
    annotated = _match_benchmark(docs, benchmark, tiling, max_broadcast_bytes)
    return annotated.filter(F.size("leaks") == 0).select("row.*")


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, tiling: TilingConfig, max_bytes: int
) -> DataFrame:
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    size_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    join = _join_by_broadcast if size_bytes <= max_bytes else _join_by_shuffle
    return join(docs.select("text", F.struct("*").alias("row")), items, tiling)


def _sort_by_coverage(leaks: Column) -> Column:
    keyed = F.transform(
        leaks, lambda leak: F.struct(-leak["coverage"], leak.alias("leak"))
    )
    return F.sort_array(keyed)["leak"]


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes of all texts and the offsets that delimit each text."""
    tokenized = words.split_words(texts).cut_at_punctuation()
    return tokenized.hashes(), tokenized.bounds


def _extract_seeds(
    tokens: np.ndarray, bounds: np.ndarray, widths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each seed's hash, start offset and text index, given one seed width per text."""
    counts = np.maximum(np.diff(bounds) - widths + 1, 0)
    starts = words.concat_ranges(bounds[:-1], counts)
    text_indices = np.arange(len(counts)).repeat(counts)
    seeds = np.empty(len(starts), np.uint64)
    for width in np.unique(widths):
        has_width = (widths == width).repeat(counts)
        seeds[has_width] = words.window_hashes(tokens, width)[starts[has_width]]
    return seeds, starts, text_indices


def _item_seeds(
    tokens: np.ndarray, bounds: np.ndarray, tiling: TilingConfig
) -> tuple[np.ndarray, ...]:
    return _extract_seeds(tokens, bounds, np.diff(bounds).clip(1, tiling.min_match))


def _doc_seeds(
    tokens: np.ndarray, bounds: np.ndarray, widths: list[int]
) -> list[np.ndarray]:
    """Return seeds of all the item ``widths``, grouped by document, and the document offsets."""
    by_width = [
        _extract_seeds(tokens, bounds, np.full(len(bounds) - 1, width))
        for width in widths
    ]
    seeds, _, doc_indices = map(np.concatenate, zip(*by_width, strict=True))
    counts = np.bincount(doc_indices, minlength=len(bounds) - 1)
    return [
        seeds[np.argsort(doc_indices, kind="stable")],
        words.lengths_to_offsets(counts),
    ]


def _select_anchors(
    seed_freqs: np.ndarray, lengths: np.ndarray, tiling: TilingConfig
) -> tuple[np.ndarray, ...]:
    """Return a mask of anchor seeds, given the benchmark's seed frequencies and item lengths.

    A word's frequency is that of the most frequent seed covering it. Seeds more frequent than an
    item's n-th most frequent word cover fewer than n words, so a match of n words needs one of the
    remaining seeds, the anchors. Also returns ``lacking``, the number of words each item still
    needs for a match when all its non-anchor seeds are shared.
    """
    widths = lengths.clip(1, tiling.min_match)
    bounds = words.lengths_to_offsets(lengths)
    counts = lengths - widths + 1
    starts = words.concat_ranges(bounds[:-1], counts)
    word_freqs = np.zeros(bounds[-1], np.int64)
    for offset in range(tiling.min_match):
        np.maximum.at(
            word_freqs,
            starts + np.minimum(offset, widths - 1).repeat(counts),
            seed_freqs,
        )
    item_indices = np.arange(len(lengths)).repeat(lengths)
    num_required = tiling.words_needed(lengths)
    sorted_freqs = np.append(word_freqs[np.lexsort((-word_freqs, item_indices))], 0)
    cutoffs = sorted_freqs[bounds[:-1] + num_required - 1]
    num_frequent = np.bincount(
        item_indices[word_freqs > cutoffs[item_indices]], minlength=len(lengths)
    )
    return seed_freqs <= cutoffs.repeat(counts), num_required - num_frequent


def _tile_pair(
    doc: np.ndarray, item: np.ndarray, item_id: int | None, tiling: TilingConfig
) -> Iterator[dict]:
    """Run greedy string tiling on a document-item pair and yield a leak if they match.

    Only words covered by a shared seed can be in a tile, so the rest of the document is skipped,
    with each gap collapsed to a single ``None`` sentinel.
    """
    width = min(tiling.min_match, len(item))
    num_required = tiling.words_needed(np.array(len(item)))
    doc_seeds = words.window_hashes(doc, width)
    item_seeds = words.window_hashes(item, width)
    is_shared = np.isin(doc_seeds, item_seeds)
    item_coverage = np.convolve(
        np.isin(item_seeds, doc_seeds[is_shared]), np.ones(width, int)
    )
    if np.count_nonzero(item_coverage) < num_required:
        return
    is_covered = np.convolve(is_shared, np.ones(width, int)) > 0
    positions = np.flatnonzero(is_covered | np.roll(is_covered, 1))
    pruned_doc = np.where(is_covered[positions], doc[positions].astype(object), None)
    tiles = greedy_tiles(item.tolist(), pruned_doc.tolist(), width)
    num_tiled = sum(length for _, _, length in tiles)
    if num_tiled >= num_required:
        remapped_tiles = sorted(
            (start, int(positions[pruned_start]), length)
            for start, pruned_start, length in tiles
        )
        yield {
            "coverage": num_tiled / len(item),
            "item_id": item_id,
            "tiles": remapped_tiles,
        }


@dataclass(frozen=True)
class _SeedIndex:
    """An inverted index from sorted anchor seeds to benchmark items, plus the items' tokens."""

    item_ids: list[int | None]
    tokens: np.ndarray
    bounds: np.ndarray
    lacking: np.ndarray
    widths: list[int]
    seeds: np.ndarray
    owners: np.ndarray
    occupied: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, tiling: TilingConfig) -> "_SeedIndex":
        tokens, bounds = _tokenize(items["text"].combine_chunks())
        seeds, _, item_indices = _item_seeds(tokens, bounds, tiling)
        _, inverse, seed_freqs = np.unique(
            seeds, return_inverse=True, return_counts=True
        )
        is_anchor, words_remaining = _select_anchors(
            seed_freqs[inverse], np.diff(bounds), tiling
        )
        order = np.flatnonzero(is_anchor)[np.argsort(seeds[is_anchor])]
        bitmap = np.zeros(8 * len(order) + (1 << 20), bool)
        bitmap[seeds[order] % np.uint64(len(bitmap))] = True
        widths = sorted(
            {*np.diff(bounds).clip(1, tiling.min_match).tolist(), tiling.min_match}
        )
        ids = items["item_id"].to_pylist()
        return cls(
            ids,
            tokens,
            bounds,
            words_remaining,
            widths,
            seeds[order],
            item_indices[order],
            bitmap,
        )

    def hits(self, seeds: np.ndarray) -> np.ndarray:
        """Return the positions of ``seeds`` that are anchors. A bitmap avoids most searches."""
        candidates = np.flatnonzero(
            self.occupied[seeds % np.uint64(len(self.occupied))]
        )
        anchor_indices = np.searchsorted(self.seeds, seeds[candidates], "right") - 1
        return candidates[self.seeds[anchor_indices] == seeds[candidates]]

    def leaks(
        self, doc: np.ndarray, shared_seeds: np.ndarray, tiling: TilingConfig
    ) -> Iterator[dict]:
        """Yield leaks by tiling ``doc`` against items with enough anchors in ``shared_seeds``."""
        starts, ends = (
            np.searchsorted(self.seeds, shared_seeds, side)
            for side in ("left", "right")
        )
        items, hit_counts = np.unique(
            self.owners[words.concat_ranges(starts, ends - starts)], return_counts=True
        )
        for item in items[hit_counts * tiling.min_match >= self.lacking[items]]:
            item_tokens = self.tokens[self.bounds[item] : self.bounds[item + 1]]
            yield from _tile_pair(doc, item_tokens, self.item_ids[item], tiling)


def _join_by_broadcast(
    rows: DataFrame, items: DataFrame, tiling: TilingConfig
) -> DataFrame:
    fetch_index = broadcast_model(
        rows.sparkSession, _SeedIndex.of(items.toArrow(), tiling)
    )

    def tile_with_benchmark(texts: pa.Array) -> pa.Array:
        index = fetch_index()
        tokens, bounds = _tokenize(texts)
        seeds, seed_bounds = _doc_seeds(tokens, bounds, index.widths)
        hits = index.hits(seeds)
        hit_bounds = np.searchsorted(hits, seed_bounds)
        leaks = [[] for _ in range(len(texts))]
        for doc in np.flatnonzero(np.diff(hit_bounds)):
            shared_seeds = np.unique(seeds[hits[hit_bounds[doc] : hit_bounds[doc + 1]]])
            leaks[doc] += index.leaks(
                tokens[bounds[doc] : bounds[doc + 1]], shared_seeds, tiling
            )
        return pa.array(leaks, pa.list_(_LEAK_TYPE))

    return rows.select(
        "row", words.text_udf(tile_with_benchmark, _LEAKS_SCHEMA)("text").alias("leaks")
    )


def _join_by_shuffle(
    rows: DataFrame, items: DataFrame, tiling: TilingConfig
) -> DataFrame:
    def tile_pairs(
        texts: pa.Array, item_texts: pa.Array, item_ids: pa.Array
    ) -> pa.Array:
        tokens_by_side = [
            [tokens[start:end] for start, end in pairwise(bounds)]
            for tokens, bounds in (_tokenize(texts), _tokenize(item_texts))
        ]
        pairs = zip(*tokens_by_side, item_ids.to_pylist(), strict=True)
        return pa.array(
            [list(_tile_pair(*pair, tiling)) for pair in pairs], pa.list_(_LEAK_TYPE)
        )

    rows = rows.withColumn(
        "digest", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    )
    texts = materialize_table(rows.select("digest", "text").dropDuplicates(["digest"]))
    items = materialize_table(
        items.toDF("item_id", "item_text").withColumn(
            "item", F.monotonically_increasing_id()
        )
    )
    candidates = (
        salted_join(
            materialize_table(_find_candidates(texts, items, tiling)), items, "item"
        )
        .select("digest", "item_id", "item_text")
        .join(texts, "digest")
    )
    leak = F.explode(
        words.text_udf(tile_pairs, _LEAKS_SCHEMA)("text", "item_text", "item_id")
    )
    leaks_by_digest = materialize_table(
        candidates.select("digest", leak.alias("leak"))
        .groupBy("digest")
        .agg(F.collect_list("leak").alias("leaks"))
    )
    leaks = F.coalesce("leaks", F.array().cast(_LEAKS_SCHEMA))
    return salted_join(rows, leaks_by_digest, "digest", "left").select(
        "row", leaks.alias("leaks")
    )


def _find_candidates(
    texts: DataFrame, items: DataFrame, tiling: TilingConfig
) -> DataFrame:
    """Return the ``digest, item`` pairs where the text contains enough of the item's anchors."""

    def extract_item_seeds(item_texts: pa.Array) -> pa.Array:
        tokens, bounds = _tokenize(item_texts)
        seeds, starts, _ = _item_seeds(tokens, bounds, tiling)
        seed_lists = words.as_lists(
            np.searchsorted(starts, bounds), seeds.view(np.int64)
        )
        return words.as_structs(seeds=seed_lists, length=np.diff(bounds))

    @F.arrow_udf("seeds array<long>, lacking long")
    def keep_anchors(
        seeds: pa.Array, seed_freqs: pa.Array, lengths: pa.Array
    ) -> pa.Array:
        is_anchor, words_remaining = _select_anchors(
            seed_freqs.flatten().to_numpy(), lengths.to_numpy(), tiling
        )
        bounds = words.lengths_to_offsets(is_anchor)[
            words.lengths_to_offsets(seeds.value_lengths().to_numpy())
        ]
        anchor_lists = words.as_lists(bounds, seeds.flatten().filter(is_anchor))
        return words.as_structs(seeds=anchor_lists, lacking=words_remaining)

    def extract_doc_seeds(doc_texts: pa.Array) -> pa.Array:
        seeds, bounds = _doc_seeds(*_tokenize(doc_texts), widths)
        return words.as_lists(bounds, seeds.view(np.int64))

    item_seeds = words.text_udf(
        extract_item_seeds, "struct<seeds: array<long>, length: long>"
    )("item_text")
    seeds = materialize_table(
        items.withColumn("seeded", item_seeds).select(
            "item", "seeded.length", F.posexplode("seeded.seeds").alias("start", "seed")
        )
    )
    short_lengths = (
        seeds.filter(F.col("length") < tiling.min_match)
        .select("length")
        .distinct()
        .collect()
    )
    widths = [*(row.length for row in short_lengths), tiling.min_match]
    anchors = (
        salted_join(seeds, seeds.groupBy("seed").count(), "seed")
        .groupBy("item", "length")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "seed", "count"))).alias(
                "all"
            )
        )
        .withColumn("anchors", keep_anchors("all.seed", "all.count", "length"))
        .select("item", "anchors.lacking", F.explode("anchors.seeds").alias("seed"))
    )
    distinct_seeds = F.array_distinct(
        words.text_udf(extract_doc_seeds, "array<long>")("text")
    )
    doc_seeds = texts.select("digest", F.explode(distinct_seeds).alias("seed"))
    hit_counts = (
        salted_join(doc_seeds, anchors, "seed")
        .groupBy("digest", "item", "lacking")
        .count()
    )
    has_enough_anchors = F.col("count") * tiling.min_match >= F.col("lacking")
    return hit_counts.filter(has_enough_anchors).select("digest", "item")
