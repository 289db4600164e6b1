"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

Each vector is assigned to a cell, and cells are packed into shards of bounded size. A query probes
cells in order of distance, is routed to the shards that hold those cells, and is scored there
against their entries using the original vectors.

Input tables have ``vec_id`` and ``embedding`` columns. A row is skipped if its id is null or its
vector is null, empty, all zero, or has a null or non-finite component. A vector shorter than the
longest indexed one is padded with zeros. Other columns are ignored.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcast.llm.frames import lookup, broadcast_model
from stockcast.llm.multi_index import Codebooks
from stockcast.llm.words import as_lists, lengths_to_offsets, concat_ranges
from stockcast.storage import materialize_table

logger = logging.getLogger(__name__)

MAX_CENTROIDS = 1024

_ROWS_PER_CELL = 16
_CALIBRATION_QUERIES = 400
_QUERIES_PER_STEP = 256
_HITS_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """Materialized ``entries`` (``vec_id, embedding, cell``) and the number of cells to probe."""

    entries: DataFrame
    codebooks: Codebooks
    cell_sizes: np.ndarray
    depth: int


def build_index(
    vectors: DataFrame,
    k: int = 20,
    target_recall: float = 0.97,
    sample_rows: int = 20_000,
) -> VectorIndex:
    """Index all valid rows, tuned to reach ``target_recall`` on the ``k`` nearest neighbours.

    The codebooks are fitted on at most ``sample_rows`` distinct vectors, sampled by hash. Recall is
    then measured on that sample against brute force to calibrate the probe depth. Neighbours are
    closer in the full table than in the sample, so recall on the full table tends to be higher.
    """
    valid_df = _filter_valid_vectors(vectors).withColumn(
        "lot", F.shiftrightunsigned(F.xxhash64("embedding"), 1)
    )
    distinct_count, max_length = valid_df.agg(
        F.approx_count_distinct("lot"), F.max(F.size("embedding"))
    ).first()
    dimension = max(max_length or 0, 2)
    sample_table = (
        valid_df.filter(
            F.col("lot") / 2.0**63 <= 1.5 * sample_rows / max(distinct_count, 1)
        )
        .dropDuplicates(["lot"])
        .orderBy("lot")
        .limit(sample_rows)
        .toArrow()
    )
    sample = (
        _to_matrix(sample_table["embedding"], dimension)
        if distinct_count
        else np.zeros((1, dimension))
    )
    centroid_count = min(
        math.isqrt(distinct_count // _ROWS_PER_CELL) + 1, MAX_CENTROIDS
    )
    codebooks = Codebooks.fit(sample, centroid_count)
    fetch_codebooks = broadcast_model(vectors.sparkSession, codebooks)

    @F.arrow_udf("long")
    def assign_cell(embeddings: pa.Array) -> pa.Array:
        return pa.array(fetch_codebooks().cells_of(_to_matrix(embeddings, dimension)))

    entries = materialize_table(
        valid_df.drop("lot").withColumn("cell", assign_cell("embedding"))
    )
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(codebooks.cell_count, np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return VectorIndex(
        entries,
        codebooks,
        cell_sizes,
        _calibrate_probe_depth(codebooks, sample, k, target_recall),
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    shard_rows: int = 16_384,
    block_queries: int = 8_192,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score``: the ``k`` nearest entries found for each query.

    ``score`` is the inner product in double precision, and ties go to the smaller id. Entries with
    the query's own id are excluded. A query gets all candidates if there are fewer than ``k``.
    Duplicate entries can appear more than once; queries are deduplicated by id, keeping the
    smallest vector. Either table may be empty.

    A task processes one shard and about ``block_queries`` of the queries routed to it, so a shard
    is replicated once per query block and skipped if it has no queries. A cell too large for one
    shard is split across several, all of which are searched.
    """
    spark = queries.sparkSession
    dimension = index.codebooks.dimension
    fetch_codebooks = broadcast_model(spark, index.codebooks)
    cell_offsets = spark.sparkContext.broadcast(lengths_to_offsets(index.cell_sizes))
    depth = index.depth

    @F.arrow_udf("long")
    def assign_shard(cells: pa.Array, hashes: pa.Array) -> pa.Array:
        starts, ends = (cell_offsets.value[cells.to_numpy() + side] for side in (0, 1))
        return pa.array((starts + hashes.to_numpy() % (ends - starts)) // shard_rows)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _QUERIES_PER_STEP):
                chunk = batch.slice(start, _QUERIES_PER_STEP)
                yield _route_queries(
                    chunk, fetch_codebooks(), cell_offsets.value, depth, k, shard_rows
                )

    def rerank(entries: pa.Table, probes: pa.Table) -> pa.Table:
        return _rerank(entries.sort_by("cell"), probes, dimension, k)

    unique_queries = materialize_table(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    query_count = max(unique_queries.count(), 1)
    # Spark sizes partitions by bytes, which would put these small but expensive rows in few tasks.
    min_partitions = min(
        math.ceil(query_count / _QUERIES_PER_STEP),
        spark.sparkContext.defaultParallelism,
    )
    unique_queries = unique_queries.repartition(
        max(min_partitions, math.ceil(query_count / block_queries)), "vec_id"
    )
    routed_queries = materialize_table(
        unique_queries.mapInArrow(
            route, f"{unique_queries.schema.toDDL()}, shard long, cells array<int>"
        )
    )
    block_counts = materialize_table(
        routed_queries.groupBy("shard").agg(
            F.ceil(F.count("*") / block_queries).alias("blocks")
        )
    )
    entries = index.entries.withColumn(
        "shard", assign_shard("cell", F.xxhash64("vec_id"))
    )
    query_block = F.pmod(F.xxhash64("vec_id"), "blocks")
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    probes, shards = (
        lookup(df, block_counts, "shard", "blocks")
        .withColumn("block", block)
        .drop("blocks")
        for df, block in ((routed_queries, query_block), (entries, all_blocks))
    )
    group_keys = ["shard", "block"]
    hits = (
        shards.groupBy(*group_keys)
        .cogroup(probes.groupBy(*group_keys))
        .applyInArrow(rerank, _HITS_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = (
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    return vectors.filter(is_valid).select(F.col("vec_id").cast("long"), "embedding")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert vectors to rows of doubles, zero-padded or truncated to ``dimension``.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    lists = pa.chunked_array(vectors).combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), max(dimension, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix[:, :dimension]


def _calibrate_probe_depth(
    codebooks: Codebooks, sample: np.ndarray, k: int, target_recall: float
) -> int:
    """Return the number of cells to probe to reach ``target_recall`` on the sample."""
    if len(sample) <= k + 1:
        return codebooks.cell_count
    cells, depths = codebooks.cells_of(sample), []
    for i, query in enumerate(sample[-_CALIBRATION_QUERIES:][::-1]):
        scores = sample @ query
        scores[-1 - i] = -np.inf
        cell_distances = np.add.outer(*codebooks.distances(query)).ravel()
        neighbour_cell_distances = cell_distances[
            cells[np.argpartition(-scores, k - 1)[:k]]
        ]
        depths.append(
            np.searchsorted(np.sort(cell_distances), neighbour_cell_distances, "right")
        )
    depth = int(np.quantile(depths, target_recall, method="higher"))
    recall = np.mean(np.array(depths) <= depth)
    logger.info(
        "Visiting %d of %d cells: sample recall %.3f",
        depth,
        codebooks.cell_count,
        recall,
    )
    return depth


def _route_queries(
    queries: pa.RecordBatch,
    codebooks: Codebooks,
    cell_offsets: np.ndarray,
    depth: int,
    k: int,
    shard_rows: int,
) -> pa.RecordBatch:
    """Return one row per query and target ``shard``, with the ``cells`` to probe in that shard."""
    cell_sizes = np.diff(cell_offsets).tolist()
    shards, lengths, cells = [], [], []
    for query in _to_matrix(queries["embedding"], codebooks.dimension):
        probed_cells, candidate_count = [], 0
        for step, cell in enumerate(codebooks.traverse(query)):
            if step >= depth and candidate_count > k:
                break
            if cell_sizes[cell]:
                probed_cells.append(cell)
                candidate_count += cell_sizes[cell]
        probed_cells = np.sort(np.array(probed_cells, np.int32))
        first_shards = cell_offsets[probed_cells] // shard_rows
        shards_per_cell = (
            (cell_offsets[probed_cells + 1] - 1) // shard_rows - first_shards + 1
        )
        shard_ids, counts = np.unique(
            concat_ranges(first_shards, shards_per_cell), return_counts=True
        )
        shards.append(shard_ids)
        lengths.append(counts)
        cells.append(np.repeat(probed_cells, shards_per_cell))
    return (
        queries.take(
            np.repeat(np.arange(len(queries)), [len(shard_ids) for shard_ids in shards])
        )
        .append_column("shard", pa.array(np.concatenate(shards)))
        .append_column(
            "cells",
            as_lists(
                lengths_to_offsets(np.concatenate(lengths)), np.concatenate(cells)
            ),
        )
    )


def _rerank(entries: pa.Table, probes: pa.Table, dimension: int, k: int) -> pa.Table:
    """Return each query's top ``k`` entries in one shard. ``entries`` must be sorted by cell."""
    ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    vectors = _to_matrix(entries["embedding"], dimension)
    max_norm = np.linalg.norm(vectors, axis=1).max(initial=0)
    hits = [(ids[:0], ids[:0], np.zeros(0))]
    for batch in probes.to_batches(_QUERIES_PER_STEP):
        queries = _to_matrix(batch["embedding"], dimension)
        approx_scores = _score_cells(queries, batch["cells"], vectors, cells)
        for query_id, query, scores in zip(
            batch["vec_id"].to_pylist(), queries, approx_scores, strict=True
        ):
            candidates = np.flatnonzero((scores > -np.inf) & (ids != query_id))
            if len(candidates) > k:
                tolerance = 1e-12 * max_norm * np.linalg.norm(query)
                candidates = candidates[
                    scores[candidates]
                    >= np.partition(scores[candidates], -k)[-k] - tolerance
                ]
            # Sum in a fixed order, unlike a matrix product, so that equal vectors tie exactly.
            exact_scores = np.cumsum(vectors[candidates] * query, axis=1)[:, -1]
            top_k = np.lexsort((ids[candidates], -exact_scores))[:k]
            hits.append(
                (
                    np.full(len(top_k), query_id),
                    ids[candidates[top_k]],
                    exact_scores[top_k],
                )
            )
    columns = [np.concatenate(column) for column in zip(*hits, strict=True)]
    return pa.table(columns, ["query_id", "vec_id", "score"])


def _score_cells(
    queries: np.ndarray, probed_cells: pa.Array, vectors: np.ndarray, cells: np.ndarray
) -> np.ndarray:
    """Compute each query's inner products with the entries in its probed cells; -inf elsewhere."""
    scores = np.full((len(queries), len(vectors)), -np.inf)
    flat_cells = probed_cells.flatten().to_numpy()
    order = np.argsort(flat_cells, kind="stable")
    query_indices = np.repeat(
        np.arange(len(queries)), probed_cells.value_lengths().to_numpy()
    )[order]
    unique_cells, group_starts = np.unique(flat_cells[order], return_index=True)
    starts, ends = (
        np.searchsorted(cells, unique_cells, side) for side in ("left", "right")
    )
    for rows, start, end in zip(
        np.split(query_indices, group_starts[1:]), starts, ends, strict=False
    ):
        scores[rows, start:end] = queries[rows] @ vectors[start:end].T
    return scores
