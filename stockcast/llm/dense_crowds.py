"""Exact similarity join for dense groups whose pairs cannot be pruned, such as templated texts.

Enumerating those pairs would shuffle every text once per candidate. Instead, each group is split
into blocks of bounded size. A task takes two blocks, computes all their overlaps with one matrix
product, and returns only the links needed to connect its matches. Each text is shingled once.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.llm.components import connected_components, to_stars
from stockcast.llm.frames import broadcast_if_small, lookup
from stockcast.llm.minhash import MinHash
from stockcast.storage import materialize_table

TEXTS_PER_BLOCK = 1024

# A text with more shingles than this counts as multiple texts when sizing blocks.
_SHINGLES_PER_TEXT = 256
_SHINGLES_PER_MATMUL = 4096


def find_dense_groups(members: DataFrame, probes: DataFrame) -> DataFrame:
    """Return ``node, crowd, blocks`` for groups that shuffle fewer texts as blocks than as pairs.

    A group (``crowd``) is a connected component of texts that share buckets, so no candidate pair
    spans two groups.
    """
    bucket_roots = materialize_table(
        members.groupBy("bucket").agg(
            F.min("node").alias("b"), F.count("*").alias("population")
        )
    )
    edges = lookup(
        members.selectExpr("bucket", "node AS a"), bucket_roots, "bucket", "population"
    )
    components = connected_components(
        materialize_table(edges.select("a", "b").distinct())
    )
    nodes = materialize_table(
        members.select("node", "size")
        .unionByName(
            probes.select("visitor.node", "partners"), allowMissingColumns=True
        )
        .groupBy("node")
        .agg(F.max("size").alias("size"), F.sum("partners").alias("partners"))
        .join(components, "node", "left")
        .withColumn("crowd", F.coalesce("component", "node"))
    )
    weighted_text_count = F.sum(F.ceil(F.col("size") / _SHINGLES_PER_TEXT))
    dense_groups = materialize_table(
        nodes.groupBy("crowd")
        .agg(
            F.count("*").alias("texts"),
            F.sum("partners").alias("pairs"),
            F.ceil(weighted_text_count / TEXTS_PER_BLOCK).alias("blocks"),
        )
        .filter("texts * blocks < 2 * pairs")
    )
    dense_nodes = lookup(nodes, dense_groups, "crowd", "texts")
    return materialize_table(dense_nodes.select("node", "crowd", "blocks"))


def spanning_links(
    dense_nodes: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return links ``a, b`` that give the same components as all similar pairs in dense groups."""

    def link_blocks(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        blocks = table["block"].to_numpy()
        left = np.flatnonzero(blocks == blocks.min())
        right = np.flatnonzero(blocks == blocks.max())
        shingle_sets = table["shingles"].combine_chunks()
        sizes = table["size"].to_numpy()
        overlaps = _intersection_sizes(
            shingle_sets.take(left), shingle_sets.take(right)
        )
        min_percent = minhash.min_percent
        a, b = np.nonzero(
            (100 + min_percent) * overlaps
            >= min_percent * (sizes[left, None] + sizes[right])
        )
        return pa.table(
            list(to_stars(np.stack([nodes[left[a]], nodes[right[b]]]))), ["a", "b"]
        )

    shingled_texts = materialize_table(
        texts.join(broadcast_if_small(dense_nodes), "node").select(
            *dense_nodes.columns,
            "size",
            F.pmod(F.xxhash64("node"), "blocks").alias("block"),
            minhash.shingles(F.col("text")).alias("shingles"),
        )
    )
    return materialize_table(
        shingled_texts.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        )
        .groupBy("crowd", F.least("block", "other"), F.greatest("block", "other"))
        .applyInArrow(link_blocks, "a long, b long")
    )


def _intersection_sizes(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the left and right sets."""
    shared = np.intersect1d(left.flatten(), right.flatten())
    sides = []
    for shingle_sets in (left, right):
        shingles, rows = (
            shingle_sets.flatten().to_numpy(),
            shingle_sets.value_parent_indices().to_numpy(),
        )
        is_shared = np.isin(shingles, shared)
        sides.append(
            (
                len(shingle_sets),
                rows[is_shared],
                np.searchsorted(shared, shingles[is_shared]),
            )
        )

    def build_incidence_matrix(
        num_sets: int, rows: np.ndarray, columns: np.ndarray, chunk: int
    ) -> np.ndarray:
        matrix = np.zeros((num_sets, _SHINGLES_PER_MATMUL), np.float32)
        in_chunk = columns // _SHINGLES_PER_MATMUL == chunk
        matrix[rows[in_chunk], columns[in_chunk] % _SHINGLES_PER_MATMUL] = 1
        return matrix

    overlaps = np.zeros((len(left), len(right)))
    for chunk in range(len(shared) // _SHINGLES_PER_MATMUL + 1):
        overlaps += (
            build_incidence_matrix(*sides[0], chunk)
            @ build_incidence_matrix(*sides[1], chunk).T
        )
    return overlaps
