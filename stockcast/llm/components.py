"""Distributed connected components for graphs of any size."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.llm.frames import balanced_join
from stockcast.storage import materialize_table

_SCHEMA = "node long, component long"


def connected_components(
    links: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Return ``node, component`` for a materialized table of edges ``a, b`` between long ids.

    A component is identified by its smallest node, which is omitted from the ``node`` column.

    Each task contracts its partition of the edges into star graphs. Between rounds, every node is
    pointed at its grandparent (pointer jumping) and the edges are repartitioned by their larger
    endpoint. This halves path lengths and avoids skew from the root of a very large star.
    """
    num_tasks = max(math.ceil(links.count() / links_per_task), 1)
    edges = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    stars = materialize_table(
        edges.repartition(num_tasks).mapInArrow(_contract_partition, _SCHEMA)
    )
    while num_tasks > 1 and not _has_converged(stars):
        parents = stars.groupBy(F.col("node").alias("component")).agg(
            F.min("component").alias("above")
        )
        reparented = balanced_join(
            stars, materialize_table(parents), "component", "left"
        ).select("node", F.coalesce("above", "component").alias("component"))
        stars = materialize_table(
            reparented.repartition(num_tasks, "node").mapInArrow(
                _contract_partition, _SCHEMA
            )
        )
    return stars


def _has_converged(stars: DataFrame) -> bool:
    """Return whether every node either is a root or is a leaf with exactly one parent."""
    roots = stars.select(F.col("component").alias("node")).distinct()
    node_counts = stars.select("node").union(roots).groupBy("node").count()
    return node_counts.filter(F.col("count") > 1).isEmpty()


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if edge_arrays:
        yield pa.record_batch(
            list(to_stars(np.hstack(edge_arrays))), ["node", "component"]
        )


def to_stars(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Map each non-root node of a ``(2, n)`` edge array to the smallest node in its component."""
    nodes, node_indices = np.unique(edges.ravel(), return_inverse=True)
    left, right = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    is_leaf = nodes[root] != nodes
    return nodes[is_leaf], nodes[root[is_leaf]]
