"""Exact k-means over embeddings, using the threshold algorithm for nearest-centroid search."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.llm.lloyd import (
    QuantizationGrid,
    digest,
    update_centroids,
    sum_by_centroid,
)
from stockcast.llm.threshold_walk import SortedCentroids
from stockcast.llm.words import as_structs


@dataclass(frozen=True)
class KMeansModel:
    """A fitted model with one row of ``centroids`` per cluster, quantized to ``grid``."""

    grid: QuantizationGrid
    centroids: np.ndarray

    def digests(self) -> list[str]:
        """Return the SHA-256 digest of each centroid."""
        return [digest(centroid) for centroid in self.centroids]


def fit_kmeans(
    vectors: DataFrame,
    grid: QuantizationGrid,
    num_clusters: int,
    iterations: int = 5,
    seed: int = 0,
) -> KMeansModel:
    """Fit k-means on all of ``vectors`` (``vec_id, embedding``), with one scan per iteration.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in that
    order. Each iteration assigns every vector to its nearest centroid, breaking ties by lowest
    index, and updates each centroid to the mean of its vectors, rounded down. An empty cluster
    keeps its centroid.

    Vectors are skipped if they are null, do not match the grid's dimension, or contain a null or
    non-finite component. Duplicate rows each count, and null ids sort last during initialisation.
    The number of clusters is capped at the number of vectors, so an empty table produces none.
    Other columns are not read.
    """
    if num_clusters < 1:
        raise ValueError("There must be at least one cluster")
    sample_key = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    )
    centroids = grid.first_points(vectors, sample_key, num_clusters)
    for _ in range(iterations if len(centroids) else 0):
        centroids = update_centroids(vectors, grid, centroids, _sum_by_cluster)
    return KMeansModel(grid, centroids)


def assign_clusters(vectors: DataFrame, model: KMeansModel) -> DataFrame:
    """Add the nearest ``cluster`` (lowest index on ties) and the squared ``distance`` to it.

    Rows with vectors that ``fit_kmeans`` would skip are dropped, as are all rows if the model has
    no clusters. Duplicate rows and null ids are kept. Existing ``cluster`` and ``distance`` columns
    are overwritten.
    """
    grid, centroids = model.grid, model.centroids

    @F.arrow_udf("cluster int, distance long")
    def find_nearest_centroid(embeddings: pa.Array) -> pa.Array:
        cluster_ids, distances = SortedCentroids(centroids).nearest(
            grid.points(embeddings)
        )
        return as_structs(cluster=cluster_ids.astype(np.int32), distance=distances)

    nearest = find_nearest_centroid("embedding")
    valid_vectors = grid.usable(vectors).filter(F.lit(len(centroids) > 0))
    return valid_vectors.withColumns(
        {name: nearest[name] for name in ("cluster", "distance")}
    )


def _sum_by_cluster(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    cluster_ids, _ = SortedCentroids(centroids).nearest(points)
    return sum_by_centroid(cluster_ids, points, 1, len(centroids))
