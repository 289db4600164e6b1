"""Lloyd's k-means update on an integer grid, shared by clustering and vector quantization.

Integer sums are order-independent, so a fit produces exactly the same centroids regardless of
partitioning or task retries.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Takes points and centroids. Returns each centroid's component sums, followed by its point count.
TotalsFn = Callable[[np.ndarray, np.ndarray], np.ndarray]

_MAX_NORM = 1.5e9


def is_finite_vector() -> Column:
    """Return whether ``embedding`` is non-null and has no null, NaN or infinite components."""
    # These functions support codegen, unlike a lambda. A null element makes ``array_contains``
    # return null, and NaN sorts highest.
    neg_inf = F.lit(-math.inf).cast("float")
    return ~F.array_contains("embedding", neg_inf) & (
        F.array_max("embedding") < math.inf
    )


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantizes each of a vector's ``dimensions`` components ``x`` to ``floor(scale * x)``."""

    dimensions: int
    scale: float = 256

    def usable(self, vectors_df: DataFrame) -> DataFrame:
        """Return the rows whose ``embedding`` is finite and matches the grid's dimensions."""
        return vectors_df.filter(
            (F.size("embedding") == self.dimensions) & is_finite_vector()
        )

    def points(self, embeddings: pa.Array) -> np.ndarray:
        """Quantize valid embeddings into an integer matrix with one row per vector.

        Raises:
            OverflowError: If a vector's norm is so large that a squared distance could overflow
                64 bits.
        """
        components = embeddings.flatten().to_numpy().astype(np.float64)
        points = np.floor(self.scale * components).reshape(-1, self.dimensions)
        if squared_norms(points).max(initial=0) > _MAX_NORM**2:
            raise OverflowError(
                f"A length exceeds {_MAX_NORM / self.scale:g}; lower the scale"
            )
        return points.astype(np.int64)

    def first_points(
        self, vectors_df: DataFrame, rank: Column, num_points: int
    ) -> np.ndarray:
        """Collect and quantize the ``num_points`` valid vectors with the lowest ``rank``.

        Null ranks sort last, and ties are broken by the vectors' components.
        """
        ranked_df = self.usable(vectors_df).select(rank.alias("rank"), "embedding")
        top_df = ranked_df.orderBy(F.asc_nulls_last("rank"), "embedding").limit(
            num_points
        )
        return self.points(top_df.toArrow()["embedding"].combine_chunks())


def update_centroids(
    vectors_df: DataFrame,
    grid: QuantizationGrid,
    centroids: np.ndarray,
    totals_fn: TotalsFn,
) -> np.ndarray:
    """Update each centroid to the floored mean of its points, leaving empty clusters unchanged.

    Each task pre-aggregates its vectors and emits one partial sum per centroid component, so no
    vectors are shuffled, however skewed the cluster sizes are.
    """
    shape = (*centroids.shape[:-1], centroids.shape[-1] + 1)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64)
        for batch in filter(len, batches):
            totals += totals_fn(grid.points(batch["embedding"]), centroids)
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": nonzero_indices, "total": totals.flat[nonzero_indices]}
        )

    partial_totals_df = (
        grid.usable(vectors_df)
        .select("embedding")
        .mapInArrow(aggregate_partition, "cell long, total long")
    )
    totals_table = (
        partial_totals_df.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    )
    totals = np.zeros(shape, np.int64)
    totals.flat[totals_table["cell"].to_numpy()] = totals_table["total"].to_numpy()
    sums, counts = totals[..., :-1], totals[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids)


def sum_by_centroid(
    centroid_ids: np.ndarray,
    sums: np.ndarray,
    counts: np.ndarray | int,
    num_centroids: int,
) -> np.ndarray:
    """Aggregate the sums and counts of points, or groups of points, by their assigned centroid."""
    totals = np.zeros((sums.shape[1] + 1, num_centroids), np.int64)
    for total, values in zip(totals, [*sums.T, counts], strict=True):
        np.add.at(total, centroid_ids, values)
    return totals.T


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norms along the last axis."""
    return np.einsum("...i,...i->...", vectors, vectors)


def digest(centroids: np.ndarray) -> str:
    """Return a fit's fingerprint: the SHA-256 of all components as comma-separated decimals."""
    return hashlib.sha256(",".join(map(str, centroids.flat)).encode()).hexdigest()
