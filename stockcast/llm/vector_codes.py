"""Product quantisation: encode a vector as one byte per contiguous, equal-length subvector.

Each subspace has its own codebook, fitted to all vectors with dual-tree Lloyd iterations.
The trees are built inside the tasks, one batch of vectors at a time.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.llm import dual_tree, words
from stockcast.llm.lloyd import (
    QuantizationGrid,
    digest,
    is_finite_vector,
    update_centroids,
    squared_norms,
)

MAX_ENTRIES = 256


@dataclass(frozen=True)
class Codebooks:
    """A fitted product quantiser.

    ``entries`` holds the centroids on ``grid``, indexed by subspace, centroid and component.
    """

    grid: QuantizationGrid
    entries: np.ndarray

    def digest(self) -> str:
        """Return the SHA-256 of the centroids, to check whether two sets of codes are comparable."""
        return digest(self.entries)

    def points(self, codes: np.ndarray) -> np.ndarray:
        """Reconstruct grid points from rows of centroid indices."""
        return self.entries[np.arange(len(self.entries)), codes].reshape(
            -1, self.grid.dimensions
        )


def fit_codebooks(
    vectors: DataFrame,
    parts: int = 16,
    entries: int = 64,
    iterations: int = 2,
    scale: float = 256,
) -> Codebooks:
    """Fit codebooks to all of ``vectors`` (``vec_id, embedding``), with one scan per iteration.

    Each codebook is initialised from the subvectors of the rows with the smallest ids, in id order.
    Each iteration assigns every subvector to its nearest centroid (ties go to the lower index) and
    updates each centroid to the floored mean of its cluster. Empty clusters keep their centroid.

    The model dimension is the most common vector length divisible by ``parts``, with ties going to
    the shortest. Vectors that are null, have a different length, or contain a null or non-finite
    component are ignored. Rows are not deduplicated, and null ids sort last for initialisation.
    With fewer vectors than ``entries``, each codebook has one centroid per vector, so empty input
    gives empty codebooks. Other columns are not read.
    """
    if parts < 1 or not 1 <= entries <= MAX_ENTRIES:
        raise ValueError(
            f"A code needs at least one part, and 1 to {MAX_ENTRIES} entries for each"
        )
    grid = QuantizationGrid(_infer_dimension(vectors, parts), scale)
    initial_points = grid.first_points(vectors, F.col("vec_id"), entries)
    codebooks = _split_subvectors(initial_points, parts)
    for _ in range(iterations if len(initial_points) else 0):
        codebooks = update_centroids(vectors, grid, codebooks, _centroid_totals)
    return Codebooks(grid, codebooks)


def encode(vectors: DataFrame, model: Codebooks) -> DataFrame:
    """Add the binary ``code`` and ``error``, its squared reconstruction error on the grid.

    Rows with vectors that fitting would ignore are dropped, as are all rows if the codebooks are
    empty. Ties go to the lower centroid index. Duplicate rows and null ids pass through, and
    existing output columns are overwritten.
    """

    @F.arrow_udf("code binary, error long")
    def encode_batch(embeddings: pa.Array) -> pa.Array:
        points = model.grid.points(embeddings)
        codes = np.stack(
            [part.entries() for part in _assign_centroids(points, model.entries)], 1
        )
        return words.as_structs(
            code=pa.array(map(bytes, codes.astype(np.uint8)), pa.binary()),
            error=squared_norms(points - model.points(codes)),
        )

    encoded = encode_batch("embedding")
    valid_vectors = model.grid.usable(vectors).filter(F.lit(model.entries.size > 0))
    return valid_vectors.withColumns(
        {name: encoded[name] for name in ("code", "error")}
    )


def decode(code: Column, model: Codebooks) -> Column:
    """Reconstruct a vector from its code, centred in its grid cell. A null code returns null."""

    @F.arrow_udf("array<double>")
    def decode_batch(codes: pa.Array) -> pa.Array:
        parts = len(model.entries)
        indices = np.frombuffer(
            b"".join(codes.fill_null(bytes(parts)).to_pylist()), np.uint8
        )
        vectors = (model.points(indices.reshape(-1, parts)) + 0.5) / model.grid.scale
        return pa.array(
            list(vectors), pa.list_(pa.float64()), mask=np.asarray(codes.is_null())
        )

    return decode_batch(code)


def _infer_dimension(vectors: DataFrame, parts: int) -> int:
    dimension = F.size("embedding")
    valid_vectors = vectors.filter(
        (dimension > 0) & (dimension % parts == 0) & is_finite_vector()
    )
    return valid_vectors.agg(F.mode(dimension, deterministic=True)).first()[0] or parts


def _split_subvectors(points: np.ndarray, parts: int) -> np.ndarray:
    return np.stack(np.split(points, parts, axis=1))


def _assign_centroids(
    points: np.ndarray, codebooks: np.ndarray
) -> list[dual_tree.Assignment]:
    return list(
        map(dual_tree.assign, _split_subvectors(points, len(codebooks)), codebooks)
    )


def _centroid_totals(points: np.ndarray, codebooks: np.ndarray) -> np.ndarray:
    return np.stack(
        [
            part.totals(codebooks.shape[1])
            for part in _assign_centroids(points, codebooks)
        ]
    )
