"""Tests for threshold-algorithm clustering against a brute-force reference."""

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockcast.llm import clustering
from stockcast.llm.lloyd import QuantizationGrid
from stockcast.llm.threshold_walk import UNKNOWN_DISTANCE, SortedCentroids
from tests.compare import collect_records
from tests.llm import samples

# Small bounds produce many ties; large ones give distances on either side of the 32-bit limit.
COORDINATE_BOUNDS = [1, 3, 1000, 20_000, 2**29]


def reference_clusters(rows):
    valid_rows, points = samples.quantize_embeddings(rows)
    sampling_hashes = [
        hashlib.sha256(f"2:{row['vec_id']}".encode()).hexdigest() for row in valid_rows
    ]
    centroids, assignments, distances = samples.reference_kmeans(
        points, points[np.argsort(sampling_hashes)[:40]], 5
    )
    return [
        {
            "vec_id": row["vec_id"],
            "cluster": int(cluster),
            "distance": int(distance),
            "cluster_inertia": int(distances[assignments == cluster].sum()),
            "inertia": int(distances.sum()),
            "centroid_sha256": samples.hash_integers(centroids[cluster]),
        }
        for row, cluster, distance in zip(valid_rows, assignments, distances)
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.integers(1, 6),
    st.integers(1, 30),
    st.sampled_from(COORDINATE_BOUNDS),
    st.integers(0, 99),
)
def test_search_finds_nearest_centroid_and_breaks_ties_by_index(
    dimensions, num_centroids, bound, seed
):
    rng = np.random.default_rng(seed)
    points, centroids = (
        rng.integers(-bound, bound + 1, (n, dimensions)) for n in (50, num_centroids)
    )
    _, *expected = samples.reference_kmeans(points, centroids, 0)
    assert np.array_equal(SortedCentroids(centroids).nearest(points), expected)


def test_search_stops_early_for_well_separated_clusters():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-10_000, 10_000, (200, 8))
    points = centroids.repeat(5, 0) + rng.integers(-20, 20, (1000, 8))
    assert (SortedCentroids(centroids).walk(points) != UNKNOWN_DISTANCE).mean() < 0.03


def test_search_continues_when_lower_bound_equals_best_distance():
    nearest, _ = SortedCentroids(np.array([[1], [-1]])).nearest(np.array([[0]]))
    assert nearest.tolist() == [0]


def test_kmeans_is_independent_of_partitioning_and_preserves_extra_columns(spark):
    table = samples.make_arrow_table(
        samples.EMBEDDINGS_SCHEMA,
        [*samples.make_edge_case_embeddings(), (None, [1.0] * 64)],
    )
    single_partition_df, multi_partition_df = (
        spark.createDataFrame(table).repartition(n) for n in (1, 7)
    )
    first_model, second_model = (
        clustering.fit_kmeans(df, QuantizationGrid(64), 5, 2)
        for df in (single_partition_df, multi_partition_df)
    )
    assert first_model.digests() == second_model.digests()
    assigned = collect_records(
        clustering.assign_clusters(
            multi_partition_df.withColumn("cluster", multi_partition_df.label),
            first_model,
        )
    )
    assert len(assigned) == 304 and all(map(samples.has_extra_columns, assigned))
    assert {row["cluster"] for row in assigned} <= set(range(5))


def test_rejects_components_that_overflow_exact_distances(spark):
    vectors_df = spark.createDataFrame(
        [(1, [1e30])], "vec_id long, embedding array<float>"
    )
    with pytest.raises(OverflowError, match="lower the scale"):
        clustering.fit_kmeans(vectors_df, QuantizationGrid(1), 1)
