"""Tests comparing product quantization by dual-tree Lloyd iterations with brute force."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockcast.llm import dual_tree, vector_codes
from tests.compare import collect_records
from tests.llm import samples


def reference_codes(rows):
    valid_rows, points = samples.quantize_embeddings(
        sorted(rows, key=lambda row: row["vec_id"])
    )
    fits = [
        samples.reference_kmeans(subvectors, subvectors[:64], 2)
        for subvectors in np.split(points, 16, axis=1)
    ]
    codebooks, codes, errors = map(np.array, zip(*fits))
    error_by_label = Counter()
    for row, error in zip(valid_rows, errors.sum(0).tolist()):
        error_by_label[row["label"]] += error
    return [
        {
            "vec_id": row["vec_id"],
            "code": bytes(code).hex(),
            "error": error,
            "label_error": error_by_label[row["label"]],
            "codebooks_sha256": samples.hash_integers(codebooks),
        }
        for row, code, error in zip(
            valid_rows, codes.T.tolist(), errors.sum(0).tolist()
        )
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 5),
    st.integers(1, 400),
    st.integers(1, 70),
    st.sampled_from([1, 4, 2**29]),
)
def test_dual_tree_finds_nearest_centroids_and_cluster_totals(
    dim, num_points, num_centroids, max_abs
):
    rng = np.random.default_rng(num_points)
    points, codebook = (
        rng.integers(-max_abs, max_abs + 1, (n, dim))
        for n in (num_points, num_centroids)
    )
    _, nearest, _ = samples.reference_kmeans(points, codebook, 0)
    assignment = dual_tree.assign(points, codebook)
    assert np.array_equal(assignment.entries(), nearest)
    totals = [
        [*points[nearest == n].sum(0), (nearest == n).sum()]
        for n in range(num_centroids)
    ]
    assert np.array_equal(assignment.totals(num_centroids), totals)


def test_clustered_points_are_mostly_assigned_at_node_level():
    rng = np.random.default_rng(0)
    codebook = rng.integers(-1000, 1000, (50, 4))
    points = codebook[rng.integers(50, size=20_000)] + rng.integers(-9, 9, (20_000, 4))
    assignment = dual_tree.assign(points, codebook)
    assert len(assignment.singles) + len(assignment.nodes) < 0.15 * len(points)


def test_reconstruction_error_matches_reported_error(spark):
    table = samples.make_arrow_table(
        samples.EMBEDDINGS_SCHEMA,
        [*samples.make_edge_case_embeddings(), (None, [1.0] * 64)],
    )
    vectors_df = (
        spark.createDataFrame(table).repartition(5).withColumn("code", F.lit(0))
    )
    model = vector_codes.fit_codebooks(vectors_df, parts=8, entries=10)
    assert (
        model.digest()
        == vector_codes.fit_codebooks(vectors_df.coalesce(1), 8, 10).digest()
    )
    decoded_col = vector_codes.decode(
        F.when(F.isnotnull("vec_id"), F.col("code")), model
    )
    rows = collect_records(
        vector_codes.encode(vectors_df, model).withColumn("restored", decoded_col)
    )
    assert len(rows) == 304 and all(map(samples.has_extra_columns, rows))
    for row in rows:
        if row["vec_id"] is None:
            assert row["restored"] is None
        else:
            original, reconstructed = np.floor(
                256 * np.array([row["embedding"], row["restored"]])
            )
            assert ((original - reconstructed) ** 2).sum() == row["error"]
