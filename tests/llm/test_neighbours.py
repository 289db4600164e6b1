"""Tests comparing inverted multi-index search with brute-force nearest neighbour search."""

import math
from dataclasses import replace

import numpy as np
import pytest
from stockcast.llm.multi_index import Codebooks
from stockcast.llm.neighbours import build_index, search
from tests.activity import watch
from tests.compare import assert_same_rows, collect_records


def table(spark, rows):
    schema = "vec_id long, embedding array<double>, cell string, score string"
    return spark.createDataFrame([(*row, "extra", "extra") for row in rows], schema)


def brute_force_neighbours(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    rows = []
    for query_id in query_ids:
        scores = (matrix * vectors[query_id]).sum(axis=1)
        ranked_indices = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id]
        rows += [
            {
                "query_id": query_id,
                "rank": rank,
                "vec_id": int(ids[i]),
                "score": float(scores[i]),
            }
            for rank, i in enumerate(ranked_indices[:k], 1)
        ]
    return rows


def compute_recall(actual, expected):
    expected_pairs, actual_pairs = (
        {(r["query_id"], r["vec_id"]) for r in rows} for rows in (expected, actual)
    )
    return len(expected_pairs & actual_pairs) / len(expected_pairs)


def test_traversal_visits_every_cell_in_order_of_summed_distance():
    rng = np.random.default_rng(1)
    codebooks = Codebooks.fit(rng.normal(size=(300, 7)), 9)
    query = rng.normal(size=7)
    cell_distances = np.add.outer(*codebooks.distances(query)).ravel()
    assert list(codebooks.traverse(query)) == np.argsort(cell_distances).tolist()


def test_search_on_clustered_vectors_with_varying_norms_and_skew(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(40, 16))[rng.integers(40, size=3000)]
    points = (points + 0.3 * rng.normal(size=points.shape)) * rng.uniform(
        0.5, 2, (3000, 1)
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = table(spark, vectors.items())
    expected = brute_force_neighbours(vectors, range(0, 3000, 20), 10)
    index = build_index(vectors_df, k=10, sample_rows=1000)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    assert (
        index.cell_sizes.sum() == 3000 and index.depth < index.codebooks.cell_count / 3
    )
    assert (
        compute_recall(collect_records(search(index, queries_df, k=10)), expected)
        >= 0.9
    )

    exhaustive_index = replace(index, depth=index.codebooks.cell_count)
    assert_same_rows(
        collect_records(
            search(exhaustive_index, queries_df, 10, shard_rows=300, block_queries=60)
        ),
        expected,
    )


def test_shards_are_replicated_only_as_needed_by_queries(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(25, 32))[rng.integers(25, size=10_000)]
    vectors = dict(enumerate((points + 0.2 * rng.normal(size=points.shape)).tolist()))
    vectors_df = table(spark, vectors.items())
    index = build_index(vectors_df, k=10, sample_rows=2000)
    with watch(spark) as activity:
        actual = collect_records(
            search(
                index, vectors_df.filter("vec_id % 20 = 0"), 10, 250, block_queries=10
            )
        )
    replication_factor = max(activity.shuffled_by("shard", "block")) / len(vectors)
    # Sending every shard to all 50 query blocks would give a replication factor of 50.
    assert replication_factor < 10
    assert (
        compute_recall(
            actual, brute_force_neighbours(vectors, range(0, 10_000, 20), 10)
        )
        >= 0.9
    )


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 2.0, 3.0]),
        (2, [2.0]),
        (2, [2.0]),
        (3, [-1.0, 0.0, 0.0]),
        (4, [0.0, 1.0]),
    ]
    vectors_df = table(
        spark, [*enumerate(invalid_vectors, 10), (None, [9.0, 9.0, 9.0]), *valid_rows]
    )
    neighbours_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id NOT IN (3, 4)")
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (1, 1, 2, 2.0),
        (1, 2, 2, 2.0),
        (1, 3, 4, 2.0),
        (1, 4, 3, -1.0),
        (2, 1, 1, 2.0),
        (2, 2, 4, 0.0),
        (2, 3, 3, -2.0),
    ]


def test_empty_input(spark):
    empty_df = table(spark, [])
    single_row_df = table(spark, [(1, [1.0])])
    assert search(build_index(empty_df), single_row_df).collect() == []
    index = build_index(single_row_df)
    assert (
        search(index, empty_df).collect()
        == search(index, single_row_df).collect()
        == []
    )
