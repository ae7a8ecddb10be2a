"""Tests for exact and approximate inner product search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from airlens.llm.approximate_search import build_index
from airlens.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    pairwise_distances,
    unit,
)
from airlens.llm.exact_search import BallTree, Scoreboard, exact_top_k, quantize
from tests.compare import values
from tests.llm import brute_force
from tests.llm.samples import table, with_clashing_columns

COLUMNS = ("query_id", "rank", "vec_id", "score")
INVALID_VECTOR_ROWS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan]),
    (93, [1.0, -math.inf]),
    (None, [9.0]),
]


def embeddings(rows, element_type="double"):
    return with_clashing_columns(
        table(f"vec_id long, embedding array<{element_type}>", rows)
    )


def generate_clustered_vectors(n, dim, seed=0):
    rng = np.random.default_rng(seed)
    centers = rng.normal(size=(12, dim))
    return centers[rng.integers(12, size=n)] + 0.3 * rng.normal(size=(n, dim))


def test_exact_search_breaks_ties_by_id_across_shards_and_blocks():
    points = np.floor(2 * generate_clustered_vectors(1500, 6)).astype(int)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = embeddings(vectors.items(), "long")
    neighbors_df = exact_top_k(
        df, df.filter("vec_id % 25 = 0"), 7, shard_rows=160, block_rows=25
    )
    assert values(neighbors_df, *COLUMNS) == brute_force.find_top_k_neighbors(
        vectors, range(0, 1500, 25), 7
    )


def test_ball_tree_prunes_most_vectors_and_prunes_more_given_kth_score():
    points = np.floor(64 * generate_clustered_vectors(20_000, 4))
    tree = BallTree(np.arange(len(points)), points)
    queries = points[:50]
    top_k = Scoreboard(np.full(50, -(10**9)), 5)
    n_scored = tree.search(queries, None, top_k)
    assert (
        top_k.best()[2].reshape(50, 5) == -np.sort(-queries @ points.T)[:, :5]
    ).all()
    assert tree.search(queries, None, Scoreboard(top_k.floor, 5)) < n_scored
    assert n_scored < 0.4 * 50 * len(points)


def test_exact_search_handles_edge_case_rows():
    valid_vectors = {1: [0.0, 0.0], 2: [-0.01], 3: []}
    valid_vectors |= {4: [2.0**24 + 1 / 64, 1], 5: [2.0**24 - 1 / 64, 0, 3]}
    df = embeddings(
        [
            *valid_vectors.items(),
            *INVALID_VECTOR_ROWS,
            (4, [0.0]),
            (2, [-0.01]),
            (94, [1e30]),
        ]
    )
    df = df.withColumn("embedding", quantize("embedding", 64))
    quantized = {
        n: [math.floor(64 * x) for x in [*v, 0, 0, 0][:3]]
        for n, v in valid_vectors.items()
    }
    assert values(
        exact_top_k(df, df, 20), *COLUMNS
    ) == brute_force.find_top_k_neighbors(quantized, quantized, 20)
    assert exact_top_k(df.limit(0), df, 3).isEmpty()
    assert exact_top_k(df, df.limit(0), 3).isEmpty()


def test_clusters_are_balanced_and_graph_finds_centroids_within_distance_ratio():
    points = unit(
        np.vstack(
            [
                generate_clustered_vectors(4000, 16),
                5 + generate_clustered_vectors(4000, 16, seed=1),
            ]
        )
    )
    centroids = fit_balanced_centroids(points, 400, np.random.default_rng(0))
    distances = pairwise_distances(points, centroids)
    assert np.bincount(distances.argmin(axis=1)).max() <= 3 * len(points) / 400
    graph = CentroidGraph.of(centroids)
    matches = [
        set(graph.search(point, 1.3, 1)) == set(np.flatnonzero(row <= 1.3 * row.min()))
        for point, row in zip(points[::40], distances[::40])
    ]
    assert np.mean(matches) >= 0.97
    assert len(graph.search(points[0], 1.0, 10**6)) == len(centroids)


@pytest.mark.parametrize("uneven", [False, True])
def test_approximate_search_meets_recall_target_with_exact_scores(uneven):
    rng = np.random.default_rng(2)
    points = unit(generate_clustered_vectors(2400, 24))
    if uneven:
        points *= rng.lognormal(0, 0.5, (len(points), 1))
        points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = embeddings(vectors.items())
    queries = df.filter("vec_id % 20 = 0")
    index = build_index(df, list_rows=40, sample_rows=1500, part_rows=250)
    ratio = index.ratio_for_recall(queries, 10, n_trials=60)
    actual = values(index.search(queries, 10, ratio, block_rows=20), *COLUMNS)

    expected = brute_force.find_top_k_neighbors(vectors, range(0, 2400, 20), 10)
    assert [hit[:2] for hit in actual] == [hit[:2] for hit in expected]
    assert len(
        {hit[::2] for hit in actual} & {hit[::2] for hit in expected}
    ) >= 0.9 * len(expected)
    assert actual == sorted(actual, key=lambda hit: (hit[0], -hit[3], hit[2]))
    assert all(
        score == pytest.approx(points[q] @ points[v], 1e-12)
        for q, _, v, score in actual
    )
    posting_ids = values(index.postings, "id")
    assert set(posting_ids) == set(vectors) and len(vectors) < len(
        posting_ids
    ) <= 4 * len(vectors)
    assert (
        index.postings.groupBy("list", "part").count().agg(F.max("count")).first()[0]
        < 320
    )


def test_approximate_search_handles_edge_cases_and_fewer_than_k_candidates():
    valid_vectors = {1: [1.0, 2.0], 2: [1.0, 2.0], 3: [-3.0], 4: [0.5, 0.25]}
    df = embeddings(
        [
            *valid_vectors.items(),
            *INVALID_VECTOR_ROWS,
            (5, [0.0, -0.0]),
            (6, []),
            (1, [1.0, 2.0]),
        ]
    )
    index = build_index(df, list_rows=1)
    padded = valid_vectors | {3: [-3.0, 0.0]}
    assert values(
        index.search(df, 20, 1.0), *COLUMNS
    ) == brute_force.find_top_k_neighbors(padded, padded, 20)
    empty_index = build_index(df.limit(0))
    assert empty_index.search(df, 3, empty_index.ratio_for_recall(df, 3)).isEmpty()
