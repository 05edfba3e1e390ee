"""Test that the vector index matches brute-force search while probing only some inverted lists."""

import numpy as np
import pytest

from tests.comparing import assert_rows_equal
from tests.llm.corpus import table
from tillmark.llm.centroids import fit_centroids, l2_normalize
from tillmark.llm.neighbours import build_index

SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_top_k(vectors: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    hits = []
    for query_id in query_ids:
        scores = np.cumsum(vectors.astype(float) * vectors[query_id], 1)[:, -1]
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        hits += [
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(ranked_ids[:k], start=1)
        ]
    return hits


def clustered(rng: np.random.Generator, count: int) -> np.ndarray:
    return 3 * rng.normal(size=(40, 24))[rng.integers(40, size=count)] + rng.normal(
        size=(count, 24)
    )


@pytest.mark.parametrize("shape", ["uniform", "clustered with uneven lengths"])
def test_recall_against_brute_force(spark, shape):
    rng = np.random.default_rng(0)
    if shape == "uniform":
        vectors = l2_normalize(rng.normal(size=(6_000, 24))).astype("f4")
    else:
        vectors = (clustered(rng, 6_000) * rng.lognormal(0, 0.4, (6_000, 1))).astype(
            "f4"
        )
    vectors_df = table(spark, list(enumerate(vectors)), SCHEMA)
    queries_df = vectors_df.where("vec_id % 10 = 0")

    index = build_index(vectors_df)
    tuning = index.tune(queries_df, k=10)
    actual = index.search(queries_df, 10, tuning.ratio).drop("rank").collect()

    exact_hits = brute_force_top_k(vectors, range(0, 6_000, 10), 10)
    ground_truth = {
        (query_id, vec_id, score) for query_id, _, vec_id, score in exact_hits
    }
    recall = len(ground_truth & set(map(tuple, actual))) / len(ground_truth)
    assert len(actual) == len(ground_truth)
    assert recall >= 0.9 and recall == pytest.approx(tuning.recall, abs=0.03)
    assert index.rows.where("size(lists) BETWEEN 1 AND 3").count() == 6_000
    assert index.list_sizes.sum() > 6_000


@pytest.mark.usefixtures("at_scale")
def test_probing_all_lists_is_exact_with_many_duplicates_and_small_tiles(spark):
    vectors = np.random.default_rng(1).normal(size=(600, 8)).astype("f4")
    vectors[::3] = vectors[0]
    vectors_df = table(spark, list(enumerate(vectors)), SCHEMA)

    result_df = build_index(vectors_df, list_size=20).search(
        vectors_df.where("vec_id % 4 = 0"), 7, 1e9, 100
    )

    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        vectors, range(0, 600, 4), 7
    )


def test_search_returns_k_results_per_query_at_minimum_probe_ratio(spark):
    vectors = clustered(np.random.default_rng(3), 400).astype("f4")
    vectors_df = table(spark, list(enumerate(vectors)), SCHEMA)
    assert (
        build_index(vectors_df, list_size=5).search(vectors_df, 30, ratio=1).count()
        == 400 * 30
    )


def test_invalid_vectors_are_ignored_and_short_vectors_are_padded(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    valid_rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [-3.0]), (3, [0.5, 0.5, 9.0])]
    vectors_df = table(
        spark,
        [*enumerate(invalid_vectors, start=10), (None, [1.0]), *valid_rows],
        SCHEMA,
    )
    vectors_df = vectors_df.selectExpr("*", "0 AS lists", "0 AS score")
    queries_df = vectors_df.where("vec_id NOT IN (2, 3)")

    index = build_index(vectors_df)

    result_df = index.search(queries_df, 5, index.tune(queries_df, 5).ratio)
    assert_rows_equal(result_df, [(1, 1, 3, 1.5), (1, 2, 2, -3.0)])


@pytest.mark.parametrize("vectors", [[], [(0, [1.0])]], ids=["empty", "alone"])
def test_search_returns_no_results_for_empty_or_single_vector_index(spark, vectors):
    vectors_df = table(spark, vectors, SCHEMA)
    index = build_index(vectors_df)
    assert index.search(vectors_df, 3, index.tune(vectors_df, 3).ratio).collect() == []


def test_lists_are_balanced_and_graph_selects_centroids_within_probe_ratio():
    points = l2_normalize(clustered(np.random.default_rng(2), 8_000))
    graph = fit_centroids(points, 200)
    list_sizes = np.bincount(graph.assign(points, 1, 1.0)[1], minlength=200)
    squared_distances = 2 - 2 * points[:300] @ graph.centroids.T
    expected = squared_distances <= 1.3**2 * np.maximum(
        squared_distances.min(1, keepdims=True), graph.typical_gap
    )

    selected = graph.select(points[:300], 1.3)

    assert list_sizes.max() < 3 * list_sizes.mean()
    assert selected[expected].mean() > 0.97
    assert selected.mean() < 0.1
