import numpy as np
import pytest

from wardlake.frames import create_local_df
from wardlake.llm.centroids import (
    fit_balanced_centroids,
    assign_posting_lists,
    build_neighbour_graph,
    select_probe_lists,
)
from wardlake.llm.neighbours import build_index, search, tune_ratio


def make_vectors_df(spark, rows):
    return create_local_df(spark, rows, "vec_id long, embedding array<double>")


def build_and_search_index(vectors_df, k, query_stride, **options):
    index = build_index(vectors_df, **options)
    ratio, _ = tune_ratio(index, k)
    return (
        index,
        ratio,
        sorted(
            map(
                tuple,
                search(
                    index, vectors_df.filter(f"vec_id % {query_stride} = 0"), k, ratio
                ).collect(),
            )
        ),
    )


def brute_force_search(matrix, k, query_stride):
    results = []
    for query_id in range(0, len(matrix), query_stride):
        scores = np.cumsum(matrix * matrix[query_id], axis=1)[:, -1]
        neighbour_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(neighbour_ids, 1)
        ]
    return results


@pytest.mark.parametrize("spread, lengths", [(0.2, 0.0), (5.0, 0.0), (1.0, 0.5)])
def test_recall_is_high_and_scores_are_exact(spark, spread, lengths):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(30, 16))[
        rng.integers(0, 30, 3_000)
    ] + spread * rng.normal(size=(3_000, 16))
    matrix *= rng.lognormal(0, lengths, (3_000, 1)) / np.linalg.norm(
        matrix, axis=1, keepdims=True
    )
    index, ratio, results = build_and_search_index(
        make_vectors_df(spark, enumerate(matrix.tolist())), 10, 20, list_size=50
    )

    ground_truth = {
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_search(matrix, 10, 20)
    }
    assert len(results) == len(ground_truth) and index.sizes.sum() == 3_000
    assert len(
        ground_truth
        & {(query_id, vec_id, score) for query_id, _, vec_id, score in results}
    ) >= 0.92 * len(ground_truth)
    if spread < 1:
        probe_lists = select_probe_lists(
            np.pad(matrix, ((0, 0), (0, 1))),
            index.centroids,
            index.graph,
            index.sizes,
            ratio,
            11,
        )
        assert (
            np.mean([len(list_ids) for list_ids in probe_lists])
            < len(index.centroids) / 5
        )


def test_ties_among_many_identical_vectors_resolve_to_lowest_ids(spark):
    matrix = np.array([[0.3, 0.7, 0.1]] * 2_500 + [[0.1, 0.1, 0.9]] * 5)
    assert build_and_search_index(
        make_vectors_df(spark, enumerate(matrix.tolist())), 3, 500
    )[2] == brute_force_search(matrix, 3, 500)


def test_posting_list_larger_than_tile_is_fully_scanned(spark):
    matrix = np.random.default_rng(1).normal(size=(2_500, 4))
    assert build_and_search_index(
        make_vectors_df(spark, enumerate(matrix.tolist())), 3, 2, max_sample=64
    )[2] == brute_force_search(matrix, 3, 2)


def test_ignores_invalid_vectors_and_deduplicates_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (1, [1.0]),
        (2, [-1.0, 0.0, 9.0]),
        (None, [5.0, 5.0]),
    ]
    vectors_df = make_vectors_df(
        spark, [*rows, rows[0], *zip(range(10, 70, 10), invalid_vectors, strict=True)]
    )
    assert build_and_search_index(vectors_df, 20, 10)[2] == [
        (0, 1, 1, 3.0),
        (0, 2, 2, -1.0),
    ]


def test_clusters_are_balanced_on_skewed_data():
    points = np.linspace(0, 1, 600)[:, None] ** 6
    assert fit_balanced_centroids(points, 6) == pytest.approx(
        points.reshape(6, 100).mean(axis=1, keepdims=True)
    )


def test_only_boundary_points_are_replicated():
    centroids = np.array([[0.0, 0.0], [2.0, 0.0], [0.0, 0.01]])
    assignments = assign_posting_lists(
        np.array([[0.1, -0.1], [0.99, -0.1], [2.2, 0.0]]),
        centroids,
        replicas=3,
        ratio=1.1,
    )
    assert [list_ids.tolist() for list_ids in assignments] == [[0], [0, 1], [1]]


def test_graph_search_finds_posting_lists_within_distance_ratio():
    centroids, points = np.split(
        np.random.default_rng(2).normal(size=(1_050, 4)), [1_000]
    )
    probe_lists = select_probe_lists(
        points, centroids, build_neighbour_graph(centroids), np.ones(1_000, int), 1.5, 1
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert [set(list_ids) for list_ids in probe_lists] == [
        set(np.flatnonzero(row <= 1.5 * row.min())) for row in distances
    ]
