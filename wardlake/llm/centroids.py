"""In-memory components of the posting-list index: balanced centroids and the neighbour graph used to search them."""

import numpy as np

from wardlake.llm.arrays import run_offsets, expand_runs

_SPLIT_PASSES = 8
_GRAPH_DEGREE = 16
_BEAM_WIDTH = 16
_PAIRS_PER_BATCH = 2**17


def fit_balanced_centroids(points: np.ndarray, k: int) -> np.ndarray:
    """Return the centroids of ``k`` equal-sized clusters, using bisecting k-means with proportional splits."""
    if k == 1:
        return points.mean(axis=0, keepdims=True)
    split_idx = len(points) * (k // 2) // k
    direction = points[-1] - points[0]
    for _ in range(_SPLIT_PASSES):
        order = np.argsort(points @ direction, kind="stable")
        left = points[order[:split_idx]]
        right = points[order[split_idx:]]
        direction = right.mean(axis=0) - left.mean(axis=0)
    return np.vstack(
        [
            fit_balanced_centroids(left, k // 2),
            fit_balanced_centroids(right, k - k // 2),
        ]
    )


def build_neighbour_graph(centroids: np.ndarray) -> np.ndarray:
    """Link each centroid to its nearest neighbours, plus the previous and next by index to keep the graph connected."""
    nearest = np.vstack(
        [
            _find_nearest_centroids(batch, centroids, _GRAPH_DEGREE + 1)[0]
            for batch in _split_into_batches(centroids, len(centroids))
        ]
    )
    ring_neighbours = (np.arange(len(centroids))[:, None] + [-1, 1]) % len(centroids)
    return np.hstack([nearest, ring_neighbours])


def assign_posting_lists(
    points: np.ndarray, centroids: np.ndarray, replicas: int, ratio: float
) -> list[np.ndarray]:
    """Return each point's posting lists: its nearest centroid's first, then any replicas near a cluster boundary.

    An additional centroid qualifies if it is at most ``ratio`` times as far as the nearest. It is pruned if it is
    closer to an already selected centroid than to the point, since a search that probes one tends to probe the other.
    """
    assignments = []
    for batch in _split_into_batches(points, len(centroids)):
        nearest, distances = _find_nearest_centroids(batch, centroids, replicas)
        is_selected = distances <= ratio * distances[:, :1]
        for rank in range(1, nearest.shape[1]):
            centroid_distances = np.linalg.norm(
                centroids[nearest[:, :rank]] - centroids[nearest[:, rank, None]], axis=2
            )
            is_selected[:, rank] &= ~(
                is_selected[:, :rank] & (centroid_distances <= distances[:, rank, None])
            ).any(axis=1)
        assignments += [
            candidates[mask]
            for candidates, mask in zip(nearest, is_selected, strict=True)
        ]
    return assignments


def select_probe_lists(
    points: np.ndarray,
    centroids: np.ndarray,
    graph: np.ndarray,
    sizes: np.ndarray,
    ratio: float,
    min_candidates: int,
) -> list[np.ndarray]:
    """Select the posting lists to probe for each query point, using beam search over the centroid graph.

    A list is probed if its centroid is at most ``ratio`` times as far as the nearest. More lists are added until their
    ``sizes`` total at least ``min_candidates``.
    """
    num_centroids, probe_lists = len(centroids), []
    entry_points = np.arange(0, num_centroids, int(num_centroids**0.5))
    for batch in _split_into_batches(points, num_centroids):
        frontier = (
            np.arange(len(batch))[:, None] * num_centroids + entry_points
        ).ravel()
        pairs = np.empty(0, np.int64)
        distances = np.empty(0)
        is_expanded = np.empty(0, bool)
        while len(frontier):
            pairs = np.append(pairs, frontier)
            is_expanded = np.append(is_expanded, np.zeros(len(frontier), bool))
            distances = np.append(
                distances,
                np.linalg.norm(
                    batch[frontier // num_centroids]
                    - centroids[frontier % num_centroids],
                    axis=1,
                ),
            )
            order = np.lexsort((pairs, distances, pairs // num_centroids))
            pairs = pairs[order]
            distances = distances[order]
            is_expanded = is_expanded[order]

            query_idx, rank = expand_runs(np.bincount(pairs // num_centroids))
            nearest_idx = np.arange(len(pairs)) - rank
            size_offsets = run_offsets(sizes[pairs % num_centroids])
            is_probed = (distances / ratio <= distances[nearest_idx]) | (
                size_offsets - size_offsets[nearest_idx] < min_candidates
            )
            should_expand = ~is_expanded & (is_probed | (rank < _BEAM_WIDTH))
            is_expanded |= should_expand
            frontier = np.setdiff1d(
                query_idx[should_expand, None] * num_centroids
                + graph[pairs[should_expand] % num_centroids],
                pairs,
            )
        probe_lists += np.split(
            pairs[is_probed] % num_centroids,
            np.cumsum(np.bincount(query_idx[is_probed]))[:-1],
        )
    return probe_lists


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each point's ``k`` nearest centroids, nearest first."""
    distance_scores = (centroids**2).sum(axis=1) - 2 * points @ centroids.T
    nearest = np.sort(
        np.argpartition(distance_scores, min(k, len(centroids)) - 1, axis=1)[:, :k],
        axis=1,
    )
    distances = np.linalg.norm(points[:, None] - centroids[nearest], axis=2)
    order = np.argsort(distances, axis=1, kind="stable")
    return np.take_along_axis(nearest, order, 1), np.take_along_axis(
        distances, order, 1
    )


def _split_into_batches(points: np.ndarray, num_centroids: int) -> list[np.ndarray]:
    batch_size = max(1, _PAIRS_PER_BATCH // num_centroids)
    return [
        points[start : start + batch_size]
        for start in range(0, len(points), batch_size)
    ]
