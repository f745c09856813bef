"""Shortest paths in state machines, using one vectorised breadth-first search over all modules in an Arrow batch.

A join-based search would need one shuffle per hop of the longest path, and array functions would take quadratic time.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def shortest_path_lengths(
    graph: Column | str, start_type: str, backwards: bool = False
) -> Column:
    """Return each state's shortest distance from a ``start_type`` state (or to one, if ``backwards``), or null if
    there is no path. ``graph`` is an array of structs with ``name``, ``type`` and ``targets``.
    """

    @arrow_udf("array<int>")
    def compute_distances(graphs: pa.Array) -> pa.Array:
        states = graphs.flatten()
        sizes = graphs.value_lengths().fill_null(0).to_numpy()
        sources, targets = _build_edges(
            states, np.repeat(np.arange(len(graphs)), sizes)
        )[:: -1 if backwards else 1]
        start_indices = np.flatnonzero(
            pc.equal(states.field("type"), start_type).fill_null(False)
        )
        distances = _bfs_distances(sources, targets, start_indices, len(states))
        offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.array(distances, mask=distances < 0), mask=graphs.is_null()
        )

    return compute_distances(graph)


def _build_edges(
    states: pa.StructArray, module_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return source and target indices into ``states`` for transitions whose target exists in the same module."""
    encoded_names = states.field("name").dictionary_encode()
    target_lists = states.field("targets")
    sources = np.repeat(np.arange(len(states)), target_lists.value_lengths().to_numpy())
    unknown_id = len(encoded_names.dictionary)
    target_name_ids = (
        pc.index_in(target_lists.flatten(), encoded_names.dictionary)
        .fill_null(unknown_id)
        .to_numpy()
    )
    state_index = pd.Index(
        module_ids * (unknown_id + 1) + encoded_names.indices.to_numpy()
    )
    targets = state_index.get_indexer(
        module_ids[sources] * (unknown_id + 1) + target_name_ids
    )
    return sources[targets >= 0], targets[targets >= 0]


def _bfs_distances(
    sources: np.ndarray, targets: np.ndarray, frontier: np.ndarray, num_nodes: int
) -> np.ndarray:
    targets = targets[np.argsort(sources)]
    out_degrees = np.bincount(sources, minlength=num_nodes)
    end_offsets = np.cumsum(out_degrees)
    distances = np.full(num_nodes, -1, np.int32)
    depth = 0
    while len(frontier):
        distances[frontier], fan_out = depth, out_degrees[frontier]
        neighbours = targets[
            np.repeat(end_offsets[frontier] - np.cumsum(fan_out), fan_out)
            + np.arange(fan_out.sum())
        ]
        frontier = np.unique(neighbours[distances[neighbours] < 0])
        depth = depth + 1
    return distances
