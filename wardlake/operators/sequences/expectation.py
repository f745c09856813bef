"""Select the code pair or visit pair in each trajectory with the highest corpus-wide transition score.

Candidate pairs are never exploded into rows. Spark counts transitions across all trajectories; each trajectory then
gets a small weight matrix over its own codes, and a single masked ``argmax`` selects the best pair.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    pandas_udf,
    pmod,
    sequence,
    struct,
)

from wardlake.frames import get_shuffle_partitions
from wardlake.operators.sequences.events import with_transition_probability
from wardlake.operators.sequences.trajectories import count_trajectory_transitions
from wardlake.sources.scratch import materialize_with_count

MAX_BROADCAST_TRANSITIONS = 2_000_000
TILE_ROWS = 1_000_000
_TRAJECTORIES_PER_BLOCK = 5_000
_PAIR_SCHEMA = "a int, b int, score double"

# Maps (code index per position, visit index per position, code-to-code weights) to a pairwise score matrix.
Scorer = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
# Sparse transition matrix: (source codes, target codes, flat indices of nonzero cells, weights).
SparseWeights = tuple[pd.Index, pd.Index, pd.Index, np.ndarray]
# Nonzero (flat indices, weights) of the matrix over a trajectory's distinct codes, ordered by first appearance.
Cells = tuple[np.ndarray, np.ndarray]


class TransitionMatrix:
    """Transition counts between consecutive codes in a set of trajectories.

    The matrix is broadcast if it has at most ``broadcast_limit`` distinct transitions. Otherwise it is split into tiles
    of about ``tile_rows`` rows, and each tile is cogrouped once with every block of trajectories to look up weights.
    """

    def __init__(
        self,
        trajectories: DataFrame,
        broadcast_limit: int = MAX_BROADCAST_TRANSITIONS,
        tile_rows: int = TILE_ROWS,
    ):
        self._counts, num_transitions = materialize_with_count(
            count_trajectory_transitions(trajectories)
        )
        tiled_strategy = partial(
            _with_best_pair_tiled, side=math.isqrt(num_transitions // tile_rows) + 1
        )
        self._with_best = (
            _with_best_pair_broadcast
            if num_transitions <= broadcast_limit
            else tiled_strategy
        )

    def with_code_pair(self, trajectories: DataFrame, name: str) -> DataFrame:
        """Add the highest-scoring positions ``a < b`` that differ in both visit and code. ``score`` is the transition
        probability from the code at a to the code at b. Ties go to the lowest positions; null if no pair qualifies.
        """
        weights = with_transition_probability(self._counts).select(
            "from_code", "to_code", col("probability").alias("weight")
        )
        return self._with_best(trajectories, name, weights, _score_code_pairs)

    def with_visit_pair(self, trajectories: DataFrame, name: str) -> DataFrame:
        """Add the highest-scoring visits ``a < b``. ``score`` is the sum of transition counts from the distinct codes
        of a to the distinct codes of b. Ties go to the lowest visit indices; null if there is only one visit.
        """
        weights = self._counts.select(
            "from_code", "to_code", col("transitions").cast("double").alias("weight")
        )
        return self._with_best(trajectories, name, weights, _score_visit_pairs)


def _score_code_pairs(
    code_at: np.ndarray, visit_at: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    valid_mask = (visit_at[:, None] < visit_at) & (code_at[:, None] != code_at)
    return np.where(valid_mask, weights[code_at][:, code_at], -1.0)


def _score_visit_pairs(
    code_at: np.ndarray, visit_at: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    incidence = np.zeros((visit_at[-1] + 1, len(weights)))
    incidence[visit_at, code_at] = 1
    visit_indices = np.arange(len(incidence))
    return np.where(
        visit_indices[:, None] < visit_indices, incidence @ weights @ incidence.T, -1.0
    )


def _find_best_pairs(
    codes: pd.Series,
    visit_lengths: pd.Series,
    nonzero_cells: Iterable[Cells],
    scorer: Scorer,
) -> pd.DataFrame:
    pairs = []
    for trajectory_codes, lengths, (flat_indices, weights) in zip(
        codes, visit_lengths, nonzero_cells, strict=True
    ):
        code_at, distinct_codes = pd.factorize(trajectory_codes)
        matrix = np.zeros((len(distinct_codes), len(distinct_codes)))
        matrix.flat[flat_indices] = weights
        scores = scorer(code_at, np.arange(len(lengths)).repeat(lengths), matrix)
        a, b = divmod(scores.argmax(), len(scores))
        pairs.append((a, b, scores[a, b]) if scores[a, b] >= 0 else (None, None, None))
    return pd.DataFrame(pairs, columns=["a", "b", "score"]).astype(
        {"a": "Int32", "b": "Int32", "score": "Float64"}
    )


def _to_sparse_weights(weights: pd.DataFrame) -> SparseWeights:
    (rows, from_codes), (columns, to_codes) = pd.factorize(
        weights["from_code"]
    ), pd.factorize(weights["to_code"])
    return (
        from_codes,
        to_codes,
        pd.Index(rows * len(to_codes) + columns),
        weights["weight"].to_numpy(),
    )


def _iter_nonzero_cells(
    codes: pd.Series, sparse_weights: SparseWeights
) -> Iterator[Cells]:
    from_codes, to_codes, flat_indices, weights = sparse_weights
    for distinct_codes in map(pd.unique, codes):
        rows = from_codes.get_indexer(distinct_codes)
        columns = to_codes.get_indexer(distinct_codes)
        local_rows = np.flatnonzero(rows >= 0)[:, None]
        local_columns = np.flatnonzero(columns >= 0)
        offsets = flat_indices.get_indexer(
            (rows[local_rows] * len(to_codes) + columns[local_columns]).ravel()
        )
        yield (local_rows * len(distinct_codes) + local_columns).ravel()[
            offsets >= 0
        ].astype(np.int32), weights[offsets[offsets >= 0]]


def _with_best_pair_broadcast(
    trajectories: DataFrame, name: str, weights: DataFrame, scorer: Scorer
) -> DataFrame:
    broadcast_weights = trajectories.sparkSession.sparkContext.broadcast(
        _to_sparse_weights(weights.toArrow().to_pandas())
    )

    @pandas_udf(_PAIR_SCHEMA)
    def best_pair_udf(codes: pd.Series, visit_lengths: pd.Series) -> pd.DataFrame:
        return _find_best_pairs(
            codes,
            visit_lengths,
            _iter_nonzero_cells(codes, broadcast_weights.value),
            scorer,
        )

    return trajectories.withColumn(name, best_pair_udf("codes", "visits.length"))


def _with_best_pair_tiled(
    trajectories: DataFrame, name: str, weights: DataFrame, scorer: Scorer, side: int
) -> DataFrame:
    """Add the best pair using a square grid of weight tiles, hashed on both codes so that even a hot code is split."""
    num_partitions = get_shuffle_partitions(trajectories.sparkSession)
    num_blocks = max(
        trajectories.count() // _TRAJECTORIES_PER_BLOCK + 1, num_partitions // side**2
    )
    tile_id = pmod(F.hash("from_code"), side) * side + pmod(F.hash("to_code"), side)
    patient_codes = trajectories.select(
        "patient_id", array_distinct("codes").alias("codes")
    )

    def replicate_and_group(
        df: DataFrame, key_exprs: dict[str, Column], replica_col: str, num_replicas: int
    ) -> GroupedData:
        replicated = df.withColumns(key_exprs).withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        return replicated.repartition(num_partitions, "slab", "block").groupBy(
            "slab", "block"
        )

    def lookup_tile_cells(
        block_pdf: pd.DataFrame, tile_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        cells_pdf = pd.DataFrame(
            _iter_nonzero_cells(block_pdf["codes"], _to_sparse_weights(tile_pdf)),
            columns=["_cells", "_weights"],
        )
        return cells_pdf.assign(patient_id=block_pdf["patient_id"])

    patient_cells = (
        replicate_and_group(
            patient_codes,
            {"block": pmod(F.hash("patient_id"), num_blocks)},
            "slab",
            side**2,
        )
        .cogroup(replicate_and_group(weights, {"slab": tile_id}, "block", num_blocks))
        .applyInPandas(
            lookup_tile_cells,
            "patient_id string, _cells array<int>, _weights array<double>",
        )
        .groupBy("patient_id")
        .agg(collect_list(struct("_cells", "_weights")).alias("_filled"))
    )

    @pandas_udf(_PAIR_SCHEMA)
    def best_pair_udf(
        codes: pd.Series,
        visit_lengths: pd.Series,
        flat_indices: pd.Series,
        cell_weights: pd.Series,
    ) -> pd.DataFrame:
        return _find_best_pairs(
            codes, visit_lengths, zip(flat_indices, cell_weights, strict=True), scorer
        )

    best_pair = best_pair_udf(
        "codes", "visits.length", flatten("_filled._cells"), flatten("_filled._weights")
    )
    return (
        trajectories.join(patient_cells, "patient_id")
        .withColumn(name, best_pair)
        .drop("_filled")
    )
