"""Approximate nearest neighbour search by inner product, using balanced posting lists (SPANN, Chen et al., 2021).

Balanced cluster centroids are fitted on a bounded sample and held in memory with a neighbour graph. Each vector is
assigned to the posting list of its nearest centroid, and replicated to a few more if it is near a cluster boundary. A
query traverses the graph and probes only lists whose centroid distance is within a pruning ratio of the nearest. The
ratio is tuned against brute-force results, so clustered data gets a narrow search and unclustered data a wide one.

Vectors are augmented with an extra dimension that equalizes their norms, which reduces maximum inner product search to
minimum distance search. Scores are always computed from the original vectors, in double precision.
"""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    dense_rank,
    explode,
    lit,
    ln,
    pmod,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from wardlake.frames import create_local_df, get_shuffle_partitions
from wardlake.llm.arrays import to_list_array, expand_runs
from wardlake.llm.centroids import (
    fit_balanced_centroids,
    assign_posting_lists,
    build_neighbour_graph,
    select_probe_lists,
)
from wardlake.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
    release_materialized,
)

logger = logging.getLogger(__name__)

_HITS_DDL = "query_id long, vec_ids array<long>, scores array<double>"
_NEIGHBOURS_DDL = "query_id long, rank int, vec_id long, score double"
_TILE_ROWS = 1024
_QUERIES_PER_MERGE = 128
_SAMPLES_PER_LIST = 64

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class PostingIndex:
    """``vectors`` holds ``vec_id``, ``vector`` and ``lists`` for each valid row. List ``sizes`` exclude replicas."""

    vectors: DataFrame
    largest_norm: float
    centroids: np.ndarray
    graph: np.ndarray
    sizes: np.ndarray


def build_index(
    rows: DataFrame,
    list_size: int = 256,
    replicas: int = 4,
    closure_ratio: float = 1.1,
    max_sample: int = 2**18,
    key: str = "vec_id",
    vector: str = "embedding",
) -> PostingIndex:
    """Index all valid rows, fitting the centroids on at most ``max_sample`` rows sampled by key hash.

    Creates one posting list per ``list_size`` rows, up to the number the sample supports; beyond that, lists grow and
    are searched in chunks. Rows with a null key are skipped, as are vectors that are null, empty, zero or contain a
    null or non-finite value. Shorter vectors are treated as zero-padded.
    """
    metrics = struct(
        count("*"), F.max(F.size("vector")), F.max(sqrt(_squared_norm("vector")))
    )
    valid_rows, (num_rows, dim, max_norm) = materialize_with_metric(
        _select_valid_vectors(rows, key, vector), metrics
    )
    if not num_rows:
        return PostingIndex(
            valid_rows,
            0.0,
            np.empty((0, 0)),
            np.empty((0, 0), np.int64),
            np.empty(0, np.int64),
        )
    num_lists = max(1, min(num_rows // list_size, max_sample // _SAMPLES_PER_LIST))
    sample = _sample_by_hash(
        valid_rows, num_lists * _SAMPLES_PER_LIST, seed=0
    ).toArrow()["vector"]
    centroids = _l2_normalize(
        fit_balanced_centroids(_augment_to_unit_norm(sample, dim, max_norm), num_lists)
    )
    centroids_bc = rows.sparkSession.sparkContext.broadcast(centroids)

    @arrow_udf("array<long>")
    def assign_lists(vectors: pa.Array) -> pa.Array:
        return pa.array(
            assign_posting_lists(
                _augment_to_unit_norm(vectors, dim, max_norm),
                centroids_bc.value,
                replicas,
                closure_ratio,
            )
        )

    vectors = materialize(valid_rows.withColumn("lists", assign_lists("vector")))
    release_materialized(valid_rows)
    primary_counts = vectors.groupBy(col("lists")[0].alias("list")).count().toArrow()
    sizes = np.bincount(
        primary_counts["list"], primary_counts["count"], num_lists
    ).astype(np.int64)
    return PostingIndex(
        vectors, max_norm, centroids, build_neighbour_graph(centroids), sizes
    )


def tune_ratio(
    index: PostingIndex, k: int, recall: float = 0.96, trial_queries: int = 512
) -> tuple[float, float]:
    """Return a pruning ratio tuned for the target ``recall`` at ``k``, and the recall measured with it.

    Ground truth comes from a brute-force search for up to ``trial_queries`` indexed vectors. The ratio is initialized
    from the distances to their true neighbours' lists, then increased until graph traversal reaches enough of them.
    """
    queries = (
        _sample_by_hash(index.vectors, trial_queries, seed=1)
        .dropDuplicates(["vec_id"])
        .toArrow()
        .sort_by("vec_id")
    )
    ground_truth = broadcast(
        exact_neighbours(index.vectors, queries, k).select("query_id", "vec_id")
    )
    true_pairs = index.vectors.join(ground_truth, "vec_id").groupBy(
        "query_id", "vec_id"
    )
    truth = true_pairs.agg(F.min("lists").alias("lists")).toArrow()
    if not len(truth):
        return 1.0, 1.0
    points = _l2_normalize(_to_matrix(queries["vector"], index.centroids.shape[1]))
    distances = np.sqrt(np.maximum(2 - 2 * points @ index.centroids.T, 1e-12))
    ratios = distances / distances.min(axis=1, keepdims=True)
    targets = list(
        zip(
            np.searchsorted(queries["vec_id"], truth["query_id"]),
            truth["lists"].to_pylist(),
            strict=True,
        )
    )
    ratio = float(
        np.quantile(
            [ratios[query_idx, lists].min() for query_idx, lists in targets], recall
        )
    )
    while True:
        probed = [
            set(lists.tolist())
            for lists in select_probe_lists(
                points, index.centroids, index.graph, index.sizes, ratio, k + 1
            )
        ]
        measured_recall = float(
            np.mean(
                [
                    not probed[query_idx].isdisjoint(lists)
                    for query_idx, lists in targets
                ]
            )
        )
        if measured_recall >= recall or np.isinf(ratio):
            logger.info(
                "pruning at ratio %.4f finds %.3f of the %d nearest",
                ratio,
                measured_recall,
                k,
            )
            return ratio, measured_recall
        ratio = 1 + max(1.1 * (ratio - 1), 1e-9) if ratio < ratios.max() else np.inf


def search(
    index: PostingIndex,
    queries: DataFrame,
    k: int,
    ratio: float,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return up to ``k`` neighbours per valid query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Ties are broken by ascending ID, and a query never matches its own ID. Duplicate vector or query IDs count once,
    with their best score. Posting lists and queries are cogrouped in bounded-size tiles, even for hot lists.
    """
    spark = queries.sparkSession
    if not len(index.centroids):
        return create_local_df(spark, [], _NEIGHBOURS_DDL)
    index_bc = spark.sparkContext.broadcast((index.centroids, index.graph, index.sizes))
    dim = index.centroids.shape[1] - 1

    @arrow_udf("array<long>")
    def route(vectors: pa.Array) -> pa.Array:
        points = _l2_normalize(np.pad(_to_matrix(vectors, dim), ((0, 0), (0, 1))))
        return pa.array(select_probe_lists(points, *index_bc.value, ratio, k + 1))

    routed, num_queries = materialize_with_count(
        _select_valid_vectors(queries, key, vector).withColumn("lists", route("vector"))
    )
    # Identical vectors tie on score, so only the k + 1 smallest IDs can appear in a result. Spark filters out the rest
    # before the shuffle.
    duplicate_rank = dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    eligible = materialize(
        index.vectors.withColumn("place", duplicate_rank).filter(col("place") <= k + 1)
    )
    probes, postings = (
        df.select("vec_id", "vector", explode("lists").alias("list"))
        for df in (routed, eligible)
    )

    def count_chunks(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("list").agg(ceil(count("*") / _TILE_ROWS).alias(output_col))

    grid = broadcast(
        materialize(
            count_chunks(probes, "batches").join(
                count_chunks(postings, "parts"), "list"
            )
        )
    )

    def assign_tiles(df: DataFrame, salt_col: str, explode_col: str) -> DataFrame:
        df = df.join(grid, "list").withColumn(
            salt_col, pmod(xxhash64("vec_id"), salt_col)
        )
        df = df.withColumn(explode_col, explode(sequence(lit(0), col(explode_col) - 1)))
        tiles = df.select(
            "vec_id", "vector", array("list", "batches", "parts").alias("tile")
        )
        return tiles.repartition(get_shuffle_partitions(spark), "tile")

    def search_tile(query_table: pa.Table, candidates: pa.Table) -> pa.Table:
        return pa.table(
            _hits_to_batch(
                _select_top_k(_score_candidates(query_table, candidates, k), k)
            )
        )

    query_tiles = assign_tiles(probes, "batches", "parts")
    posting_tiles = assign_tiles(postings, "parts", "batches")
    hits = (
        query_tiles.groupBy("tile")
        .cogroup(posting_tiles.groupBy("tile"))
        .applyInArrow(search_tile, _HITS_DDL)
    )
    return _merge_and_rank_hits(hits, k, num_queries)


def exact_neighbours(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Run the brute-force equivalent of ``search`` for a small table of ``queries`` with ``vec_id`` and ``vector``."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _hits_to_batch(
            _select_top_k(
                chain.from_iterable(
                    _score_candidates(queries, batch, k) for batch in batches
                ),
                k,
            )
        )

    return _merge_and_rank_hits(
        vectors.select("vec_id", "vector").mapInArrow(search_partition, _HITS_DDL),
        k,
        len(queries),
    )


def _select_valid_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    projected = rows.select(
        col(key).cast("long").alias("vec_id"), col(vector).alias("vector")
    )
    # This also drops zero and NaN norms: in Spark, ln(0) is null and NaN compares greater than infinity.
    return projected.filter(
        col("vec_id").isNotNull() & (ln(_squared_norm("vector")) < float("inf"))
    )


def _squared_norm(vector: str) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _sample_by_hash(vectors: DataFrame, size: int, seed: int) -> DataFrame:
    """Return the ``size`` rows with the lowest hashes, prefiltering where possible so each task sends few rows."""
    id_hash = xxhash64(lit(seed), "vec_id")
    fraction = (2 * size + 100) / max(vectors.count(), 1)
    prefiltered = vectors.filter(id_hash / 2.0**64 + 0.5 <= fraction)
    candidates = (
        prefiltered if fraction < 0.1 and prefiltered.count() >= size else vectors
    )
    return candidates.select("vec_id", "vector").orderBy(id_hash, "vector").limit(size)


def _merge_and_rank_hits(hits: DataFrame, k: int, num_queries: int) -> DataFrame:
    """Merge and rank hits from all tiles, using a streaming top-k per block of queries to bound memory."""

    def merge_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, vec_ids, scores = _select_top_k(map(_hits_from_batch, batches), k)
        ranks = np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids) + 1
        yield pa.record_batch(
            {
                "query_id": query_ids,
                "rank": ranks.astype(np.int32),
                "vec_id": vec_ids,
                "score": scores,
            }
        )

    blocks = hits.withColumn(
        "block", pmod(xxhash64("query_id"), lit(num_queries // _QUERIES_PER_MERGE + 1))
    )
    grouped = blocks.repartition(
        get_shuffle_partitions(hits.sparkSession), "block"
    ).groupBy("block")
    return grouped.applyInArrow(merge_block, _NEIGHBOURS_DDL)


def _score_candidates(
    query_table: pa.Table, candidates: pa.Table | pa.RecordBatch, k: int
) -> Iterator[Hits]:
    """Shortlist top-k candidates by matrix multiplication, then rescore them by summing in dimension order.

    Rounding in a matrix product depends on a pair's position, which would give identical vectors different scores.
    """
    if not len(query_table) or not len(candidates):
        return
    query_ids = query_table["vec_id"].to_numpy()
    queries = _to_matrix(query_table["vector"])
    candidates = candidates.sort_by("vec_id")
    for start in range(0, len(candidates), _TILE_ROWS):
        chunk = candidates.slice(start, _TILE_ROWS)
        vec_ids = chunk["vec_id"].to_numpy()
        vectors = _to_matrix(chunk["vector"], queries.shape[1])
        approx = queries @ vectors.T
        # Keep extra candidates to allow for self-matches and duplicate IDs.
        top_n = min(k + 1 + np.count_nonzero(vec_ids[1:] == vec_ids[:-1]), len(vec_ids))
        tolerance = (
            1e-12
            * np.linalg.norm(queries, axis=1)
            * np.linalg.norm(vectors, axis=1).max()
        )
        q_idx, vec_idx = np.nonzero(
            approx
            >= (np.partition(approx, -top_n, axis=1)[:, -top_n] - tolerance)[:, None]
        )
        not_self = query_ids[q_idx] != vec_ids[vec_idx]
        q_idx = q_idx[not_self]
        vec_idx = vec_idx[not_self]
        scores = np.zeros(np.count_nonzero(not_self))
        for q_values, vec_values in zip(
            np.ascontiguousarray(queries.T),
            np.ascontiguousarray(vectors.T),
            strict=True,
        ):
            scores += q_values[q_idx] * vec_values[vec_idx]
        yield query_ids[q_idx], vec_ids[vec_idx], scores


def _select_top_k(batches: Iterable[Hits], k: int) -> Hits:
    """Return the ``k`` highest-scoring distinct IDs per query, sorted by query, descending score and ID."""
    top_k = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    for batch in batches:
        hits = pa.table(list(map(np.append, top_k, batch)), ["query", "id", "score"])
        deduplicated = hits.group_by(["query", "id"], use_threads=False).aggregate(
            [("score", "max")]
        )
        ordered = deduplicated.sort_by(
            [("query", "ascending"), ("score_max", "descending"), ("id", "ascending")]
        )
        query_ids, vec_ids, scores = (
            ordered[name].to_numpy() for name in ("query", "id", "score_max")
        )
        in_top_k = np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids) < k
        top_k = query_ids[in_top_k], vec_ids[in_top_k], scores[in_top_k]
    return top_k


def _hits_to_batch(hits: Hits) -> pa.RecordBatch:
    query_ids, counts = np.unique(hits[0], return_counts=True)
    return pa.record_batch(
        {
            "query_id": query_ids,
            "vec_ids": to_list_array(hits[1], counts),
            "scores": to_list_array(hits[2], counts),
        }
    )


def _hits_from_batch(rows: pa.RecordBatch) -> Hits:
    query_ids = np.repeat(rows["query_id"].to_numpy(), rows["vec_ids"].value_lengths())
    return (
        query_ids,
        rows["vec_ids"].flatten().to_numpy(),
        rows["scores"].flatten().to_numpy(),
    )


def _to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dim: int | None = None
) -> np.ndarray:
    """Convert vectors to float64 matrix rows, truncated or zero-padded to ``dim`` (default: the largest dimension)."""
    vectors = pa.chunked_array(vectors).combine_chunks()
    row_idx, col_idx = expand_runs(vectors.value_lengths().to_numpy())
    matrix = np.zeros((len(vectors), max(dim or 0, col_idx.max(initial=0) + 1)))
    matrix[row_idx, col_idx] = vectors.flatten().to_numpy()
    return matrix[:, :dim]


def _augment_to_unit_norm(
    vectors: pa.Array | pa.ChunkedArray, dim: int, max_norm: float
) -> np.ndarray:
    """Divide vectors by ``max_norm`` and append a component that gives each one unit norm."""
    scaled = _to_matrix(vectors, dim) / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _l2_normalize(points: np.ndarray) -> np.ndarray:
    return points / np.maximum(
        np.linalg.norm(points, axis=1, keepdims=True), np.finfo(float).tiny
    )
