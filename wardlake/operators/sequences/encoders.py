"""Encode full patient histories as embeddings, using a pretrained network or a baseline fitted on the events.

Histories are not truncated, and token ids and vectors are looked up with joins, so vocabulary size is unbounded. The
baseline uses fixed-point integer sums, so results are bit-identical regardless of row order or number of tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    expr,
    floor,
    lit,
    ln,
    size,
    sort_array,
    struct,
)

from wardlake.functions.draws import seeded_bits
from wardlake.functions.times import hours_since_epoch
from wardlake.operators.embeddings.blocks import sum_arrays
from wardlake.operators.sequences.events import get_mask_token_id, count_transitions
from wardlake.operators.sequences.trajectories import MAX_LENGTH
from wardlake.operators.skew import (
    NARROW_BROADCAST_ROWS,
    lookup_join,
    salted_lookup_join,
    with_preceding_aggregates,
)
from wardlake.sources.scratch import materialize, materialize_with_metric

MAX_MODEL_BYTES = 256 * 2**20
EMBEDDING_DIM = 32
# The integer that represents 1.0 in fixed-point sums.
FIXED_POINT_SCALE = 2**20
_SEQUENCES_PER_CALL = 128
_HOURS_PER_YEAR = 8_766


def random_code_vector(code: Column | str, seed: int) -> list[Column]:
    """Return a code's seeded random vector: ``EMBEDDING_DIM`` integers within +/- ``FIXED_POINT_SCALE``."""
    return [
        seeded_bits(seed, f"axis {axis}", code) % FIXED_POINT_SCALE
        for axis in range(EMBEDDING_DIM)
    ]


def fit_code_vectors(events: DataFrame, seed: int) -> DataFrame:
    """Fit a unit-length ``vector`` per ``code``, so that codes with similar neighbours get similar vectors.

    Each vector is a random projection of the code's row in the positive pointwise mutual information (PPMI) matrix:
    the PPMI-weighted sum of its neighbours' random vectors, plus its own.
    """
    transitions = count_transitions(events).selectExpr(
        "stack(2, from_code, to_code, to_code, from_code)", "transitions"
    )
    pairs = transitions.toDF("code", "neighbour", "together").groupBy(
        "code", "neighbour"
    )
    pairs, total_count = materialize_with_metric(
        pairs.agg(F.sum("together").alias("together")), F.sum("together")
    )
    marginals = materialize(pairs.groupBy("code").agg(F.sum("together").alias("seen")))
    joined = lookup_join(
        lookup_join(pairs, marginals, ["code"]),
        marginals.toDF("neighbour", "neighbour_seen"),
        ["neighbour"],
    )
    pmi = ln(col("together") / col("seen") * (total_count or 0) / col("neighbour_seen"))

    weights = joined.select(
        "code", "neighbour", floor(pmi * 1024).alias("weight")
    ).filter("weight > 0")
    self_weights = events.select(
        "code", col("code").alias("neighbour"), lit(1024).alias("weight")
    ).distinct()
    weighted_sums = array(
        *(
            F.sum(col("weight") * component).cast("double")
            for component in random_code_vector("neighbour", seed)
        )
    )
    projected = (
        weights.union(self_weights).groupBy("code").agg(weighted_sums.alias("sums"))
    )
    projected = projected.withColumn(
        "norm", expr("sqrt(aggregate(sums, 0D, (total, each) -> total + each * each))")
    )
    return projected.selectExpr(
        "code", "transform(sums, each -> float(each / norm)) AS vector"
    )


def compute_pooled_embeddings(events: DataFrame, code_vectors: DataFrame) -> DataFrame:
    """Compute each patient's ``history_until``, history ``length``, and recency-weighted mean of code vectors.

    An event n years before the latest one has weight 1 / (1 + n). Codes without a vector are treated as zero vectors.
    """
    history_stats = events.groupBy("patient_id").agg(
        F.max("event_time").alias("history_until"), count("*").alias("length")
    )
    enriched = salted_lookup_join(
        events,
        materialize(history_stats),
        ["patient_id"],
        "length",
        "event_time",
        "inner",
        NARROW_BROADCAST_ROWS,
    )
    elapsed_years = (
        hours_since_epoch(col("history_until")) - hours_since_epoch(col("event_time"))
    ) / _HOURS_PER_YEAR
    mean_exprs = (
        f"float(zeroifnull(sum(bigint(rint(weight * vector[{axis}])))) / sum(weight))"
        for axis in range(EMBEDDING_DIM)
    )
    return (
        lookup_join(
            enriched.withColumn(
                "weight", ceil(FIXED_POINT_SCALE / (1 + elapsed_years))
            ),
            code_vectors,
            ["code"],
        )
        .withColumn("weight", col("weight").cast("double"))
        .groupBy("patient_id", "history_until", "length")
        .agg(expr(f"array({', '.join(mean_exprs)})").alias("embedding"))
    )


def read_onnx_model(spark: SparkSession, path: str) -> bytes:
    """Read an ONNX file as bytes. Models over ``MAX_MODEL_BYTES`` must be deployed to executors and passed by path."""
    model_df = spark.read.format("binaryFile").load(path)
    if model_df.select("length").first().length > MAX_MODEL_BYTES:
        raise ValueError(
            f"{path} is too large to broadcast; give network_embeddings a path on the executors"
        )
    return bytes(model_df.first().content)


def network_embeddings(
    events: DataFrame, vocabulary: DataFrame, model: bytes | str
) -> DataFrame:
    """Return the same columns as ``compute_pooled_embeddings``, using an ONNX model trained with ``vocabulary``.

    Each history is split into windows of the model's maximum sequence length, and their vectors are averaged, weighted
    by window length. The model takes token ids and position ids, both zero-padded; unknown codes map to the mask token
    id. Its first output is either one vector per sequence or one per position, in which case the first position's
    vector represents the sequence.
    """

    @arrow_udf("array<double>")
    def compute_weighted_vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(
            model, options, providers=["CPUExecutionProvider"]
        )
        input_names = [model_input.name for model_input in session.get_inputs()]
        positions = np.arange(MAX_LENGTH, dtype=np.int64)

        def run_inference(windows: pa.ListArray) -> np.ndarray:
            lengths = windows.value_lengths().to_numpy()[:, None]
            tokens = np.zeros((len(windows), MAX_LENGTH), np.int64)
            tokens[positions < lengths] = windows.flatten().to_numpy()
            vectors = session.run(
                None,
                dict(
                    zip(
                        input_names,
                        (tokens, positions * (positions < lengths)),
                        strict=True,
                    )
                ),
            )[0]
            return (vectors[:, 0] if vectors.ndim == 3 else vectors).astype(
                np.float64
            ) * lengths

        for batch in batches:
            offsets = range(0, len(batch), _SEQUENCES_PER_CALL)
            yield pa.array(
                [
                    vector
                    for offset in offsets
                    for vector in run_inference(
                        batch.slice(offset, _SEQUENCES_PER_CALL)
                    )
                ]
            )

    hour = hours_since_epoch(col("event_time"))
    indexed = with_preceding_aggregates(
        events, ["patient_id"], hour, ["event_time", "code"], position=(F.sum, lit(1))
    )
    tokens = lookup_join(
        indexed,
        vocabulary.filter(col("events") > 0).select("code", "token_id"),
        ["code"],
    )
    windows = (
        tokens.fillna({"position": 0, "token_id": get_mask_token_id(vocabulary)})
        .groupBy("patient_id", expr(f"position div {MAX_LENGTH}"))
        .agg(
            F.max("event_time").alias("until"),
            sort_array(collect_list(struct("position", "token_id")))["token_id"].alias(
                "token_ids"
            ),
        )
    )
    return (
        windows.withColumn("weighted", compute_weighted_vectors("token_ids"))
        .groupBy("patient_id")
        .agg(
            F.max("until").alias("history_until"),
            F.sum(size("token_ids")).alias("length"),
            sum_arrays("weighted"),
        )
        .selectExpr(
            "* EXCEPT (weighted)",
            "transform(weighted, total -> float(total / length)) AS embedding",
        )
    )
