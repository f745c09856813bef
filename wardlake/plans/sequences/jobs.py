"""Jobs that build trajectories, vocabularies and training examples from coded clinical events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, transform

from wardlake.operators.embeddings.hierarchy import DIMENSIONS
from wardlake.operators.knowledge import get_procedure_requirements
from wardlake.operators.sequences import encoders, events, swaps
from wardlake.operators.sequences.admissions import (
    STAY_EMBEDDINGS,
    build_stay_embeddings,
)
from wardlake.operators.sequences.corpus import build_training_examples
from wardlake.operators.sequences.expectation import TransitionMatrix
from wardlake.operators.sequences.rules import count_rule_violations, with_rule_penalty
from wardlake.operators.sequences.trajectories import (
    build_trajectories,
    mask,
    pad_ids,
    position_ids,
)
from wardlake.sources.datasets import read_dataset, read_datasets
from wardlake.sources.namespace import EMBEDDINGS, STAYS, open_namespace
from wardlake.sources.scratch import materialize, release_materialized

VOCABULARY = "code_vocabulary"
CODE_VECTORS = "code_vectors"


def _read_coded_events(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset_names = (
        "observations",
        "clinical_procedures",
        "medications",
        "conditions",
        "encounters",
    )
    return events.build_coded_events(*read_datasets(spark, data_dir, *dataset_names))


def _read_prerequisites(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_procedure_requirements(read_dataset(spark, data_dir, "knowledge_edges"))


def patient_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's coded events in chronological order, grouped into one visit per day."""
    return events.visits(_read_coded_events(spark, data_dir))


def transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute code-to-code transition probabilities over full patient histories."""
    return events.with_transition_probability(
        events.count_transitions(_read_coded_events(spark, data_dir))
    )


def code_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign token ids by code frequency, reserving ids for padding and masking, and save the vocabulary."""
    vocabulary = events.build_vocabulary(_read_coded_events(spark, data_dir))
    return open_namespace(spark, output_dir, EMBEDDINGS).save(VOCABULARY, vocabulary)


def encode_patient_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each patient's history as token ids and position ids, truncated or padded to length 512."""
    coded_events = materialize(_read_coded_events(spark, data_dir))
    return build_trajectories(
        coded_events, events.build_vocabulary(coded_events, count_patients=False)
    ).select(
        "patient_id",
        "length",
        "truncated",
        pad_ids(col("token_ids")).alias("input_ids"),
        pad_ids(position_ids(col("length"))).alias("position_ids"),
    )


def masked_sequences(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Mask 15 percent of each trajectory's codes, keeping their original values as prediction targets."""
    masked, targets = mask(col("codes"), events.MASK, seed, "patient_id")
    trajectories = build_trajectories(_read_coded_events(spark, data_dir))
    return trajectories.select(
        "patient_id",
        "length",
        masked.alias("masked_codes"),
        targets.alias("target_codes"),
    )


def swap_random_codes(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Swap two random codes from different visits in each multi-visit trajectory."""
    trajectories = build_trajectories(_read_coded_events(spark, data_dir)).filter(
        swaps.has_multiple_visits()
    )
    return trajectories.withColumn("pair", swaps.random_code_pair(seed)).select(
        "patient_id",
        "codes",
        col("pair.a").alias("position_a"),
        col("pair.b").alias("position_b"),
        swaps.apply_swap(col("codes"), swaps.code_swap(col("pair"))).alias(
            "swapped_codes"
        ),
    )


def swap_random_visits(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Swap two random visits in each multi-visit trajectory."""
    trajectories = build_trajectories(_read_coded_events(spark, data_dir)).filter(
        swaps.has_multiple_visits()
    )
    return trajectories.withColumn("pair", swaps.random_visit_pair(seed)).select(
        "patient_id",
        transform("visits", lambda visit: swaps.stretch(col("codes"), visit)).alias(
            "visits"
        ),
        col("pair.a").alias("visit_a"),
        col("pair.b").alias("visit_b"),
        swaps.apply_swap(col("codes"), swaps.visit_swap(col("pair"))).alias(
            "swapped_codes"
        ),
    )


def swap_conditional_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swap each trajectory's code pair with the highest transition probability, and flag clinical rule violations."""
    trajectories = materialize(
        build_trajectories(
            _read_coded_events(spark, data_dir),
            None,
            _read_prerequisites(spark, data_dir),
        )
    )
    paired = TransitionMatrix(trajectories).with_code_pair(
        trajectories.filter(swaps.can_be_reordered()), "pair"
    )
    return _swap_and_flag_violations(paired, swaps.code_swap(col("pair"))).selectExpr(
        "patient_id",
        "pair.a AS position_a",
        "pair.b AS position_b",
        "pair.score AS probability",
        "swapped_codes",
        "flagged",
    )


def swap_conditional_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swap each trajectory's visit pair with the highest transition score, and flag clinical rule violations."""
    trajectories = materialize(
        build_trajectories(
            _read_coded_events(spark, data_dir),
            None,
            _read_prerequisites(spark, data_dir),
        )
    )
    paired = TransitionMatrix(trajectories).with_visit_pair(
        trajectories.filter(swaps.has_multiple_visits()), "pair"
    )
    return _swap_and_flag_violations(paired, swaps.visit_swap(col("pair"))).selectExpr(
        "patient_id",
        "pair.a AS visit_a",
        "pair.b AS visit_b",
        "bigint(pair.score) AS score",
        "swapped_codes",
        "flagged",
    )


def _swap_and_flag_violations(trajectories: DataFrame, swap: Column) -> DataFrame:
    swapped = trajectories.withColumn(
        "swapped_codes", swaps.apply_swap(col("codes"), swap)
    )
    return with_rule_penalty(
        swapped, count_rule_violations("codes"), count_rule_violations("swapped_codes")
    )


def build_order_training_pairs(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Build a balanced set of original and permuted trajectories for learning temporal order."""
    return swaps.build_order_examples(
        build_trajectories(_read_coded_events(spark, data_dir)), seed
    )


def pretraining_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Save the sequence model's vocabulary and its training set of masked, permuted and labelled trajectories."""
    namespace = open_namespace(spark, output_dir, EMBEDDINGS)
    coded_events = materialize(_read_coded_events(spark, data_dir))
    vocabulary = namespace.save(VOCABULARY, events.build_vocabulary(coded_events))
    examples = build_training_examples(
        coded_events, vocabulary, _read_prerequisites(spark, data_dir), seed
    )
    return namespace.save("pretraining_corpus", examples)


def embed_trajectories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Encode each patient's full history as a vector, and save the embeddings.

    ``model`` is an ONNX export of a network trained on the corpus in ``output_dir``, and is run with that corpus's
    vocabulary. If omitted, a baseline encoder is trained on the trajectories, then saved and reused by later runs so
    that their embeddings stay comparable.
    """
    namespace = open_namespace(spark, output_dir, EMBEDDINGS)
    coded_events = materialize(_read_coded_events(spark, data_dir))
    if model:
        embeddings = encoders.network_embeddings(
            coded_events,
            namespace[VOCABULARY].read(),
            encoders.read_onnx_model(spark, model),
        )
    else:
        if namespace.current_snapshot_id(CODE_VECTORS) is None:
            namespace.save(CODE_VECTORS, encoders.fit_code_vectors(coded_events, seed))
        embeddings = encoders.compute_pooled_embeddings(
            coded_events, namespace[CODE_VECTORS].read()
        )
    saved_embeddings = namespace.save("trajectory_embeddings", embeddings)
    release_materialized(coded_events)
    return saved_embeddings


def build_labelled_stay_embeddings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Embed the pre-admission history of each inpatient stay, and attach its dimensions and outcome labels.

    The result is saved as ``patient_embeddings`` in the ``stays`` namespace, whose directory the classifier jobs read.
    """
    dataset_names = (
        "encounters",
        "patients",
        "observations",
        "clinical_procedures",
        "medications",
        "conditions",
    )
    stays = materialize(
        build_stay_embeddings(*read_datasets(spark, data_dir, *dataset_names), seed)
    )
    open_namespace(spark, output_dir, STAYS).ensure(STAY_EMBEDDINGS).overwrite(stays)
    metadata_columns = (
        "embedding_id",
        "patient_id",
        "encounter_id",
        "history_until",
        "events",
    )
    return stays.select(
        *metadata_columns, *DIMENSIONS, "embedding", "readmitted", "long_stay"
    )
