"""Statistics and classifiers over the ``patient_embeddings`` dataset, at every level of its hierarchy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, to_json

from wardlake import schemas
from wardlake.functions.clinical import REPORT_DATE
from wardlake.functions.numbers import sigmoid
from wardlake.operators.embeddings import (
    classification,
    components,
    hierarchy,
    registry,
)
from wardlake.operators.embeddings.attribution import rank_feature_groups
from wardlake.operators.embeddings.blocks import pack_blocks
from wardlake.operators.embeddings.classification import is_held_out, is_labelled
from wardlake.operators.embeddings.linear import LOGISTIC, SVM, with_margin
from wardlake.sources.datasets import read_dataset, read_datasets
from wardlake.sources.namespace import EMBEDDINGS, open_namespace
from wardlake.sources.scratch import materialize


def _read_valid_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.filter_valid_embeddings(
        read_dataset(spark, data_dir, "patient_embeddings")
    )


def embedding_dimensions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Write all embeddings partitioned by the patient's current age group, diagnosis category and medication class."""
    inputs = read_datasets(
        spark, data_dir, "patient_embeddings", "patients", "conditions", "medications"
    )
    reassigned = materialize(hierarchy.reassign_groups(*inputs, as_of))
    open_namespace(spark, output_dir, EMBEDDINGS).ensure(
        schemas.PATIENT_EMBEDDINGS
    ).overwrite(reassigned)
    return reassigned.select(
        "embedding_id", "patient_id", *hierarchy.DIMENSIONS, "moved"
    )


def outcome_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outcome rates for every combination of age group, diagnosis category and medication class."""
    return hierarchy.compute_outcome_rates(
        read_dataset(spark, data_dir, "patient_embeddings")
    )


def group_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean embedding of every group at every level."""
    return hierarchy.centroids(read_dataset(spark, data_dir, "patient_embeddings"))


def group_covariance(
    spark: SparkSession, data_dir: str, group_col: str = "diagnosis_category"
) -> DataFrame:
    """Compute the covariance matrix of the embeddings for each value of ``group_col``."""
    blocks = pack_blocks(
        _read_valid_embeddings(spark, data_dir).withColumn(
            "group", to_json(array(group_col))
        ),
        "embedding",
        "embedding_id",
    )
    group_value = from_json("group", "array<string>")[0]
    covariances = components.compute_covariances(components.compute_moments(blocks))
    return covariances.select(
        group_value.alias(group_col),
        "dim_a",
        "dim_b",
        col("rows").alias("embeddings"),
        "covariance",
    )


def pca_global(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_components: int = 8,
) -> DataFrame:
    """Project all embeddings onto their principal components, and save the components for projecting new data."""
    blocks = pack_blocks(
        hierarchy.explode_levels(_read_valid_embeddings(spark, data_dir), [0]),
        "embedding",
        "embedding_id",
    )
    pca_model = components.compute_principal_components(
        components.compute_moments(blocks), num_components
    )
    pca_model = open_namespace(spark, output_dir, EMBEDDINGS).save(
        "global_components", pca_model
    )
    return components.project(blocks, pca_model).selectExpr(
        "tag AS embedding_id", "projection", "explained_share"
    )


def pca_local(
    spark: SparkSession, data_dir: str, num_components: int = 4, min_rows: int = 10
) -> DataFrame:
    """Project embeddings onto the principal components of their own group, at each of the three finer levels."""
    leaf_blocks = pack_blocks(
        hierarchy.explode_levels(_read_valid_embeddings(spark, data_dir), [3]),
        "embedding",
        "embedding_id",
    )
    blocks = hierarchy.rolled_up(materialize(leaf_blocks), [1, 2, 3])
    pca_models = components.compute_principal_components(
        components.compute_moments(blocks).filter(col("rows") >= min_rows),
        num_components,
    )
    return components.project(blocks, materialize(pca_models)).selectExpr(
        "json_array_length(group) AS level",
        "tag AS embedding_id",
        "group_size",
        "projection",
        "explained_share",
    )


def classify_logistic(
    spark: SparkSession, data_dir: str, outcome: str = "readmitted"
) -> DataFrame:
    """Predict the probability of ``outcome`` for each held-out or unlabelled embedding using logistic regression."""
    probability = sigmoid(col("margin"))
    scored = _score_held_out_rows(
        _read_valid_embeddings(spark, data_dir), outcome, LOGISTIC
    )
    return scored.withColumns(
        {"probability": probability, "predicted": (probability >= 0.5).cast("int")}
    ).drop("margin")


def classify_svm(
    spark: SparkSession, data_dir: str, outcome: str = "long_stay"
) -> DataFrame:
    """Predict ``outcome`` for each held-out or unlabelled embedding using a linear support vector machine."""
    scored = _score_held_out_rows(_read_valid_embeddings(spark, data_dir), outcome, SVM)
    return scored.withColumn("predicted", (col("margin") > 0).cast("int"))


def _score_held_out_rows(
    embeddings: DataFrame, outcome: str, model_type: str
) -> DataFrame:
    is_training_row = is_labelled(outcome) & ~is_held_out()
    model = classification.fit_global_classifier(
        embeddings.filter(is_training_row), outcome, model_type
    )
    scored = with_margin(
        hierarchy.explode_levels(embeddings.filter(~is_training_row), [0]), model
    )
    return scored.select("embedding_id", col(outcome).alias("actual"), "margin")


def multires_classification(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    outcome: str = "readmitted",
) -> DataFrame:
    """Fit and save logistic and SVM classifiers for every group at every level, and compare their held-out accuracy."""
    test_df, models = _split_and_fit_models(spark, data_dir, output_dir, outcome)
    scores = classification.accuracy(hierarchy.explode_levels(test_df), models, outcome)
    return scores.select(
        *hierarchy.group_columns(), "model", "train_rows", "test_rows", "accuracy"
    )


def level_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    outcome: str = "long_stay",
) -> DataFrame:
    """Report each level's overall accuracy on ``outcome`` and its model count, for choosing a resolution."""
    return classification.accuracy_by_level(
        *_split_and_fit_models(spark, data_dir, output_dir, outcome), outcome
    )


def _split_and_fit_models(
    spark: SparkSession, data_dir: str, output_dir: str | None, outcome: str
) -> tuple[DataFrame, DataFrame]:
    labelled = _read_valid_embeddings(spark, data_dir).filter(is_labelled(outcome))
    models = classification.fit_level_classifiers(
        labelled.filter(~is_held_out()), outcome, [LOGISTIC, SVM]
    )
    models = open_namespace(spark, output_dir, EMBEDDINGS).save(
        f"{outcome}_classifiers", models
    )
    return labelled.filter(is_held_out()), models


def score_new_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff_date: date = date(2025, 1, 1),
    version: int | None = None,
) -> DataFrame:
    """Score undated embeddings and those on or after ``cutoff_date`` for all endpoints, and save the predictions.

    Unless an existing ``version`` is given, models are trained on the earlier embeddings and saved as a new version.
    """
    namespace = open_namespace(spark, output_dir, EMBEDDINGS)
    embeddings = read_dataset(spark, data_dir, "patient_embeddings")
    is_before_cutoff = (col("history_until").cast("date") < cutoff_date).eqNullSafe(
        True
    )
    version = version or registry.train_version(
        namespace, embeddings.filter(is_before_cutoff)
    )
    predictions = registry.score_with_version(
        namespace, embeddings.filter(~is_before_cutoff), version
    )
    return namespace.save("predictions", predictions).drop("model_version")


def predict_progression_coarse_to_fine(
    spark: SparkSession, data_dir: str, outcome: str = "progressed"
) -> DataFrame:
    """Predict disease progression for each held-out embedding using the coarsest model that is confident."""
    embeddings = _read_valid_embeddings(spark, data_dir)
    models = classification.fit_level_classifiers(
        embeddings.filter(is_labelled(outcome) & ~is_held_out()), outcome, [LOGISTIC]
    )
    return classification.predict_with_cascade(embeddings.filter(is_held_out()), models)


def compute_feature_group_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two feature groups that contribute most to each study record's readmission prediction."""
    return rank_feature_groups(
        read_dataset(spark, data_dir, "study_records"), "readmitted"
    )
