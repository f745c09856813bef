"""Model registry: version the classifiers for all endpoints and score embeddings with a stored version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    struct,
    substring_index,
    when,
)

from wardlake.frames import run_concurrently, union_all
from wardlake.operators.embeddings.classification import (
    fit_level_classifiers,
    is_labelled,
)
from wardlake.operators.embeddings.hierarchy import (
    OUTCOMES,
    explode_levels,
    filter_valid_embeddings,
)
from wardlake.operators.embeddings.linear import LOGISTIC, SVM, with_margin
from wardlake.sources.namespace import Namespace

ENDPOINT_MODELS = "endpoint_models"
MODELS = (LOGISTIC, SVM)


def train_version(
    namespace: Namespace, embeddings: DataFrame, endpoints: Sequence[str] = OUTCOMES
) -> int | None:
    """Fit both models for every endpoint and sufficiently large group, and save them with their principal components.

    Returns the version, which is the snapshot id of ``endpoint_models``, or None if no model has ever been saved.
    """
    valid_embeddings = filter_valid_embeddings(embeddings)

    def fit_endpoint(endpoint: str) -> DataFrame:
        return fit_level_classifiers(
            valid_embeddings.filter(is_labelled(endpoint)), endpoint, MODELS
        ).withColumn("endpoint", lit(endpoint))

    namespace.save(
        ENDPOINT_MODELS,
        union_all(run_concurrently(namespace.spark, fit_endpoint, endpoints)),
    )
    return namespace.current_snapshot_id(ENDPOINT_MODELS)


def score_with_version(
    namespace: Namespace,
    embeddings: DataFrame,
    version: int | None = None,
    endpoints: Sequence[str] = OUTCOMES,
) -> DataFrame:
    """Score embeddings with a stored model version (the current one by default), without retraining.

    Returns one row per embedding, endpoint and model. The ``score`` comes from the deepest ``level`` at which the
    embedding's group has a model. ``level``, ``score`` and ``predicted`` are null if there is no such model or the
    vector is invalid.
    """
    table = namespace[ENDPOINT_MODELS]
    classifiers = table.read(version).withColumn(
        "model", concat_ws("/", "endpoint", "model")
    )
    level_score = struct("level", col("margin").alias("score"))
    model_keys = [f"{endpoint}/{model}" for endpoint in endpoints for model in MODELS]
    deepest_scores = (
        with_margin(explode_levels(filter_valid_embeddings(embeddings)), classifiers)
        .groupBy("embedding_id")
        .agg(
            array(
                *(F.max(when(col("model") == key, level_score)) for key in model_keys)
            ).alias("answers")
        )
    )
    exploded_scores = inline(
        arrays_zip(lit(model_keys), coalesce("answers", array()))
    ).alias("name", "answer")
    scored_df = embeddings.select("embedding_id").join(
        deepest_scores, "embedding_id", "left"
    )
    return scored_df.select("embedding_id", exploded_scores).select(
        "embedding_id",
        substring_index("name", "/", 1).alias("endpoint"),
        substring_index("name", "/", -1).alias("model"),
        "answer.*",
        (col("answer.score") > 0).cast("int").alias("predicted"),
        lit(version or table.current_snapshot_id).cast("bigint").alias("model_version"),
    )
