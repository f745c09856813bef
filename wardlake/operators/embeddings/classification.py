"""Clinical outcome prediction from embeddings, at one or more levels of the hierarchy."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_position,
    avg,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    inline,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from wardlake.frames import get_shuffle_partitions
from wardlake.functions.numbers import sigmoid
from wardlake.operators.embeddings.blocks import BLOCK_ROWS, pack_blocks
from wardlake.operators.embeddings.hierarchy import (
    ALL_LEVELS,
    EMBEDDING_DIM,
    explode_levels,
    group_columns,
)
from wardlake.operators.embeddings.linear import fit_classifiers, with_margin
from wardlake.operators.skew import lookup_join
from wardlake.sources.scratch import materialize

NUM_COMPONENTS = 8
MIN_GROUP_ROWS = 50


def is_held_out(id_column: str = "embedding_id") -> Column:
    """Return whether a row belongs to the 20 percent held out for testing."""
    return col(id_column) % 5 == 0


def is_labelled(label_column: str) -> Column:
    return col(label_column).isin(0, 1).eqNullSafe(True)


def fit_global_classifier(
    train_df: DataFrame, label_column: str, model: str
) -> DataFrame:
    """Fit principal components and one classifier on all rows, without shuffling the vectors."""
    return fit_classifiers(
        pack_blocks(explode_levels(train_df, [0]), "embedding", label_column),
        [model],
        NUM_COMPONENTS,
    )


def fit_level_classifiers(
    train_df: DataFrame,
    label_column: str,
    models: Sequence[str],
    levels: Sequence[int] = ALL_LEVELS,
    min_rows: int = MIN_GROUP_ROWS,
) -> DataFrame:
    """Fit principal components and classifiers for each group at the given levels with at least ``min_rows`` rows.

    Each group is salted into as many buckets as it needs blocks. A small group occupies a single block and is fitted
    in one step, while a large one is spread across tasks that each get a representative sample.
    """
    grouped = explode_levels(train_df, levels)
    group_sizes = materialize(
        grouped.groupBy("group").count().filter(col("count") >= min_rows)
    )
    salt = pmod(xxhash64("embedding_id"), ceil(col("count") / BLOCK_ROWS))
    repartitioned = lookup_join(grouped, group_sizes, ["group"], "inner").repartition(
        get_shuffle_partitions(train_df.sparkSession), "group", salt
    )
    return fit_classifiers(
        pack_blocks(repartitioned, "embedding", label_column), models, NUM_COMPONENTS
    )


def accuracy(
    test_df: DataFrame,
    classifiers: DataFrame,
    label_column: str,
    vector: str = "embedding",
    dim: int = EMBEDDING_DIM,
) -> DataFrame:
    """Compute ``train_rows``, ``test_rows`` and test ``accuracy`` for each ``group`` and ``model``."""
    is_correct = (col("margin") > 0) == (col(label_column) == 1)
    scores = (
        with_margin(test_df, classifiers, vector, dim)
        .groupBy("group", "model")
        .agg(
            count("*").alias("test_rows"), avg(is_correct.cast("int")).alias("accuracy")
        )
    )
    train_stats = classifiers.select("group", "model", "train_rows")
    return train_stats.join(scores, ["group", "model"], "left").fillna({"test_rows": 0})


def accuracy_by_level(
    test_df: DataFrame, classifiers: DataFrame, label_column: str
) -> DataFrame:
    """Compute ``groups``, ``train_rows``, ``test_rows`` and test ``accuracy`` for each level and model.

    Finer levels cover a smaller, biased sample of rows. To choose between levels, compare ``common_accuracy``, which
    is measured on the ``common_rows`` that every level covers.
    """
    train_stats = classifiers.groupBy(group_columns()[0], "model")
    train_stats = train_stats.agg(
        count("*").alias("groups"), F.sum("train_rows").alias("train_rows")
    )
    is_correct = ((col("margin") > 0) == (col(label_column) == 1)).cast("int")
    predictions = (
        with_margin(explode_levels(test_df), classifiers)
        .filter("model IS NOT NULL")
        .groupBy("embedding_id", "model")
    )
    predictions = predictions.agg(
        collect_list(struct("level", is_correct.alias("is_right"))).alias("answers")
    )
    in_all_levels = size("answers") == train_stats.select("level").distinct().count()
    scores = (
        predictions.select("model", in_all_levels.alias("is_common"), inline("answers"))
        .groupBy("level", "model")
        .agg(
            count("*").alias("test_rows"),
            avg("is_right").alias("accuracy"),
            count_if("is_common").alias("common_rows"),
            avg(when(col("is_common"), col("is_right"))).alias("common_accuracy"),
        )
    )
    return train_stats.join(scores, ["level", "model"], "left").fillna(
        {"test_rows": 0, "common_rows": 0}
    )


def predict_with_cascade(
    df: DataFrame, classifiers: DataFrame, thresholds: tuple[float, float] = (0.2, 0.8)
) -> DataFrame:
    """Predict with a coarse-to-fine cascade of logistic models.

    Each row uses the first probability at or beyond either of the ``thresholds``, falling back to its finest model.
    """
    prediction = when(
        col("model").isNotNull(),
        struct("level", sigmoid(col("margin")).alias("probability")),
    )
    predictions = (
        with_margin(explode_levels(df), classifiers)
        .groupBy("embedding_id")
        .agg(sort_array(collect_list(prediction)).alias("answers"))
    )
    is_confident = transform(
        "answers.probability",
        lambda prob: (prob <= thresholds[0]) | (prob >= thresholds[1]),
    )
    probabilities = F.slice(
        "answers.probability",
        1,
        array_position(array_append(is_confident, True), True).cast("int"),
    )
    return predictions.select(
        "embedding_id",
        array_max("answers.level").alias("deepest_level"),
        when(size("answers") > 0, probabilities).alias("probabilities"),
    ).withColumn("predicted", (element_at("probabilities", -1) >= 0.5).cast("int"))
