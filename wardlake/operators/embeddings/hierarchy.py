"""Embedding group hierarchy: global (level 0), then age group, diagnosis category and medication class."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_repeat,
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    explode,
    expr,
    from_json,
    get,
    grouping_id,
    lit,
    size,
    struct,
    to_json,
)

from wardlake.frames import union_all
from wardlake.functions.clinical import REPORT_DATE
from wardlake.functions.numbers import is_finite
from wardlake.operators.analytics.patients import (
    get_latest_demographics,
    get_most_frequent_category,
)
from wardlake.operators.skew import lookup_join

DIMENSIONS = ("age_group", "diagnosis_category", "medication_class")
ALL_LEVELS = (0, 1, 2, 3)
OUTCOMES = ("readmitted", "progressed", "long_stay")
EMBEDDING_DIM = 32


def filter_valid_embeddings(
    embeddings: DataFrame, embedding_dim: int = EMBEDDING_DIM
) -> DataFrame:
    """Return the rows whose ``embedding`` consists of exactly ``embedding_dim`` finite values."""
    vector = col("embedding")
    # For a value that is not in the array, array_contains returns null instead of false iff the array contains a null.
    has_no_null = ~array_contains(vector, lit(float("-inf")).cast("float"))
    return embeddings.filter(
        (size(vector) == embedding_dim) & has_no_null & is_finite(array_max(vector))
    )


def explode_levels(df: DataFrame, levels: Sequence[int] = ALL_LEVELS) -> DataFrame:
    """Emit each row once per level, with a ``group`` key holding the first ``level`` dimensions as a JSON array."""
    # Level 0 on its own reads no dimension columns. Its group must not be a constant, or the join key is optimised away.
    values = (
        F.slice(array(*DIMENSIONS), 1, col("level"))
        if any(levels)
        else array_repeat(lit(""), "level")
    )
    return df.withColumn("level", explode(lit(list(levels)))).withColumn(
        "group", to_json(values)
    )


def rolled_up(leaf_df: DataFrame, levels: Sequence[int]) -> DataFrame:
    """Like ``explode_levels``, but for rows that already have a leaf-level ``group``, such as packed blocks."""
    values = from_json("group", "array<string>")
    return leaf_df.withColumn(
        "group",
        explode(array(*(to_json(F.slice(values, 1, level)) for level in levels))),
    )


def group_columns() -> list[Column]:
    """Parse ``group`` into ``level`` and the three dimension columns. Unused dimensions are null."""
    values = from_json("group", "array<string>")
    return [
        size(values).alias("level"),
        *(get(values, i).alias(name) for i, name in enumerate(DIMENSIONS)),
    ]


def reassign_groups(
    embeddings: DataFrame,
    patients: DataFrame,
    conditions: DataFrame,
    medications: DataFrame,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Update each embedding's dimensions to its patient's current values and flag changes in ``moved``."""
    dimension_dfs = [
        get_latest_demographics(patients, as_of).select("patient_id", "age_group"),
        get_most_frequent_category(conditions, "condition_id", "diagnosis_category"),
        get_most_frequent_category(medications, "medication_id", "medication_class"),
    ]
    current = (
        union_all(dimension_dfs)
        .groupBy("patient_id")
        .agg(*(F.max(name).alias(name) for name in DIMENSIONS))
    )
    previous = embeddings.withColumn("filed_under", struct(*DIMENSIONS)).drop(
        *DIMENSIONS
    )
    has_changed = col("filed_under") != struct(*DIMENSIONS)
    return lookup_join(previous, current, ["patient_id"]).select(
        *embeddings.columns, has_changed.alias("moved")
    )


def compute_outcome_rates(embeddings: DataFrame) -> DataFrame:
    """Cube embedding counts, patient counts and outcome rates by the dimensions. ``rolled_up`` is the grouping id."""
    rates = (avg(name).alias(f"{name}_rate") for name in OUTCOMES)
    cube = embeddings.cube(*DIMENSIONS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        count("*").alias("embeddings"),
        count_distinct("patient_id").alias("patients"),
        *rates,
    )
    return cube.select("rolled_up", *cube.drop("rolled_up").columns)


def centroids(embeddings: DataFrame, embedding_dim: int = EMBEDDING_DIM) -> DataFrame:
    """Compute each group's mean vector at every level. Rows are summed once at the leaf level, then rolled up."""
    sum_cols = [f"sum_{axis}" for axis in range(embedding_dim)]
    sums = (
        expr(f"sum(embedding[{axis}]) AS {name}") for axis, name in enumerate(sum_cols)
    )
    leaf_df = (
        filter_valid_embeddings(embeddings, embedding_dim)
        .groupBy(*DIMENSIONS)
        .agg(count("*").alias("rows"), *sums)
    )
    rollup_df = leaf_df.rollup(*DIMENSIONS).agg(
        (len(DIMENSIONS) - bit_count(grouping_id())).alias("level"),
        F.sum("rows").alias("embeddings"),
        expr(
            f"array({', '.join(f'sum({name}) / sum(rows)' for name in sum_cols)})"
        ).alias("centroid"),
    )
    return rollup_df.select("level", *DIMENSIONS, "embeddings", "centroid")
