"""Attribution of predictions to feature groups, such as diagnosis or medication."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from wardlake.frames import alias_columns
from wardlake.operators.embeddings.classification import is_labelled
from wardlake.operators.embeddings.linear import ConvergenceError
from wardlake.operators.skew import lookup_join, with_row_number
from wardlake.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)

FEATURE_GROUPS = (
    "age_group",
    "gender",
    "medication_code",
    "primary_diagnosis_code",
    "procedure_code",
)
_MAX_ITERATIONS = 1_000


def rank_feature_groups(
    records: DataFrame,
    label_column: str,
    groups: Sequence[str] = FEATURE_GROUPS,
    top_k: int = 2,
    l2_penalty: float = 0.0005,
    id_column: str = "record_id",
) -> DataFrame:
    """Return the ``top_k`` feature groups for each record, ranked by absolute ``attribution``.

    Each group is one-hot encoded for a logistic regression whose loss adds ``l2_penalty`` times the squared weights.
    A group's attribution is its contribution to the record's log odds, relative to the average training record.
    For a linear model this equals integrated gradients from that baseline, along any path.
    """
    weights = _fit_weights(
        records.filter(is_labelled(label_column)), label_column, groups, l2_penalty
    )
    baselines = dict(
        weights.groupBy("group").agg(F.sum(col("weight") * col("share"))).collect()
    )

    scored = records.select(
        id_column,
        *alias_columns(
            {f"feature_{i}": _feature_name(i, name) for i, name in enumerate(groups)}
        ),
    )
    candidates = []
    for i, name in enumerate(groups):
        group_weights = weights.selectExpr(
            f"feature AS feature_{i}", f"weight AS weight_{i}"
        )
        scored = lookup_join(scored, group_weights, [f"feature_{i}"])
        attribution = coalesce(f"weight_{i}", lit(0.0)) - baselines.get(i, 0.0)
        sort_keys = {"weakness": -F.abs(attribution), "place": lit(i)}
        candidates.append(
            struct(
                *alias_columns(
                    {
                        **sort_keys,
                        "feature_group": lit(name),
                        "attribution": attribution,
                    }
                )
            )
        )
    top_groups = F.slice(sort_array(array(*candidates)), 1, top_k)
    ranked = scored.select(id_column, posexplode(top_groups).alias("index", "lead"))
    return ranked.select(
        id_column,
        (col("index") + 1).alias("rank"),
        "lead.feature_group",
        "lead.attribution",
    )


def _feature_name(group_index: int, column: str) -> Column:
    return concat(lit(f"{group_index}="), col(column).cast("string"))


def _fit_weights(
    train_df: DataFrame, label_column: str, groups: Sequence[str], l2_penalty: float
) -> DataFrame:
    """Fit the model and return each ``feature`` with its ``group``, ``weight`` and ``share`` of training records."""
    features = {f"feature_{i}": _feature_name(i, name) for i, name in enumerate(groups)}
    # Deduplicate records with identical features and label, using their count as the sample weight.
    samples = train_df.groupBy(
        *alias_columns(features), col(label_column).alias("label")
    ).count()
    samples, record_count = materialize_with_metric(samples, F.sum("count"))
    occurrences = samples.select(
        posexplode(array(*features)).alias("group", "feature"), "count"
    ).dropna()
    frequencies = occurrences.groupBy("group", "feature").agg(
        (F.sum("count") / (record_count or 1)).alias("share")
    )
    vocabulary, num_features = materialize_with_count(
        with_row_number(frequencies, ["group", "feature"], "number")
    )
    if not num_features:
        return vocabulary.withColumn("weight", lit(0.0))

    for name in features:
        samples = lookup_join(
            samples,
            vocabulary.selectExpr(f"feature AS {name}", f"number - 1 AS {name}_index"),
            [name],
        )
    indices = array_compact(array(*(f"{name}_index" for name in features)))
    estimator = LogisticRegression(
        regParam=2 * l2_penalty,
        standardization=False,
        weightCol="count",
        family="binomial",
        maxIter=_MAX_ITERATIONS,
    )
    model = estimator.fit(
        samples.select(
            _indicator_vector(indices, num_features).alias("features"), "label", "count"
        )
    )
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise ConvergenceError(
            f"the model had not converged after {_MAX_ITERATIONS} iterations"
        )
    weights = pa.table(
        {
            "number": np.arange(1, num_features + 1),
            "weight": model.coefficients.toArray(),
        }
    )
    return materialize(
        vocabulary.join(train_df.sparkSession.createDataFrame(weights), "number")
    )


def _indicator_vector(indices: Column, size: int) -> Column:
    """Build a sparse MLlib vector with ones at ``indices``, which must be in ascending order.

    A JSON round trip is the only way to construct the vector without leaving the JVM.
    """
    vector_fields = {
        "type": lit(0),
        "size": lit(size),
        "indices": indices,
        "values": array_repeat(lit(1), F.size(indices)),
    }
    vector_json = to_json(struct(struct(*alias_columns(vector_fields)).alias("vector")))
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
