"""Utility metrics that measure how much predictive power and statistical dependence a release preserves."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, try_divide

from wardlake.frames import create_local_df, alias_columns
from wardlake.functions.mappings import map_lookup
from wardlake.functions.numbers import clip, is_finite
from wardlake.operators.embeddings.blocks import pack_blocks
from wardlake.operators.embeddings.classification import (
    accuracy,
    is_held_out,
    is_labelled,
)
from wardlake.operators.embeddings.linear import LOGISTIC, fit_classifiers
from wardlake.operators.privacy.correlation import compute_mutual_information
from wardlake.operators.privacy.noise import add_laplace_noise
from wardlake.operators.privacy.releases import PRESSURE_BOUNDS
from wardlake.operators.privacy.risk import linkage_risk, with_class_size
from wardlake.sources.scratch import materialize_with_metric

SCALE_BY_RISK = {"high": 60.0, "medium": 20.0, "low": 10.0}


def evaluate_accuracy_under_noise(records: DataFrame, secret: str) -> DataFrame:
    """Compute the held-out accuracy of a logistic regression on age and blood pressure for three noise variants.

    ``raw`` adds no noise, ``by_class`` scales the noise by each record's linkage risk, and ``flat`` applies the
    highest-risk scale to every record. The three models are fitted together.
    """
    features = {
        "age": col("age").cast("double"),
        "systolic_bp": clip(col("systolic_bp"), *PRESSURE_BOUNDS),
    }
    noise_scales = {
        "flat": max(SCALE_BY_RISK.values()),
        "by_class": map_lookup(linkage_risk(col("class_size")), SCALE_BY_RISK),
    }
    variants = {"raw": array(*features.values())}
    for variant, scale in noise_scales.items():
        noisy_features = (
            add_laplace_noise(
                value, scale, secret, f"utility/{variant}/{name}", col("record_id")
            )
            for name, value in features.items()
        )
        variants[variant] = array(*noisy_features)

    is_valid = (
        col("age").isNotNull()
        & is_finite(col("systolic_bp"))
        & is_labelled("readmitted")
    )
    valid_records = (
        with_class_size(records)
        .filter(is_valid)
        .withColumn("held_out", is_held_out("record_id"))
    )
    held_out = col("held_out")
    num_features = len(features)
    examples, split_sizes = materialize_with_metric(
        valid_records.select("readmitted", held_out, *alias_columns(variants)),
        array(count_if(~held_out), count_if(held_out)),
    )
    examples = examples.unpivot(
        ["readmitted", "held_out"], list(variants), "group", "features"
    )

    classifiers = fit_classifiers(
        pack_blocks(examples.filter(~held_out), "features", "readmitted"),
        [LOGISTIC],
        num_features,
    )
    scores = accuracy(
        examples.filter(held_out), classifiers, "readmitted", "features", num_features
    )
    schema = "variant string, train_rows bigint, test_rows bigint"
    variants_df = create_local_df(
        records.sparkSession, [(variant, *split_sizes) for variant in variants], schema
    )
    return variants_df.join(
        scores.selectExpr("group AS variant", "accuracy"), "variant", "left"
    )


def compare_mutual_information(
    records: DataFrame, release_df: DataFrame, column_groups: Sequence[Sequence[str]]
) -> DataFrame:
    """Compare each column pair's mutual information before and after slicing, and flag pairs in the same group.

    Mutual information is fully preserved within a group. Across groups, only the part explained by the buckets should
    remain, plus sampling bias.
    """
    column_to_group = {
        name: index for index, group in enumerate(column_groups) for name in group
    }
    join_keys = ["column_a", "column_b"]
    before, after = (
        compute_mutual_information(df, list(column_to_group)).select(
            *join_keys, col("mutual_information").alias(name)
        )
        for df, name in (
            (records, "information_before"),
            (release_df, "information_after"),
        )
    )
    return before.join(after, join_keys).select(
        *join_keys,
        (
            map_lookup(col("column_a"), column_to_group)
            == map_lookup(col("column_b"), column_to_group)
        ).alias("same_group"),
        "information_before",
        "information_after",
        try_divide("information_after", "information_before").alias("share_kept"),
    )
