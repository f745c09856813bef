"""Re-identification risk metrics for an extract, based on quasi-identifier linkage and outliers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    median,
    percentile,
    struct,
    when,
)

from wardlake.functions.numbers import finite_or_null
from wardlake.operators.skew import (
    MEDIAN_BUFFER_VALUES,
    clamp_around_median,
    lookup_join,
)
from wardlake.sources.scratch import (
    materialize,
    materialize_with_count,
    release_materialized,
)

QUASI_IDENTIFIERS = ("age_group", "gender", "address_zip")

# A modified z-score of 3.5, the standard outlier threshold, expressed in median absolute deviations (MAD).
OUTLIER_DEVIATIONS = 5.19


def compute_equivalence_class_sizes(
    records: DataFrame, quasi_identifiers: Sequence[str] = QUASI_IDENTIFIERS
) -> DataFrame:
    """Count the records for each combination of quasi-identifiers, treating null as a value."""
    return records.groupBy(*quasi_identifiers).agg(count("*").alias("class_size"))


def evaluate_k_anonymity(
    records: DataFrame,
    k_values: Sequence[int] = (2, 5, 10),
    quasi_identifiers: Sequence[str] = QUASI_IDENTIFIERS,
) -> DataFrame:
    """Count the equivalence classes and records that violate k-anonymity for each k."""
    class_size = col("class_size")

    def build_metrics(k: int) -> Column:
        records_below = coalesce(F.sum(when(class_size < k, class_size)), lit(0))
        return struct(
            lit(k).alias("k"),
            count("*").alias("classes"),
            F.min(class_size).alias("smallest_class"),
            count_if(class_size < k).alias("classes_below"),
            records_below.alias("records_below"),
            (records_below / F.sum(class_size)).alias("share_below"),
            (records_below == 0).alias("k_anonymous"),
        )

    metrics = compute_equivalence_class_sizes(records, quasi_identifiers).agg(
        array(*map(build_metrics, k_values)).alias("per_k")
    )
    return metrics.select(inline("per_k"))


def with_class_size(
    records: DataFrame, quasi_identifiers: Sequence[str] = QUASI_IDENTIFIERS
) -> DataFrame:
    """Add each record's ``class_size``. Materializing the sizes first lets Spark decide whether to broadcast them."""
    return lookup_join(
        records,
        materialize(compute_equivalence_class_sizes(records, quasi_identifiers)),
        quasi_identifiers,
    )


def linkage_risk(
    class_size: Column, high_threshold: int = 5, medium_threshold: int = 20
) -> Column:
    """Classify linkage risk by equivalence class size. Smaller classes make re-identification easier."""
    return (
        when(class_size < high_threshold, "high")
        .when(class_size < medium_threshold, "medium")
        .otherwise("low")
    )


def with_sensitivity(
    records: DataFrame,
    value_col: str = "systolic_bp",
    quasi_identifiers: Sequence[str] = QUASI_IDENTIFIERS,
    mad_threshold: float = OUTLIER_DEVIATIONS,
) -> DataFrame:
    """Add ``class_size``, an ``outlier`` flag for ``value_col``, and the ``sensitivity_class`` derived from both."""
    value = finite_or_null(col(value_col))
    value_counts, distinct_count = materialize_with_count(
        records.groupBy(value_col).agg(count("*").alias("_copies"))
    )

    def compute_median(column: Column) -> Column:
        """Return the exact median as a literal, or null without values. Uses the value counts if they fit in memory."""
        if distinct_count <= MEDIAN_BUFFER_VALUES:
            median_df = value_counts.agg(percentile(column, 0.5, col("_copies")))
        else:
            values_df = records.select(column.alias("number"))
            median_df = clamp_around_median(
                values_df, [], ["number"], records.count()
            ).agg(median("number"))
        return lit(median_df.first()[0]).cast("double")

    abs_deviation = F.abs(value - compute_median(value))
    is_outlier = (
        abs_deviation > mad_threshold * compute_median(abs_deviation)
    ).eqNullSafe(True)
    release_materialized(value_counts)
    risk = when(is_outlier, "high").otherwise(linkage_risk(col("class_size")))
    return with_class_size(records, quasi_identifiers).withColumns(
        {"outlier": is_outlier, "sensitivity_class": risk}
    )
