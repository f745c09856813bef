"""l-diverse slicing (Li, Li, Zhang and Molloy, 2012).

Records are partitioned into buckets and columns into groups, and each column group is shuffled independently within
a bucket. This preserves correlations within a group and breaks the linkage between groups.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
    posexplode,
    sqrt,
    when,
)

from wardlake.frames import alias_columns
from wardlake.functions.draws import bits_from_digest, keyed_digest, uniform
from wardlake.functions.numbers import interval_label
from wardlake.operators.skew import lookup_join, with_preceding_aggregates
from wardlake.sources.scratch import materialize_with_metric

logger = logging.getLogger(__name__)

# The attribute checked for l-diversity, the fallback for buckets that fail the check, and the default column groups.
SENSITIVE_ATTRIBUTE = "primary_diagnosis_code"
FALLBACK_BUCKET = "generic_fallback_bucket"
FIXED_GROUPS = (
    ("systolic_masked", "primary_diagnosis_code"),
    ("medication_code", "procedure_code"),
)


class NotDiverse(ValueError):
    """Raised when no bucketing can achieve the l-diversity required for release."""


def demographic_bucket() -> Column:
    """Build a bucket id such as ``40-49_female`` from age group and gender, skipping null parts."""
    return concat_ws("_", "age_group", "gender")


def with_masked_pressure(records: DataFrame) -> DataFrame:
    return records.withColumn("systolic_masked", interval_label(col("systolic_bp")))


def compute_bucket_diversity(
    records: DataFrame, l_value: int, sensitive_col: str = SENSITIVE_ATTRIBUTE
) -> DataFrame:
    """Count ``records`` and sensitive ``distinct_values`` per ``bucket_id``, and flag the ``diverse`` buckets."""
    return (
        records.groupBy("bucket_id")
        .agg(
            count("*").alias("records"),
            count_distinct(sensitive_col).alias("distinct_values"),
        )
        .withColumn("diverse", col("distinct_values") >= l_value)
    )


def repair_buckets(
    records: DataFrame, l_value: int, sensitive_col: str = SENSITIVE_ATTRIBUTE
) -> DataFrame:
    """Merge buckets that fail l-diversity into the fallback bucket, and suppress it if it also fails.

    The original bucket id moves to ``first_bucket``. ``outcome`` is ``kept``, ``merged`` or ``suppressed``.
    ``bucket_size`` is the record count of the new bucket, whose ``bucket_id`` is null for suppressed records.
    """
    is_diverse = col("diverse")
    bucket_stats = compute_bucket_diversity(records, l_value, sensitive_col).drop(
        "distinct_values"
    )
    bucket_stats, fallback_size = materialize_with_metric(
        bucket_stats, F.sum(when(~is_diverse, col("records")))
    )
    joined = lookup_join(records, bucket_stats, ["bucket_id"]).withColumnRenamed(
        "bucket_id", "first_bucket"
    )

    fallback_id, fallback_outcome = None, "suppressed"
    if (
        fallback_size
        and joined.filter(~is_diverse).agg(count_distinct(sensitive_col)).first()[0]
        >= l_value
    ):
        fallback_id = FALLBACK_BUCKET
        fallback_outcome = "merged"
    repaired_cols = {
        "bucket_id": when(is_diverse, col("first_bucket")).otherwise(fallback_id),
        "bucket_size": when(is_diverse, col("records")).otherwise(fallback_size),
        "outcome": when(is_diverse, "kept").otherwise(fallback_outcome),
    }
    return joined.withColumns(repaired_cols).drop("diverse", "records")


def shuffle_groups(
    records: DataFrame,
    column_groups: Sequence[Sequence[str]],
    secret: str,
    key: str = "record_id",
) -> DataFrame:
    """Return ``bucket_id`` and the columns in ``column_groups``, permuting each group independently within its bucket.

    Each record is exploded into one row per column group. These rows are ranked within their bucket and group by a
    random value derived from ``secret``, and rows of equal rank are recombined. The random values are uniform, so
    binning them gives balanced blocks even when one bucket holds every record. The ``bucket_size`` column only controls
    the number of blocks: it must be constant within a bucket, but may be an estimate.
    """
    column_to_group = {
        name: index for index, group in enumerate(column_groups) for name in group
    }
    digest = keyed_digest(
        secret, f"slicing/{column_to_group}", concat_ws("/", "bucket_id", key)
    )
    random_values = array(
        *(
            uniform(bits_from_digest(col("_digest"), index))
            for index in range(len(column_groups))
        )
    )
    exploded = (
        records.withColumn("_digest", digest)
        .select(
            "bucket_id",
            "bucket_size",
            *column_to_group,
            posexplode(random_values).alias("_group", "_draw"),
        )
        .withColumns(
            {
                name: when(col("_group") == index, col(name))
                for name, index in column_to_group.items()
            }
        )
    )
    block_id = floor(col("_draw") * sqrt("bucket_size") / 16)
    ranked = with_preceding_aggregates(
        exploded,
        ["bucket_id", "_group"],
        block_id,
        ["_draw", *column_to_group],
        _earlier=(F.sum, lit(1)),
    )
    recombined = ranked.groupBy("_earlier", "bucket_id").agg(
        *alias_columns({name: F.max(name) for name in column_to_group})
    )
    return recombined.drop("_earlier")


def repair_and_slice(
    records: DataFrame,
    column_groups: Sequence[Sequence[str]],
    l_value: int,
    secret: str,
    key: str = "record_id",
) -> DataFrame:
    """Apply ``repair_buckets``, then slice the records that have a ``bucket_id``. Every output bucket is l-diverse."""
    return shuffle_groups(
        repair_buckets(records, l_value).filter(col("bucket_id").isNotNull()),
        column_groups,
        secret,
        key,
    )


def slice_by_demographics(
    records: DataFrame,
    l_value: int,
    secret: str,
    key: str = "record_id",
    strict: bool = True,
) -> DataFrame:
    """Slice records using masked blood pressure, fixed column groups, and buckets by age group and gender.

    If any bucket has fewer than ``l_value`` distinct diagnoses, all records move to the fallback bucket. If that also
    has too few, raises ``NotDiverse`` when ``strict`` is set and logs a warning otherwise.
    """
    records = with_masked_pressure(records).withColumn(
        "bucket_id", demographic_bucket()
    )
    aggregations = (
        count_if("diverse"),
        count_if(~col("diverse")),
        F.max("records"),
        F.sum("records"),
    )
    diverse_count, non_diverse_count, max_bucket_size, total_records = (
        compute_bucket_diversity(records, l_value).agg(*aggregations).first()
    )
    if non_diverse_count:
        logger.info(
            "%d buckets are not %d-diverse, so all records fall back to one bucket",
            non_diverse_count,
            l_value,
        )
        records = records.withColumn("bucket_id", lit(FALLBACK_BUCKET))
        max_bucket_size = total_records
        if (
            not diverse_count
            and not compute_bucket_diversity(records, l_value).first().diverse
        ):
            if strict:
                raise NotDiverse(
                    f"even all records together have fewer than {l_value} distinct diagnoses"
                )
            logger.warning(
                "even all records together are not %d-diverse, so do not release them",
                l_value,
            )
    return shuffle_groups(
        records.withColumn("bucket_size", lit(max_bucket_size or 0)),
        FIXED_GROUPS,
        secret,
        key,
    )
