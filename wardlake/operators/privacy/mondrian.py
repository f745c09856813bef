"""Mondrian partitioning (LeFevre, DeWitt and Ramakrishnan, 2006) into small, l-diverse buckets.

Each bucket is split at the exact lower median of the widest dimension that keeps both halves k-anonymous and l-diverse.
Large buckets are split with distributed aggregations, one whole tree level at a time. Once a bucket's row count fits
in a single task it is partitioned locally, which gives the same splits without an extra pass per level.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from wardlake.frames import alias_columns, get_shuffle_partitions, union_all
from wardlake.functions.numbers import is_finite
from wardlake.operators.privacy.slicing import SENSITIVE_ATTRIBUTE
from wardlake.operators.skew import clamp_around_median, lookup_join
from wardlake.sources.scratch import (
    materialize,
    materialize_with_metric,
    release_materialized,
)

DIMENSIONS = ("age", "systolic_bp", "billing_cost")
_FEWEST_TASK_ROWS = 20_000
_MOST_TASK_ROWS = 500_000
_LEVELS_PER_WRITE = 4


@dataclass(frozen=True)
class _SplitCriteria:
    """Criteria for choosing a split. ``spans`` holds each dimension's global range, used to normalise bucket widths."""

    k: int
    l_value: int
    attributes: int
    spans: Mapping[str, float]


def mondrian(
    records_df: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    k: int = 5,
    l_value: int = 4,
    sensitive_columns: Sequence[str] = (SENSITIVE_ATTRIBUTE,),
    key: str = "record_id",
    task_rows: int | None = None,
) -> DataFrame:
    """Return ``key``, ``bucket_id`` and ``bucket_size`` per record, with a null bucket if any dimension is not finite.

    A bucket's id is ``r`` followed by a 0 or 1 for the side of each split. Both halves of a split have at least ``k``
    records and ``l_value`` distinct values in each of ``sensitive_columns``. ``task_rows`` is the maximum bucket size
    processed by a single task.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = records_df.sparkSession
    coordinates = [col(name).cast("double") for name in dimensions]
    all_finite = reduce(operator.and_, map(is_finite, coordinates))
    sensitive_values = array(*(col(name).cast("string") for name in sensitive_columns))
    points_df = records_df.filter(all_finite).select(
        key, *coordinates, sensitive_values.alias("sensitive")
    )
    max_bucket_size, *spans = points_df.agg(
        count("*"), *(F.max(name) - F.min(name) for name in dimensions)
    ).first()
    spans = {name: span or np.inf for name, span in zip(dimensions, spans, strict=True)}
    criteria = _SplitCriteria(k, l_value, len(sensitive_columns), spans)
    if task_rows is None:
        task_rows = min(
            max(
                2 * max_bucket_size // spark.sparkContext.defaultParallelism,
                _FEWEST_TASK_ROWS,
            ),
            _MOST_TASK_ROWS,
        )

    is_large = col("bucket_size") > task_rows
    root_columns = {
        "bucket_id": lit("r"),
        "bucket_size": lit(max_bucket_size).cast("bigint"),
        "is_new": lit(True),
    }
    points_df = points_df.withColumns(root_columns)
    level = 0
    materialized_dfs = []
    while max_bucket_size is not None and max_bucket_size > task_rows:
        if level and level % _LEVELS_PER_WRITE == 0:
            points_df = materialize(points_df)
            release_materialized(*materialized_dfs)
            materialized_dfs = [points_df]
        splits_df = _find_best_splits(
            points_df.filter(is_large & col("is_new")), max_bucket_size, criteria
        )
        splits_df, max_bucket_size = materialize_with_metric(
            splits_df, F.max(greatest("cut.below", "cut.above"))
        )
        materialized_dfs.append(splits_df)
        points_df = _apply_splits(points_df, splits_df, dimensions)
        level = level + 1

    unsplittable_df = points_df.filter(is_large).select(key, "bucket_id", "bucket_size")
    locally_split_df = (
        points_df.filter(~is_large)
        .repartition(4 * get_shuffle_partitions(spark), "bucket_id")
        .groupBy("bucket_id")
        .applyInArrow(
            lambda bucket: _partition_bucket_locally(bucket, key, criteria),
            unsplittable_df.schema.simpleString(),
        )
    )
    return union_all(
        [locally_split_df, unsplittable_df, records_df.filter(~all_finite).select(key)]
    )


def _find_best_splits(
    points_df: DataFrame, max_bucket_size: int, criteria: _SplitCriteria
) -> DataFrame:
    """Return each splittable bucket's best ``cut``: its ``axis``, ``median``, and ``below`` and ``above`` row counts."""
    dimensions = list(criteria.spans)
    lower_medians = (
        expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{name}`)")
        for name in dimensions
    )
    medians_df = clamp_around_median(
        points_df, ["bucket_id"], dimensions, max_bucket_size
    ).groupBy("bucket_id")
    medians_df = materialize(medians_df.agg(array(*lower_medians).alias("medians")))

    def aggregate_axis_stats(axis: int, name: str) -> Column:
        value = col(name)
        median = col("medians")[axis]
        side_counts = {
            "below": count_if(value <= median),
            "above": count_if(value > median),
        }
        range_stats = {
            "least": F.min(value),
            "greatest": F.max(value),
            "span": lit(criteria.spans[name]),
        }
        return struct(
            *alias_columns(
                {
                    "axis": lit(axis),
                    "median": F.min(median),
                    **side_counts,
                    **range_stats,
                }
            )
        )

    def count_rows(side: str) -> Column:
        return F.sum(when(col("attribute") == 0, col(side)))

    def meets_criteria(side: str) -> Column:
        is_present = (col(side) > 0) & col("sensitive").isNotNull()
        distinct_counts = (
            count_if(is_present & (col("attribute") == index))
            for index in range(criteria.attributes)
        )
        return (count_rows(side) >= criteria.k) & (
            array_min(array(*distinct_counts)) >= criteria.l_value
        )

    sensitive_stats_df = (
        lookup_join(points_df, medians_df, ["bucket_id"])
        .select(
            "bucket_id",
            "medians",
            *dimensions,
            posexplode("sensitive").alias("attribute", "sensitive"),
        )
        .groupBy("bucket_id", "attribute", "sensitive")
        .agg(
            array(
                *(
                    aggregate_axis_stats(axis, name)
                    for axis, name in enumerate(dimensions)
                )
            ).alias("tallies")
        )
        .repartition("bucket_id")
        .select("bucket_id", "attribute", "sensitive", inline("tallies"))
    )
    return (
        sensitive_stats_df.groupBy("bucket_id", "axis")
        .agg(
            ((F.min("least") - F.max("greatest")) / F.min("span")).alias("narrowness"),
            F.min("median").alias("median"),
            (meets_criteria("below") & meets_criteria("above")).alias("is_allowed"),
            count_rows("below").alias("below"),
            count_rows("above").alias("above"),
        )
        .filter("is_allowed")
        .groupBy("bucket_id")
        .agg(
            F.min(struct("narrowness", "axis", "median", "below", "above")).alias("cut")
        )
    )


def _apply_splits(
    points_df: DataFrame, splits_df: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Assign each point to its child bucket. Buckets without a split are left unchanged and are not retried."""
    is_above_median = get(array(*dimensions), col("cut.axis")) > col("cut.median")
    child_columns = {
        "bucket_id": concat_ws(
            "", "bucket_id", when(is_above_median, "1").when(~is_above_median, "0")
        ),
        "bucket_size": when(is_above_median, col("cut.above")).otherwise(
            coalesce("cut.below", "bucket_size")
        ),
        "is_new": col("cut").isNotNull(),
    }
    return (
        lookup_join(points_df, splits_df, ["bucket_id"])
        .withColumns(child_columns)
        .drop("cut")
    )


def _partition_bucket_locally(
    bucket: pa.Table, key: str, criteria: _SplitCriteria
) -> pa.Table:
    points = np.column_stack([bucket[name].to_numpy() for name in criteria.spans])
    flat_codes = (
        bucket["sensitive"].combine_chunks().flatten().dictionary_encode().indices
    )
    sensitive_codes = flat_codes.fill_null(-1).to_numpy().reshape(len(bucket), -1)
    leaves = {}
    pending = [(bucket["bucket_id"][0].as_py(), np.arange(len(bucket)))]
    while pending:
        bucket_id, indices = pending.pop()
        is_above_median = (
            _find_local_split(points[indices], sensitive_codes[indices], criteria)
            if len(indices) >= 2 * criteria.k
            else None
        )
        if is_above_median is None:
            leaves[bucket_id] = indices
        else:
            pending += [
                (f"{bucket_id}0", indices[~is_above_median]),
                (f"{bucket_id}1", indices[is_above_median]),
            ]
    sizes = [len(indices) for indices in leaves.values()]
    return pa.table(
        {
            key: bucket[key].take(np.concatenate(list(leaves.values()))),
            "bucket_id": pa.array(list(leaves)).take(
                np.arange(len(leaves)).repeat(sizes)
            ),
            "bucket_size": np.repeat(sizes, sizes),
        }
    )


def _find_local_split(
    points: np.ndarray, sensitive_codes: np.ndarray, criteria: _SplitCriteria
) -> np.ndarray | None:
    """Return a mask of the records above the first valid split, or None. Null sensitive values are encoded as -1."""
    sorted_values = np.sort(points, axis=0)
    for axis in np.argsort(
        (sorted_values[0] - sorted_values[-1]) / list(criteria.spans.values()),
        kind="stable",
    ):
        is_above_median = points[:, axis] > sorted_values[(len(points) - 1) // 2, axis]
        halves = (
            *sensitive_codes[is_above_median].T.tolist(),
            *sensitive_codes[~is_above_median].T.tolist(),
        )
        if all(
            len(half) >= criteria.k and len(set(half) - {-1}) >= criteria.l_value
            for half in halves
        ):
            return is_above_median
    return None
