"""Per-group covariance matrices and principal components, computed in a single pass over the blocks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, lit, nanvl, posexplode, size

from wardlake.operators.embeddings.blocks import (
    map_rows,
    decode_matrix,
    iter_rows,
    decode_tags,
)
from wardlake.operators.skew import lookup_join

_MOMENTS_SCHEMA = "group string, rows bigint, tag_sum double, mean array<double>, scatter array<double>"
_MAX_BUFFERED_GROUPS = 2_000
# Relative tolerance below which a value is treated as floating-point summation error.
_ZERO_TOLERANCE = 1e-13


def compute_moments(blocks: DataFrame) -> DataFrame:
    """Compute each group's row count, tag sum, ``mean`` and centred ``scatter`` matrix.

    Blocks are centred on their own means and merged with the Chan-Golub-LeVeque formula, first within each task and
    then across tasks. Unlike summing raw products, this is numerically stable when the mean is far from zero.
    """

    def compute_block_moments(block: dict) -> dict:
        matrix = decode_matrix(block)
        mean = matrix[0] + (matrix - matrix[0]).mean(axis=0)
        centred = matrix - mean
        counts = {"rows": block["rows"], "tag_sum": decode_tags(block).sum(dtype=float)}
        return {
            "group": block["group"],
            **counts,
            "mean": mean,
            "scatter": (centred.T @ centred).ravel(),
        }

    partials = blocks.mapInArrow(
        lambda batches: _merged(map(compute_block_moments, iter_rows(batches))),
        _MOMENTS_SCHEMA,
    )
    partials_by_group = partials.repartition("group").sortWithinPartitions("group")
    return partials_by_group.mapInArrow(
        lambda batches: _merged(iter_rows(batches)), _MOMENTS_SCHEMA
    )


def _merged(partials: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    """Merge partial moments by group in a bounded buffer. Consecutive rows of a group always merge into one row."""
    buffer = {}
    for partial in partials:
        if previous := buffer.get(partial["group"]):
            row_count = previous["rows"] + partial["rows"]
            delta = partial["mean"] - previous["mean"]
            correction = np.outer(delta, delta).ravel() * (
                previous["rows"] / row_count * partial["rows"]
            )
            partial |= {
                "rows": row_count,
                "tag_sum": previous["tag_sum"] + partial["tag_sum"],
                "mean": previous["mean"] + delta * (partial["rows"] / row_count),
                "scatter": previous["scatter"] + partial["scatter"] + correction,
            }
        elif len(buffer) == _MAX_BUFFERED_GROUPS:
            yield pa.RecordBatch.from_pylist(list(buffer.values()))
            buffer = {}
        buffer[partial["group"]] = partial
    if buffer:
        yield pa.RecordBatch.from_pylist(list(buffer.values()))


def compute_covariances(group_moments: DataFrame) -> DataFrame:
    """Compute the sample ``covariance`` per group and dimension pair ``dim_a <= dim_b``; null for single-row groups."""
    cells = posexplode("scatter").alias("cell", "product")
    return (
        group_moments.select("group", "rows", size("mean").alias("width"), cells)
        .selectExpr("*", "int(cell div width) AS dim_a", "cell % width AS dim_b")
        .filter("dim_a <= dim_b")
        .selectExpr(
            "group",
            "dim_a",
            "dim_b",
            "rows",
            "try_divide(product, rows - 1) AS covariance",
        )
    )


def compute_principal_axes(moments: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return the variances (largest first) and principal axes (as rows) for one row of ``compute_moments``."""
    mean = np.asarray(moments["mean"])
    variances, axes = np.linalg.eigh(
        np.reshape(moments["scatter"], (len(mean), -1)) / moments["rows"]
    )
    tolerance = _ZERO_TOLERANCE * variances.sum() + _ZERO_TOLERANCE**2 * (mean @ mean)
    return np.where(variances > tolerance, variances, 0.0)[::-1], axes.T[::-1]


def compute_principal_components(
    group_moments: DataFrame, num_components: int
) -> DataFrame:
    """Return each group's ``mean``, top ``components``, their ``variances`` and ``explained_share`` of total variance.

    Signs are normalized so that each component's largest-magnitude entry is positive.
    """

    def decompose(moments: dict) -> dict:
        variances, axes = compute_principal_axes(moments)
        top_axes = axes[:num_components]
        top_axes = top_axes * np.sign(
            np.take_along_axis(
                top_axes, np.abs(top_axes).argmax(axis=1, keepdims=True), axis=1
            )
        )
        explained_share = (
            variances[:num_components].sum() / variances.sum()
            if variances.any()
            else None
        )
        return {
            "components": list(top_axes),
            "variances": variances[:num_components],
            "explained_share": explained_share,
        }

    return map_rows(
        group_moments,
        decompose,
        "group string, rows bigint, mean array<double>, components array<array<double>>, variances array<double>, "
        "explained_share double",
    )


def project(blocks: DataFrame, components: DataFrame) -> DataFrame:
    """Project each vector onto its group's components, without centring or scaling. Output rows retain their ``tag``."""

    def project_block(block: dict) -> dict:
        return {
            "tags": decode_tags(block),
            "projected": (
                decode_matrix(block) @ np.stack(block["components"]).T
            ).ravel(),
        }

    pca_models = components.select(
        "group", "components", "explained_share", col("rows").alias("group_size")
    )
    projected = map_rows(
        lookup_join(blocks, pca_models, ["group"], "inner"),
        project_block,
        "group string, group_size bigint, explained_share double, tags array<bigint>, projected array<double>",
    )
    unpack_expr = "transform(tags, (tag, i) -> struct(tag, slice(projected, i * width + 1, width) AS projection))"
    projected = projected.withColumn(
        "width", expr("int(size(projected) div size(tags))")
    )
    # numpy represents nulls as NaN, so convert them back.
    explained_share = nanvl("explained_share", lit(None)).alias("explained_share")
    return projected.select(
        "group", "group_size", explained_share, inline(expr(unpack_expr))
    )
