"""Preprocess retinal images for model training and compare generated images with real ones."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, upper
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlake.frames import get_shuffle_partitions
from wardlake.functions.mappings import map_lookup
from wardlake.operators.embeddings.blocks import map_rows, pack_blocks
from wardlake.operators.embeddings.components import (
    compute_moments,
    compute_principal_axes,
)
from wardlake.operators.embeddings.hierarchy import filter_valid_embeddings
from wardlake.operators.png import decode_png
from wardlake.sources.scratch import materialize

IMAGE_SIZE = 512
FEATURE_DIM = 64
# Conditioning text prefix for each modality.
CAPTION_PREFIXES = {"OCT": "OCT B-scan, ", "CFP": "CFP, "}
_PREPARED_SCHEMA = (
    "image_id string, caption string, status string, width int, height int, mean_intensity double, "
    "middle_row array<double>, channels int, pixels binary"
)
_IMAGES_PER_BATCH = 8


def caption(modality: Column, condition_text: Column) -> Column:
    return concat(
        coalesce(map_lookup(upper(modality), CAPTION_PREFIXES), lit("")), condition_text
    )


def prepare_images(images_df: DataFrame) -> DataFrame:
    """Return one row per image with its ``caption`` and ``status``: ``missing``, ``unreadable`` or ``ready``.

    Ready images are resized to ``IMAGE_SIZE`` by ``IMAGE_SIZE`` by area averaging and min-max normalised to [0, 1];
    a constant image becomes all zeros. Read ``pixels`` with ``decode_pixels``. ``width`` and ``height`` are the
    original dimensions.
    """
    schema = StructType.fromDDL(_PREPARED_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def prepare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _IMAGES_PER_BATCH):
                rows = batch.slice(start, _IMAGES_PER_BATCH).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [row | _prepare_image(row["content"]) for row in rows], arrow_schema
                )

    captioned_df = images_df.select(
        "image_id",
        caption(col("modality"), col("condition_text")).alias("caption"),
        "content",
    )
    # Images are expensive to process relative to their byte size, so partitions must not be coalesced by size.
    deduplicated_df = captioned_df.dropDuplicates(["image_id"]).repartition(
        get_shuffle_partitions(images_df.sparkSession), "image_id"
    )
    return deduplicated_df.mapInArrow(prepare_batches, schema)


def decode_pixels(pixels: bytes, channels: int) -> np.ndarray:
    """Decode a prepared image from zstd-compressed little-endian floats into a (channel, row, column) array."""
    return np.frombuffer(
        pa.decompress(pixels, 4 * channels * IMAGE_SIZE**2, "zstd"), "<f4"
    ).reshape(channels, IMAGE_SIZE, IMAGE_SIZE)


def compute_frechet_distances(
    features_df: DataFrame, real_label: int = 0, feature_dim: int = FEATURE_DIM
) -> DataFrame:
    """Compute the Frechet distance between the real vectors and those of each other ``label``, output as ``version``.

    Only vectors of ``feature_dim`` finite values are used. The distance is null unless both sets have at least two
    vectors. Each set is aggregated to its moments in one pass, and the real set's moments (one small matrix) are
    sent to the tasks that process the other sets.
    """
    labelled_df = (
        filter_valid_embeddings(features_df, feature_dim)
        .where("label IS NOT NULL")
        .withColumn("group", col("label").cast("string"))
    )
    moments_df = materialize(
        compute_moments(pack_blocks(labelled_df, "embedding", "label"))
    )
    is_real = col("group") == str(real_label)
    real = next(iter(moments_df.where(is_real).toArrow().to_pylist()), {"rows": 0})

    def compare_to_real(generated: dict) -> dict:
        distance = (
            _frechet_distance(real, generated)
            if min(real["rows"], generated["rows"]) > 1
            else None
        )
        counts = {"real_images": real["rows"], "generated_images": generated["rows"]}
        return {"version": int(generated["group"]), **counts, "distance": distance}

    return map_rows(
        moments_df.where(~is_real),
        compare_to_real,
        "version int, real_images long, generated_images long, distance double",
    )


def _prepare_image(content: bytes | None) -> dict:
    image = decode_png(content or b"")
    if image is None:
        return {"status": "unreadable" if content else "missing"}
    height, width, channels = image.shape
    # Integer sums have no rounding error, so a constant image stays exactly constant.
    sums, window_widths, column_indices = _window_sums(image.transpose(1, 0, 2))
    sums, window_heights, row_indices = _window_sums(sums.transpose(1, 2, 0))
    scaled = sums / (window_heights[:, None, None] * window_widths)
    scaled -= scaled.min()
    scaled /= scaled.max() or 1.0
    width_resized = scaled.take(column_indices, axis=2)
    resized = width_resized.transpose(1, 0, 2).astype("<f4").take(row_indices, axis=1)
    return {
        "status": "ready",
        "width": width,
        "height": height,
        "mean_intensity": width_resized.mean(axis=(1, 2))[row_indices].mean(),
        "middle_row": width_resized[row_indices[IMAGE_SIZE // 2]].mean(axis=0),
        "channels": channels,
        "pixels": pa.compress(resized.ravel().view(np.uint8), "zstd", asbytes=True),
    }


def _window_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each distinct window's sum and length along axis 0, and the window indices of the ``IMAGE_SIZE`` outputs.

    Adjacent output pixels of a small image share a window, so all arithmetic can be done before upsampling.
    """
    edges = np.arange(IMAGE_SIZE + 1) * len(values)
    starts = edges[:-1] // IMAGE_SIZE
    ends = -(-edges[1:] // IMAGE_SIZE)
    is_new_window = np.diff(starts + ends, prepend=0) > 0
    starts = starts[is_new_window]
    ends = ends[is_new_window]
    prefix_sums = np.cumsum(
        np.insert(values, 0, 0, axis=0), axis=0, dtype=np.int64
    ).copy()
    return (
        prefix_sums[ends] - prefix_sums[starts],
        ends - starts,
        np.cumsum(is_new_window) - 1,
    )


def _frechet_distance(moments_a: dict, moments_b: dict) -> float:
    """Compute the Frechet distance between two sets of vectors from their moments.

    With each covariance factored as ``R @ R.T``, the square roots of the eigenvalues of their product are the singular
    values of ``R_a.T @ R_b``. This avoids a matrix square root, so singular covariances are safe.
    """

    def factor_covariance(moments: dict) -> np.ndarray:
        variances, axes = compute_principal_axes(moments)
        return axes.T * np.sqrt(variances * moments["rows"] / (moments["rows"] - 1))

    factor_a = factor_covariance(moments_a)
    factor_b = factor_covariance(moments_b)
    trace_term = (
        (factor_a**2).sum()
        + (factor_b**2).sum()
        - 2 * np.linalg.svd(factor_a.T @ factor_b, compute_uv=False).sum()
    )
    return float(
        (np.subtract(moments_a["mean"], moments_b["mean"]) ** 2).sum()
        + max(trace_term, 0.0)
    )
