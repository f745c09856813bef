"""Quality filtering by compression ratio.

Prose has a predictable compression ratio. Text far below the expected band is repetitive, and text far above it is
encoded data or noise. The ratio decreases with length, so the band depends on length. Each document is measured both in
full, to detect repeats at any distance, and in fixed-size chunks, to detect junk that the overall ratio would hide.

Typical ratios vary by corpus, so ``fit_rules`` fits the bands to a corpus-wide histogram. Filtering then runs in the
task that reads each document, without a shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    floor,
    log2,
    posexplode_outer,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from wardlake.llm.arrays import iter_values, hash_words, hash_ngrams
from wardlake.llm.columns import unwrap_rows, to_utf8, wrap_rows
from wardlake.operators.skew import NARROW_BROADCAST_ROWS
from wardlake.sources.scratch import short_lived_shuffles

# Each band is (length in bytes, min ratio, max ratio) for prose of that length. Ratios are compressed size / raw size.
Bands = tuple[tuple[int, float, float], ...]

# Fallback for lengths with too few samples. Wide enough for any prose, so they catch only obvious junk.
DEFAULT_BANDS = (
    (1, 0.00, 20.0),
    (64, 0.40, 1.25),
    (128, 0.36, 1.05),
    (256, 0.33, 0.94),
    (512, 0.30, 0.83),
    (1024, 0.27, 0.77),
    (4096, 0.22, 0.72),
    (16384, 0.18, 0.70),
    (65536, 0.15, 0.70),
    (1048576, 0.10, 0.70),
)

_METRICS_DDL = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, least_ratio double, greatest_ratio double, repetitive_share double, incompressible_share double"
)
_SYMBOLS = b"#*$%&|<>"
# Whitespace and UTF-8 continuation bytes. Removing them leaves one byte per code point in each word.
_NOT_WORD_STARTS = b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))
_REPEAT_WINDOW = 3
# Histogram resolution: cells per length bin and per unit of ratio, independent of corpus size.
_LENGTH_STEPS = 32
_RATIO_STEPS = 2048
_MIN_SAMPLES_PER_BIN = 16
# Below this length, the zstd frame header dominates the ratio.
_MIN_FIT_BYTES = 128
# Outlier fences as (tail quantile, margin as a fraction of band width), applied on both sides. The tails of texts
# labelled good are still prose, whereas unlabelled texts may contain junk anywhere outside the interquartile range.
_GOOD_FENCE = (0.005, 0.15)
_UNLABELLED_FENCE = (0.25, 2.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Ratio limits are interpolated between the lengths in ``bands``.

    Chunks are checked against ``chunk_bands``, falling back to ``bands``. The default bands are tuned for ``level`` 3.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: Bands = DEFAULT_BANDS
    chunk_bytes: int = 1024
    max_share_outside: float = 0.3
    level: int = 3
    chunk_bands: Bands | None = None


def fit_rules(
    docs: DataFrame,
    good_docs: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
    key: str = "doc_id",
    text: str = "text",
) -> QualityRules:
    """Return ``rules`` with document and chunk bands fitted to the documents whose ``key`` is in ``good_docs``.

    The fit uses every distinct text that passes the base rules, along with its chunks. Only a histogram of lengths and
    ratios is collected to the driver. If there are too few good texts to fill a length bin, all documents are used,
    which assumes that three quarters of them are prose. If there are still too few, ``rules`` is returned unchanged.
    """
    training_sets = [(docs, _UNLABELLED_FENCE)]
    if good_docs is not None:
        good_keys = good_docs.select(key)
        good_keys = (
            broadcast(good_keys)
            if good_keys.count() <= NARROW_BROADCAST_ROWS
            else good_keys
        )
        training_sets.insert(0, (docs.join(good_keys, key, "left_semi"), _GOOD_FENCE))
    for training_docs, (tail, margin) in training_sets:
        doc_histogram, chunk_histogram = _build_histograms(
            training_docs.select(to_utf8(text).alias("text")), rules
        )
        if (
            bands := _fit_bands(doc_histogram, rules.bands, tail, margin)
        ) != rules.bands:
            if training_docs is not docs:
                # A single chunk can reject a short text, so split the allowed false rejection rate across chunks.
                tail *= doc_histogram["count"].sum() / chunk_histogram["count"].sum()
            chunk_bands = _fit_bands(
                chunk_histogram, rules.chunk_bands or rules.bands, tail, margin
            )
            return replace(rules, bands=bands, chunk_bands=chunk_bands)
    return rules


def with_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Add quality metrics, ``base_failed``, the rejection ``reason`` (null if accepted) and ``kept``.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words covered
    by repeated trigrams. ``base_failed`` flags texts with too few words or too many repeated words. Other texts are
    rejected if their ``ratio`` is out of band, or if more than ``max_share_outside`` of their bytes are in out-of-band
    chunks. Values exactly at a threshold pass.

    Null or empty texts get zero counts and null ratios, and are rejected as too short. Duplicate rows are preserved
    and get identical results.
    """
    schema = StructType.fromDDL(_METRICS_DDL)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def compute_metrics(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(
            level=rules.level, write_content_size=False
        )
        rows = [
            (
                *_compute_word_metrics(value),
                *_compute_compression_metrics(value, compressor, rules),
            )
            for value in iter_values(texts)
        ]
        return pa.array(rows, arrow_type)

    metrics = {name: col("measures")[name] for name in schema.names}
    is_short = metrics["n_words"] < rules.min_words
    exceeds_repeat_limit = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * metrics["n_words"]
    )
    reason = (
        when(is_short, "too_short")
        .when(exceeds_repeat_limit, "repeated_words")
        .when(metrics["ratio"] < metrics["least_ratio"], "repetitive")
        .when(metrics["ratio"] > metrics["greatest_ratio"], "incompressible")
        .when(
            metrics["repetitive_share"] + metrics["incompressible_share"]
            > rules.max_share_outside,
            "junk_chunks",
        )
    )
    status_columns = {
        "base_failed": is_short | exceeds_repeat_limit,
        "reason": reason,
        "kept": reason.isNull(),
    }
    return unwrap_rows(
        wrap_rows(docs, measures=compute_metrics(to_utf8(text))),
        metrics | status_columns,
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Return the rows accepted by ``with_quality``, with only their original columns."""
    return unwrap_rows(
        with_quality(wrap_rows(docs, text=col(text)), rules).where("kept")
    )


def _compute_word_metrics(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _NOT_WORD_STARTS)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_words_in_repeats(words),
    )


def _count_words_in_repeats(words: list[bytes]) -> int:
    ngram_hashes = hash_ngrams(hash_words(words), _REPEAT_WINDOW)
    sorted_hashes = np.sort(ngram_hashes)
    repeated_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(repeated_hashes):
        return 0
    starts = np.flatnonzero(np.isin(ngram_hashes, repeated_hashes))
    return int(np.minimum(np.diff(starts), _REPEAT_WINDOW).sum()) + _REPEAT_WINDOW


def _compute_compression_metrics(
    text: bytes, compressor: zstandard.ZstdCompressor, rules: QualityRules
) -> tuple[float | None, ...]:
    if not text:
        return None, None, None, 0.0, 0.0
    chunks = _split_into_chunks(text, rules.chunk_bytes)
    lengths = np.array([len(chunk) for chunk in chunks])
    ratios = np.array([len(compressor.compress(chunk)) for chunk in chunks]) / lengths
    min_ratios, max_ratios = _interpolate_band(
        rules.chunk_bands or rules.bands, lengths
    )
    share_below, share_above = (
        lengths[mask].sum() / len(text)
        for mask in (ratios < min_ratios, ratios > max_ratios)
    )
    return (
        len(compressor.compress(text)) / len(text),
        *_interpolate_band(rules.bands, len(text)),
        share_below,
        share_above,
    )


def _split_into_chunks(text: bytes, chunk_bytes: int) -> list[memoryview]:
    view = memoryview(text)
    return [
        view[start : start + chunk_bytes] for start in range(0, len(text), chunk_bytes)
    ]


def _interpolate_band(
    bands: Bands, lengths: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    knots, min_ratios, max_ratios = np.array(bands).T
    return np.interp(np.log(lengths), np.log(knots), min_ratios), np.interp(
        np.log(lengths), np.log(knots), max_ratios
    )


def _build_histograms(
    texts: DataFrame, rules: QualityRules
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Build one histogram for the distinct texts and one for their chunks.

    Each cell has a ``bin``, a ``count``, a mean ``length`` and a ``ratio``.
    """
    schema = ArrayType(StructType.fromDDL("length long, compressed long"))
    arrow_type = to_arrow_type(schema)

    def compute_sizes(
        text: bytes, compressor: zstandard.ZstdCompressor
    ) -> list[tuple[int, int]]:
        words = text.split()
        if len(words) < rules.min_words or 100 * _count_words_in_repeats(
            words
        ) > rules.max_repeat_percent * len(words):
            return []
        parts = [text, *_split_into_chunks(text, rules.chunk_bytes)]
        return [(len(part), len(compressor.compress(part))) for part in parts]

    @arrow_udf(schema)
    def compute_batch_sizes(batch: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(
            level=rules.level, write_content_size=False
        )
        return pa.array(
            [compute_sizes(value, compressor) for value in iter_values(batch)],
            arrow_type,
        )

    distinct = texts.select(
        xxhash64("text"), compute_batch_sizes("text").alias("sizes")
    ).distinct()
    parts = (
        distinct.select(posexplode_outer("sizes"))
        .select("pos", "col.*")
        .where("length > 0")
    )
    cells = parts.groupBy(
        (col("pos") > 0).alias("is_chunk"),
        floor(2 * _LENGTH_STEPS * log2(col("length") / rules.chunk_bytes)).alias(
            "length_step"
        ),
        floor(_RATIO_STEPS * col("compressed") / col("length")).alias("ratio_step"),
    ).agg(
        count("*").alias("count"),
        F.sum("length").alias("raw"),
        F.sum("compressed").alias("compressed"),
    )
    with short_lived_shuffles(texts.sparkSession):
        cells = cells.toArrow().to_pandas().sort_values(["length_step", "ratio_step"])
    cells = cells.assign(
        bin=cells["length_step"] // _LENGTH_STEPS,
        length=cells["raw"] / cells["count"],
        ratio=cells["compressed"] / cells["raw"],
    )
    return cells[~cells["is_chunk"]], cells[cells["is_chunk"]]


def _fit_bands(
    cells: pd.DataFrame, fallback_bands: Bands, tail: float, margin: float
) -> Bands:
    """Fit a band around the median ratio of each length bin, using ``fallback_bands`` outside the fitted range.

    A bin may have too few samples to estimate its tails, so residuals from the median are scaled by the bin's mean
    absolute deviation and pooled across bins to compute quantiles. A bin uses its own quantiles where they are wider.
    """
    cells = cells[cells["length"] >= _MIN_FIT_BYTES]
    bin_ids, counts, lengths, ratios = (
        cells[name].to_numpy() for name in ("bin", "count", "length", "ratio")
    )
    bins = _length_bins(bin_ids, counts)
    if not bins:
        return fallback_bands
    knots = [
        int(_weighted_quantile(lengths[indices], counts[indices], 0.5))
        for indices in bins
    ]
    medians = [
        _weighted_quantile(ratios[indices], counts[indices], 0.5) for indices in bins
    ]
    residuals = ratios - np.interp(np.log(lengths), np.log(knots), medians)
    scales = [
        max(np.average(np.abs(residuals[indices]), weights=counts[indices]), 1 / knot)
        for indices, knot in zip(bins, knots, strict=True)
    ]
    scaled = [
        (residuals[indices] / scale, counts[indices])
        for indices, scale in zip(bins, scales, strict=True)
    ]
    pooled_low, pooled_high = (
        _weighted_quantile(*np.hstack(scaled), quantile)
        for quantile in (tail, 1 - tail)
    )
    fitted_bands = []
    padding = margin * (pooled_high - pooled_low)
    for knot, median, scale, samples in zip(
        knots, medians, scales, scaled, strict=True
    ):
        bin_low = _weighted_quantile(*samples, tail, np.floor)
        bin_high = _weighted_quantile(*samples, 1 - tail, np.ceil)
        lower = min(pooled_low, bin_low) - padding
        upper = max(pooled_high, bin_high) + padding
        fitted_bands.append(
            (knot, float(median + lower * scale), float(median + upper * scale))
        )
    return tuple(
        sorted(
            fitted_bands
            + [
                band
                for band in fallback_bands
                if not knots[0] / 2 < band[0] < knots[-1] * 2
            ]
        )
    )


def _weighted_quantile(
    values: np.ndarray, counts: np.ndarray, share: float, rounding: Callable = float
) -> float:
    """Return a quantile of ``values`` weighted by ``counts``, interpolating unless ``rounding`` rounds the rank."""
    order = np.argsort(values)
    rank = rounding(share * (counts.sum() - 1))
    lower, upper = values[
        order[
            np.searchsorted(
                np.cumsum(counts[order]), [np.floor(rank), np.ceil(rank)], "right"
            )
        ]
    ]
    return lower + (upper - lower) * (rank % 1)


def _length_bins(bin_ids: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Return the cell indices of each length bin, merging each sparse bin into the next.

    There are two bins per doubling of length, with one bin starting at the full chunk size.
    """
    bins, first_bin_id = [], -np.inf
    for bin_id in np.unique(bin_ids):
        indices = np.flatnonzero((bin_ids >= first_bin_id) & (bin_ids <= bin_id))
        if counts[indices].sum() >= _MIN_SAMPLES_PER_BIN:
            bins.append(indices)
            first_bin_id = bin_id + 1
    return bins
