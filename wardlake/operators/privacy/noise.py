"""Differentially private noise for individual values and aggregates.

Noise is deterministic given a secret and the record's key, so a release can be repeated without spending budget twice.
Use a new secret whenever the data changes: reusing noise on two versions of a value reveals their difference.
Values and noise are snapped to a grid before they are added, since the low-order bits of floating-point noise can leak
the original value (Mironov, "On significance of the least significant bits for differential privacy", 2012).
"""

import math
import os
from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    lit,
    log2,
    rint,
    row_number,
    to_json,
    when,
)

from wardlake.frames import create_local_df
from wardlake.functions.draws import (
    laplace_noise,
    normal,
    bits_from_digest,
    keyed_digest,
)
from wardlake.functions.mappings import map_lookup
from wardlake.functions.numbers import clip, finite_or_null, is_finite

SECRET_SETTING = "spark.wardlake.privacy.secret"
SECRET_VARIABLE = "WARDLAKE_PRIVACY_SECRET"
CLASS_BUDGETS = {"high": 0.1, "medium": 0.3, "low": 0.6}
_GRID_BITS = 24


def get_release_secret(spark: SparkSession) -> str:
    """Return the secret from the Spark config, falling back to the environment. There is no default."""
    secret = spark.conf.get(SECRET_SETTING, os.environ.get(SECRET_VARIABLE))
    if not secret:
        raise ValueError(
            f"noise and shuffling need a secret: set {SECRET_SETTING} or {SECRET_VARIABLE}"
        )
    return secret


def add_laplace_noise(
    value: Column, scale: Column | float, secret: str, purpose: str, key: Column
) -> Column:
    """Add Laplace noise to ``value``. A different purpose or scale gives independent noise for the same key."""
    scale = lit(scale).cast("double")
    return _add_snapped_noise(
        value,
        laplace_noise(bits_from_digest(keyed_digest(secret, purpose, key), scale)),
        scale,
    )


def _add_snapped_noise(value: Column, unit_noise: Column, scale: Column) -> Column:
    grid_step = F.pow(2.0, ceil(log2(scale)) - _GRID_BITS)
    # A value large enough to overflow the division is already on the grid.
    snapped = coalesce(finite_or_null(rint(value / grid_step)) * grid_step, value)
    return snapped + rint(unit_noise * scale / grid_step) * grid_step


def laplace_mechanism(
    records_df: DataFrame,
    column: str,
    epsilon: float,
    sensitivity: float,
    secret: str,
    key: str = "record_id",
) -> DataFrame:
    """Add ``noise_scale`` and ``<column>_dp``: the value plus Laplace noise masking differences up to ``sensitivity``."""
    _require_positive(epsilon=epsilon, sensitivity=sensitivity)
    scale = sensitivity / epsilon
    noisy_value = add_laplace_noise(
        finite_or_null(col(column)), scale, secret, f"laplace/{column}", col(key)
    )
    return records_df.withColumns(
        {"noise_scale": lit(scale), f"{column}_dp": noisy_value}
    )


def gaussian_mechanism(
    records_df: DataFrame,
    column: str,
    bounds: tuple[float, float],
    epsilon: float,
    delta: float,
    secret: str,
    key: str = "record_id",
) -> DataFrame:
    """Add ``sigma`` and ``<column>_dp``: the value clipped to ``bounds`` plus normal noise for (epsilon, delta)."""
    if not (0 < epsilon < 1 and 0 < delta < 1):
        raise ValueError(
            "the Gaussian mechanism is only calibrated for epsilon and delta strictly between 0 and 1"
        )
    _require_positive(range=bounds[1] - bounds[0])
    sigma = (bounds[1] - bounds[0]) * math.sqrt(2 * math.log(1.25 / delta)) / epsilon
    digest = keyed_digest(secret, f"gaussian/{column}/{sigma}", col(key))
    noise = normal(bits_from_digest(digest, 0), bits_from_digest(digest, 1))
    noisy_value = _add_snapped_noise(clip(col(column), *bounds), noise, lit(sigma))
    return records_df.withColumns({"sigma": lit(sigma), f"{column}_dp": noisy_value})


def add_noise_by_class(
    records_df: DataFrame,
    column: str,
    bounds: tuple[float, float],
    secret: str,
    budgets: Mapping[str, float] = CLASS_BUDGETS,
    global_budget: float = 1.0,
    key: str = "record_id",
) -> DataFrame:
    """Replace ``column`` with ``<column>_dp``: the clipped value plus Laplace noise.

    Each record uses the ``epsilon`` of its ``sensitivity_class``. Records whose class has no budget get null.
    """
    _require_positive(range=bounds[1] - bounds[0], **budgets)
    if math.fsum(budgets.values()) > global_budget * (1 + 1e-12):
        raise ValueError(
            f"the class budgets {dict(budgets)} add up to more than the global budget {global_budget}"
        )
    epsilon = map_lookup(col("sensitivity_class"), budgets).cast("double")
    noisy_value = add_laplace_noise(
        clip(col(column), *bounds),
        col("noise_scale"),
        secret,
        f"by-class/{column}",
        col(key),
    )
    return (
        records_df.withColumns(
            {"epsilon": epsilon, "noise_scale": (bounds[1] - bounds[0]) / epsilon}
        )
        .withColumn(f"{column}_dp", noisy_value)
        .drop(column)
    )


def compute_noisy_totals(
    records_df: DataFrame,
    domains: Mapping[str, Sequence[str]],
    column: str,
    bounds: tuple[float, float],
    epsilon: float,
    secret: str,
    records_per_subject: int = 3,
    subject_column: str = "subject_id",
    key: str = "record_id",
) -> DataFrame:
    """Compute a noisy count, sum and mean of ``column`` for every combination of the public values in ``domains``.

    Empty cells are included, since omitting them would reveal that they are empty. Each subject's contribution is
    bounded by clipping values and keeping only their first ``records_per_subject`` records; Spark also applies that
    limit before the shuffle.
    """
    _require_positive(
        epsilon=epsilon,
        records_per_subject=records_per_subject,
        range=bounds[1] - bounds[0],
    )
    valid_df = records_df.filter(
        col(subject_column).isNotNull() & is_finite(col(column))
    )
    for name, values in domains.items():
        valid_df = valid_df.filter(col(name).isin(*values))
    totals_df = (
        valid_df.withColumn(
            "_turn", row_number().over(Window.partitionBy(subject_column).orderBy(key))
        )
        .filter(col("_turn") <= records_per_subject)
        .groupBy(*domains)
        .agg(count("*").alias("count"), F.sum(clip(col(column), *bounds)).alias("sum"))
    )
    ddl = ", ".join(f"{name} string" for name in domains)
    cells_df = create_local_df(records_df.sparkSession, product(*domains.values()), ddl)

    count_scale = records_per_subject / (epsilon / 2)
    scales = {"count": count_scale, "sum": count_scale * max(map(abs, bounds))}
    cell_key = to_json(array(*domains))
    noisy_columns = [
        add_laplace_noise(
            coalesce(name, lit(0)), scale, secret, f"totals/{column}/{name}", cell_key
        ).alias(f"noisy_{name}")
        for name, scale in scales.items()
    ]
    mean = when(col("noisy_count") >= 1, col("noisy_sum") / col("noisy_count"))
    return (
        cells_df.join(totals_df, list(domains), "left")
        .select(*domains, *noisy_columns)
        .withColumn("noisy_mean", mean)
    )


def _require_positive(**parameters: float) -> None:
    for name, value in parameters.items():
        if not 0 < value < math.inf:
            raise ValueError(f"{name} must be a positive number, not {value}")
