"""Approximate aggregations over observations. Each uses a single scan and bounded-size sketches that merge map-side."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
    year,
)

from wardlake.functions.numbers import is_plain_decimal

PERCENTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
_SKETCH_LG_NOM_ENTRIES = 12
_QUANTILE_ACCURACY = 2_000


def estimate_patients_per_test(observations: DataFrame) -> DataFrame:
    """Count rows and estimate distinct patients per test ``code`` and ``care_year``; a null year marks the total.

    The estimate is exact up to 4,096 patients and has a standard error of 1.6 percent above that. A theta sketch
    retains the smallest hashes, so unlike a HyperLogLog sketch its result does not depend on row order.
    """
    # Hash the ids first so that empty strings, which the sketch would skip, are counted.
    sketch = theta_sketch_agg(xxhash64("patient_id"), _SKETCH_LG_NOM_ENTRIES)
    yearly_sketches = (
        observations.dropna(subset=["patient_id", "code", "effective_date"])
        .groupBy("code", year("effective_date").alias("care_year"))
        .agg(count("*").alias("rows"), sketch.alias("sketch"))
    )
    return yearly_sketches.groupingSets(
        [["code", "care_year"], ["code"]], "code", "care_year"
    ).agg(
        F.sum("rows").alias("row_count"),
        theta_sketch_estimate(theta_union_agg("sketch", _SKETCH_LG_NOM_ENTRIES)).alias(
            "patients_estimate"
        ),
    )


def compute_result_ranges(
    observations: DataFrame, percentiles: Mapping[str, float] = PERCENTILES
) -> DataFrame:
    """Compute the count, min, max and percentiles of numeric results per test and unit.

    Only the percentiles are approximate, with a rank error of at most 0.05 percent.
    """
    numeric_value = col("value").cast("double")
    quantiles = percentile_approx(
        numeric_value, list(percentiles.values()), _QUANTILE_ACCURACY
    )
    return (
        observations.filter(col("code").isNotNull() & is_plain_decimal(col("value")))
        .groupBy("code", "value_unit")
        .agg(
            count("*").alias("value_count"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
            *(quantiles[index].alias(name) for index, name in enumerate(percentiles)),
        )
    )
