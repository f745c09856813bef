"""Disclosure risk metrics and privacy-preserving releases for the ``study_records`` dataset.

Noise and permutations are keyed by the session setting ``spark.wardlake.privacy.secret`` and fail if it is unset.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardlake import schemas
from wardlake.frames import create_local_df, alias_columns, union_all
from wardlake.functions.clinical import GENDERS
from wardlake.operators.privacy import (
    budget,
    correlation,
    lineage,
    noise,
    releases,
    risk,
    slicing,
    utility,
)
from wardlake.operators.privacy.mondrian import mondrian
from wardlake.operators.privacy.noise import get_release_secret
from wardlake.sources.datasets import read_dataset
from wardlake.sources.namespace import PROTECTED, Namespace
from wardlake.sources.scratch import (
    materialize,
    resolve_output_folder,
    release_materialized,
)

logger = logging.getLogger(__name__)

COLUMN_BOUNDS = {
    "age": (0.0, 120.0),
    "systolic_bp": releases.PRESSURE_BOUNDS,
    "billing_cost": releases.COST_BOUNDS,
}
BUDGET_REQUESTS = (
    ("age", 0.25),
    ("systolic_bp", 0.5),
    ("age", 0.25),
    ("billing_cost", 0.5),
    ("billing_cost", 0.25),
)
PUBLISHED_CELLS = {
    "age_group": [f"{start}-{start + 9}" for start in range(0, 110, 10)],
    "gender": GENDERS,
}


def _read_study_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "study_records")


def _read_bucketed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_study_records(spark, data_dir).withColumn(
        "bucket_id", slicing.demographic_bucket()
    )


def k_anonymity_check(
    spark: SparkSession, data_dir: str, k_values: Sequence[int] = (2, 5, 10)
) -> DataFrame:
    """Count the records that violate k-anonymity on age group, gender and zip code, for each k."""
    return risk.evaluate_k_anonymity(_read_study_records(spark, data_dir), k_values)


def check_l_diversity(
    spark: SparkSession, data_dir: str, l_value: int = 5
) -> DataFrame:
    """Check whether each age group and gender bucket has enough distinct diagnoses to be released."""
    buckets = slicing.compute_bucket_diversity(
        _read_bucketed_records(spark, data_dir), l_value
    )
    return buckets.withColumnRenamed("distinct_values", "distinct_diagnoses")


def apply_bucket_fallback(
    spark: SparkSession, data_dir: str, l_value: int = 5
) -> DataFrame:
    """Return each record's bucket after merging buckets that fail l-diversity and suppressing any that still fail."""
    repaired = slicing.repair_buckets(_read_bucketed_records(spark, data_dir), l_value)
    return repaired.select("record_id", "first_bucket", "bucket_id", "outcome")


def sensitivity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each record's disclosure risk as high, medium or low, based on linkage and blood pressure outliers."""
    classified = risk.with_sensitivity(_read_study_records(spark, data_dir))
    return classified.select("record_id", "class_size", "outlier", "sensitivity_class")


def mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mutual information between each pair of categorical attributes."""
    return correlation.compute_mutual_information(_read_study_records(spark, data_dir))


def column_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group correlated attributes into vertical slices, and report each one's minimum correlation within its group."""
    graph = correlation.build_correlation_graph(_read_study_records(spark, data_dir))
    rows = [
        (
            name,
            group_number,
            min(
                (graph[frozenset((name, other))] for other in group if other != name),
                default=None,
            ),
        )
        for group_number, group in enumerate(
            correlation.group_correlated_attributes(graph), 1
        )
        for name in group
    ]
    return create_local_df(
        spark, rows, "column_name string, group_number int, weakest_link double"
    )


def build_mondrian_buckets(
    spark: SparkSession, data_dir: str, k: int = 5, l_value: int = 4
) -> DataFrame:
    """Build small, l-diverse buckets using recursive median splits on age, blood pressure and cost."""
    return mondrian(_read_study_records(spark, data_dir), k=k, l_value=l_value)


def slicing_release(
    spark: SparkSession, data_dir: str, l_values: Sequence[int] = (3, 5)
) -> DataFrame:
    """Anonymize the extract by slicing within age group and gender, once for each value in ``l_values``."""
    records = _read_study_records(spark, data_dir)
    secret = get_release_secret(spark)
    sliced = {
        l_value: slicing.slice_by_demographics(records, l_value, secret, strict=False)
        for l_value in l_values
    }
    return union_all(
        df.select(lit(l_value).alias("l_value"), "*") for l_value, df in sliced.items()
    )


def slicing_utility(spark: SparkSession, data_dir: str, l_value: int = 3) -> DataFrame:
    """Compare mutual information per released column pair before and after slicing within age group and gender."""
    records = _read_study_records(spark, data_dir)
    released = slicing.slice_by_demographics(
        records, l_value, get_release_secret(spark), strict=False
    )
    return utility.compare_mutual_information(
        slicing.with_masked_pressure(records), released, slicing.FIXED_GROUPS
    )


def build_mondrian_slicing_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anonymize the extract by slicing, deriving both the column groups and the buckets from the data."""
    records = slicing.with_masked_pressure(_read_study_records(spark, data_dir))
    return releases.slice_by_mondrian(
        records, get_release_secret(spark), (*correlation.ATTRIBUTES, "systolic_masked")
    )


def laplace_release(
    spark: SparkSession,
    data_dir: str,
    column: str = "systolic_bp",
    epsilon: float = 0.5,
    sensitivity: float = 10.0,
) -> DataFrame:
    """Return a continuous column with and without Laplace noise. Drop the raw column before sharing the result."""
    noised = noise.laplace_mechanism(
        _read_study_records(spark, data_dir),
        column,
        epsilon,
        sensitivity,
        get_release_secret(spark),
    )
    return noised.select("record_id", column, "noise_scale", f"{column}_dp")


def gaussian_release(
    spark: SparkSession, data_dir: str, epsilon: float = 0.5, delta: float = 1e-5
) -> DataFrame:
    """Clip systolic blood pressure and apply the Gaussian mechanism."""
    records = _read_study_records(spark, data_dir)
    secret = get_release_secret(spark)
    noised = noise.gaussian_mechanism(
        records, "systolic_bp", releases.PRESSURE_BOUNDS, epsilon, delta, secret
    )
    return noised.select("record_id", "sigma", "systolic_bp_dp")


def publish_class_budget_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save billing costs with more noise on higher-risk records, within a single global privacy budget."""
    classified = risk.with_sensitivity(_read_study_records(spark, data_dir))
    noised = noise.add_noise_by_class(
        classified, "billing_cost", releases.COST_BOUNDS, get_release_secret(spark)
    )
    released = noised.select(
        "record_id", "sensitivity_class", "epsilon", "noise_scale", "billing_cost_dp"
    )
    return Namespace(spark, resolve_output_folder(spark, output_dir), PROTECTED).save(
        "billing_costs", released
    )


def private_aggregates(
    spark: SparkSession, data_dir: str, epsilon: float = 1.0
) -> DataFrame:
    """Compute differentially private record counts, cost sums and mean costs per age group and gender."""
    records = _read_study_records(spark, data_dir)
    secret = get_release_secret(spark)
    return noise.compute_noisy_totals(
        records, PUBLISHED_CELLS, "billing_cost", releases.COST_BOUNDS, epsilon, secret
    )


def privacy_utility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare classifier accuracy with no noise, fixed-scale noise and risk-scaled noise."""
    return utility.evaluate_accuracy_under_noise(
        _read_study_records(spark, data_dir), get_release_secret(spark)
    )


def multi_sensitive_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sensitive: Sequence[str] = releases.SENSITIVE_ATTRIBUTES,
    l_value: int = 3,
) -> DataFrame:
    """Save a sliced extract that is l-diverse in every sensitive attribute, along with the withheld record count."""
    namespace = Namespace(spark, resolve_output_folder(spark, output_dir), PROTECTED)
    records = _read_study_records(spark, data_dir)
    released, withheld_count = releases.release_l_diverse_extract(
        records, namespace, get_release_secret(spark), sensitive, l_value
    )
    logger.info("%d records could not be protected and are withheld", withheld_count)
    namespace.save(
        "multi_sensitive_withheld",
        create_local_df(spark, [(withheld_count,)], "withheld_records bigint"),
    )
    return released


def budgeted_releases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    requests: Sequence[tuple[str, float]] = BUDGET_REQUESTS,
    global_budget: float = 1.0,
) -> DataFrame:
    """Process ``(column, epsilon)`` requests in order against the privacy budget ledger in ``output_dir``.

    Each request yields one row per record, or a single row with null values if it is refused.
    """
    namespace = Namespace(spark, resolve_output_folder(spark, output_dir), PROTECTED)
    secret = get_release_secret(spark)
    classified = materialize(
        risk.with_sensitivity(_read_study_records(spark, data_dir))
    )
    results = []
    for request_number, (column, epsilon) in enumerate(requests, 1):
        receipt, released = budget.release_column(
            namespace,
            classified,
            column,
            COLUMN_BOUNDS[column],
            epsilon,
            secret,
            global_budget=global_budget,
        )
        if receipt.status == budget.REFUSED:
            released = create_local_df(
                spark, [[None] * len(released.columns)], budget.COLUMN_RELEASES.ddl
            )
        metadata = {
            "request": lit(request_number),
            "status": lit(receipt.status),
            "spent": lit(receipt.spent),
        }
        results.append(
            released.drop("request_id").select(*alias_columns(metadata), "*")
        )
    release_materialized(classified)
    return union_all(results)


def publish_governed_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    global_budget: float = 1.0,
) -> DataFrame:
    """Snapshot the extract, apply noise and slicing, record its lineage, and return the verified release.

    If the data is unchanged, the existing release is reused. Changed data is rejected once ``global_budget`` is spent.
    """
    warehouse_dir = resolve_output_folder(spark, output_dir)
    source_table = Namespace(spark, warehouse_dir).ensure(schemas.STUDY_RECORDS)
    source_table.overwrite(_read_study_records(spark, data_dir))
    namespace = Namespace(spark, warehouse_dir, PROTECTED)
    secret = get_release_secret(spark)
    release_id, released = releases.release_governed(
        source_table, namespace, secret, global_budget=global_budget
    )
    if (
        not lineage.verify_release(namespace, release_id)
        .filter("NOT verified")
        .isEmpty()
    ):
        raise RuntimeError(
            f"the files of {release_id} do not match their recorded hashes"
        )
    return released
