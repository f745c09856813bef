"""End-to-end privacy pipelines that combine bucketing, noise injection, slicing and lineage tracking."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, count, count_distinct, when

from wardlake.frames import alias_columns
from wardlake.functions.numbers import clip, interval_label
from wardlake.operators.privacy.budget import (
    REFUSED,
    BudgetExceeded,
    charge_budget,
    request_id,
    derive_request_secret,
)
from wardlake.operators.privacy.correlation import (
    ATTRIBUTES,
    group_correlated_attributes,
    build_correlation_graph,
)
from wardlake.operators.privacy.lineage import (
    Provenance,
    publish_release,
    find_release_id,
    release_path,
)
from wardlake.operators.privacy.mondrian import mondrian
from wardlake.operators.privacy.noise import (
    CLASS_BUDGETS,
    laplace_mechanism,
    add_noise_by_class,
)
from wardlake.operators.privacy.risk import with_sensitivity
from wardlake.operators.privacy.slicing import (
    SENSITIVE_ATTRIBUTE,
    compute_bucket_diversity,
    demographic_bucket,
    shuffle_groups,
    repair_and_slice,
)
from wardlake.operators.skew import lookup_join
from wardlake.sources.namespace import Namespace
from wardlake.sources.scratch import materialize, materialize_with_metric
from wardlake.sources.versioned import VersionedTable

COST_BOUNDS = (0.0, 5000.0)
PRESSURE_BOUNDS = (70.0, 220.0)
UNASSIGNED_BUCKET = "unplaced"
SENSITIVE_ATTRIBUTES = (SENSITIVE_ATTRIBUTE, "medication_code", "procedure_code")
_RANGE_COLUMNS = {"age": "age", "bp": "systolic_bp"}


def slice_by_mondrian(
    records: DataFrame,
    secret: str,
    attributes: Sequence[str] = ATTRIBUTES,
    k: int = 5,
    l_value: int = 4,
) -> DataFrame:
    """Slice records, grouping columns by mutual information and bucketing rows by Mondrian partitioning.

    Records with a missing dimension go into one extra bucket, which is released only if it is also l-diverse.
    """
    column_groups = group_correlated_attributes(
        build_correlation_graph(records, attributes), attributes
    )
    buckets = (
        mondrian(records, k=k, l_value=l_value)
        .fillna({"bucket_id": UNASSIGNED_BUCKET})
        .drop("bucket_size")
    )
    bucketed = records.select(
        "record_id", *dict.fromkeys([*attributes, SENSITIVE_ATTRIBUTE])
    ).join(buckets, "record_id")
    return repair_and_slice(
        materialize(bucketed), column_groups, l_value, secret
    ).select("bucket_id", *attributes)


def release_by_age_group(
    source: VersionedTable,
    namespace: Namespace,
    secret: str,
    epsilon: float = 0.5,
    sensitivity: float = 5000.0,
    l_value: int = 3,
    global_budget: float = 1.0,
) -> str:
    """Publish diagnoses with noisy costs and shuffled medications, with one partition per l-diverse age group.

    Returns the release id. Privacy budget accounting is the same as in ``release_governed``.
    """
    column_groups = (("primary_diagnosis_code", "billing_cost"), ("medication_code",))
    request = request_id(
        source.read(),
        source.name,
        "by age group",
        float(epsilon),
        float(sensitivity),
        l_value,
    )
    records = source.read().withColumnRenamed("age_group", "bucket_id")
    secret = derive_request_secret(secret, request)
    diverse_buckets = (
        compute_bucket_diversity(records, l_value)
        .filter("diverse")
        .selectExpr("bucket_id", "records AS bucket_size")
    )
    eligible = lookup_join(
        records, materialize(diverse_buckets), ["bucket_id"], "inner"
    )
    noisy = laplace_mechanism(eligible, "billing_cost", epsilon, sensitivity, secret)
    sliced = shuffle_groups(
        noisy.withColumn("billing_cost", col("billing_cost_dp")), column_groups, secret
    )

    release_df = sliced.withColumnRenamed("bucket_id", "age_group")
    provenance = Provenance.of(source, {"all": epsilon}, l_value, column_groups)
    return _publish_within_budget(
        source,
        namespace,
        request,
        global_budget,
        release_df,
        provenance,
        by="age_group",
    )


def release_governed(
    source: VersionedTable,
    namespace: Namespace,
    secret: str,
    budgets: Mapping[str, float] = CLASS_BUDGETS,
    global_budget: float = 1.0,
    l_value: int = 5,
) -> tuple[str, DataFrame]:
    """Publish a table's current snapshot with all privacy protections applied, and return the release id and its rows.

    Cost noise is calibrated to each record's sensitivity class, and blood pressure is clipped and generalised to
    intervals. Buckets use only age group and gender, since splitting on raw costs would leak the values the noise
    protects. Correlated attributes share a column group, while blood pressure and cost each get their own.

    All releases of the table share ``global_budget``. Repeating a request with the same data and parameters returns
    the existing release without spending budget. Any other request is charged, and raises ``BudgetExceeded`` if
    the remaining budget is insufficient.
    """
    request = request_id(
        source.read(), source.name, "governed", sorted(budgets.items()), l_value
    )
    records = source.read()
    secret = derive_request_secret(secret, request)
    attributes = [name for name in ATTRIBUTES if name not in ("age_group", "gender")]
    column_groups = group_correlated_attributes(
        build_correlation_graph(records, attributes), attributes
    )
    column_groups += [["systolic_masked"], ["billing_cost_dp"]]

    noisy = add_noise_by_class(
        with_sensitivity(records),
        "billing_cost",
        COST_BOUNDS,
        secret,
        budgets,
        global_budget,
    )
    masked_pressure = interval_label(clip(col("systolic_bp"), *PRESSURE_BOUNDS))
    protected = noisy.withColumns(
        {"bucket_id": demographic_bucket(), "systolic_masked": masked_pressure}
    )
    protected = protected.select(
        "record_id", "bucket_id", *(name for group in column_groups for name in group)
    )
    sliced = repair_and_slice(materialize(protected), column_groups, l_value, secret)

    provenance = Provenance.of(source, budgets, l_value, column_groups)
    release_id = _publish_within_budget(
        source, namespace, request, global_budget, sliced, provenance
    )
    published = namespace.spark.read.schema(sliced.schema).parquet(
        release_path(namespace, release_id)
    )
    return release_id, published.select(*sliced.columns)


def release_l_diverse_extract(
    records: DataFrame,
    namespace: Namespace,
    secret: str,
    sensitive_cols: Sequence[str] = SENSITIVE_ATTRIBUTES,
    l_value: int = 3,
    key: str = "record_id",
) -> tuple[DataFrame, int]:
    """Save a sliced extract in which every bucket is l-diverse in all ``sensitive_cols``.

    Buckets come from Mondrian partitioning on age and blood pressure and are labelled with their min/max bounds.
    Records missing either value go into one extra bucket with null bounds. The first sensitive column is shuffled
    independently of the rest. Buckets that fail l-diversity in any sensitive column are suppressed. Returns the saved
    rows and the number of suppressed records.
    """
    buckets = mondrian(
        records, list(_RANGE_COLUMNS.values()), 1, l_value, sensitive_cols, key
    ).drop("bucket_size")
    bucketed = materialize(
        records.select(key, *_RANGE_COLUMNS.values(), *sensitive_cols).join(
            buckets, key
        )
    )
    bound_aggs = {"low": F.min, "high": F.max}
    bounds = {
        f"{prefix}_{suffix}": agg_func(when(col("bucket_id").isNotNull(), col(name)))
        for prefix, name in _RANGE_COLUMNS.items()
        for suffix, agg_func in bound_aggs.items()
    }
    is_diverse = array_min(array(*map(count_distinct, sensitive_cols))) >= l_value
    bucket_stats = bucketed.groupBy("bucket_id").agg(
        *alias_columns(bounds),
        count("*").alias("bucket_size"),
        is_diverse.alias("diverse"),
    )
    bucket_stats, suppressed_count = materialize_with_metric(
        bucket_stats, F.sum(when(~col("diverse"), col("bucket_size")))
    )
    diverse_buckets = bucket_stats.filter("diverse")

    eligible = lookup_join(
        bucketed,
        diverse_buckets.select("bucket_id", "bucket_size"),
        ["bucket_id"],
        "inner",
    )
    sliced = lookup_join(
        shuffle_groups(eligible, [sensitive_cols[:1], sensitive_cols[1:]], secret, key),
        diverse_buckets,
        ["bucket_id"],
    )
    return (
        namespace.save(
            "multi_sensitive_release",
            sliced.select(*bounds, "bucket_size", *sensitive_cols),
        ),
        suppressed_count or 0,
    )


def _publish_within_budget(
    source: VersionedTable,
    namespace: Namespace,
    request: str,
    global_budget: float,
    release_df: DataFrame,
    provenance: Provenance,
    by: str | None = None,
) -> str:
    """Charge a request to the budget and publish its rows, or reuse its existing release. Returns the release id."""
    epsilon = math.fsum(provenance.class_budgets.values())
    charge = charge_budget(namespace, source.name, request, epsilon, global_budget)
    if charge.status == REFUSED:
        raise BudgetExceeded(
            f"{source.name} has spent {charge.spent} of {global_budget}, and {epsilon} more is needed"
        )
    return find_release_id(namespace, request) or publish_release(
        namespace, release_df, provenance, by, request
    )
