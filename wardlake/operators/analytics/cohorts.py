"""Study cohort totals and co-occurrence statistics for diagnoses and disease domains."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
)

from wardlake.frames import alias_columns, union_all
from wardlake.operators.knowledge import relation
from wardlake.operators.skew import lookup_join, with_row_number
from wardlake.sources.scratch import materialize, materialize_with_metric

# Target record count for each study cohort.
TARGET_RECORDS = {
    "leukemia_chemotherapy": 2_500_000,
    "diabetic_retinopathy": 3_000_000,
    "heart_and_brain": 4_500_000,
}
_BAND_SIZE = 64


def compute_cohort_totals(
    conditions: DataFrame,
    record_tables: Mapping[str, DataFrame],
    edges: DataFrame,
    targets: Mapping[str, int] = TARGET_RECORDS,
) -> DataFrame:
    """Count the patients and distinct records in each cohort and compare the record count with its target.

    ``record_tables`` maps each id column to its table. Membership is stored as one flag per cohort, so a record that
    belongs to several cohorts is not duplicated in the shuffle.
    """
    flags = {cohort: f"in_cohort_{index}" for index, cohort in enumerate(targets)}
    cohort_codes = (
        relation(edges, "in_cohort")
        .filter(col("target").isin(*targets))
        .select("code", "target")
    )
    members = (
        conditions.filter(col("patient_id").isNotNull())
        .join(cohort_codes.distinct(), "code")
        .groupBy("patient_id")
        .agg(
            *alias_columns(
                {
                    flag: bool_or(col("target") == cohort)
                    for cohort, flag in flags.items()
                }
            )
        )
    )
    members, patient_counts = materialize_with_metric(
        members, array(*map(count_if, flags.values()))
    )

    patient_records = union_all(
        df.select(
            "patient_id", lit(kind).alias("kind"), col(id_column).alias("id")
        ).dropna()
        for kind, (id_column, df) in enumerate(record_tables.items())
    )
    totals = (
        struct(
            lit(cohort).alias("cohort"),
            lit(count).cast("bigint").alias("patients"),
            count_if(flags[cohort]).alias("records"),
            lit(target).cast("bigint").alias("target_records"),
        )
        for (cohort, target), count in zip(targets.items(), patient_counts, strict=True)
    )
    return (
        patient_records.join(members, "patient_id")
        .groupBy("kind", "id")
        .agg(*alias_columns({flag: bool_or(flag) for flag in flags.values()}))
        .agg(array(*totals).alias("totals"))
        .select(inline("totals"))
        .withColumn("share_of_target", col("records") / col("target_records"))
    )


def count_item_pairs(baskets: DataFrame) -> DataFrame:
    """Count the baskets containing each pair ``item_a <= item_b``. ``items`` must be a sorted, deduplicated array.

    This is the upper triangle of the item co-occurrence matrix. Identical baskets are collapsed into one weighted row,
    and long baskets are split into bands of the triangle to avoid task skew. Counts are aggregated map-side, so each
    task shuffles at most one row per pair.
    """
    bands = (
        baskets.filter(size("items") > 0)
        .select(
            "items",
            explode(sequence(lit(1), size("items"), lit(_BAND_SIZE))).alias("start"),
        )
        .groupBy(F.slice("items", "start", size("items")).alias("items"))
        .agg(F.count("*").alias("baskets"))
    )
    return (
        bands.select(
            "items",
            "baskets",
            posexplode(F.slice("items", 1, _BAND_SIZE)).alias("index", "item_a"),
        )
        .select(
            "item_a",
            explode(F.slice("items", col("index") + 1, size("items"))).alias("item_b"),
            "baskets",
        )
        .groupBy("item_a", "item_b")
        .agg(F.sum("baskets").alias("baskets"))
    )


def compute_diagnosis_cooccurrence(conditions: DataFrame) -> DataFrame:
    """Compute patient counts, ``support`` and ``lift`` for each pair of diagnosis codes that co-occur in a patient.

    Codes are deduplicated per patient, so basket size is bounded by the number of distinct codes.
    """
    baskets = conditions.select("patient_id", "code").dropna().groupBy("patient_id")
    baskets = baskets.agg(sort_array(collect_set("code")).alias("items")).select(
        "items"
    )
    baskets, patient_count = materialize_with_metric(baskets, F.count("*"))
    code_counts = baskets.select(explode("items").alias("code")).groupBy("code").count()

    pairs = (
        count_item_pairs(baskets)
        .toDF("code_a", "code_b", "patients_both")
        .filter(col("code_a") != col("code_b"))
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            code_counts.toDF(f"code_{side}", f"patients_{side}"),
            [f"code_{side}"],
        )
    pair_count = col("patients_both").cast("double")
    return pairs.select(
        "code_a",
        "code_b",
        "patients_a",
        "patients_b",
        "patients_both",
        (pair_count / patient_count).alias("support"),
        (
            pair_count
            * patient_count
            / (col("patients_a").cast("double") * col("patients_b"))
        ).alias("lift"),
    )


def compute_domain_correlations(
    patients: DataFrame, conditions: DataFrame, edges: DataFrame
) -> DataFrame:
    """Compute the Pearson correlation matrix of disease domain indicators over all patients.

    The correlation of binary indicators can be derived from counts alone, so no patient-by-domain table is built.
    """
    domain_codes = relation(edges, "in_domain").select("code", "target").distinct()
    patient_domains = conditions.join(domain_codes, "code").select(
        "patient_id", "target"
    )
    baskets = (
        union_all(
            [
                patients.select("patient_id", lit(True).alias("is_known")),
                patient_domains,
            ]
        )
        .filter(col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            bool_or("is_known").alias("is_known"),
            sort_array(collect_set("target")).alias("items"),
        )
    )
    baskets, patient_count = materialize_with_metric(
        baskets.filter("is_known").select("items"), F.count("*").cast("double")
    )
    counts = materialize(count_item_pairs(baskets))
    diagonal = counts.filter(col("item_a") == col("item_b")).select(
        col("item_a").alias("target"), "baskets"
    )
    domains = (
        domain_codes.select("target")
        .distinct()
        .join(diagonal, "target", "left")
        .fillna(0)
    )

    # Join on the domain index to generate every pair, including domains that never co-occur.
    indexed = with_row_number(domains, ["target"], "number").select(
        "number", struct("target", "baskets").alias("b")
    )
    pairs = (
        indexed.select(
            col("b").alias("a"),
            explode(sequence(lit(1), lit(indexed.count()))).alias("number"),
        )
        .join(indexed, "number")
        .withColumns(
            {
                "item_a": least("a.target", "b.target"),
                "item_b": greatest("a.target", "b.target"),
            }
        )
        .join(counts, ["item_a", "item_b"], "left")
    )
    pair_count = coalesce("baskets", lit(0))
    count_a = col("a.baskets").cast("double")
    count_b = col("b.baskets").cast("double")
    denominator = sqrt(
        (count_a * (patient_count - count_a)) * (count_b * (patient_count - count_b))
    )
    return pairs.select(
        col("a.target").alias("domain_a"),
        col("b.target").alias("domain_b"),
        pair_count.alias("patients_both"),
        try_divide(patient_count * pair_count - count_a * count_b, denominator).alias(
            "pearson"
        ),
    )
