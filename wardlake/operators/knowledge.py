"""Queries and rule checks over medical knowledge graph edges (``source_code, relation, target_code, weight``)."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    size,
    struct,
    transform,
    when,
)

from wardlake.functions.clinical import REPORT_DATE
from wardlake.functions.times import hours_since_epoch, hours_between
from wardlake.operators.skew import lookup_join, with_preceding_aggregates
from wardlake.sources.scratch import (
    materialize,
    materialize_with_metric,
    release_materialized,
)

# Tie-break order for simultaneous events on a drug's timeline. Adjacent intervals do not overlap, and when two
# intervals start together, only the one with the smaller code counts the overlap.
_END, _PROBE_BY_GREATER_CODE, _START, _PROBE_BY_SMALLER_CODE = range(4)


def relation(edges_df: DataFrame, relation_name: str) -> DataFrame:
    """Return the edges of one relation as ``code, target, weight``, without deduplicating."""
    filtered_df = edges_df.filter(col("relation") == relation_name)
    return filtered_df.select(
        col("source_code").alias("code"), col("target_code").alias("target"), "weight"
    )


def get_procedure_requirements(edges_df: DataFrame) -> DataFrame:
    """Return each procedure code's qualifying diagnoses (``justified_by``) and the ``penalty`` if none is present."""
    return (
        relation(edges_df, "requires")
        .groupBy("code")
        .agg(
            collect_set("target").alias("justified_by"),
            F.max(coalesce("weight", lit(1.0))).alias("penalty"),
        )
    )


def ancestors(edges_df: DataFrame) -> DataFrame:
    """Compute the transitive closure of ``is_a`` edges as ``code``, ``ancestor`` and shortest ``distance``.

    Handles cycles. Each iteration doubles the search depth, so a hierarchy of depth d takes about log2(d) joins.
    """
    paths_df = relation(edges_df, "is_a").select(
        "code", col("target").alias("ancestor"), lit(1).alias("distance")
    )
    depth = 1
    while True:
        # Any longer shortest path has a prefix that is a shortest path of exactly the current search depth.
        prefix_df = paths_df.filter(col("distance") == depth).select(
            "code", col("ancestor").alias("via")
        )
        suffix_df = paths_df.withColumnRenamed("code", "via").withColumn(
            "distance", col("distance") + depth
        )
        shortest_paths_df = (
            paths_df.unionByName(prefix_df.join(suffix_df, "via").drop("via"))
            .filter(col("code") != col("ancestor"))
            .groupBy("code", "ancestor")
            .agg(F.min("distance").alias("distance"))
        )
        next_paths_df, max_distance = materialize_with_metric(
            shortest_paths_df, F.max("distance")
        )
        release_materialized(paths_df)
        paths_df, depth = next_paths_df, 2 * depth
        if max_distance != depth:
            return paths_df


def count_by_concept(events_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Roll up distinct ``patients`` and ``codes`` to each concept, and count the patients coded with it directly."""
    ancestors_df = (
        ancestors(edges_df)
        .groupBy("code")
        .agg(collect_list("ancestor").alias("ancestors"))
    )
    # Collect each patient's distinct codes first, so their concepts can be deduplicated without a shuffle.
    by_patient = events_df.filter(col("patient_id").isNotNull()).groupBy("patient_id")
    codes_df = by_patient.agg(collect_set("code").alias("codes")).select(
        "patient_id", explode("codes").alias("code")
    )
    concepts = concat(array("code"), coalesce("ancestors", array()))

    code_counts_df = (
        lookup_join(
            codes_df.groupBy("code").agg(count("patient_id").alias("patients")),
            ancestors_df,
            ["code"],
        )
        .select("code", "patients", explode(concepts).alias("concept"))
        .groupBy("concept")
        .agg(
            count("*").alias("codes"),
            F.sum(
                when(col("code") == col("concept"), col("patients")).otherwise(0)
            ).alias("direct_patients"),
        )
    )
    patient_counts_df = (
        lookup_join(codes_df, ancestors_df, ["code"])
        .select("patient_id", explode(concepts).alias("concept"))
        .groupBy("concept")
        .agg(count_distinct("patient_id").alias("patients"))
    )
    return patient_counts_df.join(code_counts_df, "concept")


def find_unjustified_procedures(
    procedures_df: DataFrame, diagnoses_df: DataFrame, edges_df: DataFrame
) -> DataFrame:
    """Count each patient's procedures that require a prior diagnosis and those that lack one, and sum the penalties.

    ``diagnoses_df`` has ``patient_id, code, event_time``. Only the earliest qualifying diagnosis per patient and
    procedure code matters, so procedures are never joined to individual diagnoses.
    """
    rules_df = relation(edges_df, "requires").select(
        col("code").alias("procedure"), col("target").alias("code")
    )
    first_diagnosis_df = (
        diagnoses_df.join(rules_df.distinct(), "code")
        .groupBy("patient_id", col("procedure").alias("code"))
        .agg(F.min("event_time").alias("justified_from"))
    )
    performed_df = procedures_df.select("patient_id", "code", "procedure_date").dropna()
    in_scope_df = lookup_join(
        performed_df,
        get_procedure_requirements(edges_df).select("code", "penalty"),
        ["code"],
        "inner",
    ).distinct()
    is_violation = ~(col("justified_from") <= col("procedure_date")).eqNullSafe(True)
    return (
        lookup_join(in_scope_df, first_diagnosis_df, ["patient_id", "code"])
        .groupBy("patient_id")
        .agg(
            count("*").alias("checked"),
            count_if(is_violation).alias("violations"),
            F.sum(when(is_violation, col("penalty")).otherwise(0.0)).alias("penalty"),
            F.min(when(is_violation, col("procedure_date"))).alias("first_violation"),
        )
    )


def find_drug_interactions(
    medications_df: DataFrame, edges_df: DataFrame, default_end_date: date = REPORT_DATE
) -> DataFrame:
    """Return the overlap count, first overlap and longest overlap for each patient and pair of interacting drugs.

    Uses a sweep line to avoid a self-join of exposures. At its start time, each exposure probes the other drug's
    timeline, where a running sum and maximum give the number of active exposures and their latest end time.
    """
    interactions_df = relation(edges_df, "interacts_with").filter(
        col("code") != col("target")
    )
    interactions_df = interactions_df.unionByName(
        interactions_df.toDF("target", "code", "weight")
    )
    interactions_df = interactions_df.groupBy("code", "target").agg(
        F.max("weight").alias("severity")
    )
    exposures_df = (
        medications_df.dropna(subset=["patient_id", "code", "started_at"])
        .groupBy("patient_id", "code", "started_at")
        .agg(
            coalesce(
                F.max("ended_at"), lit(default_end_date).cast("timestamp_ntz")
            ).alias("ended_at")
        )
        .filter(col("started_at") < col("ended_at"))
    )
    # Avoid an inner join: Spark could broadcast the exposures, putting all of a patient's rows in a single task.
    at_risk_df = materialize(
        lookup_join(
            exposures_df,
            _collect_interacting_drugs(medications_df, interactions_df),
            ["patient_id", "code"],
        )
    )
    at_risk_df = at_risk_df.filter(col("partners").isNotNull())

    def build_event(
        drug_code: Column, time_col: str, event_type: Column | int
    ) -> Column:
        return struct(
            drug_code.alias("target"),
            col(time_col).alias("time"),
            lit(event_type).alias("kind"),
        )

    def build_probe(other_code: Column) -> Column:
        event_type = when(col("code") < other_code, _PROBE_BY_SMALLER_CODE).otherwise(
            _PROBE_BY_GREATER_CODE
        )
        return build_event(other_code, "started_at", event_type)

    endpoints = array(
        build_event(col("code"), "started_at", _START),
        build_event(col("code"), "ended_at", _END),
    )
    events_df = at_risk_df.select(
        "*", inline(concat(endpoints, transform("partners", build_probe)))
    ).drop("partners")
    is_start = col("kind") == _START
    is_end = col("kind") == _END
    cumulative_df = with_preceding_aggregates(
        events_df,
        ["patient_id", "target"],
        hours_since_epoch(col("time")),
        ["time", "kind"],
        running=(F.sum, when(is_start, 1).when(is_end, -1)),
        running_until=(F.max, when(is_start, col("ended_at"))),
    )
    overlaps_df = (
        cumulative_df.filter(~is_start & ~is_end & (col("running") > 0))
        .groupBy(
            "patient_id",
            least("code", "target").alias("code_a"),
            greatest("code", "target").alias("code_b"),
        )
        .agg(
            F.sum("running").alias("overlap_count"),
            F.min("time").alias("first_overlap"),
            F.max(hours_between(col("time"), least("ended_at", "running_until"))).alias(
                "longest_hours"
            ),
        )
    )
    return lookup_join(
        overlaps_df,
        interactions_df.toDF("code_a", "code_b", "severity"),
        ["code_a", "code_b"],
    )


def _collect_interacting_drugs(
    medications_df: DataFrame, interactions_df: DataFrame
) -> DataFrame:
    """Collect the interacting drugs ever taken (``partners``) per patient and drug, bounded by the formulary size."""
    adjacency_df = interactions_df.groupBy("code").agg(
        collect_list("target").alias("partners")
    )
    patient_drugs_df = medications_df.groupBy("patient_id").agg(
        collect_set("code").alias("drugs")
    )
    return (
        lookup_join(
            patient_drugs_df.withColumn("code", explode("drugs")),
            adjacency_df,
            ["code"],
            "inner",
        )
        .select(
            "patient_id", "code", array_intersect("partners", "drugs").alias("partners")
        )
        .filter(size("partners") > 0)
    )
