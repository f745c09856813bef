"""Jobs that apply the code hierarchies and clinical rules in ``knowledge_edges`` to the clinical datasets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardlake.frames import union_all
from wardlake.functions.clinical import REPORT_DATE
from wardlake.operators import knowledge
from wardlake.operators.analytics.patients import get_diagnosis_events
from wardlake.sources.datasets import read_dataset, read_datasets


def taxonomy_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transitive closure of the code hierarchies: each concept's ancestors and their distances."""
    return knowledge.ancestors(read_dataset(spark, data_dir, "knowledge_edges"))


def taxonomy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients at every level of the diagnosis, procedure and drug hierarchies."""
    coded_records = union_all(
        read_datasets(
            spark, data_dir, "conditions", "clinical_procedures", "medications"
        )
    )
    return knowledge.count_by_concept(
        coded_records, read_dataset(spark, data_dir, "knowledge_edges")
    )


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each patient's procedures that lack a prior supporting diagnosis, with the resulting penalty."""
    diagnoses = get_diagnosis_events(
        *read_datasets(spark, data_dir, "conditions", "encounters")
    )
    procedures, edges = read_datasets(
        spark, data_dir, "clinical_procedures", "knowledge_edges"
    )
    return knowledge.find_unjustified_procedures(procedures, diagnoses, edges)


def drug_interactions(
    spark: SparkSession, data_dir: str, on: date = REPORT_DATE
) -> DataFrame:
    """Find patients who took two interacting drugs concurrently. Open-ended prescriptions are active until ``on``."""
    return knowledge.find_drug_interactions(
        *read_datasets(spark, data_dir, "medications", "knowledge_edges"), on
    )
