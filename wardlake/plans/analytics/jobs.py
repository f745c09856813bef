"""Reports and labels over the clinical datasets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardlake.functions.clinical import REPORT_DATE
from wardlake.operators.analytics import cohorts, estimates, paging, patients, stays
from wardlake.sources.datasets import (
    DATASETS,
    build_dataset_query,
    read_clinical_datasets,
    read_dataset,
    read_datasets,
)
from wardlake.sources.namespace import DERIVED, open_namespace, register_view
from wardlake.sources.scratch import resolve_output_folder

_NAMESPACE_BY_TABLE = {
    "patients": "clinical",
    "patient_embeddings": "modelling",
    "study_records": "research",
}

# Pre-aggregate embeddings per patient so that a patient with many embeddings does not skew the join.
_READMISSION_BY_SOURCE_SQL = """
WITH genders AS (
    SELECT patient_id, max_by(gender, file_source) AS gender FROM clinical.patients GROUP BY patient_id
), embedded AS (
    SELECT patient_id, age_group, count(*) AS records, count(readmitted) AS labelled, sum(readmitted) AS readmitted
    FROM modelling.patient_embeddings GROUP BY patient_id, age_group
), both_sources AS (
    SELECT age_group, gender, true AS is_embedded, records, labelled, readmitted
    FROM embedded JOIN genders USING (patient_id)
    UNION ALL
    SELECT age_group, gender, false, 1, int(readmitted IS NOT NULL), readmitted FROM research.study_records
)
SELECT age_group, gender,
       sum(if(is_embedded, records, 0)) AS embeddings,
       sum(if(is_embedded, 0, records)) AS study_rows,
       try_divide(sum(if(is_embedded, readmitted, 0)), sum(if(is_embedded, labelled, 0))) AS embedding_rate,
       try_divide(sum(if(is_embedded, 0, readmitted)), sum(if(is_embedded, 0, labelled))) AS study_rate
FROM both_sources GROUP BY age_group, gender
"""


def patient_summary(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each patient's age and age group on the ``as_of`` date, record counts, and first and last visit."""
    return patients.summarise_patients(
        *read_clinical_datasets(spark, data_dir).values(), as_of
    )


def lab_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per patient with the latest blood pressure, pulse, white cell, platelet and cognitive results."""
    return patients.pivot_latest_results(read_dataset(spark, data_dir, "observations"))


def analytic_base(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Build and save the per-patient base table used as input for slicing."""
    tables = read_clinical_datasets(spark, data_dir)
    base_df = patients.build_slicing_input(
        tables["patients"],
        tables["observations"],
        patients.get_diagnosis_events(tables["conditions"], tables["encounters"]),
        read_dataset(spark, data_dir, "medications"),
        tables["clinical_procedures"],
        as_of,
    )
    return open_namespace(spark, output_dir, DERIVED).save("analytic_base", base_df)


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patients and records in each study cohort, compared with its target size."""
    dataset_names = (
        "encounters",
        "conditions",
        "observations",
        "clinical_procedures",
        "medications",
    )
    tables_by_id_column = {
        DATASETS[name].id_column: read_dataset(spark, data_dir, name)
        for name in dataset_names
    }
    return cohorts.compute_cohort_totals(
        tables_by_id_column["condition_id"],
        tables_by_id_column,
        read_dataset(spark, data_dir, "knowledge_edges"),
    )


def cooccurrence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often two diagnoses co-occur in the same patient, with support and lift."""
    return cohorts.compute_diagnosis_cooccurrence(
        read_dataset(spark, data_dir, "conditions")
    )


def domain_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of disease domains over all patients."""
    return cohorts.compute_domain_correlations(
        *read_datasets(spark, data_dir, "patients", "conditions", "knowledge_edges")
    )


def prolonged_stay_labels(
    spark: SparkSession, data_dir: str, days: float = 7
) -> DataFrame:
    """Label each inpatient stay by whether it lasted more than ``days``."""
    return stays.label_prolonged(
        stays.build_inpatient_stays(read_dataset(spark, data_dir, "encounters")), days
    )


def readmission_labels(
    spark: SparkSession, data_dir: str, days: float = 30
) -> DataFrame:
    """Label each inpatient stay by whether the patient was readmitted within ``days`` of discharge."""
    return stays.label_readmissions(
        stays.build_inpatient_stays(read_dataset(spark, data_dir, "encounters")), days
    )


def result_pages(
    spark: SparkSession, data_dir: str, page_size: int = paging.PAGE_SIZE
) -> DataFrame:
    """Paginate the observation IDs, returning each page with its cursor for ``paging.fetch_page``."""
    return paging.build_page_index(
        read_dataset(spark, data_dir, "observations"), "observation_id", page_size
    )


def cross_catalog_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare readmission rates of the embedded population and the research extract across three namespaces."""
    catalog_dir = resolve_output_folder(spark)
    for name, namespace in _NAMESPACE_BY_TABLE.items():
        register_view(
            spark,
            namespace,
            name,
            build_dataset_query(spark, data_dir, name),
            f"{catalog_dir}/{namespace}",
        )
    return spark.sql(_READMISSION_BY_SOURCE_SQL)


def approx_code_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct patient count for each test, per year and overall, for quick cohort sizing."""
    return estimates.estimate_patients_per_test(
        read_dataset(spark, data_dir, "observations")
    )


def approx_lab_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each test's range, median and tail percentiles, for choosing clipping bounds and outlier thresholds."""
    return estimates.compute_result_ranges(
        read_dataset(spark, data_dir, "observations")
    )
