"""Jobs that flatten and load the ``landing_bundles`` dataset, which has one row per landed file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlake.operators.ingestion import loading, resources
from wardlake.operators.ingestion.bundles import flatten
from wardlake.operators.ingestion.merging import CURRENT_PATIENTS, merge_patients
from wardlake.sources.datasets import read_dataset
from wardlake.sources.namespace import open_namespace


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "landing_bundles")


def flatten_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten Patient resources into typed rows."""
    return flatten(_files(spark, data_dir), resources.PATIENT)


def flatten_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten Encounter resources into rows with UTC timestamps."""
    return flatten(_files(spark, data_dir), resources.ENCOUNTER)


def flatten_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten Condition resources into diagnosis rows, keeping the first code of each."""
    return flatten(_files(spark, data_dir), resources.CONDITION.with_code())


def flatten_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten Observation resources, storing measured and coded values in a single string column."""
    return flatten(_files(spark, data_dir), resources.OBSERVATION.with_code())


def flatten_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten Procedure resources, keeping the first code of each."""
    return flatten(_files(spark, data_dir), resources.PROCEDURE.with_code())


def ingest_medications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and load prescriptions one landing date at a time, and return the stored table."""
    namespace = open_namespace(spark, output_dir)
    loading.load_atomically(
        namespace, _files(spark, data_dir), [resources.MEDICATION_REQUEST]
    )
    return namespace[resources.MEDICATION_REQUEST.table.name].read()


def publish_batches_atomically(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each landing date atomically across all five tables, and return a report per date and table."""
    batches = loading.load_atomically(
        open_namespace(spark, output_dir), _files(spark, data_dir)
    )
    is_published = (col("status") == loading.COMMITTED).alias("published")
    report = loading.build_batch_report(spark, batches)
    return report.select(
        "landing_date",
        "table_name",
        "batch_rows",
        "failing_rows",
        is_published,
        "table_rows",
    )


def ingest_with_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish valid resources, and return the quarantined resources and files with their rejection reasons."""
    return loading.load_with_quarantine(
        open_namespace(spark, output_dir), _files(spark, data_dir)
    ).read()


def upsert_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert landed patients into the stored table, and return each patient's current row and merge action."""
    table = open_namespace(spark, output_dir).adopt(
        CURRENT_PATIENTS, read_dataset(spark, data_dir, "patients")
    )
    return merge_patients(table, _files(spark, data_dir)).select(
        "patient_id",
        "last_name",
        "gender",
        "address_city",
        "address_zip",
        "marital_status",
        "file_source",
        "action",
    )
