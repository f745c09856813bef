"""Readers for plain Parquet datasets at ``<folder>/<name>.parquet``, each a single file or a folder of files.

A namespace folder is also accepted as the data directory, so every batch job can run on ingested tables too.
"""

from pyspark.sql import DataFrame, SparkSession

from wardlake import schemas
from wardlake.sources.namespace import COMMITS, Namespace
from wardlake.sources.storage import Folder
from wardlake.sources.versioned import VersionedTable

DATASETS = {
    spec.name: spec.unpartitioned()
    for spec in (
        schemas.LANDING_BUNDLES,
        schemas.PATIENTS,
        schemas.ENCOUNTERS,
        schemas.CONDITIONS.with_columns(code="string"),
        schemas.OBSERVATIONS.with_columns(code="string"),
        schemas.PROCEDURES.with_columns(code="string"),
        schemas.MEDICATIONS,
        schemas.RETINAL_IMAGES.with_columns(content="binary"),
        schemas.STUDY_RECORDS,
        schemas.PATIENT_EMBEDDINGS,
        schemas.IMAGE_FEATURES,
        schemas.KNOWLEDGE_EDGES,
        schemas.MODULE_FILES,
    )
}


def get_dataset_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema, or the current snapshot if it is a versioned table."""
    if table := _find_versioned_table(spark, data_dir, name):
        return table.read()
    return spark.read.schema(DATASETS[name].ddl).parquet(
        get_dataset_path(data_dir, name)
    )


def read_datasets(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_dataset(spark, data_dir, name) for name in names]


def read_clinical_datasets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the five clinical tables, keyed by table name."""
    return {
        spec.name: read_dataset(spark, data_dir, spec.name)
        for spec in schemas.CLINICAL_TABLES
    }


def build_dataset_query(spark: SparkSession, data_dir: str, name: str) -> str:
    """Build a SQL query that reads a dataset directly from storage."""
    if table := _find_versioned_table(spark, data_dir, name):
        return table.view_query()
    return (
        f"SELECT * FROM parquet.`{get_dataset_path(Folder(spark, data_dir).uri, name)}`"
    )


def stream_dataset(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream a dataset, processing each Parquet file once regardless of its age."""
    if not Folder(spark, get_dataset_path(data_dir, name)).exists():
        raise FileNotFoundError(get_dataset_path(data_dir, name))
    reader = spark.readStream.schema(DATASETS[name].ddl)
    reader = reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")
    # The file stream source rejects a single-file path but accepts a glob that matches only that path.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def _find_versioned_table(
    spark: SparkSession, data_dir: str, name: str
) -> VersionedTable | None:
    folder = Folder(spark, data_dir)
    if not folder.exists(COMMITS):
        return None
    warehouse, _, namespace_name = folder.uri.rpartition("/")
    namespace = Namespace(spark, warehouse, namespace_name)
    return namespace[name] if name in namespace else None
