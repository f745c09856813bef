"""Data quality rules, row counts and content digests for the clinical datasets."""

from pyspark.sql import DataFrame, SparkSession

from wardlake.operators import integrity, quality
from wardlake.sources.datasets import read_clinical_datasets, read_dataset


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the five clinical tables."""
    return integrity.count_table_rows(read_clinical_datasets(spark, data_dir))


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the checked and failing rows for each of the sixteen quality rules."""
    return quality.evaluate_rules(read_clinical_datasets(spark, data_dir)).drop(
        "row_count"
    )


def validate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a validation result per clinical table, with the number of quality rules passed."""
    return quality.summarise_rule_results(
        quality.evaluate_rules(read_clinical_datasets(spark, data_dir))
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys that reference a missing patient or encounter."""
    return integrity.find_orphan_keys(read_clinical_datasets(spark, data_dir))


def content_digest(
    spark: SparkSession, data_dir: str, dataset: str = "conditions"
) -> DataFrame:
    """Compute a dataset digest that is independent of row order and file layout."""
    return integrity.compute_table_digest(read_dataset(spark, data_dir, dataset))
