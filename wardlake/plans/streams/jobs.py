"""Incremental streaming jobs. When rerun with the same ``output_dir``, each job reads only new files."""

from pyspark.sql import DataFrame, SparkSession

from wardlake.sources.datasets import stream_dataset
from wardlake.sources.namespace import DERIVED, open_namespace
from wardlake.streaming import bundles, labs, monitoring


def stream_bundle_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each landed file exactly once, quarantine invalid files, and return a report per landing date."""
    namespace = open_namespace(spark, output_dir)
    bundles.start_bundle_stream(
        namespace, stream_dataset(spark, data_dir, "landing_bundles")
    ).awaitTermination()
    return bundles.build_landing_report(namespace)


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally evaluate the observation quality rules per load date, without rescanning earlier rows."""
    namespace = open_namespace(spark, output_dir, DERIVED)
    monitoring.start_quality_monitor(
        namespace, stream_dataset(spark, data_dir, "observations")
    ).awaitTermination()
    return namespace[monitoring.OBSERVATION_QUALITY].read()


def stream_latest_labs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of the latest lab result per patient and test."""
    namespace = open_namespace(spark, output_dir, DERIVED)
    labs.start_latest_labs(
        namespace, stream_dataset(spark, data_dir, "observations")
    ).awaitTermination()
    return (
        namespace[labs.LATEST_LABS.name]
        .read()
        .withColumnRenamed("number", "latest_value")
    )
