"""Scratch space on shared cluster storage, for results that must survive executor loss."""

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from wardlake.sources.storage import ScratchFolder

logger = logging.getLogger(__name__)

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scratch_folders: WeakKeyDictionary[DataFrame, ScratchFolder] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session on one machine may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardlake-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_folder: str | None = None) -> str:
    """Return ``output_folder`` if given, otherwise a new location under the shared folder."""
    if output_folder:
        return str(output_folder)
    default_folder = ScratchFolder(spark, get_shared_folder(spark), "output-").uri
    logger.info(
        "no output folder was given, so the results are stored in %s", default_folder
    )
    return default_folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table, deleted on application exit, and read it back.

    Like a checkpoint, this truncates lineage and survives executor loss. It also enables downstream column pruning
    and gives Spark accurate size statistics, so broadcast decisions use the actual size of the result.
    """
    spark = rows.sparkSession
    folder = ScratchFolder(spark, get_shared_folder(spark), "scratch-")
    rows.write.parquet(folder.uri)
    folder.remove_at_exit()
    materialized_df = spark.read.schema(rows.schema).parquet(folder.uri)
    _scratch_folders[materialized_df] = folder
    return materialized_df


def materialize_with_metric(
    rows: DataFrame, metric: Column
) -> tuple[DataFrame, object]:
    """Materialize ``rows`` and return the result with an aggregate metric computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    return materialize_with_metric(rows, count("*"))


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _scratch_folders.pop(df, None):
            folder.remove()


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` and release the result when the ``with`` block exits."""
    materialized_df = materialize(rows)
    try:
        yield materialized_df
    finally:
        release_materialized(materialized_df)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark clean up shuffle files after each action instead of at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    # Only the block that enabled the setting restores it, so concurrent threads cannot leave it enabled.
    if previous_value == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
