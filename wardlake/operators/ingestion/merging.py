"""Derive current records from append-only loads: upsert patients and deduplicate reloaded rows."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from wardlake import schemas
from wardlake.operators.ingestion.bundles import explode_bundle_entries
from wardlake.operators.ingestion.resources import PATIENT
from wardlake.operators.skew import lookup_join
from wardlake.sources.scratch import materialize
from wardlake.sources.versioned import VersionedTable

# This table is upserted by id, so it is bucketed by id rather than partitioned by birth month.
CURRENT_PATIENTS = replace(schemas.PATIENTS, name="current_patients", partitioning=())


def merge_patients(table: VersionedTable, files: DataFrame) -> DataFrame:
    """Upsert incoming Patient resources into a table with one row per patient, in a single commit.

    The entire row with the greatest ``file_source`` is kept. Ties prefer incoming rows, then later entries in a file,
    so merges are idempotent and order-independent. Only buckets containing incoming patients are rewritten.
    Returns all rows with their ``action``: ``inserted``, ``updated`` or ``kept``.
    """
    resources = explode_bundle_entries(files, [PATIENT]).filter(
        col("resource.resourceType") == PATIENT.name
    )
    source_df = resources.select(
        PATIENT.flatten(col("resource"), col("file_path")).alias("row"), "entry_index"
    )
    source_df = materialize(
        _select_latest_patients(source_df).select(
            "patient_id", "winner.row", "winner.entry_index"
        )
    )

    def upsert(target_df: DataFrame) -> DataFrame:
        target_df = target_df.select(
            struct(*PATIENT.table.columns).alias("row"), lit(-1).alias("entry_index")
        )
        is_from_source = col("winner.entry_index") >= 0
        action = (
            when(~col("was_stored"), "inserted")
            .when(is_from_source, "updated")
            .otherwise("kept")
        )
        return _select_latest_patients(
            target_df.unionByName(source_df.drop("patient_id"))
        ).select("winner.row.*", action.alias("action"))

    report = upsert(table.read())
    table.merge(source_df, ["patient_id"], upsert)
    return report


def _select_latest_patients(candidates: DataFrame) -> DataFrame:
    return (
        candidates.filter(col("row.patient_id").isNotNull())
        .groupBy("row.patient_id")
        .agg(
            F.max(struct("row.file_source", "entry_index", "row")).alias("winner"),
            bool_or(col("entry_index") < 0).alias("was_stored"),
        )
    )


def deduplicate_reloaded_rows(df: DataFrame, id_column: str) -> DataFrame:
    """Keep each id's rows from its greatest ``file_source`` and drop exact duplicates.

    Rows with a null id are never superseded. The join only involves the few ids that appear in more than one file,
    so the full rows are usually shuffled just once.
    """
    sources = df.filter(col(id_column).isNotNull()).groupBy(id_column)
    sources = sources.agg(
        F.min("file_source").alias("_oldest"), F.max("file_source").alias("_newest")
    )
    reloaded_ids = materialize(
        sources.filter(col("_oldest") < col("_newest")).drop("_oldest")
    )
    is_current = col("_newest").isNull() | (col("file_source") == col("_newest"))
    return (
        lookup_join(df.distinct(), reloaded_ids, [id_column])
        .filter(is_current)
        .drop("_newest")
    )
