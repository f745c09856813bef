"""Jobs that import the clinical datasets into versioned tables, and query, roll back and correct their loads."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    when,
)

from wardlake import schemas
from wardlake.functions.clinical import load_date
from wardlake.operators import maintenance
from wardlake.operators.ingestion.merging import deduplicate_reloaded_rows
from wardlake.operators.skew import lookup_join
from wardlake.sources.datasets import DATASETS, read_clinical_datasets, read_dataset
from wardlake.sources.namespace import open_namespace

# Defaults for dry runs in scratch space. Rollbacks and deletes in a real warehouse must be requested explicitly.
_SIMULATED_ROLLBACKS = {5: (4, 2)}
_SIMULATED_DELETE_DATE = date(2026, 1, 3)


def table_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import the five clinical datasets one load at a time, and list each table's snapshots, newest first."""
    namespace = open_namespace(spark, output_dir)
    tables = read_clinical_datasets(spark, data_dir)
    maintenance.import_loads(namespace, tables)
    return maintenance.get_snapshot_history(namespace, tables).drop("is_current")


def summarize_condition_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count diagnoses and distinct patients per clinical status in each snapshot of the conditions table."""
    namespace = open_namespace(spark, output_dir)
    maintenance.import_loads(
        namespace, {"conditions": read_dataset(spark, data_dir, "conditions")}
    )
    table = namespace["conditions"]
    snapshot_dates = maintenance.get_snapshot_history(
        namespace, [table.name]
    ).selectExpr("snapshot_id", "load_date AS as_of_date")
    # Count a patient in a snapshot range only after their earlier ranges end, so summing ranges never double-counts.
    patient_window = Window.partitionBy("clinical_status", "patient_id").orderBy(
        "first_snapshot", "last_snapshot"
    )
    previous_range_end = F.max("last_snapshot").over(
        patient_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    snapshot_ranges = (
        table.read_history()
        .groupBy("clinical_status", "patient_id", "first_snapshot", "last_snapshot")
        .count()
        .withColumn("new_from", greatest("first_snapshot", previous_range_end + 1))
        .groupBy("clinical_status", "first_snapshot", "last_snapshot", "new_from")
        .agg(F.sum("count").alias("rows"), count("patient_id").alias("patients"))
    )
    patient_count = when(
        col("snapshot_id") >= col("new_from"), col("patients")
    ).otherwise(0)
    return (
        snapshot_ranges.withColumn(
            "snapshot_id", explode(sequence("first_snapshot", "last_snapshot"))
        )
        .groupBy("snapshot_id", "clinical_status")
        .agg(F.sum("rows").alias("row_count"), F.sum(patient_count).alias("patients"))
        .join(snapshot_dates, "snapshot_id")
        .select("as_of_date", "clinical_status", "row_count", "patients")
    )


def snapshot_rollback(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rollbacks: Mapping[int, Sequence[int]] | None = None,
) -> DataFrame:
    """Import encounters one load at a time, applying the given rollbacks, and report each commit's final state.

    ``rollbacks`` maps a commit number to the commits to roll back to immediately after it. It is required when
    ``output_dir`` is set.
    """
    if rollbacks is None and output_dir:
        raise ValueError("say which rollbacks to make in the warehouse")
    rollbacks = (
        _SIMULATED_ROLLBACKS
        if rollbacks is None
        else {int(commit): targets for commit, targets in rollbacks.items()}
    )
    namespace = open_namespace(spark, output_dir)
    table = namespace.ensure(schemas.ENCOUNTERS)
    for segment in maintenance.stage_loads(
        table, read_dataset(spark, data_dir, "encounters")
    ):
        namespace.commit([table.change("append", [segment])])
        for target in rollbacks.get(namespace.current_snapshot_id(table.name), ()):
            table.rollback(target)

    visible_counts = table.read().groupBy(load_date().alias("load_date")).count()
    return lookup_join(
        maintenance.get_snapshot_history(namespace, [table.name]),
        visible_counts,
        ["load_date"],
    ).selectExpr(
        "int(snapshot_id) AS commit_number",
        "load_date",
        "added_rows",
        "int(parent_id) AS parent_number",
        "coalesce(count, 0) AS visible_rows",
        "is_current",
    )


def delete_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Delete one load date's observations in a single commit, and count each date's rows before and after.

    The import is also a single commit, but it writes each date to separate files, so the delete rewrites no data.
    ``day`` is required when ``output_dir`` is set.
    """
    if day is None and output_dir:
        raise ValueError("say which day to delete from the warehouse")
    namespace = open_namespace(spark, output_dir)
    table = namespace.ensure(DATASETS["observations"])
    segments = maintenance.stage_loads(table, read_dataset(spark, data_dir, table.name))
    namespace.commit([table.change("append", segments)])

    before_delete = table.read().withColumn("is_after", lit(False))
    maintenance.delete_load(table, day or _SIMULATED_DELETE_DATE)
    after_delete = table.read().withColumn("is_after", lit(True))
    return (
        before_delete.union(after_delete)
        .groupBy(load_date().alias("load_date"))
        .agg(
            count_if(~col("is_after")).alias("rows_before"),
            count_if("is_after").alias("rows_after"),
        )
    )


def deduplicate_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove duplicate observations caused by retries and redelivered files, in a single commit."""
    spec = DATASETS["observations"]
    table = open_namespace(spark, output_dir).adopt(
        spec, read_dataset(spark, data_dir, spec.name)
    )
    table.overwrite(deduplicate_reloaded_rows(table.read(), spec.id_column))
    return table.read()


def partition_patients_by_birth_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write patients partitioned by birth month, and return statistics for each partition."""
    table = open_namespace(spark, output_dir).adopt(
        schemas.PATIENTS, read_dataset(spark, data_dir, "patients")
    )
    return (
        table.scan()
        .groupBy("birth_month")
        .agg(
            count("*").alias("row_count"),
            count_distinct("patient_id").alias("patients"),
            F.min("birth_date").alias("first_birth"),
            F.max("birth_date").alias("last_birth"),
        )
    )
