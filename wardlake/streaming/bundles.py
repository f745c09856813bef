"""Streaming ingestion of bundle files. Each file is accepted or quarantined whole, so batching does not affect results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count_if,
    explode_outer,
    lit,
    size,
    sort_array,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from wardlake.frames import union_all
from wardlake.functions.clinical import load_date
from wardlake.operators.ingestion.bundles import validate_entries, select_resource_rows
from wardlake.operators.ingestion.loading import (
    append_atomically,
    list_landing_dates,
    prepare_tables,
)
from wardlake.operators.ingestion.resources import CLINICAL_TYPES, ResourceType
from wardlake.operators.skew import lookup_join
from wardlake.schemas import TableSpec
from wardlake.sources.files import stream_landing, read_stream_skipped_files
from wardlake.sources.namespace import Namespace
from wardlake.sources.scratch import (
    materialize_with_count,
    materialized,
    release_materialized,
)
from wardlake.streaming.running import start_stream

LANDED_FILES = TableSpec(
    "landed_files",
    {
        "file_path": "string",
        "landing_date": "date",
        "quarantined": "boolean",
        "failed_rules": "array<string>",
    },
)


def ingest_files_atomically(
    namespace: Namespace,
    files: DataFrame,
    resource_types: Sequence[ResourceType] = CLINICAL_TYPES,
) -> None:
    """In one transaction, append resources from valid files and record each file's status in ``landed_files``."""
    resource_types = prepare_tables(namespace, resource_types, LANDED_FILES)
    with materialized(validate_entries(files, resource_types)) as entries:
        failed_rule = when(
            col("reason").isNotNull(), concat_ws(".", "resource_type", "reason")
        )
        file_statuses = (
            entries.withColumn("reason", explode_outer("reasons"))
            .groupBy("file_path", "landing_date")
            .agg(sort_array(collect_set(failed_rule)).alias("failed_rules"))
            .withColumn("quarantined", size("failed_rules") > 0)
        )
        with materialized(
            entries.filter(size("reasons") > 0).select("file_path").distinct()
        ) as quarantined_files:
            # Materializing the quarantined paths tells Spark how small they are, which avoids shuffling resource rows.
            accepted_entries = lookup_join(
                entries, quarantined_files, ["file_path"], "left_anti"
            )
            rows_by_table = {
                resource_type.table.name: select_resource_rows(
                    accepted_entries, resource_type
                )
                for resource_type in resource_types
            }
            append_atomically(
                namespace,
                {**rows_by_table, LANDED_FILES.name: file_statuses},
                list_landing_dates(entries),
            )


def start_bundle_stream(
    namespace: Namespace,
    files: DataFrame,
    resource_types: Sequence[ResourceType] = CLINICAL_TYPES,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Ingest a stream of ``file_path, landing_date, content`` rows, loading each file exactly once."""
    prepare_tables(namespace, resource_types, LANDED_FILES)
    return start_stream(
        files,
        namespace,
        "bundles",
        lambda batch_df: ingest_files_atomically(namespace, batch_df, resource_types),
        trigger_interval,
    )


def ingest_new_files(
    namespace: Namespace,
    root: str,
    resource_types: Sequence[ResourceType] = CLINICAL_TYPES,
) -> None:
    """Ingest files added under ``root`` since the last call, including those the streaming source skips."""
    start_bundle_stream(
        namespace, stream_landing(namespace.spark, root), resource_types
    ).awaitTermination()
    skipped_files = read_stream_skipped_files(namespace.spark, root).join(
        namespace[LANDED_FILES.name].read(), "file_path", "anti"
    )
    skipped_files, skipped_count = materialize_with_count(skipped_files)
    if skipped_count:
        ingest_files_atomically(namespace, skipped_files, resource_types)
    release_materialized(skipped_files)


def build_landing_report(
    namespace: Namespace, resource_types: Sequence[ResourceType] = CLINICAL_TYPES
) -> DataFrame:
    """Count accepted files, quarantined files and rows in each resource table per landing date."""
    files = namespace[LANDED_FILES.name].read()
    rows_by_metric = {
        "accepted_files": files.filter("NOT quarantined"),
        "quarantined_files": files.filter("quarantined"),
    }
    for resource_type in resource_types:
        rows_by_metric[f"{resource_type.name.lower()}_rows"] = (
            namespace[resource_type.table.name]
            .read()
            .withColumn("landing_date", load_date())
        )
    labeled_rows = union_all(
        df.select("landing_date", lit(metric).alias("counts_as"))
        for metric, df in rows_by_metric.items()
    )
    return labeled_rows.groupBy("landing_date").agg(
        *(
            count_if(col("counts_as") == metric).alias(metric)
            for metric in rows_by_metric
        )
    )
