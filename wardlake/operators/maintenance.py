"""Namespace maintenance: initialisation, recovery, table metadata, snapshot history and importing existing loads."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from wardlake.frames import run_concurrently, create_local_df
from wardlake.functions.clinical import load_date
from wardlake.schemas import CLINICAL_TABLES, TableSpec
from wardlake.sources.commit_log import DamagedTable, Segment, Snapshot
from wardlake.sources.namespace import Namespace
from wardlake.sources.versioned import VersionedTable, count_rows_per_day

logger = logging.getLogger(__name__)


def initialise_tables(
    namespace: Namespace, specs: Sequence[TableSpec] = CLINICAL_TABLES
) -> list[str]:
    """Create missing tables, register all of ``specs`` with Spark SQL, and return the names of the new tables."""
    created_tables = namespace.create_missing(specs)
    for spec in specs:
        namespace.register(spec.name)
    return created_tables


def recover_and_create_tables(
    namespace: Namespace, specs: Sequence[TableSpec] = CLINICAL_TABLES
) -> DataFrame:
    """Register existing tables at their current snapshots, create missing tables, and return a status row for each.

    ``status`` is ``recovered``, ``created`` or ``failed``; an unreadable table does not block the others.
    Rows are counted through the new catalog entry to verify that it can be queried.
    """

    def register_and_verify(name: str, status: str) -> tuple:
        snapshot_count = None
        try:
            snapshot_count = len(namespace[name].history())
            df = namespace.spark.table(namespace.register(name))
            last_load_date = (
                F.max(load_date()) if "file_source" in df.columns else lit(None)
            )
            return (
                name,
                status,
                snapshot_count,
                *df.agg(count("*"), last_load_date).first(),
            )
        except (
            DamagedTable,
            FileNotFoundError,
            PySparkException,
            Py4JJavaError,
        ) as error:
            logger.error("could not recover %s.%s: %s", namespace.name, name, error)
            return name, "failed", snapshot_count, None, None

    rows = run_concurrently(
        namespace.spark,
        lambda name: register_and_verify(name, "recovered"),
        namespace.table_names(),
    )
    rows += run_concurrently(
        namespace.spark,
        lambda name: register_and_verify(name, "created"),
        namespace.create_missing(specs),
    )
    schema = "table_name string, status string, snapshots bigint, row_count bigint, last_load_date date"
    return create_local_df(namespace.spark, rows, schema)


def describe_tables(namespace: Namespace) -> DataFrame:
    """Return one row per column of every table, with its type, partition transform and the table's row count."""
    rows = []
    for table in (namespace[name] for name in namespace.table_names()):
        transforms = {
            field.column: field.transform for field in table.spec.partitioning
        }
        rows += [
            (
                table.name,
                position,
                column,
                data_type.removesuffix("_ntz"),
                transforms.get(column),
                table.row_count,
            )
            for position, (column, data_type) in enumerate(
                table.spec.columns.items(), 1
            )
        ]
    return create_local_df(
        namespace.spark,
        rows,
        "table_name string, position int, column_name string, column_type string, partition_transform string, "
        "table_rows bigint",
    )


def get_snapshot_history(namespace: Namespace, table_names: Iterable[str]) -> DataFrame:
    """Return each table's snapshots, newest first. Missing tables are skipped with a warning."""
    rows = []
    for name in table_names:
        if name not in namespace:
            logger.warning("there is no table %s.%s", namespace.name, name)
            continue
        history = namespace[name].history()
        rows += [
            (
                name,
                recency_rank,
                get_snapshot_load_date(snapshot),
                snapshot.operation,
                sum(segment.rows for segment in snapshot.added),
                snapshot.total_rows,
                len(history),
                snapshot.snapshot_id,
                snapshot.parent_id,
                snapshot.committed_at,
                snapshot.snapshot_id == namespace.current_snapshot_id(name),
            )
            for recency_rank, snapshot in enumerate(reversed(history), 1)
        ]
    return create_local_df(
        namespace.spark,
        rows,
        "table_name string, recency int, load_date date, operation string, added_rows bigint, total_rows bigint, "
        "snapshots bigint, snapshot_id bigint, parent_id bigint, committed_at timestamp_ntz, is_current boolean",
    )


def get_snapshot_load_date(snapshot: Snapshot) -> date | None:
    """Return the snapshot's load date if it appended exactly one, otherwise ``None``."""
    loads = {load for segment in snapshot.added for load in segment.loads or ()}
    if snapshot.operation != "append" or len(loads) != 1:
        return None
    try:
        return date.fromisoformat(loads.pop())
    except ValueError:
        return None


def stage_loads(table: VersionedTable, df: DataFrame) -> list[Segment]:
    """Stage externally loaded rows in a single write, returning one segment per load date in date order.

    Previously ingested source files are skipped, so an import never undoes a delete or a rollback. Late-arriving
    files for an existing load date create an additional segment.
    """
    df = table.never_given(df)
    return list(
        table.stage_by_day(
            df, load_date(), count_rows_per_day(df, load_date())
        ).values()
    )


def import_loads(namespace: Namespace, tables: Mapping[str, DataFrame]) -> None:
    """Import externally loaded rows into versioned tables, with one append per table and load date."""
    namespace.create_missing(
        TableSpec(name, dict(df.dtypes)) for name, df in tables.items()
    )
    staged = run_concurrently(
        namespace.spark,
        lambda name: (name, stage_loads(namespace[name], tables[name])),
        tables,
    )
    namespace.commit(
        namespace[name].change("append", [segment])
        for name, segments in staged
        for segment in segments
    )


def delete_load(table: VersionedTable, target_date: date) -> None:
    """Delete the rows whose source path contains ``target_date``."""
    table.delete_where(col("file_source").contains(target_date.isoformat()))
