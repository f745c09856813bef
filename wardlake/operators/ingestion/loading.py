"""Load landed files into a namespace, with three policies for resources that violate a data quality rule.

* ``load_table_by_table`` rolls back the first table that fails and skips that date's remaining tables.
* ``load_atomically`` commits a date to every table or to none.
* ``load_with_quarantine`` commits valid resources and quarantines the rest.

Each accepts any number of landing dates, parses the files once and writes each table once, so a backfill runs the same
number of Spark jobs as a single day. Loads are idempotent: each resource in a file is loaded only once, so a retry adds
no duplicates. Rerunning a date picks up late-arriving files and corrected resources, releasing them from quarantine.
"""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import astuple, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    row_number,
    size,
    when,
    zeroifnull,
)

from wardlake.frames import run_concurrently, create_local_df, union_all
from wardlake.operators.ingestion.bundles import (
    UNREADABLE_REASON,
    validate_entries,
    select_resource_rows,
)
from wardlake.operators.ingestion.resources import CLINICAL_TYPES, ResourceType
from wardlake.operators.skew import lookup_join
from wardlake.schemas import TableSpec
from wardlake.sources.commit_log import Change, Segment
from wardlake.sources.namespace import Namespace
from wardlake.sources.scratch import materialize, materialized
from wardlake.sources.versioned import (
    VersionedTable,
    day_label,
    get_candidate_loads,
    count_rows_per_day,
)

logger = logging.getLogger(__name__)

COMMITTED = "committed"
SKIPPED = "skipped"
ROLLED_BACK = "rolled_back"
NOT_RUN = "not_run"
REJECTED = "rejected"

QUARANTINE = TableSpec(
    "quarantine",
    {
        "file_path": "string",
        "entry_index": "int",
        "resource_type": "string",
        "resource_id": "string",
        "reasons": "array<string>",
    },
)


@dataclass
class Batch:
    """Load result for one table and landing date. ``table_rows`` is the table's row count after loading that date."""

    landing_date: date
    table_name: str
    status: str = SKIPPED
    batch_rows: int = 0
    failing_rows: int = 0
    failed_rules: Sequence[str] = ()
    table_rows: int = 0


def build_batch_report(spark: SparkSession, batches: Sequence[Batch]) -> DataFrame:
    """Build a load report with one row per date and table."""
    return create_local_df(
        spark,
        map(astuple, batches),
        "landing_date date, table_name string, status string, batch_rows bigint, failing_rows bigint, "
        "failed_rules array<string>, table_rows bigint",
    )


def load_table_by_table(
    namespace: Namespace,
    files: DataFrame,
    types: Sequence[ResourceType] = CLINICAL_TYPES,
) -> list[Batch]:
    """Append and validate each date's batches in the order of ``types``.

    A batch is ``committed``, ``skipped`` if it is empty, or ``rolled_back`` if a rule fails, in which case the date's
    remaining tables are ``not_run``. A failed append and its rollback share one transaction, so readers never see the
    rows, but the rolled-back snapshot retains them for debugging.
    """

    def assign_statuses(batches: list[Batch]) -> None:
        has_failed = False
        for batch in batches:
            if has_failed:
                batch.status = NOT_RUN
            elif batch.failed_rules:
                batch.status, has_failed = ROLLED_BACK, True
            elif batch.batch_rows:
                batch.status = COMMITTED

    return _load_by_day(namespace, files, types, assign_statuses)


def load_atomically(
    namespace: Namespace,
    files: DataFrame,
    types: Sequence[ResourceType] = CLINICAL_TYPES,
) -> list[Batch]:
    """Load each date in one transaction. Its batches are all ``committed`` if they all pass, else all ``rejected``."""

    def assign_statuses(batches: list[Batch]) -> None:
        status = REJECTED if any(batch.failed_rules for batch in batches) else COMMITTED
        for batch in batches:
            batch.status = status

    return _load_by_day(namespace, files, types, assign_statuses)


def load_with_quarantine(
    namespace: Namespace,
    files: DataFrame,
    types: Sequence[ResourceType] = CLINICAL_TYPES,
) -> VersionedTable:
    """Append valid resources to their tables and quarantine the rest, in one transaction.

    Reloading a file replaces its quarantine records with its current violations. Returns the quarantine table.
    """
    types = prepare_tables(namespace, types, QUARANTINE)
    with materialized(validate_entries(files, types)) as entries:
        is_valid = size("reasons") == 0
        invalid_df = entries.filter(~is_valid).withColumns(
            {
                "entry_index": coalesce("entry_index", lit(-1)),
                "resource_id": coalesce(
                    *(col(spec.table.name)[spec.table.id_column] for spec in types)
                ),
            }
        )
        valid_dfs = {
            spec.table.name: select_resource_rows(entries.filter(is_valid), spec)
            for spec in types
        }
        days = list_landing_dates(entries)
        appends = _stage_appends(namespace, valid_dfs, days)
        namespace.commit(
            [
                *appends,
                _stage_quarantine_update(namespace, entries, types, days, invalid_df),
            ]
        )
    return namespace[QUARANTINE.name]


def replay_mended(
    namespace: Namespace,
    files: DataFrame,
    types: Sequence[ResourceType] = CLINICAL_TYPES,
) -> VersionedTable:
    """Revalidate the ``files`` that have quarantine records and return the quarantine table.

    Corrected resources are loaded and released from quarantine in one transaction, so an interrupted or repeated replay
    neither loses nor duplicates rows. Resources that are still invalid stay quarantined with updated reasons.
    """
    quarantined_paths = (
        namespace.ensure(QUARANTINE).read().select("file_path").distinct()
    )
    return load_with_quarantine(
        namespace,
        files.join(materialize(quarantined_paths), "file_path", "left_semi"),
        types,
    )


def build_replay_report(
    namespace: Namespace,
    files: DataFrame,
    snapshot_ids: Mapping[str, int | None],
    types: Sequence[ResourceType] = CLINICAL_TYPES,
) -> DataFrame:
    """Compare loaded and quarantined row counts at the baseline ``snapshot_ids`` with the current ones, and count the
    ``released`` records, per landing date of ``files`` and resource type. Unreadable files have the type ``file``.
    """

    def scan_states(
        table_name: str, path_col: str, resource_type: Column, before: str, after: str
    ) -> DataFrame:
        table = namespace[table_name]
        states = {
            before: table.scan(
                table.segments(snapshot_ids[table_name])
                if snapshot_ids[table_name]
                else []
            ),
            after: table.scan(),
        }
        key_cols = col(path_col).alias("file_path"), resource_type.alias(
            "resource_type"
        )
        return union_all(
            df.select(*key_cols, lit(state).alias("state"))
            for state, df in states.items()
        )

    quarantined_type = coalesce("resource_type", lit("file"))
    quarantined_df = scan_states(
        QUARANTINE.name,
        "file_path",
        quarantined_type,
        "quarantined_first",
        "still_quarantined",
    )
    loaded_dfs = (
        scan_states(
            spec.table.name, "file_source", lit(spec.name), "loaded_first", "table_rows"
        )
        for spec in types
    )
    counts_by_file = (
        union_all([quarantined_df, *loaded_dfs])
        .groupBy("file_path", "resource_type", "state")
        .count()
    )

    def sum_counts(state: str) -> Column:
        return F.sum(when(col("state") == state, col("count")).otherwise(0)).alias(
            state
        )

    released = (
        sum_counts("quarantined_first") - sum_counts("still_quarantined")
    ).alias("released")
    dated_counts = counts_by_file.join(
        files.select("file_path", "landing_date"), "file_path"
    )
    return dated_counts.groupBy("landing_date", "resource_type").agg(
        sum_counts("loaded_first"),
        sum_counts("quarantined_first"),
        released,
        sum_counts("still_quarantined"),
        sum_counts("table_rows"),
    )


def prepare_tables(
    namespace: Namespace, types: Sequence[ResourceType], *extra_tables: TableSpec
) -> list[ResourceType]:
    """Create missing tables and return ``types``, configured to populate ``code`` where the table has that column."""
    namespace.create_missing([*(spec.table for spec in types), *extra_tables])
    return [
        spec.with_code() if "code" in namespace[spec.table.name].spec.columns else spec
        for spec in types
    ]


def audit_batches(
    entries: DataFrame, types: Sequence[ResourceType]
) -> dict[date, list[Batch]]:
    """Validate all batches in one aggregation. Returns one batch per type for each landing date, in date order."""
    failed_rules = []
    for spec in types:
        matches_type = col("resource_type") == spec.name
        for rule in spec.rules:
            # Only rules that tolerate some violations need to exclude skipped rows from the count.
            checked_count = count(
                rule.holds(col(spec.table.name)[rule.column])
                if rule.mostly < 1
                else "*"
            )
            failed_count = count_if(array_contains("reasons", rule.reason))
            failed_rules.append(
                when(
                    matches_type & ~rule.passes(checked_count, failed_count), str(rule)
                )
            )
    metrics_df = entries.groupBy("landing_date", "resource_type").agg(
        count("*"), count_if(size("reasons") > 0), array_compact(array(*failed_rules))
    )
    metrics_by_batch = {
        (day, resource_type): metrics
        for day, resource_type, *metrics in metrics_df.collect()
    }
    return {
        day: [
            Batch(
                day,
                spec.table.name,
                SKIPPED,
                *metrics_by_batch.get((day, spec.name), ()),
            )
            for spec in types
        ]
        for day in sorted({day for day, _ in metrics_by_batch})
    }


def list_landing_dates(entries: DataFrame) -> list[date]:
    return list(count_rows_per_day(entries, col("landing_date")))


def append_atomically(
    namespace: Namespace, dfs_by_table: Mapping[str, DataFrame], days: Collection[date]
) -> None:
    """Append to several tables in one transaction, skipping resources that are already loaded."""
    namespace.commit(_stage_appends(namespace, dfs_by_table, days))


def _stage_appends(
    namespace: Namespace, dfs_by_table: Mapping[str, DataFrame], days: Collection[date]
) -> list[list[Change]]:
    load_labels = list(map(day_label, days))

    def stage_table(name: str) -> list[Change]:
        table = namespace[name]
        return table.change(
            "append",
            table.stage(
                _exclude_stored_rows(namespace, name, dfs_by_table[name], load_labels),
                load_labels,
            ),
        )

    return run_concurrently(namespace.spark, stage_table, dfs_by_table)


def _load_by_day(
    namespace: Namespace,
    files: DataFrame,
    types: Sequence[ResourceType],
    assign_statuses: Callable[[list[Batch]], None],
) -> list[Batch]:
    """Audit all batches, call ``assign_statuses`` on each date's batches, then commit the dates in order."""
    types = prepare_tables(namespace, types)
    with materialized(validate_entries(files, types)) as entries:
        batches_by_day = audit_batches(entries, types)
        for day_batches in batches_by_day.values():
            assign_statuses(day_batches)
        batches = [
            batch for day_batches in batches_by_day.values() for batch in day_batches
        ]

        def stage_table(spec: ResourceType) -> tuple[str, dict[date, Segment]]:
            return spec.table.name, _stage_batches(
                namespace, spec.table.name, select_resource_rows(entries, spec), batches
            )

        staged = dict(run_concurrently(namespace.spark, stage_table, types))
        readable_df = entries.filter(~array_contains("reasons", UNREADABLE_REASON))
        for day, day_batches in batches_by_day.items():
            quarantine_changes = []
            if not any(batch.failed_rules for batch in day_batches):
                quarantine_changes = _stage_quarantine_update(
                    namespace,
                    readable_df.filter(col("landing_date") == day),
                    types,
                    [day],
                )
            _commit_day(namespace, day_batches, staged, quarantine_changes)
    return batches


def _stage_batches(
    namespace: Namespace, table_name: str, df: DataFrame, batches: Sequence[Batch]
) -> dict[date, Segment]:
    table = namespace[table_name]
    row_counts = {
        batch.landing_date: batch.batch_rows
        for batch in batches
        if batch.table_name == table.name
        and batch.batch_rows
        and batch.status in (COMMITTED, ROLLED_BACK)
    }
    date_col = col("landing_date")
    load_labels = list(map(day_label, row_counts))
    df = df.filter(date_col.isin(list(row_counts)))
    if table.segments_with(load_labels):
        df = _exclude_stored_rows(namespace, table_name, df, load_labels)
        row_counts = count_rows_per_day(df, date_col)
    return table.stage_by_day(df, date_col, row_counts)


def _commit_day(
    namespace: Namespace,
    batches: Sequence[Batch],
    staged: Mapping[str, Mapping[date, Segment]],
    quarantine_changes: list[Change],
) -> None:
    changes = [quarantine_changes]
    for batch in batches:
        table = namespace[batch.table_name]
        if batch.failed_rules:
            logger.warning(
                "%s of %s breaks %s",
                table.name,
                batch.landing_date,
                ", ".join(batch.failed_rules),
            )
        if segment := staged[table.name].get(batch.landing_date):
            changes.append(table.change("append", [segment]))
            if batch.status == ROLLED_BACK:
                changes.append(table.change_back(table.current_snapshot_id))
    namespace.commit(changes)
    for batch in batches:
        batch.table_rows = namespace[batch.table_name].row_count


def _exclude_stored_rows(
    namespace: Namespace, table_name: str, df: DataFrame, load_labels: Collection[str]
) -> DataFrame:
    """Drop already loaded rows by skipping, for each file and id, as many rows as the table contains.

    Only the commits for ``load_labels`` are read. Counting by id still works when a correction has reordered or edited
    a file's other entries. For duplicate ids, quarantined entries rank last, as they are known not to have been loaded.
    """
    table = namespace[table_name]
    existing_segments = table.segments_with(load_labels)
    if not existing_segments:
        return df
    if "file_source" not in table.spec.columns:
        return df.join(table.scan(existing_segments), table.spec.id_column, "left_anti")
    key_cols = ["file_source", table.spec.id_column]
    order_cols = ["entry_index"]
    if quarantine_segments := _quarantined_segments(namespace, load_labels):
        quarantined_df = (
            namespace[QUARANTINE.name]
            .scan(quarantine_segments)
            .selectExpr("file_path AS file_source", "entry_index", "1 AS _held")
        )
        df = lookup_join(df, quarantined_df.distinct(), ["file_source", "entry_index"])
        order_cols = ["_held", *order_cols]
    stored_counts = (
        table.scan(existing_segments)
        .groupBy(*key_cols)
        .agg(count("*").alias("_stored"))
    )
    ranked_df = df.withColumn(
        "_turn", row_number().over(Window.partitionBy(*key_cols).orderBy(*order_cols))
    )
    return lookup_join(ranked_df, stored_counts, key_cols).filter(
        col("_turn") > zeroifnull("_stored")
    )


def _quarantined_segments(
    namespace: Namespace, load_labels: Collection[str]
) -> list[Segment]:
    return (
        namespace[QUARANTINE.name].segments_with(load_labels)
        if QUARANTINE.name in namespace
        else []
    )


def _stage_quarantine_update(
    namespace: Namespace,
    entries: DataFrame,
    types: Sequence[ResourceType],
    days: Collection[date],
    *invalid_dfs: DataFrame,
) -> list[Change]:
    """Stage a change that removes the quarantine records revalidated by ``entries`` and adds ``invalid_dfs``.

    If a file has become unreadable, its resources cannot be revalidated, so they stay quarantined.
    """
    load_labels = set(map(day_label, days))
    existing_segments = _quarantined_segments(namespace, load_labels)
    if not existing_segments and not invalid_dfs:
        return []
    table = namespace[QUARANTINE.name]
    dfs = [df.select(*QUARANTINE.columns) for df in invalid_dfs]
    if existing_segments:
        type_names = when(
            ~array_contains("reasons", UNREADABLE_REASON),
            lit([spec.name for spec in types]),
        )
        revalidated = entries.select(
            "file_path",
            array_append(coalesce(type_names, array()), None).alias("types"),
        )
        revalidated = revalidated.distinct().select(
            "file_path", explode("types").alias("resource_type")
        )
        dfs.append(
            lookup_join(
                table.scan(existing_segments),
                revalidated,
                revalidated.columns,
                "left_anti",
            )
        )
        load_labels = get_candidate_loads(existing_segments, load_labels)
    return table.change(
        "overwrite" if existing_segments else "append",
        table.stage(union_all(dfs), load_labels),
        existing_segments,
    )
