"""Versioned tables over plain Parquet: snapshots, time travel, rollback and schema evolution.

Spark writes each append to a new folder, ``<table>/_write=<id>/``. Readers see only data referenced by the commit
log, so failed, rejected or uncommitted writes have no effect.
"""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import date, datetime
from itertools import groupby

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from wardlake.frames import create_local_df, get_shuffle_partitions, union_all
from wardlake.operators.skew import lookup_join
from wardlake.schemas import Partitioning, TableSpec
from wardlake.sources.commit_log import Change, CommitLog, Segment, Snapshot, definition
from wardlake.sources.storage import ScratchFolder

_WHOLE_WRITE, _UNDATED = "all", "undated"
_FEWEST_BUCKETS, _BUCKET_ROWS = 8, 2**20
_SEGMENT_ID_EXPR = "concat('_write=', _write, '/', string(_batch))"


def count_rows_per_day(df: DataFrame, day: Column) -> dict[date | None, int]:
    """Return the row count for each day, ordered by date with nulls last."""
    return dict(
        sorted(df.groupBy(day).count().collect(), key=lambda row: row[0] or date.max)
    )


def day_label(day: date | None) -> str:
    """Return the commit log label for a day's load."""
    return str(day or _UNDATED)


def get_candidate_loads(
    segments: Collection[Segment], extra_loads: Collection[str] = ()
) -> set[str] | None:
    """Return the union of the segments' loads and ``extra_loads``, or None if any segment's loads are unknown."""
    if any(segment.loads is None for segment in segments):
        return None
    return {*extra_loads, *(load for segment in segments for load in segment.loads)}


class VersionedTable:
    """A table in a ``Namespace``. For transactions, ``stage`` writes the data and ``change`` prepares its commit."""

    def __init__(self, spark: SparkSession, log: CommitLog, name: str, uri: str):
        self.spark, self.name, self.uri = spark, name, uri
        self._log = log
        self._state = log.tables[name]

    @property
    def spec(self) -> TableSpec:
        return self._state.versions[-1].spec

    @property
    def schema_version(self) -> int:
        return len(self._state.versions)

    @property
    def current_snapshot_id(self) -> int | None:
        """The ID of the snapshot visible to readers. After a rollback, this is its target, not the latest commit."""
        return self._state.head

    @property
    def row_count(self) -> int:
        return self._state.row_count

    def history(self) -> list[Snapshot]:
        """Return all snapshots, oldest first, including those that were rolled back."""
        return list(self._state.snapshots.values())

    def snapshot_at(self, as_of: datetime) -> int:
        """Return the ID of the latest snapshot in the current ancestry committed at or before ``as_of`` (UTC)."""
        candidates = [
            snapshot
            for snapshot in self._state.ancestry(self._state.head)
            if snapshot.committed_at <= as_of
        ]
        if not candidates:
            raise ValueError(f"{self.name} had no snapshot at {as_of}")
        return candidates[-1].snapshot_id

    def segments(self, snapshot_id: int | None = None) -> list[Segment]:
        """Return the live segments of a snapshot (the current one by default)."""
        live_segments = {}
        for snapshot in self._state.ancestry(
            self._state.head if snapshot_id is None else snapshot_id
        ):
            for segment in snapshot.removed:
                del live_segments[segment.id]
            live_segments.update((segment.id, segment) for segment in snapshot.added)
        return list(live_segments.values())

    def segments_with(self, loads: Iterable[str]) -> list[Segment]:
        """Return the current segments, pruning those known to contain none of ``loads``."""
        target_loads = set(loads)
        return [
            segment
            for segment in self.segments()
            if segment.loads is None or target_loads.intersection(segment.loads)
        ]

    def read(self, snapshot_id: int | None = None) -> DataFrame:
        """Read a snapshot (the current one by default) using the latest schema."""
        return self.scan(self.segments(snapshot_id)).select(*self.spec.columns)

    def read_between(self, column: str, low: object, high: object) -> DataFrame:
        """Read the current rows with ``column`` between ``low`` and ``high`` inclusive, using partition pruning."""
        dfs = []
        for version, segments in self._by_version(self.segments()):
            df = self._scan_version(version, segments)
            for field in self._state.versions[version - 1].spec.partitioning:
                if (
                    field.column == self._stored_name(column, version)
                    and field.transform != "identity"
                ):
                    df = df.filter(
                        col(field.name).between(field.of(lit(low)), field.of(lit(high)))
                    )
            dfs.append(df)
        return (
            union_all(dfs)
            .filter(col(column).between(low, high))
            .select(*self.spec.columns)
        )

    def read_history(self) -> DataFrame:
        """Read all snapshots in a single scan.

        A row appears once per contiguous range of snapshot IDs in which it is visible, from ``first_snapshot`` to
        ``last_snapshot``. It has multiple ranges only if a rollback restored it.
        """
        ranges, range_starts, previous_id = [], {}, None
        for snapshot in self.history():
            added, removed = (
                {segment.id for segment in segments}
                for segments in (snapshot.added, snapshot.removed)
            )
            if snapshot.parent_id != previous_id:
                live_ids = {
                    segment.id for segment in self.segments(snapshot.snapshot_id)
                }
                added, removed = (
                    live_ids - range_starts.keys(),
                    range_starts.keys() - live_ids,
                )
            ranges += [
                (segment_id, range_starts.pop(segment_id), previous_id)
                for segment_id in removed
            ]
            range_starts |= dict.fromkeys(added, snapshot.snapshot_id)
            previous_id = snapshot.snapshot_id
        ranges += [
            (segment_id, first_id, previous_id)
            for segment_id, first_id in range_starts.items()
        ]
        ranges_df = create_local_df(
            self.spark,
            ranges,
            "_segment string, first_snapshot bigint, last_snapshot bigint",
        )
        df = self.scan(self._ever_added()).join(ranges_df, "_segment", "left")
        return df.select(*self.spec.columns, "first_snapshot", "last_snapshot")

    def never_given(self, df: DataFrame) -> DataFrame:
        """Return rows whose ``file_source`` is in no snapshot, so loading them cannot undo a delete or rollback."""
        if not self.history():
            return df
        return lookup_join(
            df,
            self.scan(self._ever_added()).select("file_source").distinct(),
            ["file_source"],
            "anti",
        )

    def scan(self, segments: Collection[Segment] | None = None) -> DataFrame:
        """Read rows with their storage metadata: the partition columns, ``_segment`` and ``_schema_version``."""
        groups = self._by_version(self.segments() if segments is None else segments)
        return union_all(
            self._scan_version(version, group) for version, group in groups
        )

    def view_query(self) -> str:
        """Build a SQL query that reads the current snapshot directly from its folders."""
        if not self.segments():
            null_exprs = ", ".join(
                f"CAST(NULL AS {dtype}) AS `{name}`"
                for name, dtype in self.spec.columns.items()
            )
            return f"SELECT {null_exprs} WHERE false"
        return " UNION ALL ".join(
            f"SELECT {', '.join(self._projection(version))} "
            f"FROM parquet.`{self.uri}/{{{','.join(_get_segment_folders(segments))}}}` WITH ('basePath' = {self.uri!r}) "
            f"WHERE {_build_segment_predicate(segments)}"
            for version, segments in self._by_version(self.segments())
        )

    def stage(
        self, df: DataFrame, loads: Collection[str] | None = None
    ) -> list[Segment]:
        """Write ``df`` without committing it. Passing its ``loads`` enables pruning in ``segments_with``."""
        folder, rows_written = self._write(df, lit(_WHOLE_WRITE))
        labels = None if loads is None else sorted(loads)
        return (
            [Segment(folder, _WHOLE_WRITE, rows_written, self.schema_version, labels)]
            if rows_written
            else []
        )

    def stage_by_day(
        self, df: DataFrame, day: Column, row_counts: Mapping[date | None, int]
    ) -> dict[date | None, Segment]:
        """Stage one segment per day in a single write. ``row_counts`` must equal ``count_rows_per_day(df, day)``."""
        if not row_counts:
            return {}
        folder, rows_written = self._write(
            df, coalesce(day.cast("string"), lit(_UNDATED))
        )
        if rows_written != sum(row_counts.values()):
            raise RuntimeError(
                f"the input of {self.name} changed: {rows_written} rows instead of {sum(row_counts.values())}"
            )
        return {
            load_day: Segment(
                folder,
                day_label(load_day),
                row_count,
                self.schema_version,
                [day_label(load_day)],
            )
            for load_day, row_count in row_counts.items()
        }

    def change(
        self, operation: str, added: Iterable[Segment], removed: Iterable[Segment] = ()
    ) -> list[Change]:
        """Build a snapshot change for ``Namespace.commit``, or an empty list if no segments are added or removed."""
        snapshot = {
            "kind": operation,
            "table": self.name,
            "added": list(added),
            "removed": list(removed),
        }
        return [snapshot] if snapshot["added"] or snapshot["removed"] else []

    def change_back(self, snapshot_id: int | None) -> list[Change]:
        """Build a rollback change for ``Namespace.commit``. ``None`` targets the table's initial empty state."""
        ancestor_ids = [
            snapshot.snapshot_id for snapshot in self._state.ancestry(self._state.head)
        ]
        if snapshot_id is not None and snapshot_id not in ancestor_ids:
            raise ValueError(
                f"snapshot {snapshot_id} is not an ancestor of the current snapshot of {self.name}"
            )
        return [{"kind": "rollback", "table": self.name, "target": snapshot_id}]

    def append(self, df: DataFrame, loads: Collection[str] | None = None) -> None:
        self._log.commit(self.change("append", self.stage(df, loads)))

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows in one commit. ``df`` may be derived from this table."""
        self._log.commit(self.change("overwrite", self.stage(df), self.segments()))

    def merge(
        self,
        updates_df: DataFrame,
        key_cols: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge updates in one commit, rewriting only the buckets containing their keys. ``updates_df`` is read twice.

        ``merge_fn`` takes the existing rows of those buckets and returns them with the updates applied. Rows are
        hash-bucketed by ``key_cols``. The bucket count doubles as the table grows, and only then is it fully rewritten.
        """
        num_buckets = max(
            _FEWEST_BUCKETS, 1 << (self.row_count // _BUCKET_ROWS).bit_length()
        )
        suffix = f"-of-{num_buckets}"
        bucket = concat(
            pmod(xxhash64(*key_cols), lit(num_buckets)).cast("string"), lit(suffix)
        )
        replaced = self.segments()
        if replaced and all(segment.batch.endswith(suffix) for segment in replaced):
            affected_buckets = {
                name for (name,) in updates_df.select(bucket).distinct().collect()
            }
            replaced = [
                segment for segment in replaced if segment.batch in affected_buckets
            ]
        merged_df = merge_fn(self.scan(replaced).select(*self.spec.columns)).withColumn(
            "_bucket", bucket
        )
        folder, rows_written = self._write(
            merged_df.hint("rebalance", "_bucket"), col("_bucket")
        )
        row_counts = []
        if rows_written:
            staged_df = self.spark.read.schema(
                self.spec.with_columns(_batch="string").ddl
            ).parquet(f"{self.uri}/{folder}")
            row_counts = staged_df.groupBy("_batch").count().collect()
        added = [
            Segment(folder, name, row_count, self.schema_version)
            for name, row_count in row_counts
        ]
        self._log.commit(self.change("merge", added, replaced))

    def delete_where(self, condition: Column) -> None:
        """Delete the rows where ``condition`` is true, in one commit.

        Only partially matching segments are rewritten. Fully matching segments are just removed from the snapshot.
        """
        match_counts = dict(
            self.scan().filter(condition).groupBy("_segment").count().collect()
        )
        affected_segments = [
            segment for segment in self.segments() if segment.id in match_counts
        ]
        rewritten_segments = []
        if partial_segments := [
            segment
            for segment in affected_segments
            if match_counts[segment.id] < segment.rows
        ]:
            rewritten_segments = self.stage(
                self.scan(partial_segments).filter(~condition.eqNullSafe(True)),
                get_candidate_loads(partial_segments),
            )
        self._log.commit(self.change("delete", rewritten_segments, affected_segments))

    def rollback(self, snapshot_id: int | None) -> None:
        """Roll back to an ancestor snapshot without rewriting data. Rolled-back snapshots remain readable."""
        self._log.commit(self.change_back(snapshot_id))

    def alter(
        self,
        add: Mapping[str, str] | None = None,
        rename: Mapping[str, str] | None = None,
        drop: Collection[str] = (),
        move_last: Sequence[str] = (),
        partitioning: Sequence[Partitioning] | None = None,
    ) -> None:
        """Evolve the schema or partitioning without rewriting existing files.

        Columns are dropped, renamed, added and moved, in that order. New partitioning applies only to later writes.
        """
        add, rename, current_version = add or {}, rename or {}, self._state.versions[-1]
        if unknown_cols := {*drop, *rename} - set(current_version.column_ids):
            raise ValueError(f"{self.name} has no columns {sorted(unknown_cols)}")
        next_id = 1 + max(
            max(version.column_ids.values()) for version in self._state.versions
        )
        retained_cols = [
            (name, dtype)
            for name, dtype in self.spec.columns.items()
            if name not in drop
        ]
        columns = [
            (rename.get(name, name), dtype, current_version.column_ids[name])
            for name, dtype in retained_cols
        ]
        columns += [
            (name, dtype, column_id)
            for column_id, (name, dtype) in enumerate(add.items(), next_id)
        ]
        columns.sort(
            key=lambda column: (
                move_last.index(column[0]) if column[0] in move_last else -1
            )
        )

        if partitioning is None:
            partitioning = [
                replace(field, column=rename.get(field.column, field.column))
                for field in self.spec.partitioning
            ]
        spec = TableSpec(
            self.name, {name: dtype for name, dtype, _ in columns}, tuple(partitioning)
        )
        if len(spec.columns) < len(columns):
            raise ValueError(f"two columns of {self.name} would have the same name")
        if unknown_cols := {
            *move_last,
            *(field.column for field in partitioning),
        } - set(spec.columns):
            raise ValueError(
                f"{self.name} would lack the columns {sorted(unknown_cols)}"
            )
        self._log.commit(
            [definition(spec, {name: column_id for name, _, column_id in columns})]
        )

    def _ever_added(self) -> list[Segment]:
        return [segment for snapshot in self.history() for segment in snapshot.added]

    def _by_version(
        self, segments: Collection[Segment]
    ) -> list[tuple[int, list[Segment]]]:
        sorted_segments = sorted(segments, key=lambda segment: segment.schema_version)
        groups = [
            (version, list(group))
            for version, group in groupby(
                sorted_segments, lambda segment: segment.schema_version
            )
        ]
        return groups or [(self.schema_version, [])]

    def _stored_name(self, column: str, version: int) -> str | None:
        """Return a current column's name in the given schema version, or None if it did not exist then."""
        column_id = self._state.versions[-1].column_ids[column]
        return next(
            (
                name
                for name, i in self._state.versions[version - 1].column_ids.items()
                if i == column_id
            ),
            None,
        )

    def _projection(self, version: int) -> list[str]:
        physical_names = {
            name: self._stored_name(name, version) for name in self.spec.columns
        }
        return [
            (
                f"`{physical_names[name]}` AS `{name}`"
                if physical_names[name]
                else f"CAST(NULL AS {dtype}) AS `{name}`"
            )
            for name, dtype in self.spec.columns.items()
        ]

    def _scan_version(self, version: int, segments: list[Segment]) -> DataFrame:
        spec = self._state.versions[version - 1].spec
        partition_types = {field.name: field.type for field in spec.partitioning}
        ddl = spec.with_columns(_write="string", _batch="string", **partition_types).ddl
        if segments:
            reader = self.spark.read.schema(ddl).option("basePath", self.uri)
            df = reader.parquet(
                *(f"{self.uri}/{folder}" for folder in _get_segment_folders(segments))
            ).filter(_build_segment_predicate(segments))
        else:
            df = create_local_df(self.spark, [], ddl)
        metadata_exprs = (
            *partition_types,
            f"{_SEGMENT_ID_EXPR} AS _segment",
            f"{version} AS _schema_version",
        )
        return df.selectExpr(*self._projection(version), *metadata_exprs)

    def _write(self, df: DataFrame, batch: Column) -> tuple[str, int]:
        """Write ``df`` to a new folder and return the folder name and row count.

        Unpartitioned tables get one subfolder per batch. In partitioned tables, batches share each partition's files,
        because a backfill would otherwise write one small file per day and partition.
        """
        partition_cols = {
            field.name: field.of(col(field.column)) for field in self.spec.partitioning
        }
        cast_exprs = (
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in self.spec.columns.items()
        )
        df = df.withColumns({"_batch": batch, **partition_cols}).selectExpr(
            *cast_exprs, "_batch", *partition_cols
        )
        if partition_cols:
            # Range partitioning gives a small partition one file, while the salt spreads a skewed one across tasks.
            salted_df = df.withColumn(
                "_deal", xxhash64(self.spec.id_column, spark_partition_id())
            )
            df = salted_df.repartitionByRange(
                get_shuffle_partitions(self.spark), *partition_cols, "_deal"
            ).drop("_deal")
        folder = ScratchFolder(self.spark, self.uri, "_write=w")
        observation = Observation()
        df.observe(observation, count("*").alias("rows")).write.partitionBy(
            *partition_cols or ["_batch"]
        ).parquet(folder.uri)
        if not observation.get["rows"]:
            folder.remove()
        return folder.name, observation.get["rows"]


def _get_segment_folders(segments: Iterable[Segment]) -> list[str]:
    return list(dict.fromkeys(segment.folder for segment in segments))


def _build_segment_predicate(segments: Collection[Segment]) -> str:
    """Build a SQL predicate that selects only these segments' rows from their folders."""
    if all(segment.batch == _WHOLE_WRITE for segment in segments):
        return "true"
    return (
        f"{_SEGMENT_ID_EXPR} IN ({', '.join(repr(segment.id) for segment in segments)})"
    )
