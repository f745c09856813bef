"""Namespaces of versioned tables that share a folder and a commit log, and their Spark catalog registration."""

import hashlib
from collections.abc import Iterable
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from wardlake.schemas import TableSpec
from wardlake.sources.commit_log import Change, CommitLog, DamagedTable, definition
from wardlake.sources.scratch import resolve_output_folder
from wardlake.sources.storage import Folder
from wardlake.sources.versioned import VersionedTable

RAW = "raw_landing"
PROTECTED = "privacy_preserved"
EMBEDDINGS = "embeddings"
STAYS = "stays"
DERIVED = "derived"

COMMITS = "_commits"


class Namespace:
    """The tables under ``<warehouse>/<name>``. Storage is the source of truth; the catalog only references it."""

    def __init__(self, spark: SparkSession, warehouse: str, name: str = RAW):
        self.spark, self.name = spark, name
        self.folder = Folder(spark, f"{warehouse}/{name}")
        self._log = CommitLog(spark, Folder(spark, f"{self.folder.uri}/{COMMITS}"))

    def __contains__(self, table_name: str) -> bool:
        return table_name in self._log.tables

    def __getitem__(self, table_name: str) -> VersionedTable:
        if table_name not in self:
            raise KeyError(f"there is no table {self.name}.{table_name}")
        if corruption := self._log.tables[table_name].damage:
            raise DamagedTable(
                f"{self.name}.{table_name} cannot be trusted: {corruption}"
            )
        return VersionedTable(
            self.spark, self._log, table_name, f"{self.folder.uri}/{table_name}"
        )

    def refresh(self) -> None:
        """Load commits made by other processes since the namespace was opened."""
        self._log.refresh()

    def table_names(self) -> list[str]:
        return list(self._log.tables)

    def current_snapshot_id(self, table_name: str) -> int | None:
        """Return the current snapshot ID, or None if the table is missing or has never been written."""
        return self[table_name].current_snapshot_id if table_name in self else None

    def create_missing(self, specs: Iterable[TableSpec]) -> list[str]:
        """Create any missing tables as empty tables and return their names."""
        missing_specs = [spec for spec in specs if spec.name not in self]
        self._log.commit(
            [
                definition(spec, {name: i for i, name in enumerate(spec.columns, 1)})
                for spec in missing_specs
            ]
        )
        return [spec.name for spec in missing_specs]

    def ensure(self, spec: TableSpec) -> VersionedTable:
        """Return the table, creating it empty if missing. An existing table keeps its schema and partitioning."""
        self.create_missing([spec])
        return self[spec.name]

    def adopt(self, spec: TableSpec, df: DataFrame) -> VersionedTable:
        """Sync a table from an external dataset and return the table.

        If ``spec`` has a ``file_source`` column, append only rows from new files. Otherwise, overwrite the table.
        """
        table = self.ensure(spec)
        if "file_source" in spec.columns:
            table.append(table.never_given(df))
        else:
            table.overwrite(df)
        return table

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a derived table with ``df`` and read it back. Earlier snapshots remain readable."""
        table = self.ensure(TableSpec(name, dict(df.dtypes)))
        table.overwrite(df)
        return table.read()

    def commit(self, changes: Iterable[list[Change]]) -> None:
        """Commit the results of ``VersionedTable.change`` in one atomic transaction."""
        self._log.commit(list(chain.from_iterable(changes)))

    def register(self, table_name: str) -> str:
        """Register the current snapshot as the view ``<namespace>.<table>`` and return that name.

        The view stays pinned to that snapshot, regardless of later commits, until the table is registered again.
        """
        table = self[table_name]
        folders = sorted({segment.folder for segment in table.segments()})
        if missing := [
            folder
            for folder in folders
            if not self.folder.exists(f"{table_name}/{folder}")
        ]:
            raise FileNotFoundError(
                f"{len(missing)} committed folders of {table_name} are missing, such as {missing[0]}"
            )
        return register_view(
            self.spark,
            self.name,
            table_name,
            table.view_query(),
            f"{self.folder.uri}/_catalog",
        )


def open_namespace(
    spark: SparkSession, warehouse: str | None = None, name: str = RAW
) -> Namespace:
    """Open a namespace in ``warehouse``, defaulting to a new warehouse under the shared folder."""
    return Namespace(spark, resolve_output_folder(spark, warehouse), name)


def register_view(
    spark: SparkSession, namespace: str, name: str, query: str, location: str
) -> str:
    """Create a view, or replace it if its query has changed, and return its qualified name.

    The catalog holds only views, and ``location`` is an empty folder, so dropping a namespace cannot delete data.
    """
    view_name = f"`{namespace}`.`{name}`"
    query_hash = hashlib.sha256(query.encode()).hexdigest()
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION {location!r}")
    # Creating a view lists all of its underlying files, so skip it when the view is up to date.
    if (
        not spark.catalog.tableExists(view_name)
        or spark.catalog.getTable(view_name).description != query_hash
    ):
        spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} COMMENT '{query_hash}' AS {query}"
        )
    return f"{namespace}.{name}"
