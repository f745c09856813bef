"""Publish protected releases with lineage metadata and verify the integrity of their files."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    convert_timezone,
    count,
    create_map,
    lit,
    localtimestamp,
    regexp_extract,
    sha2,
    sort_array,
    substring_index,
)

from wardlake.schemas import TableSpec
from wardlake.sources.files import read_data_files, percent_decode_path
from wardlake.sources.namespace import Namespace
from wardlake.sources.storage import ScratchFolder
from wardlake.sources.versioned import VersionedTable

LINEAGE = TableSpec(
    "lineage",
    {
        "release_id": "string",
        "folder": "string",
        "partition_value": "string",
        "released_at": "timestamp_ntz",
        "source_snapshot": "string",
        "schema_version": "int",
        "epsilon": "double",
        "class_budgets": "map<string,double>",
        "l_value": "int",
        "slicing_schema": "string",
        "row_count": "bigint",
        "file_hashes": "array<string>",
    },
)
_NULL_FOLDER, _VALUE_PREFIX = "no-value", "is-"
# Each file is loaded whole for hashing, so it must fit comfortably in a task's memory.
_ROWS_PER_FILE = 2_000_000


@dataclass(frozen=True)
class Provenance:
    """The input version and the privacy parameters of a release. ``class_budgets`` maps class to epsilon."""

    source_snapshot: str
    schema_version: int
    class_budgets: Mapping[str, float]
    l_value: int
    groups: Sequence[Sequence[str]]

    @classmethod
    def of(
        cls,
        source: VersionedTable,
        class_budgets: Mapping[str, float],
        l_value: int,
        groups: Sequence[Sequence[str]],
    ) -> "Provenance":
        return cls(
            f"{source.name}@{source.current_snapshot_id}",
            source.schema_version,
            class_budgets,
            l_value,
            groups,
        )

    def columns(self) -> dict[str, Column]:
        return {
            "released_at": convert_timezone(None, lit("UTC"), localtimestamp()),
            "source_snapshot": lit(self.source_snapshot),
            "schema_version": lit(self.schema_version),
            "epsilon": lit(sum(self.class_budgets.values())),
            "class_budgets": create_map(
                *map(lit, chain.from_iterable(self.class_budgets.items()))
            ),
            "l_value": lit(self.l_value),
            "slicing_schema": lit("|".join(",".join(group) for group in self.groups)),
        }


def release_path(namespace: Namespace, release_id: str) -> str:
    return f"{namespace.folder.uri}/releases/{release_id}"


def find_release_id(namespace: Namespace, request_hash: str) -> str | None:
    """Return the id of the release published for a request, or None if there is none."""
    segments = namespace.ensure(LINEAGE).segments_with([request_hash])
    return next(
        (
            load_id
            for segment in segments
            for load_id in segment.loads or ()
            if load_id != request_hash
        ),
        None,
    )


def publish_release(
    namespace: Namespace,
    df: DataFrame,
    provenance: Provenance,
    by: str | None = None,
    request_hash: str | None = None,
) -> str:
    """Write ``df`` as Parquet, partitioned on ``by``, and append one lineage event per partition folder.

    Events record the row count and each file's SHA-256, both computed from the written files. Returns the release id.
    """
    spark = namespace.spark
    release = ScratchFolder(spark, f"{namespace.folder.uri}/releases", "release-")
    partition_value = (col(by) if by else lit(None)).cast("string")
    # Spark's default partition folder names do not distinguish an empty string from null.
    df = df.withColumn(
        "folder",
        coalesce(concat(lit(_VALUE_PREFIX), partition_value), lit(_NULL_FOLDER)),
    )
    writer = (df.hint("rebalance", "folder") if by else df).write.option(
        "maxRecordsPerFile", _ROWS_PER_FILE
    )
    writer.partitionBy("folder").parquet(release.uri)

    written_df = spark.read.schema(df.schema).parquet(release.uri)
    events_df = (
        written_df.groupBy("folder", partition_value.alias("partition_value"))
        .agg(count("*").alias("row_count"))
        .join(_compute_file_hashes(namespace, release.name), "folder")
        .withColumns({"release_id": lit(release.name), **provenance.columns()})
    )
    namespace.ensure(LINEAGE).append(
        events_df, [release.name, request_hash] if request_hash else [release.name]
    )
    return release.name


def verify_release(namespace: Namespace, release_id: str) -> DataFrame:
    """Return a release's lineage events, marking each ``verified`` if its folder contains exactly the recorded files.

    A folder added after publication appears as an unverified row with null event fields.
    """
    lineage = namespace[LINEAGE.name]
    events_df = lineage.scan(lineage.segments_with([release_id])).filter(
        col("release_id") == release_id
    )
    # A file that fails the file system's checksum is skipped, so it shows up as a missing hash.
    actual_hashes_df = _compute_file_hashes(
        namespace, release_id, skip_corrupt=True
    ).withColumnRenamed("file_hashes", "found")
    is_verified = col("found").eqNullSafe(col("file_hashes"))
    return events_df.join(actual_hashes_df, "folder", "full").select(
        *LINEAGE.columns, is_verified.alias("verified")
    )


def list_releases(namespace: Namespace) -> DataFrame:
    """Return one row per release, with ``epsilon_spent`` as the running total of epsilon for its source table.

    Budgets add up across releases of the same individuals (sequential composition), so this bounds total privacy loss.
    """
    source_table = substring_index("source_snapshot", "@", 1)
    cumulative_window = Window.partitionBy(source_table).orderBy(
        "released_at", "release_id"
    )
    return (
        namespace.ensure(LINEAGE)
        .read()
        .groupBy("release_id", "released_at", "source_snapshot", "l_value", "epsilon")
        .agg(F.sum("row_count").alias("row_count"))
        .withColumn("epsilon_spent", F.sum("epsilon").over(cumulative_window))
    )


def read_release_files(
    namespace: Namespace, release_id: str, skip_corrupt: bool = False
) -> DataFrame:
    """Read the ``folder``, ``path`` and ``content`` of each file currently in a release."""
    files_df = read_data_files(
        namespace.spark, release_path(namespace, release_id), skip_corrupt
    )
    return files_df.withColumn(
        "folder", percent_decode_path(regexp_extract("path", "/folder=([^/]*)/", 1))
    )


def _compute_file_hashes(
    namespace: Namespace, release_id: str, skip_corrupt: bool = False
) -> DataFrame:
    hashes_df = read_release_files(namespace, release_id, skip_corrupt).select(
        "folder", sha2("content", 256).alias("hash")
    )
    return hashes_df.groupBy("folder").agg(
        sort_array(collect_list("hash")).alias("file_hashes")
    )
