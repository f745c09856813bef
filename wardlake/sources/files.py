"""Readers that load whole files as rows: landing zone bundles, image objects and module drafts."""

import codecs
import io
from collections.abc import Iterator
from datetime import date
from fnmatch import fnmatchcase
from posixpath import basename
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
)

from wardlake.frames import create_local_df, get_shuffle_partitions, union_all
from wardlake.functions.clinical import load_date
from wardlake.sources.scans import coalesce_small_files, list_input_files
from wardlake.sources.scratch import get_shared_folder
from wardlake.sources.storage import Folder, ScratchFolder

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_DATE_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"
_BATCH_BYTES = 8 * 2**20


def read_objects(
    spark: SparkSession,
    folder: str,
    pattern: str = "*",
    missing_ok: bool = False,
    recursive: bool = True,
) -> DataFrame:
    """Read ``path`` and ``content`` for each matching file under ``folder``, including empty and hidden files."""
    options = {"recursiveFileLookup": recursive, "pathGlobFilter": pattern}
    hidden_dfs = _read_hidden_files(spark, folder, pattern, recursive)
    return union_all(
        [
            *_list_nonempty_and_empty_files(spark, folder, missing_ok, **options),
            *hidden_dfs,
        ]
    )


def read_data_files(
    spark: SparkSession, folder: str, skip_corrupt: bool = False
) -> DataFrame:
    """Read the files of a Spark-written dataset like ``read_objects``, skipping marker and checksum files."""
    options = {"recursiveFileLookup": True, "ignoreCorruptFiles": skip_corrupt}
    return union_all(
        _list_nonempty_and_empty_files(spark, folder, missing_ok=True, **options)
    )


def read_landing(
    spark: SparkSession, root: str, day: date | None = None, multiline: bool = True
) -> DataFrame:
    """Read ``<root>/landing/<day>/*.json`` (all days by default) as ``file_path, landing_date, content``.

    Each file is one document. With ``multiline=False``, each non-blank line is a document instead, and large files
    are split across tasks.
    """
    folder = f"{root}/landing/{day or _DATE_GLOB}"
    if multiline:
        return _to_landing_schema(
            read_objects(
                spark, folder, "*.json", missing_ok=day is None, recursive=False
            )
        )
    visible_df = _read_lines(spark.read.option("pathGlobFilter", "*.json"), folder)
    lines_df = _to_landing_schema(
        union_all(
            [
                visible_df,
                *_read_hidden_files(spark, folder, "*.json", False, by_line=True),
            ]
        )
    )
    return lines_df.filter(col("content").rlike(r"\S"))


def stream_landing(
    spark: SparkSession, root: str, files_per_batch: int = 100_000
) -> DataFrame:
    """Stream new files with the ``read_landing`` schema. Spark skips some; see ``read_stream_skipped_files``."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    # By default Spark ignores files over a week older than the newest, which could drop late-arriving copies.
    reader = reader.options(
        pathGlobFilter="*.json", maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    files_df = reader.load(f"{root}/landing/{_DATE_GLOB}").select(
        _source_file_path(), "content"
    )
    return _to_landing_schema(files_df).coalesce(get_shuffle_partitions(spark))


def read_stream_skipped_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the landing files that streaming skips: empty files and those whose names start with ``.`` or ``_``."""
    folder = f"{root}/landing/{_DATE_GLOB}"
    _, empty_files_df = _list_nonempty_and_empty_files(
        spark, folder, missing_ok=True, pathGlobFilter="*.json"
    )
    return _to_landing_schema(
        union_all([empty_files_df, *_read_hidden_files(spark, folder, "*.json", False)])
    )


def read_module_drafts(spark: SparkSession, folder: str) -> DataFrame:
    """Read module documents as first drafts, keyed by path, in the schema that module validation expects."""
    return read_objects(spark, folder, "*.json").select(
        col("path").alias("file_id"),
        lit(0).alias("attempt"),
        col("content").cast("string").alias("module_json"),
    )


def percent_decode_path(path: Column) -> Column:
    """Decode percent escapes in a path, preserving literal plus signs."""
    return url_decode(replace(path, lit("+"), lit("%2B")))


def _list_nonempty_and_empty_files(
    spark: SparkSession, folder: str, missing_ok: bool, **options: object
) -> tuple[DataFrame, DataFrame]:
    """Return the non-empty and empty files as separate DataFrames.

    Spark lists empty files but omits them from scans, so an anti join finds them without reading any content.
    """
    folders = Folder(spark, folder).matches() if missing_ok else [folder]
    scan_df = (
        spark.read.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**options)
        .load(folders)
    )
    listed_df, num_files = list_input_files(scan_df)
    nonempty_df = coalesce_small_files(
        scan_df.select(_source_file_path(), "content"), num_files
    )
    listed_df = listed_df.select(
        _normalize_uri(col("uri")).alias("path"), lit(b"").alias("content")
    )
    return nonempty_df, listed_df.join(nonempty_df.select("path"), "path", "left_anti")


def _read_hidden_files(
    spark: SparkSession,
    folder: str,
    pattern: str,
    recursive: bool,
    by_line: bool = False,
) -> Iterator[DataFrame]:
    """Yield a ``path, content`` DataFrame of hidden files, if any. Executors read them with Arrow when possible."""
    hidden = [
        uri
        for uri in Folder(spark, folder).hidden_files(recursive)
        if fnmatchcase(basename(uri), pattern)
    ]
    if not hidden:
        return
    if not _arrow_reaches(hidden[0]):
        yield _read_via_temp_copies(spark, hidden, by_line)
        return

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            for content in _iter_file_contents(uri, by_line):
                rows.append({"path": uri, "content": content})
                buffered_bytes += len(uri) + len(content)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    paths_df = create_local_df(spark, zip(hidden), "path string").repartition(
        min(len(hidden), get_shuffle_partitions(spark))
    )
    yield paths_df.mapInArrow(read_partition, "path string, content binary")


def _resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve an unescaped Hadoop URI to an Arrow file system and path. Arrow expects percent-encoded URIs."""
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))


def _arrow_reaches(uri: str) -> bool:
    try:
        filesystem, path = _resolve_arrow_path(uri)
        return filesystem.get_file_info(path).is_file
    except (pa.ArrowException, OSError, ValueError, ImportError):
        return False


def _iter_file_contents(uri: str, by_line: bool) -> Iterator[bytes]:
    """Yield a whole file, or its lines as Spark's text reader splits them. Latin-1 round-trips every byte."""
    filesystem, path = _resolve_arrow_path(uri)
    with filesystem.open_input_stream(path, compression=None) as stream:
        if not by_line:
            yield stream.read()
            return
        for line_number, line in enumerate(io.TextIOWrapper(stream, "latin-1")):
            yield line.removesuffix("\n").encode("latin-1").removeprefix(
                b"" if line_number else codecs.BOM_UTF8
            )


def _read_via_temp_copies(
    spark: SparkSession, hidden: list[str], by_line: bool
) -> DataFrame:
    """Copy hidden files sequentially to visible names and read the copies, for stores only Hadoop can access."""
    temp_folder = ScratchFolder(spark, get_shared_folder(spark), "scratch-")
    read_fn = _read_lines if by_line else _read_whole_files
    for index, uri in enumerate(hidden):
        temp_folder.copy_in(uri, str(index))
    temp_folder.remove_at_exit()
    contents_df = read_fn(spark.read, temp_folder.uri).selectExpr(
        "int(substring_index(path, '/', -1)) AS number", "content"
    )
    files_df = create_local_df(
        spark, enumerate(hidden), "number int, path string"
    ).join(contents_df, "number", "left")
    return files_df.select("path", coalesce("content", lit(b"")).alias("content"))


def _read_whole_files(reader: DataFrameReader, folder: str) -> DataFrame:
    return (
        reader.format("binaryFile").load(folder).select(_source_file_path(), "content")
    )


def _read_lines(reader: DataFrameReader, folder: str) -> DataFrame:
    return reader.text(folder).select(
        _source_file_path(), col("value").cast("binary").alias("content")
    )


def _source_file_path() -> Column:
    return _normalize_uri(col("_metadata.file_path")).alias("path")


def _normalize_uri(uri: Column) -> Column:
    """Normalize a file's URI by decoding percent escapes and removing an empty authority."""
    return regexp_replace(percent_decode_path(uri), "^([^:/]+):///", "$1:/")


def _to_landing_schema(files_df: DataFrame) -> DataFrame:
    file_path = substring_index("path", "/", -3)
    return files_df.select(
        file_path.alias("file_path"),
        load_date(file_path).alias("landing_date"),
        col("content").cast("string"),
    )
