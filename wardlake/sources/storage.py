"""File utilities built on the Hadoop FileSystem API, so they work on any URI that Spark can read and write."""

import os
import uuid
from contextlib import suppress

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop file system. Endpoints and credentials come from the session's configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
        root = self._hadoop_path(str(location))
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri = self._files.makeQualified(root).toString()

    def _path(self, name: str):
        return self._hadoop_path(f"{self.uri}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._path(name))

    def matches(self) -> list[str]:
        """Expand this location as a glob and return the URIs of the matching paths."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._path("")) or ()
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name in the folder that matches a glob, or None."""
        statuses = self._files.globStatus(self._path(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def hidden_files(self, recursive: bool) -> list[str]:
        """List the URIs of files Spark skips because their name or a parent folder's starts with ``.`` or ``_``."""
        uris, glob_prefix = set(), ""
        while True:
            for status in (
                self._files.globStatus(self._path(f"{glob_prefix}[._]*")) or ()
            ):
                name = status.getPath().getName()
                if (name.startswith(".") or "=" not in name) and (
                    recursive or status.isFile()
                ):
                    file_iter = self._files.listFiles(status.getPath(), True)
                    while file_iter.hasNext():
                        uris.add(file_iter.next().getPath().toString())
            glob_prefix += "*/"
            if not recursive or not self._files.globStatus(
                self._path(f"{glob_prefix}*")
            ):
                return sorted(uris)

    def copy_in(self, uri: str, name: str) -> None:
        source = self._hadoop_path(uri)
        conf = self._files.getConf()
        self._file_util.copy(
            source.getFileSystem(conf),
            source,
            self._files,
            self._path(name),
            False,
            conf,
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._files.create(self._path(name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_name = f".{uuid.uuid4().hex}.draft"
        self.write_text(temp_name, text)
        is_published = self._give_name(temp_name, name)
        self._files.delete(self._path(temp_name), False)
        if not is_published:
            raise (FileExistsError if self.exists(name) else OSError)(
                f"could not create {self.uri}/{name}"
            )

    def _give_name(self, temp_name: str, target_name: str) -> bool:
        if self.uri.startswith("file:"):
            # A local rename would overwrite a concurrent writer's file, whereas a hard link fails if it exists.
            with suppress(OSError):
                os.link(
                    *(
                        self._path(name).toUri().getPath()
                        for name in (temp_name, target_name)
                    )
                )
                return True
        return not self.exists(target_name) and self._files.rename(
            self._path(temp_name), self._path(target_name)
        )


class ScratchFolder(Folder):
    """A folder with a unique random name. Only these support removal, so a run can delete only its own files."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        self._files.delete(self._path(""), True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path(""))
