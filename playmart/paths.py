"""Paths on the file systems that the session is configured for: HDFS, object stores or local disk."""

from __future__ import annotations

import os
import secrets
from functools import cached_property

from pyspark.sql import SparkSession


class SharedPath:
    """A file or folder accessed through the Hadoop FileSystem API, with the same credentials as Spark's readers."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri)

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> SharedPath:
        return SharedPath(self.spark, self.uri.rstrip("/").rpartition("/")[0])

    @cached_property
    def _path(self):
        return self._hadoop("fs.Path")(self.uri)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute(self) -> SharedPath:
        """Return the fully qualified path, with a scheme and no relative components."""
        return SharedPath(self.spark, self._fs.makeQualified(self._path).toString())

    def depth(self) -> int:
        """Return the number of path components below the file system root."""
        return self._fs.makeQualified(self._path).depth()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isDirectory()

    def matches_anything(self) -> bool:
        """Return whether the path, treated as a glob pattern, matches any file or folder."""
        return bool(self._fs.globStatus(self._path))

    def matches(self) -> dict[str, bool]:
        """Expand the path as a glob pattern and map each match's base name to whether it is a folder."""
        statuses = self._fs.globStatus(self._path)
        entries = zip(self._paths_of(statuses), statuses) if statuses else []
        return {
            path.rpartition("/")[2]: status.isDirectory() for path, status in entries
        }

    def files_below(self) -> list[str]:
        """Recursively list the relative paths of all files in this folder, including hidden files."""
        base = self.absolute().uri.rstrip("/") + "/"
        if base.startswith("file:"):
            # Hadoop's recursive listing spawns a process for every local file to read its permissions.
            root = base.removeprefix("file:")
            return [
                os.path.join(folder, name)[len(root) :]
                for folder, _, names in os.walk(root)
                for name in names
            ]
        listing = self._hadoop("util.functional.RemoteIterators").toList(
            self._fs.listFiles(self._path, True)
        )
        statuses = self._hadoop("util.GenericsUtil").toArray(
            self._hadoop("fs.FileStatus")._java_lang_class, listing
        )
        return [path[len(base) :] for path in self._paths_of(statuses) if path]

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def modified_ms(self) -> int:
        return self._fs.getFileStatus(self._path).getModificationTime()

    def count_files(self) -> int:
        """Recursively count the files in this folder."""
        return self._fs.getContentSummary(self._path).getFileCount()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Write a new small file via a temporary file and a rename, so readers never see a partial write."""
        temp_path = SharedPath(self.spark, f"{self.uri}.{secrets.token_hex(8)}.tmp")
        temp_path.write_text(text)
        if not self._fs.rename(temp_path._path, self._path):
            raise OSError(f"could not write {self.uri}")

    def _paths_of(self, statuses) -> list[str]:
        """Return the paths of a Java FileStatus array, fetched in bulk to avoid one Py4J call per file."""
        paths = self._hadoop("fs.FileUtil").stat2Paths(statuses)
        return (
            getattr(self.spark._jvm, "scala.collection.mutable.ArraySeq")
            .make(paths)
            .mkString("\0")
            .split("\0")
        )

    def _hadoop(self, class_name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.{class_name}")


class WorkFolder(SharedPath):
    """A new, uniquely named folder. It is the only kind of path that the library ever deletes."""

    def __init__(self, parent: SharedPath, label: str):
        super().__init__(
            parent.spark, (parent / f"{label}-{secrets.token_hex(8)}").absolute().uri
        )
        self.make_folder()

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
