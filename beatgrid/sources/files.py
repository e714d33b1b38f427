"""File utilities for any file system Spark is configured to use: local, HDFS or an object store."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def digest(*values: object) -> str:
    """Return a short, deterministic hash of the given values."""
    return hashlib.sha256(repr(values).encode()).hexdigest()[:24]


class Folder:
    """A folder accessed through the Hadoop FileSystem API, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path_of(self, name: str) -> str:
        """Return the path of an entry in this folder."""
        return f"{self.path}/{name}"

    def contains(self, name: str) -> bool:
        """Return whether an entry exists."""
        return self._fs.exists(self._entry(name))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of entries matching a glob, or an empty list if the folder does not exist."""
        return sorted(status.getPath().getName() for status in self._glob(pattern))

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each data file that matches a glob or is in a matching folder."""
        return {path: status.getLen() for path, status in self._data_files(pattern)}

    def fingerprint(self, pattern: str) -> str:
        """Return a hash that changes when a matching data file is added, removed or rewritten."""
        return digest(
            [
                (path, s.getLen(), s.getModificationTime())
                for path, s in self._data_files(pattern)
            ]
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._entry(f".{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.contains(name) or not self._fs.rename(temp_path, self._entry(name)):
            raise FileExistsError(self.path_of(name))

    def move(self, name: str, new_name: str) -> None:
        """Move an entry, creating parent folders as needed. The destination must not exist."""
        self._fs.mkdirs(self._entry(new_name).getParent())
        if self.contains(new_name) or not self._fs.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise OSError(
                f"cannot move {self.path_of(name)} to {self.path_of(new_name)}"
            )

    def reserve(self, prefix: str) -> ManagedFolder:
        """Return a uniquely named subfolder that the caller owns and can safely delete."""
        return ManagedFolder(self, prefix)

    def _entry(self, name: str):
        return self._hadoop_path(self.path_of(name))

    def _data_files(self, pattern: str) -> list[tuple]:
        statuses = {
            s.getPath().toString(): s
            for s in self._glob(pattern) + self._glob(f"{pattern}/[^_.]*")
            if s.isFile()
        }
        return sorted(statuses.items())

    def _glob(self, pattern: str) -> list:
        return list(self._fs.globStatus(self._entry(pattern)) or [])


class ManagedFolder(Folder):
    """A uniquely named folder owned by this process. Only managed folders are ever deleted."""

    def __init__(self, parent: Folder, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex[:16]}"
        super().__init__(parent.spark, parent.path_of(self.name))

    def discard(self) -> None:
        """Delete the folder and its contents."""
        self._fs.delete(self._hadoop_path(self.path), True)
