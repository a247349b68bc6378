"""Basic file operations on the file system Spark is configured to use."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Supports listing and adding entries, but never deletes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.isDirectory(self._path)

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def files_and_bytes(self, name: str) -> tuple[int, int]:
        """Return the file count and total size in bytes of the subdirectory ``name``."""
        summary = self._fs.getContentSummary(self._new_path(self._path, name))
        return summary.getFileCount(), summary.getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._new_path(self._path, temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. Raise ``FileExistsError`` if the target already exists."""
        target_path = self._new_path(self._path, new_name)
        if self._fs.exists(target_path) or not self._fs.rename(
            self._new_path(self._path, name), target_path
        ):
            raise FileExistsError(
                f"{target_path.toString()} was written by another run"
            )
