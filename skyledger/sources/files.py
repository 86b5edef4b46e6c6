"""Utilities for small files on any file system that Spark can access."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

from skyledger.session import scratch_folder


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters in a path."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder accessed through the Hadoop FileSystem API, which supports local disks, HDFS and object stores."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._jvm, self._made = spark._jvm, set()

    def __contains__(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, for libraries unaware of Hadoop's default file system."""
        return (
            self._files.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    def names(self, name: str) -> list[str]:
        """List the entries in a subfolder, or return an empty list if it does not exist."""
        return (
            [
                status.getPath().getName()
                for status in self._files.listStatus(self._child(name))
            ]
            if name in self
            else []
        )

    def has_rows(self, name: str) -> bool:
        """Check if a Spark-written Parquet folder has rows. An empty write leaves no subfolders and at most one file."""
        children = self._files.listStatus(self._child(name))
        return any(
            child.isDirectory()
            or child.getPath().getName().endswith(".parquet")
            and self._row_count(child) > 0
            for child in children
        )

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under a path."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def extent(self, name: str) -> tuple[int, int, int]:
        """Return a path's file count, total size in bytes and modification time."""
        summary = self._files.getContentSummary(self._child(name))
        modified_at = self._files.getFileStatus(self._child(name)).getModificationTime()
        return summary.getFileCount(), summary.getLength(), modified_at

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder, failing if the destination already exists."""
        self._files.mkdirs(self._child(new_name).getParent())
        if new_name in self or not self._files.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name}")

    def fresh(self, prefix: str = "") -> str:
        """Generate a unique name and register it so that :meth:`discard` can delete it later."""
        self._made.add(name := f"{prefix}{uuid.uuid4().hex}")
        return name

    def discard(self, name: str) -> None:
        """Recursively delete a path. Only names generated by :meth:`fresh` can be deleted."""
        self._made.remove(name)
        self._files.delete(self._child(name), True)

    def _row_count(self, status) -> int:
        parquet = self._jvm.org.apache.parquet.hadoop
        input_file = parquet.util.HadoopInputFile.fromStatus(
            status, self._files.getConf()
        )
        with closing(parquet.ParquetFileReader.open(input_file)) as reader:
            return reader.getRecordCount()

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary folder accessible to all executors, and delete it recursively on exit."""
    folder = Folder(spark, scratch_folder(spark))
    hadoop_path = folder._hadoop_path(folder.path)
    folder._files.mkdirs(hadoop_path)
    try:
        yield folder.path
    finally:
        folder._files.delete(hadoop_path, True)
