"""Helpers for small marker files stored alongside the data, on any Hadoop-compatible file system."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def locate(self) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` for this directory."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified path, which is independent of the host and working directory."""
        file_system, path = self.locate()
        return file_system.makeQualified(path).toString()

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        file_system, path = self.locate()
        return file_system.getContentSummary(path).getLength()

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        file_system, path = self.locate()
        return file_system.isFile(path)

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory called ``name`` exists in this directory."""
        file_system, path = (self / name).locate()
        return file_system.exists(path)

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        file_system, glob_path = Folder(
            self.spark, f"{escaped_path}/{pattern}"
        ).locate()
        depth = pattern.count("/") + 1
        matched_paths = (
            status.getPath().toString()
            for status in file_system.globStatus(glob_path) or ()
        )
        return sorted("/".join(path.split("/")[-depth:]) for path in matched_paths)

    def write_text(self, name: str, text: str = "") -> None:
        """Write a small text file, creating parent directories as needed."""
        file_system, path = (self / name).locate()
        stream = file_system.create(path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        file_system, path = (self / name).locate()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
