"""Helpers for directories and small metadata files on any file system that Spark supports."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path on a Hadoop-compatible file system: local, HDFS or an object store."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def hadoop_path(self):
        """The path as a Hadoop ``Path`` object."""
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def file_system(self):
        """The Hadoop ``FileSystem`` for this path."""
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self.file_system.exists(self.hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self.file_system.listStatus(self.hadoop_path)
        )

    def make_folder(self) -> None:
        """Create the directory and any missing parents."""
        self.file_system.mkdirs(self.hadoop_path)

    def move_to(self, target: Location) -> None:
        """Move the file or directory to ``target``."""
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def write_text(self, text: str) -> None:
        """Create or overwrite a small text file."""
        stream = self.file_system.create(self.hadoop_path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small text file."""
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_json(self) -> dict:
        """Read a small JSON object. Return ``{}`` if the file is missing or truncated by an interrupted write."""
        try:
            return json.loads(self.read_text()) if self.exists() else {}
        except json.JSONDecodeError:
            return {}
