"""Utilities for any file system that Spark can read. This is the only module that calls Hadoop directly."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder, given as a path or URI."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def pattern(self) -> str:
        """The path with glob metacharacters escaped, since Spark readers treat every path as a glob."""
        return re.sub(r"([*?\[\]{}\\])", r"\\\1", self.path)

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def size(self) -> int:
        return self._file_system.getFileStatus(self._hadoop_path).getLen()

    def modified_at(self) -> int:
        return self._file_system.getFileStatus(self._hadoop_path).getModificationTime()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under this folder that match ``pattern``."""
        matches = self._file_system.globStatus(
            (Location(self.spark, self.pattern) / pattern)._hadoop_path
        )
        return sorted(match.getPath().toString() for match in matches or ())

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file. Fails if the file already exists."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target_path: str) -> None:
        if not self._file_system.rename(
            self._hadoop_path, Location(self.spark, target_path)._hadoop_path
        ):
            raise OSError(f"cannot rename {self.path} to {target_path}")

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)


def is_input_within_size(df: DataFrame, max_bytes: int) -> bool:
    """Return whether the DataFrame's input files total at most ``max_bytes``. False if it has no input files."""
    input_files = df.inputFiles()
    total_bytes = 0
    for uri in input_files:
        total_bytes += Location(df.sparkSession, unquote(uri)).size()
        if total_bytes > max_bytes:
            return False
    return bool(input_files)
