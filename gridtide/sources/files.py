"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession

_EMPTY_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([{}\[\]*?\\])", r"\\\1", path)


def parse_partition_values(path: str) -> dict[str, str]:
    """Parse the Hive-style ``name=value`` partition values from a path."""
    pairs = (segment.split("=", 1) for segment in path.split("/") if "=" in segment)
    return {
        name: "" if value == _EMPTY_PARTITION_VALUE else unquote(value)
        for name, value in pairs
    }


class Folder:
    """A Hadoop file system folder that may not exist yet. Names and patterns are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        root = self._path_class(str(path))
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(root).toString()

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def holds(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._files.exists(self._at(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match the pattern."""
        matches = (
            self._files.globStatus(
                self._path_class(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )
        return sorted(
            match.getPath().toString()[len(self.path) + 1 :] for match in matches
        )

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(temp_path, self._at(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another job")
