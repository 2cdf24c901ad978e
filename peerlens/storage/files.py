"""Helpers for folders and small metadata files on any Hadoop-compatible file system."""

import json
import re
import uuid
from copy import copy
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters in a path so that Spark's readers do not expand them."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def unique_name(prefix: str) -> str:
    """Generate a unique name that sorts by creation time."""
    return f"{prefix}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class SharedPath:
    """A file or folder accessed through the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path_class(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._path = self._fs.makeQualified(self._path_class(path))

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "SharedPath":
        return self._at(self._path_class(self._path, name))

    def parent(self) -> "SharedPath":
        return self._at(self._path.getParent())

    def name(self) -> str:
        return self._path.getName()

    def uri(self) -> str:
        """Return the absolute, percent-encoded URI."""
        return self._path.toUri().toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: "SharedPath") -> None:
        """Rename this file or folder, raising if the target already exists."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"Cannot move {self.uri()} to {target.uri()}")

    def read_json(self) -> Any:
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        stream = self._fs.create(self._path, False)
        try:
            stream.write(json.dumps(value, indent=1).encode())
        finally:
            stream.close()

    def _at(self, path: Any) -> "SharedPath":
        clone = copy(self)
        clone._path = path
        return clone


class TemporaryFolder(SharedPath):
    """A uniquely named temporary folder, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/peerlens-scratch-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


def write_json_atomically(spark: SparkSession, path: str, value: Any) -> None:
    """Write a new JSON file to a temporary path and rename it, so readers never see a partial write."""
    temp_file = SharedPath(spark, f"{path}.{uuid.uuid4().hex}.draft")
    temp_file.write_json(value)
    temp_file.move_to(SharedPath(spark, path))
