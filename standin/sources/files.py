"""Lightweight metadata operations on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


def is_marker_file(name: str) -> bool:
    """Return whether the file is a Hadoop success marker or checksum file."""
    return name == "_SUCCESS" or name.endswith(".crc")


class Location:
    """A local or remote path, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and host, for use on any node."""
        return self._fs.makeQualified(self._path).toString()

    def names(self) -> frozenset[str]:
        """Return the directory's entry names, or an empty set if it does not exist."""
        if not self.exists():
            return frozenset()
        return frozenset(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def hidden_files(self) -> list[str]:
        """List the names of hidden files that Spark readers skip, excluding Hadoop marker files."""
        pattern = getattr(self._jvm, "org.apache.hadoop.fs.Path")(self._path, "[_.]*")
        names = (
            status.getPath().getName()
            for status in self._fs.globStatus(pattern) or ()
            if status.isFile()
        )
        return sorted(name for name in names if not is_marker_file(name))

    def read_json(self) -> dict[str, Any]:
        """Read a small JSON file, returning an empty dict if it is missing or partially written."""
        try:
            return json.loads(self.read_bytes()) if self.exists() else {}
        except json.JSONDecodeError:
            return {}

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, content: Mapping[str, Any]) -> None:
        self.write_bytes(json.dumps(content, indent=1).encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()


class TemporaryFolder(Location):
    """A uniquely named directory that the current run creates and can safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        super().__init__(spark, self.path)
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
