"""Marker file and directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from typing import Any, ClassVar

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, directory: str) -> Iterator[str]:
    """Lazily yield the entry names in a directory, or nothing if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, directory)
    if fs.exists(hadoop_path):
        statuses = fs.listStatusIterator(hadoop_path)
        while statuses.hasNext():
            yield statuses.next().getPath().getName()


def read_marker(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a JSON marker file, or return None if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Write a marker file atomically, so readers see either the old or the new content."""
    fs, temp_path = _resolve_path(spark, f"{path}.{uuid.uuid4().hex}")
    stream = fs.create(temp_path)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    context.rename(temp_path, hadoop.Path(path), options)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_hidden_files(spark: SparkSession, directory: str) -> Iterator[str]:
    """Recursively yield files Spark skips because a file or directory name starts with . or _."""
    fs, hadoop_path = _resolve_path(spark, directory)
    path_cls = spark._jvm.org.apache.hadoop.fs.Path
    glob_prefix = hadoop_path.toString()
    while len(fs.globStatus(path_cls(f"{glob_prefix}/*")) or ()):
        for match in fs.globStatus(path_cls(f"{glob_prefix}/[._]*")) or ():
            files = fs.listFiles(match.getPath(), True)
            while files.hasNext():
                yield files.next().getPath().toString()
        glob_prefix = f"{glob_prefix}/[^._]*"


class ManagedDirectory:
    """A directory created by the current run. This library never deletes any other directory.

    Its path is either newly generated and unique, or was claimed before it existed.
    ``is_spent`` indicates that the job that created it no longer needs it.
    """

    _claimed: ClassVar[dict[tuple[str, str], ManagedDirectory]] = {}

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.spark = spark
        self.path = f"{parent}/{label}-{uuid.uuid4().hex}"
        self.is_spent = False

    @classmethod
    def claim(cls, spark: SparkSession, path: str) -> ManagedDirectory | None:
        """Register a directory this run will create. Return None if it exists and is not ours."""
        if (spark.sparkContext.applicationId, path) not in cls._claimed and exists(
            spark, path
        ):
            return None
        return cls._record(spark, path)

    @classmethod
    def claimed_below(cls, spark: SparkSession, parent: str) -> list[ManagedDirectory]:
        """Return this run's claimed, undeleted directories at any depth under ``parent``."""
        app_id = spark.sparkContext.applicationId
        prefix = f"{parent.rstrip('/')}/"
        claims = cls._claimed.copy().items()
        return [
            directory
            for (owner, path), directory in claims
            if owner == app_id and path.startswith(prefix)
        ]

    def claim_child(self, name: str) -> ManagedDirectory:
        """Register a subdirectory that this run has just written."""
        return self._record(self.spark, f"{self.path}/{name}")

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, hadoop_path = _resolve_path(self.spark, self.path)
        fs.delete(hadoop_path, True)
        self._claimed.pop((self.spark.sparkContext.applicationId, self.path), None)

    @classmethod
    def _record(cls, spark: SparkSession, path: str) -> ManagedDirectory:
        directory = cls(spark, path, "")
        directory.path = path
        cls._claimed[spark.sparkContext.applicationId, path] = directory
        return directory


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
