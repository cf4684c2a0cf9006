"""Folder and path utilities for any Hadoop file system that Spark is configured to use."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def create(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder under ``parent`` that is deleted when the application exits."""
    fs, hadoop_path = _resolve_hadoop_path(
        spark, path := f"{parent}/scratch-{uuid.uuid4().hex}"
    )
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def same(spark: SparkSession, path: str, other: str) -> bool:
    """Return whether two paths resolve to the same fully qualified path."""
    resolved = _resolve_hadoop_path(spark, path), _resolve_hadoop_path(spark, other)
    return (
        len({fs.makeQualified(hadoop_path).toString() for fs, hadoop_path in resolved})
        == 1
    )


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def iter_glob_reversed(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Iterate over the paths matching a glob pattern in reverse, fetching each lazily from the JVM."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or []
    return (
        statuses[index].getPath().toString() for index in reversed(range(len(statuses)))
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )
