"""File listing and marker file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or folder in a listing."""

    name: str
    size: int
    modified: int


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `Path` and `FileSystem` for `path`."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    hadoop_path, file_system = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file. The path must exist."""
    hadoop_path, file_system = resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isFile()


def list_folder(spark: SparkSession, path: str) -> list[FileEntry]:
    """List a folder, sorted by name. Return a single entry for a file and none for a missing path."""
    hadoop_path, file_system = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        FileEntry(
            status.getPath().getName(), status.getLen(), status.getModificationTime()
        )
        for status in file_system.listStatus(hadoop_path)
    )


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether the table at `path` has Spark's `_SUCCESS` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing content."""
    hadoop_path, file_system = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, returning None if it does not exist."""
    hadoop_path, file_system = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat `path` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder recursively. Use only on folders written by this process."""
    hadoop_path, file_system = resolve_hadoop_path(spark, path)
    file_system.cancelDeleteOnExit(hadoop_path)
    file_system.delete(hadoop_path, True)
