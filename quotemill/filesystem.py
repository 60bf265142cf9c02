"""Path and marker file utilities for any file system in the session's Hadoop configuration."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import permutations
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class DiskUsage(NamedTuple):
    """File count and total size of a file or directory."""

    n_files: int
    n_bytes: int


class FileInfo(NamedTuple):
    """A file's full path, size in bytes and modification time in epoch milliseconds."""

    path: str
    length: int
    changed: int


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat a path like ``in[1]`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def disk_usage(spark: SparkSession, path: str) -> DiskUsage:
    """Return the number and total size of the files at or under ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return DiskUsage(summary.getFileCount(), summary.getLength())


def has_matching_entry(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Check whether the name of any direct child of ``folder`` matches a glob pattern."""
    return len(_list_matching_entries(spark, folder, pattern)) > 0


def list_matching_files(
    spark: SparkSession, folder: str, pattern: str
) -> list[FileInfo]:
    """List the files directly in ``folder`` whose names match a glob pattern."""
    return [
        FileInfo(
            entry.getPath().toString(), entry.getLen(), entry.getModificationTime()
        )
        for entry in _list_matching_entries(spark, folder, pattern)
        if entry.isFile()
    ]


def _list_matching_entries(spark: SparkSession, folder: str, pattern: str):
    fs, hadoop_path = _resolve_path(spark, folder)
    return fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )


def count_row_groups(spark: SparkSession, file_uri: str) -> int:
    """Return the number of row groups in a Parquet file, which caps its read parallelism."""
    jvm = spark._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file_uri))
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(
        spark._jsc.hadoopConfiguration(), hadoop_path
    )
    try:
        return reader.getRowGroups().size()
    finally:
        reader.close()


def require_disjoint_paths(spark: SparkSession, *folders: str) -> None:
    """Raise if any paths are equal or nested, since overwriting one would delete the other."""
    qualified_paths = [qualified(spark, folder).rstrip("/") + "/" for folder in folders]
    for outer, inner in permutations(qualified_paths, 2):
        if inner.startswith(outer):
            raise ValueError(f"folders must not overlap: {outer} and {inner}")


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory under ``parent`` that is deleted on JVM exit."""
    path = f"{parent.rstrip('/')}/quotemill-{uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new, uniquely named directory under ``parent`` and delete it when the block exits."""
    path = make_temporary_folder(spark, parent)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_path(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create a marker file by renaming a temp file, so readers never see a partial write."""
    fs, hadoop_path = _resolve_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another job")


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a marker file, or ``None`` if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
