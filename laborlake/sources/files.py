"""File utilities for any file system Spark is configured to use: HDFS, object storage or local disk."""

from __future__ import annotations

import contextlib
import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from laborlake.session import get_shuffle_partitions

_HADOOP_PATH = "org.apache.hadoop.fs.Path"


class DiskUsage(NamedTuple):
    """File count and total size under a path."""

    files: int
    size_bytes: int


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, _HADOOP_PATH)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, which is independent of the working directory."""
    fs, path = _resolve_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at a location."""
    fs, path = _resolve_path(spark, location)
    return not fs.isFile(path.getParent()) and fs.exists(path)


def find_last_matching_name(
    spark: SparkSession, folder: str, pattern: str
) -> str | None:
    """Return the lexicographically last name in a folder that matches a glob pattern, or None."""
    if not exists(spark, folder):
        return None
    fs, path = _resolve_path(spark, f"{folder}/{pattern}")
    matches = fs.globStatus(path)
    return matches[-1].getPath().getName() if matches else None


def get_disk_usage(spark: SparkSession, location: str) -> DiskUsage:
    """Return the number and total size of the files at or under a path."""
    fs, path = _resolve_path(spark, location)
    summary = fs.getContentSummary(path)
    return DiskUsage(summary.getFileCount(), summary.getLength())


def modified_at(spark: SparkSession, location: str) -> int:
    """Return a path's modification time in epoch milliseconds. Object stores don't track this for folders."""
    fs, path = _resolve_path(spark, location)
    return fs.getFileStatus(path).getModificationTime()


def list_files(spark: SparkSession, *locations: str) -> DataFrame:
    """List the ``path``, ``size_bytes`` and ``modified_at`` of each file Spark would read under the given paths."""
    files_df = spark.read.load(list(locations), "binaryFile", recursiveFileLookup=True)
    # Coalesce because Spark sizes partitions for the file contents, which are not read here.
    metadata_df = files_df.select("path", "length", "modificationTime").coalesce(
        get_shuffle_partitions(spark)
    )
    return metadata_df.toDF("path", "size_bytes", "modified_at")


def without_wildcards(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = _resolve_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, creating parent folders as needed. The target must not exist."""
    fs, source_path = _resolve_path(spark, source)
    _, target_path = _resolve_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def write_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file atomically. An existing file is never overwritten."""
    temp_location = f"{location}.{uuid.uuid4().hex}.draft"
    fs, path = _resolve_path(spark, temp_location)
    stream = fs.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_location, location)


@contextlib.contextmanager
def passing_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a uniquely named temporary folder, and delete it on exit."""
    folder = make_session_folder(spark, parent, prefix)
    try:
        yield folder
    finally:
        fs, path = _resolve_path(spark, folder)
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)


def make_session_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    folder = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, path = _resolve_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder
