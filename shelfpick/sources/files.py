"""File utilities for any Hadoop-compatible file system (HDFS, object store or local)."""

import json
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession


class MissingInputError(FileNotFoundError):
    """Raised when a required job input does not exist."""


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, which resolves the same way in any process."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_files(spark: SparkSession, folder: str, suffix: str) -> Iterator[Any]:
    """Recursively yield the ``FileStatus`` of each file under ``folder`` ending in ``suffix``."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    pending_dirs = [hadoop_path] if fs.exists(hadoop_path) else []
    while pending_dirs:
        for status in fs.listStatus(pending_dirs.pop()):
            if status.isDirectory():
                pending_dirs.append(status.getPath())
            elif status.getPath().getName().endswith(suffix):
                yield status


def contains_file(spark: SparkSession, folder: str, suffix: str) -> bool:
    return next(list_files(spark, folder, suffix), None) is not None


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Return the partition values from the ``<column>=<value>`` subdirectories of ``folder``."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return [
        name.removeprefix(f"{column}=")
        for name in names
        if name.startswith(f"{column}=")
    ]


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, source)
    if not fs.rename(hadoop_path, get_fs_and_path(spark, target)[1]):
        raise OSError(f"Could not rename {source} to {target}")


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file, overwriting any existing file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def create_json_atomically(spark: SparkSession, path: str, content: Any) -> None:
    """Create a JSON file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    write_json(spark, temp_path, content)
    rename(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
