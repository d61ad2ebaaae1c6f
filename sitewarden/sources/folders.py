"""Folder operations using the Hadoop FileSystem API, for local, HDFS and object store paths."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path`` as Spark reports it: absolute and including the scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_partition_numbers(
    spark: SparkSession, path: str, column: str, marker_file: str | None = None
) -> list[int]:
    """Return the sorted N of each ``column=N`` partition under ``path``, optionally requiring a ``marker_file``."""
    fs, pattern = _resolve(spark, f"{path}/{column}=*/{marker_file or ''}")
    matched_paths = [status.getPath() for status in fs.globStatus(pattern) or []]
    partition_dirs = (
        [file_path.getParent() for file_path in matched_paths]
        if marker_file
        else matched_paths
    )
    return sorted(
        int(partition_dir.getName().removeprefix(f"{column}="))
        for partition_dir in partition_dirs
    )


def create(spark: SparkSession, path: str) -> None:
    """Create the folder ``path`` and any missing parents."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def create_temporary(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder under ``parent`` that is deleted when the application exits."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


class ManagedFolders:
    """Track the folders created by this instance so that cleanup deletes only those."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: list[str] = []

    def make(self, path: str) -> None:
        """Create a folder and track it for cleanup. Pre-existing folders are not tracked."""
        if not exists(self._spark, path):
            create(self._spark, path)
            self._made.append(path)

    def keep_only_latest(self, n: int) -> None:
        """Delete all tracked folders except the ``n`` most recently created."""
        while len(self._made) > n:
            fs, hadoop_path = _resolve(self._spark, self._made.pop(0))
            fs.delete(hadoop_path, True)
