"""File utilities for jobs, on any Hadoop-compatible file system."""

import uuid
from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Fail fast if the output path already exists, before any output is computed."""
    if exists(spark, path):
        raise FileExistsError(f"The output path already exists: {path}")


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    return len(_glob(spark, pattern)) > 0


def names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the base names of the paths that match a glob pattern, in path order."""
    return [status.getPath().getName() for status in _glob(spark, pattern)]


def has_file_larger_than(spark: SparkSession, path: str, size: int) -> bool:
    """Check whether any file at ``path`` (a file, directory or glob) exceeds ``size`` bytes."""
    statuses = _glob(
        spark, path if is_file(spark, path) else f"{path}/[^_.]*"
    ) or _glob(spark, path)
    return any(status.getLen() > size for status in statuses)


def list_file_sizes_if_few(spark: SparkSession, path: str, few: int) -> dict[str, int]:
    """Return file sizes by path for a single file or a flat directory.

    The result is empty if there are ``few`` or more files, or any subdirectories.
    """
    statuses = _glob(spark, path if is_file(spark, path) else f"{path}/[^_.]*")
    if len(statuses) >= few or any(status.isDirectory() for status in statuses):
        return {}
    return {status.getPath().toString(): status.getLen() for status in statuses}


def count_row_groups(spark: SparkSession, path: str) -> int:
    """Count the row groups in a Parquet file, which limits how many tasks can read it."""
    fs, hadoop_path = resolve_path(spark, path)
    reader_class = spark.sparkContext._jvm.org.apache.parquet.hadoop.ParquetFileReader
    with closing(reader_class.open(fs.getConf(), hadoop_path)) as reader:
        return len(reader.getRowGroups())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = resolve_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(bytearray(text.encode()))
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"Another writer has created {path}")


def _glob(spark: SparkSession, pattern: str) -> Sequence[JavaObject]:
    fs, hadoop_path = resolve_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    return [] if statuses is None else statuses
