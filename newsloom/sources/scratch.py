"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A table read by several steps is written there once. Unlike a cache, it survives executor loss and
truncates the lineage of iterative jobs.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from newsloom.sources import filesystem

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_scoped_scratch_dirs: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def create_scratch_dir(spark: SparkSession, purpose: str = "table") -> str:
    """Return a unique scratch directory path that all executors can access."""
    scratch_dir = (
        f"{_get_scratch_root(spark).rstrip('/')}/newsloom-{purpose}-{uuid.uuid4().hex}"
    )
    tracked_dirs = _scoped_scratch_dirs.get()
    if tracked_dirs is not None:
        tracked_dirs.append(scratch_dir)
    return scratch_dir


def materialize(
    df: DataFrame, partition_by: str | None = None, rows_per_file: int | None = None
) -> DataFrame:
    """Write a large DataFrame to Parquet and read it back, so later steps scan only what they need.

    The ``partition_by`` column comes last, and filters on it benefit from partition pruning.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark)
    writer = (
        df.write.option("maxRecordsPerFile", rows_per_file)
        if rows_per_file
        else df.write
    )
    writer.parquet(scratch_dir, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(scratch_dir)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a small DataFrame, with less startup overhead than :func:`materialize`.

    The result inherits the optimizer's size estimate. In a loop with joins that estimate would grow
    until planning stalls, so each iteration must use :func:`materialize` for its output.
    """
    spark = df.sparkSession
    root = _get_scratch_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories created within this context."""
    tracked_dirs: list[str] = []
    token = _scoped_scratch_dirs.set(tracked_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for scratch_dir in tracked_dirs:
            fs, hadoop_path = filesystem.resolve_path(spark, scratch_dir)
            fs.delete(hadoop_path, True)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="newsloom-"))
    return sc.getCheckpointDir()
