"""Run a NumPy function on shards sized to limit the work per shard."""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col


def compute_shard_count(
    spark: SparkSession, total_work: float, work_per_shard: int
) -> int:
    """Return a shard count that targets ``work_per_shard``, with at least one shard per core."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_work / work_per_shard)
    )


def apply_to_shards(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str, n_shards: int
) -> DataFrame:
    """Apply ``func`` to each group of rows by ``shard``, an id less than ``n_shards``.

    Shards are assigned to partitions round-robin. They are CPU-bound rather than large, so the
    explicit repartition prevents adaptive query execution from coalescing small partitions.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = min(
        n_shards, max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    )
    partitioned = df.withColumn("shard", col("shard").cast("int")).repartitionById(
        n_partitions, "shard"
    )
    return partitioned.groupBy("shard").applyInArrow(func, schema)
