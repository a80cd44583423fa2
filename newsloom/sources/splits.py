"""Helpers for record ordering and parallelism across Spark's input splits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from newsloom.operators.joins import lookup_join
from newsloom.sources import filesystem
from newsloom.sources.scratch import checkpoint, materialize

# Tokenization is expensive enough to justify tasks much smaller than Spark's input splits.
_MIN_BYTES_PER_TASK = 256 * 1024
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_MAX_SPLIT_BYTES = 128 * 1024 * 1024

# A record's position: its file path, its split's start offset, and an increasing id in that split.
POSITION_COLUMNS = ("_file", "_split", "_row")


def with_file_position(scan_df: DataFrame) -> DataFrame:
    """Add ``POSITION_COLUMNS`` to a file scan."""
    split_columns = col("_metadata.file_path"), col("_metadata.file_block_start")
    return scan_df.withColumns(
        dict(zip(POSITION_COLUMNS, (*split_columns, monotonically_increasing_id())))
    )


def assign_ids_in_file_order(
    df: DataFrame, id_column: str, first_id: int = 1
) -> DataFrame:
    """Replace ``POSITION_COLUMNS`` with ``file_name`` and consecutive ids in ``id_column``."""
    split_keys = ["_file", "_split"]
    positioned_df = materialize(df)
    # This collects one row per input split, no more than Spark already holds to plan the scan.
    split_stats = (
        positioned_df.groupBy(*split_keys).agg(F.min("_row"), count("*")).collect()
    )
    id_offsets, next_id = [], first_id
    for file_path, split_start, first_row, n_rows in sorted(split_stats):
        id_offsets.append((file_path, split_start, next_id - first_row))
        next_id += n_rows
    schema = "_file string, _split bigint, _shift bigint"
    offsets_df = checkpoint(df.sparkSession.createDataFrame(id_offsets, schema))
    record_id = (col("_row") + col("_shift")).alias(id_column)
    columns = (
        record_id,
        col("_file").alias("file_name"),
        *df.drop(*POSITION_COLUMNS).columns,
    )
    return lookup_join(positioned_df, offsets_df, split_keys).select(*columns)


def repartition_small_input(df: DataFrame, path: str, key: str) -> DataFrame:
    """Repartition a small input that Spark cannot split evenly. Large inputs are never shuffled."""
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    file_sizes = filesystem.list_file_sizes_if_few(spark, path, parallelism)
    total_bytes = sum(file_sizes.values())
    if not 2 * _MIN_BYTES_PER_TASK <= total_bytes < parallelism * _MAX_SPLIT_BYTES:
        return df
    n_splits = sum(
        filesystem.count_row_groups(spark, f) if f.endswith(".parquet") else 1
        for f in file_sizes
    )
    if total_bytes >= parallelism * _MIN_SPLIT_BYTES and n_splits >= 4 * parallelism:
        return df
    return df.repartition(min(parallelism, total_bytes // _MIN_BYTES_PER_TASK), key)
