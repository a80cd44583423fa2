"""Rank and index rows without sorting a whole table in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from newsloom.settings import MAX_SINGLE_TASK_ROWS
from newsloom.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the ``row_number`` limit in every task before the shuffle, so even a heavily
    skewed group receives at most ``k`` rows from each task.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)


def add_row_index(df: DataFrame, order_by: SortOrder, index_col: str) -> DataFrame:
    """Add ``index_col``, a consecutive 0-based row index ordered by ``order_by``.

    Rows are indexed within sorted range partitions, then offset by the row count of the preceding
    partitions. Only one summary row per partition is collected to the driver.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    offsets, n_preceding = {}, 0
    for partition_id, first_id, n_rows in sorted(
        partitioned.groupBy("_range").agg(F.min("_id"), count("*")).collect()
    ):
        offsets[partition_id] = n_preceding - first_id
        n_preceding += n_rows
    offsets_sql = ", ".join(
        f"{offsets.get(i, 0)}L" for i in range(max(offsets, default=0) + 1)
    )
    return partitioned.withColumn(
        index_col, expr(f"_id + array({offsets_sql})[_range]")
    ).drop("_range", "_id")


def add_row_index_small(
    df: DataFrame, order_by: SortOrder, index_col: str
) -> DataFrame:
    """Like :func:`add_row_index`, but use a single partition if the input is small enough.

    Intended for tables that are cheap to compute and usually tiny, such as a catalog.
    """
    if df.count() > MAX_SINGLE_TASK_ROWS.of(df.sparkSession):
        return add_row_index(df, order_by, index_col)
    coalesced = df.coalesce(1).withColumn("_range", spark_partition_id())
    row_index = row_number().over(Window.partitionBy("_range").orderBy(*order_by)) - 1
    return coalesced.withColumn(index_col, row_index.cast("bigint")).drop("_range")
