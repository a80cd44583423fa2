"""Write a corpus as shards of nearly equal byte size, co-locating duplicate texts.

Each shard is a directory with as many files as its size requires, so no single task has to process
a whole shard or a whole group of duplicates. A manifest records each file's first slot, i.e. its
row offset within the shard.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    pmod,
    regexp_extract,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from newsloom.llm.columns import byte_count
from newsloom.llm.differencing import balance_partitions
from newsloom.operators.joins import lookup_join
from newsloom.sources import filesystem
from newsloom.sources.scratch import materialize

_MANIFEST_SCHEMA = "shard int, file string, n_rows bigint, first_slot bigint"

# Groups are hashed into _CELLS buckets, or _CELLS_PER_SHARD buckets per shard if that is more.
_CELLS = 1 << 20
_CELLS_PER_SHARD = 64


def stored_size(text: Column | str) -> Column:
    """Return a text's size in UTF-8 bytes plus one for its separator, or 1 for null."""
    return byte_count(text) + 1


def assign_shards(
    docs: DataFrame, shards: int, group_key: Column | str = "text"
) -> DataFrame:
    """Add a ``shard`` column to every row, replacing any existing column of that name.

    Rows with the same ``group_key``, including null, go to the same shard even if that makes it
    oversized; the remaining rows are balanced across the other shards. With fewer groups than
    shards, the last shards stay empty. The result does not depend on how ``docs`` is partitioned.
    ``docs`` is scanned twice.

    Groups that hash to the same bucket are assigned together. This bounds the size of the lookup
    table, and a million buckets are plenty for the differencing algorithm to balance the shards.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    num_buckets = lit(max(_CELLS, _CELLS_PER_SHARD * shards))
    group_hash = xxhash64(group_key)
    bucket = pmod(group_hash, num_buckets).alias("cell")
    sizes_df = docs.groupBy(bucket).agg(F.min(group_hash), F.sum(stored_size("text")))
    partitions_df = balance_partitions(
        materialize(sizes_df.drop("cell").toDF("item", "size")), shards
    )
    lookup_df = materialize(
        partitions_df.select(pmod("item", num_buckets).alias("cell"), "part")
    )
    bucketed_df = docs.select(
        bucket, struct(*_quoted_columns_except(docs, "shard")).alias("doc")
    )
    return lookup_join(bucketed_df, lookup_df, "cell").select(
        "doc.*", col("part").alias("shard")
    )


def write_shards(
    docs: DataFrame, path: str, shards: int, group_key: Column | str = "text"
) -> DataFrame:
    """Write the output of :func:`assign_shards` to a new directory and return :func:`read_shards`.

    Each shard is sorted by ``doc_id``, nulls first, then by a hash of the text. Duplicate rows each
    get their own slot. Existing ``shard`` and ``slot`` columns are replaced.
    """
    spark = docs.sparkSession
    filesystem.require_path_absent(spark, path)
    assigned_df = assign_shards(docs, shards, group_key).drop("slot")
    sort_keys = ["shard", "doc_id", xxhash64("text")]
    # The partition id is a tiebreaker that lets identical rows be split across range partitions.
    partitioned_df = assigned_df.repartitionByRange(*sort_keys, spark_partition_id())
    writer = partitioned_df.sortWithinPartitions(*sort_keys).write
    writer.parquet(f"{path}/data", partitionBy="shard", compression="zstd")

    stored_df = spark.read.schema(assigned_df.schema).parquet(f"{path}/data")
    # Sort numerically, because the partition id in the file name can exceed its zero padding.
    partition_id = regexp_extract("file", r"\d+", 0).cast("bigint")
    cumulative_rows = F.sum("n_rows").over(
        Window.partitionBy("shard").orderBy(partition_id, "file")
    )
    (
        stored_df.groupBy(
            "shard", stored_df.metadataColumn("_metadata")["file_name"].alias("file")
        )
        .agg(count("*").alias("n_rows"))
        .withColumn("first_slot", cumulative_rows - col("n_rows"))
        .write.parquet(f"{path}/manifest")
    )
    return read_shards(spark, path, assigned_df.schema)


def read_shards(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the stored rows with their ``shard`` and ``slot``, a contiguous 0-based index within it.

    ``schema`` is only required if the dataset may be empty.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    stored_df = reader.parquet(f"{path}/data")
    file_metadata = stored_df.metadataColumn("_metadata")
    indexed_df = stored_df.select(
        "shard",
        file_metadata["file_name"].alias("file"),
        file_metadata["row_index"].alias("row"),
        struct(*_quoted_columns_except(stored_df, "shard")).alias("doc"),
    )
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    slot = (col("first_slot") + col("row")).alias("slot")
    return lookup_join(indexed_df, manifest_df, ["shard", "file"]).select(
        "doc.*", "shard", slot
    )


def _quoted_columns_except(df: DataFrame, excluded_col: str) -> list[str]:
    return [
        "`{}`".format(column.replace("`", "``"))
        for column in df.drop(excluded_col).columns
    ]
