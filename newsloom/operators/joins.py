"""Join a large, possibly skewed fact table to a lookup table of unknown size."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    lit,
    log2,
    map_keys,
    map_values,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from newsloom.settings import MAX_BROADCAST_BYTES
from newsloom.sources.scratch import checkpoint

# Number of hash buckets used to detect hot keys. This bounds the size of the salt table.
KEY_HASH_BUCKETS = 1 << 18


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    fits: bool | None = None,
) -> DataFrame:
    """Join ``fact_df``, which may be heavily skewed on the join key, to ``lookup_df``.

    ``lookup_df`` is scanned to estimate its size, so materialise it if it is expensive to compute.
    It is broadcast if small enough; otherwise both sides are shuffled with the hot keys salted.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Pass a previous result of
    :func:`fits_broadcast` as ``fits`` to skip the size estimate.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits is None:
        fits = fits_broadcast(lookup_df)
    if fits:
        return fact_df.join(broadcast(lookup_df), join_keys, how)
    return salted_join(fact_df, lookup_df, join_keys, how)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated uncompressed size of ``df`` is within the broadcast limit."""
    size_bytes = df.agg(F.sum(_estimate_row_bytes(df))).first()[0] or 0
    return size_bytes <= MAX_BROADCAST_BYTES.of(df.sparkSession)


def salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    """Run a shuffle join, salting each key in proportion to its share of ``fact_df``.

    A fact row's salt is derived from its input partition ID. This is independent of row order, so
    it is deterministic across task retries, and it also spreads out exact duplicate rows.
    """
    spark = fact_df.sparkSession
    n_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    key_types = [fact_df.schema[key].dataType.simpleString() for key in join_keys]
    typed_keys = (
        col(key).cast(key_type) for key, key_type in zip(join_keys, key_types)
    )
    bucket = pmod(xxhash64(*typed_keys), lit(KEY_HASH_BUCKETS)).alias("_slot")

    bucket_counts_df = checkpoint(fact_df.groupBy(bucket).count())
    skew_threshold = (bucket_counts_df.agg(F.sum("count")).first()[0] or 1) / (
        4 * n_tasks
    )
    # Fewer than 4 * n_tasks buckets can exceed the threshold, which bounds the broadcast size.
    hot_buckets_df = bucket_counts_df.filter(col("count") > skew_threshold).select(
        "_slot", ceil(col("count") / skew_threshold).cast("int").alias("_salts")
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        joined_df = df.select("*", bucket).join(
            broadcast(hot_buckets_df), "_slot", "left"
        )
        return joined_df.select(*df.columns, coalesce("_salts", lit(1)).alias("_salts"))

    fact_salt = pmod(spark_partition_id(), col("_salts"))
    lookup_salts = explode(sequence(lit(0), col("_salts") - 1))
    left_df = with_salt_count(fact_df).withColumn("_salt", fact_salt).drop("_salts")
    right_df = (
        with_salt_count(lookup_df).withColumn("_salt", lookup_salts).drop("_salts")
    )
    return left_df.join(right_df, [*join_keys, "_salt"], how).drop("_salt")


def head_tail_join(
    fact_df: DataFrame, lookup_df: DataFrame, join_keys: list[str], count_col: str
) -> DataFrame:
    """Left-join a lookup table, such as a vocabulary, that has key frequencies in ``count_col``.

    The most frequent keys are broadcast, up to the broadcast limit. Under Zipf's law they cover
    most fact rows, and only the rest are shuffled. Every hot key in ``fact_df`` must be present in
    ``lookup_df``.
    """
    freq_bin = floor(log2(count_col))
    bin_sizes = sorted(
        lookup_df.groupBy(freq_bin)
        .agg(F.sum(_estimate_row_bytes(lookup_df)))
        .collect(),
        reverse=True,
    )
    max_bytes = MAX_BROADCAST_BYTES.of(lookup_df.sparkSession)
    cumulative_bytes = accumulate(size for _, size in bin_sizes)
    overflow_bins = [
        bin_id
        for (bin_id, _), total in zip(bin_sizes, cumulative_bytes)
        if total > max_bytes
    ]
    if not overflow_bins:
        return fact_df.join(broadcast(lookup_df), join_keys, "left")
    head_df = broadcast(lookup_df.filter(freq_bin > overflow_bins[0]))
    tail_df = lookup_df.filter(freq_bin <= overflow_bins[0])
    tail_joined_df = fact_df.join(head_df, join_keys, "left_anti").join(
        tail_df, join_keys, "left"
    )
    return fact_df.join(head_df, join_keys).unionByName(tail_joined_df)


def filter_by_keys(source_df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter a large stored table to the rows whose key appears in ``keys_df``.

    The min/max key range is pushed down to the scan, so files outside it are skipped.
    """
    min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
    in_range_df = source_df.filter(col(key).between(lit(min_key), lit(max_key)))
    return lookup_join(in_range_df, keys_df.select(key), key, "left_semi")


def validate_join_key(df: DataFrame, key: str) -> None:
    """Raise ``ValueError`` on null or duplicate keys, which a join would drop or conflate."""
    invalid_row = (
        df.groupBy(key).count().filter(col(key).isNull() | (col("count") > 1)).first()
    )
    if invalid_row:
        reason = (
            "is missing or not a whole number"
            if invalid_row[0] is None
            else f"{invalid_row[0]} repeats"
        )
        raise ValueError(f"Every row needs its own {key}, but a {key} {reason}")


def _estimate_row_bytes(df: DataFrame) -> Column:
    return sum(
        (_estimate_value_bytes(col(f"`{f.name}`"), f.dataType) for f in df.schema),
        lit(16),
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, MapType):
        key_bytes = _estimate_value_bytes(map_keys(value), ArrayType(data_type.keyType))
        return key_bytes + _estimate_value_bytes(
            map_values(value), ArrayType(data_type.valueType)
        )
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            (_estimate_value_bytes(value[f.name], f.dataType) for f in data_type),
            lit(0),
        )
    elif isinstance(data_type, ArrayType):
        zero = lit(0).cast("bigint")
        payload_bytes = aggregate(
            value,
            zero,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    else:
        return lit(8)
    return coalesce(payload_bytes, lit(0)).cast("bigint") + 16
