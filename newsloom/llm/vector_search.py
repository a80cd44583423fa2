"""Shared vector search helpers: validation, query and index partitioning, and top-k ranking.

Both searches take ``vec_id, embedding`` tables and ignore other columns. Rows are deduplicated by
id, keeping the smallest valid vector. A row is dropped if its id or vector is null, or if the
vector is empty or has a null or non-finite component. Each query is compared with the vectors of
the same dimension, excluding the one with its own id.
"""

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsloom.operators.ranking import top_k_per_group
from newsloom.settings import ConfigLimit
from newsloom.sources.scratch import materialize

# Number of vector components per index segment. A query block holds a quarter as many.
SEGMENT_COMPONENTS = ConfigLimit("spark.newsloom.llm.segmentComponents", 1 << 21)

# Shorter vectors are counted as this many components, to account for per-vector index overhead.
_LEAST_COMPONENTS = 64

# Each round multiplies the total number of segments searched by roughly this factor.
_WAVE_GROWTH = 8

_SearchFunction = Callable[[pa.Table, pa.Table], pa.Table]


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    is_valid = col("vec_id").isNotNull() & (F.size("embedding") > 0) & is_finite
    return df.where(is_valid).select(col("vec_id").cast("bigint"), "embedding")


def deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def drop_excess_duplicates(vectors: DataFrame, k: int) -> DataFrame:
    """Drop duplicate vectors that cannot appear in any top-k result.

    Ties go to the smaller id, so only the first ``k`` duplicates other than the query can qualify.
    """
    return top_k_per_group(vectors, ["embedding"], ["vec_id"], k + 1).drop("place")


def rank_top_k(candidates: DataFrame, sort_order: Column, k: int) -> DataFrame:
    """Return each query's top ``k`` as ``query_id, rank, vec_id, score``; smaller ids win ties."""
    top_k_df = top_k_per_group(candidates, ["query_id"], [sort_order, "vec_id"], k)
    return top_k_df.select("query_id", col("place").alias("rank"), "vec_id", "score")


def to_embedding_matrix(vectors: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert embeddings of equal dimension to a matrix with one row per vector."""
    return (
        pc.list_flatten(vectors["embedding"]).to_numpy().reshape(vectors.num_rows, -1)
    )


def count_components(vectors: DataFrame) -> int:
    size = greatest(F.size("embedding"), lit(_LEAST_COMPONENTS))
    return vectors.agg(F.sum(size)).first()[0] or 0


def search_in_rounds(
    index_df: DataFrame,
    index_components: int,
    queries: DataFrame,
    search_fn: _SearchFunction,
    schema: str,
    sort_order: Column,
    k: int,
) -> DataFrame:
    """Call ``search_fn`` on each pair of index segment and query block, matched by dimension.

    ``index_df`` needs ``vec_id``, the partition key, and ``length``, the vector dimension.
    ``index_components`` is its total number of vector components. ``search_fn`` returns rows of
    ``schema``, which includes ``query_id``, ``vec_id`` and a ``score`` that the vector is
    guaranteed to reach.

    Segments are searched in rounds of increasing size. Each query's ``bar`` column holds its
    ``k``-th best score from earlier rounds, or null until it has one, and ``search_fn`` prunes
    candidates that cannot reach it. The number of candidates per query therefore grows with the
    number of rounds rather than the number of segments.
    """
    spark = index_df.sparkSession
    query_components = count_components(queries)
    n_segments = max(1, math.ceil(index_components / SEGMENT_COMPONENTS.of(spark)))
    segmented_df = index_df.withColumn("segment", _hash_partition_id(n_segments))

    def run_round(segment_ids: range, round_queries: DataFrame) -> DataFrame:
        round_df = segmented_df.where(
            col("segment").between(segment_ids[0], segment_ids[-1])
        )
        rebased_df = round_df.withColumn("segment", col("segment") - segment_ids[0])
        return _search_round(
            rebased_df,
            len(segment_ids),
            round_queries,
            query_components,
            search_fn,
            schema,
        )

    *earlier_rounds, last_round = _plan_rounds(n_segments)
    score_type = StructType.fromDDL(schema)["score"].dataType
    round_queries, results = queries.withColumn("bar", lit(None).cast(score_type)), []
    for segment_ids in earlier_rounds:
        results.append(materialize(run_round(segment_ids, round_queries)))
        kth_best = rank_top_k(
            reduce(DataFrame.unionByName, results), sort_order, k
        ).where(col("rank") == k)
        thresholds = kth_best.select(
            col("query_id").alias("vec_id"), col("score").alias("bar")
        )
        round_queries = queries.join(thresholds, "vec_id", "left")
    return reduce(DataFrame.unionByName, results, run_round(last_round, round_queries))


def _plan_rounds(n_segments: int) -> list[range]:
    """Split the segment ids into consecutive ranges of geometrically increasing size."""
    start = n_segments // _WAVE_GROWTH
    return [*(_plan_rounds(start) if start else []), range(start, n_segments)]


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_partitions))


def _search_round(
    index_df: DataFrame,
    n_segments: int,
    queries: DataFrame,
    query_components: int,
    search_fn: _SearchFunction,
    schema: str,
) -> DataFrame:
    """Run one search round. Each task holds at most one segment and one query block at a time."""
    spark = index_df.sparkSession
    segment_size = SEGMENT_COMPONENTS.of(spark)
    n_cores = spark.sparkContext.defaultParallelism
    n_blocks = max(
        math.ceil(4 * query_components / segment_size), math.ceil(n_cores / n_segments)
    )
    n_tasks = min(
        n_segments * n_blocks,
        max(n_cores, int(spark.conf.get("spark.sql.shuffle.partitions"))),
    )

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0).cast("bigint"), lit(count - 1)))

    def group_by_cell(df: DataFrame) -> GroupedData:
        keyed_df = df.withColumn(
            "cell", (col("segment") * n_blocks + col("block")).cast("int")
        )
        return (
            keyed_df.drop("segment", "block")
            .repartitionById(n_tasks, "cell")
            .groupBy("cell")
        )

    empty_table = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def search_cell(segment: pa.Table, block: pa.Table) -> pa.Table:
        lengths = np.intersect1d(
            segment["length"].to_numpy(), block["length"].to_numpy()
        )
        predicates = (pc.field("length") == length for length in lengths)
        results = (
            search_fn(segment.filter(pred), block.filter(pred)) for pred in predicates
        )
        return pa.concat_tables([empty_table, *results])

    query_blocks = queries.withColumns(
        {"length": F.size("embedding"), "block": _hash_partition_id(n_blocks)}
    )
    grouped_queries = group_by_cell(
        query_blocks.withColumn("segment", explode_range(n_segments))
    )
    grouped_index = group_by_cell(index_df.withColumn("block", explode_range(n_blocks)))
    return grouped_index.cogroup(grouped_queries).applyInArrow(search_cell, schema)
