"""Balanced multiway number partitioning with the Karmarkar-Karp largest differencing method."""

import heapq
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, shiftrightunsigned, sqrt, xxhash64

from newsloom.operators.shards import apply_to_shards
from newsloom.settings import ConfigLimit
from newsloom.sources.scratch import materialize

# Mean number of items per block (one task). The largest block holds roughly twice as many.
BLOCK_ITEMS = ConfigLimit("spark.newsloom.llm.blockItems", 50_000)

# Split even small inputs into this many blocks, so the final level has small bundles to balance.
_MIN_BLOCKS = 256


def partition_by_largest_differencing(sizes: Sequence[int], n_parts: int) -> list[int]:
    """Return the part index of each item, with parts numbered by descending total size.

    Every item starts as its own partial partition. The two with the largest spread between their
    largest and smallest subset sums are merged, pairing the largest subset of one with the smallest
    of the other, until one partition remains.
    """
    # A partition lists its non-empty subsets as (total size, representative item), largest first.
    heap = [(-size, item, [(size, item)]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, tiebreaker, subsets), (_, _, other_subsets) = heapq.heappop(
            heap
        ), heapq.heappop(heap)
        n_empty = n_parts - len(subsets)
        for offset, (size, item) in enumerate(other_subsets[n_empty:], start=1):
            parent_size, parent = subsets[-offset]
            subsets[-offset] = (parent_size + size, parent)
            merges.append((item, parent))
        subsets = sorted(subsets + other_subsets[:n_empty], reverse=True)
        min_size = subsets[-1][0] if len(subsets) == n_parts else 0
        heapq.heappush(heap, (min_size - subsets[0][0], tiebreaker, subsets))

    part_by_item = [0] * len(sizes)
    for part, (_, item) in enumerate(heap[0][2] if heap else []):
        part_by_item[item] = part
    for item, parent in reversed(merges):
        part_by_item[item] = part_by_item[parent]
    return part_by_item


def balance_partitions(items: DataFrame, n_parts: int) -> DataFrame:
    """Assign items to parts of similar total size, and return ``item, part``.

    ``items`` holds unique numeric ``item`` ids and their ``size``. It is read twice.

    Items are hashed into blocks that are partitioned in parallel. Each subset of a block (a bundle)
    becomes one item of the next level, until all items fit in a single task. A large item stays
    alone in its bundle, so the final level can still balance it against the bundles of all other
    blocks.
    """
    items_per_block = max(BLOCK_ITEMS.of(items.sparkSession), 4 * n_parts)
    min_blocks = min(_MIN_BLOCKS, items_per_block // n_parts)
    levels = []
    n_blocks = max(min_blocks, math.ceil(items.count() / items_per_block))
    while True:
        levels.append(materialize(_assign_bundles(items, n_parts, n_blocks)))
        if n_blocks == 1:
            break
        items = (
            levels[-1]
            .groupBy(col("bundle").alias("item"))
            .agg(F.sum("size").alias("size"))
        )
        required_blocks = math.ceil(n_blocks * n_parts / items_per_block)
        n_blocks = 1 if required_blocks == 1 else max(min_blocks, required_blocks)

    assignments = levels.pop().select("item", col("bundle").cast("int").alias("part"))
    for level in reversed(levels):
        assignments = level.join(assignments.toDF("bundle", "part"), "bundle").select(
            "item", "part"
        )
    return assignments


def _assign_bundles(items: DataFrame, n_parts: int, n_blocks: int) -> DataFrame:
    """Add a ``bundle`` column that identifies the item's block and its subset within that block."""

    def partition_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("item")
        bundle_offset = block["shard"][0].as_py() * n_parts
        bundles = [
            bundle_offset + part
            for part in partition_by_largest_differencing(
                block["size"].to_pylist(), n_parts
            )
        ]
        return block.select(["item", "size"]).append_column(
            "bundle", pa.array(bundles, pa.int64())
        )

    # Skew block sizes from tiny to twice the mean: equal-sized bundles cannot correct an imbalance.
    uniform_hash = shiftrightunsigned(xxhash64("item"), 16) / 2**48
    sharded = items.select(
        "item", "size", floor(sqrt(uniform_hash) * n_blocks).alias("shard")
    )
    return apply_to_shards(
        sharded, partition_block, "item bigint, size bigint, bundle bigint", n_blocks
    )
