"""Exact co-occurrence counts for pairs of items in the same set.

Items that cannot appear in the result are pruned first. Each pair is then generated once, in the
task that holds its set, and partially aggregated before the shuffle. Oversized sets are split into
blocks, and the block pairs are distributed across all tasks.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from newsloom.operators.joins import fits_broadcast, lookup_join
from newsloom.operators.ranking import top_k_per_group
from newsloom.settings import MAX_PAIRED_ITEMS
from newsloom.sources.scratch import checkpoint, materialize


def count_cooccurrences(
    sets: DataFrame,
    min_count: int = 1,
    max_item_count: float = math.inf,
    top: int | None = None,
) -> DataFrame:
    """Return ``item, other, n_both, n_item, n_other`` for pairs in at least ``min_count`` sets.

    Each pair is listed in both directions. ``sets`` is read twice. It has a unique ``set_id``, an
    ``array<bigint>`` of distinct ``items``, and a weight ``n``, the number of sets that the row
    represents. Items in more than ``max_item_count`` sets are excluded. If ``top`` is set, only
    each item's ``top`` most frequent pairs are returned, ranked in ``place``, with ties broken by
    the lowest ``other``.
    """
    set_items = sets.select("set_id", "n", explode("items").alias("item"))
    item_counts = checkpoint(
        set_items.groupBy("item")
        .agg(F.sum("n").alias("n_item"))
        .filter(col("n_item").between(min_count, max_item_count))
    )
    can_broadcast = fits_broadcast(item_counts)
    pruned = materialize(
        lookup_join(set_items, item_counts, "item", "left_semi", can_broadcast)
        .groupBy("set_id", "n")
        .agg(sort_array(collect_list("item")).alias("items"))
        .filter(size("items") > 1)
    )
    reversed_pair = struct(col("other").alias("item"), col("item").alias("other"))
    pairs = (
        _build_block_pairs(pruned, MAX_PAIRED_ITEMS.of(sets.sparkSession))
        .select("n", "upper", explode("lower").alias("item"))
        .select("n", "item", explode("upper").alias("other"))
        .filter(col("item") < col("other"))
        .groupBy("item", "other")
        .agg(F.sum("n").alias("n_both"))
        .filter(col("n_both") >= min_count)
        .select(inline(array(struct("item", "other"), reversed_pair)), "n_both")
    )
    if top is not None:
        pairs = top_k_per_group(pairs, ["item"], [desc("n_both"), "other"], top)
    pairs = lookup_join(pairs, item_counts, "item", fits=can_broadcast)
    return lookup_join(
        pairs, item_counts.toDF("other", "n_other"), "other", fits=can_broadcast
    )


def _build_block_pairs(sets: DataFrame, block_size: int) -> DataFrame:
    """Pair each block of a set's sorted items with itself and every later block.

    Returns ``n, lower, upper``.
    """
    is_oversized = size("items") > block_size
    single_block_pairs = (
        sets.filter(~is_oversized)
        .select("n", "items", "items")
        .toDF("n", "lower", "upper")
    )
    starts = sequence(lit(1), size("items"), lit(block_size))
    blocks = transform(starts, lambda start: F.slice("items", start, block_size))
    multi_block_pairs = (
        sets.filter(is_oversized)
        .select("set_id", "n", size(starts).alias("blocks"), posexplode(blocks))
        .repartition("set_id", "pos")
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .groupBy("set_id", "n", least("pos", "partner"), greatest("pos", "partner"))
        .agg(F.min("col").alias("lower"), F.max("col").alias("upper"))
    )
    return single_block_pairs.unionByName(
        multi_block_pairs.select(*single_block_pairs.columns)
    )
