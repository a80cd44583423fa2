"""Connected components by randomised contraction.

Every node merges into the member of its closed neighbourhood with the lowest hash. That shrinks
any graph, even a long chain, by a constant factor in expectation, so the number of iterations is
logarithmic (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
One pointer-jumping step per iteration halves that number.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from newsloom.operators.joins import fits_broadcast, lookup_join
from newsloom.sources.scratch import checkpoint, materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node that has an edge to another node.

    ``links`` is an edge list with two ``bigint`` columns. ``component`` is the id of one of the
    component's nodes.
    """
    links = links.toDF("a", "b").filter(col("a") != col("b"))
    both_directions = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    edges = materialize(links.select(inline(both_directions)).distinct())

    mappings, can_broadcast = [], False
    while not mappings or not edges.isEmpty():
        min_priority = least(
            F.min(_priority("b", len(mappings))), _priority("a", len(mappings))
        )
        parents = checkpoint(
            edges.groupBy("a").agg(min_priority["node"]).toDF("node", "component")
        )
        # The tables only shrink, so once one is small enough to broadcast, all later ones are too.
        can_broadcast = can_broadcast or fits_broadcast(parents)
        mapping = checkpoint(_relabel(parents, "component", parents, can_broadcast))
        mappings.append((mapping, can_broadcast))
        edges = _relabel(
            _relabel(edges, "a", mapping, can_broadcast), "b", mapping, can_broadcast
        )
        edges = materialize(edges.filter(col("a") != col("b")).distinct())

    labels, can_broadcast = mappings.pop()
    for mapping, can_broadcast_mapping in reversed(mappings):
        labels = _relabel(
            mapping,
            "component",
            labels if can_broadcast else materialize(labels),
            can_broadcast,
        )
        can_broadcast = can_broadcast_mapping
    return labels


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Replace each node in ``column`` with its component in ``labels``, if it has one."""
    joined = lookup_join(
        df, labels.toDF(column, "merged"), column, "left", can_broadcast
    )
    return joined.withColumn(column, coalesce("merged", column)).select(*df.columns)


def _priority(node_col: str, seed: int) -> Column:
    return struct(
        xxhash64(lit(seed), node_col).alias("hash"), col(node_col).alias("node")
    )
