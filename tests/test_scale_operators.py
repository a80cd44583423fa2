"""Test the operators that handle key skew and large groups against reference results."""

import random
from collections import Counter
from fractions import Fraction
from itertools import permutations

import pytest
from pyspark.ml.fpm import FPGrowth
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    least,
    lit,
    sort_array,
    spark_partition_id,
)

from newsloom import settings
from newsloom.operators.affinity import mine_frequent_itemsets
from newsloom.operators.components import connected_components
from newsloom.operators.cooccurrence import count_cooccurrences
from newsloom.operators.joins import (
    fits_broadcast,
    head_tail_join,
    lookup_join,
    salted_join,
)
from newsloom.operators.ranking import add_row_index
from tests.support import create_df, rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, how):
    join_key = expr("CASE WHEN id % 3 = 0 THEN 1 WHEN id % 5 > 0 THEN id % 40 END")
    facts_df = spark.range(0, 600, 1, 6).select(
        join_key.alias("key"), (col("id") % 2).alias("fact")
    )
    lookup_df = create_df(
        spark, "key int, value string", [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    )
    assert rows(salted_join(facts_df, lookup_df, ["key"], how)) == rows(
        facts_df.join(lookup_df, "key", how)
    )


def test_lookup_join_distributes_duplicate_rows_above_broadcast_limit(spark, configure):
    configure(settings.MAX_BROADCAST_BYTES.key, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", "false")
    facts_df = spark.range(0, 3200, 1, 32).select(least("id", lit(0)).alias("id"))
    joined_df = lookup_join(facts_df, spark.range(10), "id")
    partition_sizes = [
        n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3200
    assert max(partition_sizes) < 3200 / 3


@pytest.mark.parametrize("limit", [0, 200, 10_000])
def test_head_tail_join_matches_left_join(spark, configure, limit):
    configure(settings.MAX_BROADCAST_BYTES.key, limit)
    facts_df = spark.range(1, 500).select(
        expr("nullif(500 DIV id, 2)").alias("key"), "id"
    )
    lookup_df = facts_df.groupBy("key").count().filter("count > 1")
    joined_df = head_tail_join(facts_df, lookup_df, ["key"], "count")
    assert rows(joined_df) == rows(facts_df.join(lookup_df, "key", "left"))


def test_broadcast_limit_applies_to_bytes_not_rows(spark, configure):
    configure(settings.MAX_BROADCAST_BYTES.key, 1000)
    assert fits_broadcast(create_df(spark, "texts array<string>", [(["short"],)] * 5))
    assert not fits_broadcast(
        create_df(spark, "texts array<string>", [(["long" * 300],)])
    )


def test_broadcast_size_estimate_includes_map_entries(spark, configure):
    def create_map_df(size):
        return spark.sql(
            f"SELECT map_from_arrays(sequence(1, {size}), sequence(1, {size})) AS m"
        )

    configure(settings.MAX_BROADCAST_BYTES.key, 1000)
    assert fits_broadcast(create_map_df(5)) and not fits_broadcast(create_map_df(500))


def test_row_index_is_sequential_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    records = [(i, 1 if i % 3 else i % 11) for i in range(500)]
    df = create_df(spark, "id int, n int", records)
    sort_cols = [desc("n"), "id"]
    sorted_records = sorted(records, key=lambda row: (-row[1], row[0]))

    indexed_df = add_row_index(df, sort_cols, "before")
    assert rows(indexed_df, "before", "id") == list(
        enumerate(i for i, _ in sorted_records)
    )


@pytest.mark.parametrize("block", [256, 7])
def test_cooccurrence_handles_large_set_and_hot_item(spark, configure, block):
    configure(settings.MAX_PAIRED_ITEMS.key, block)
    rng = random.Random(2)
    itemsets = [
        (i, [-1, *rng.sample(range(40), rng.randrange(5))], 1 + i % 2)
        for i in range(200)
    ]
    itemsets += [
        (200, list(range(120)), 1),
        (201, list(range(60, 130)), 1),
        (202, [], 1),
    ]
    item_counts, pair_counts = Counter(), Counter()
    for _, items, n in itemsets:
        item_counts.update(items * n)
        pair_counts.update(list(permutations(items, 2)) * n)
    expected = sorted(
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= 2
    )
    itemsets_df = create_df(
        spark, "set_id bigint, items array<bigint>, n int", itemsets
    )

    counts_df = count_cooccurrences(itemsets_df, 2)
    assert rows(counts_df, "item", "other", "n_both", "n_item", "n_other") == expected
    expected_top = [
        (item, rank, other)
        for item in sorted(item_counts)
        for rank, (_, other) in enumerate(
            sorted((-n, b) for a, b, n, *_ in expected if a == item)[:3], start=1
        )
    ]
    assert (
        rows(count_cooccurrences(itemsets_df, 2, top=3), "item", "place", "other")
        == expected_top
    )


def get_components(df) -> set[frozenset]:
    groups = df.groupBy("component").agg(collect_list("node")).collect()
    assert all(component in nodes for component, nodes in groups)
    return {frozenset(nodes) for _, nodes in groups}


def test_connected_components_handles_long_chain_star_and_cycles(spark):
    chain_df = spark.range(30_000).select("id", col("id") + 1)
    star_df = spark.range(-500, -1).select(lit(-1), "id")
    cycles_df = create_df(
        spark, "a bigint, b bigint", [(99_000, 99_001), (99_001, 99_000), (-900, -900)]
    )
    assert get_components(
        connected_components(chain_df.union(star_df).union(cycles_df))
    ) == {
        frozenset(range(30_001)),
        frozenset(range(-500, 0)),
        frozenset({99_000, 99_001}),
    }


def test_connected_components_without_broadcast(spark, beyond_limits):
    edges_df = create_df(
        spark, "a bigint, b bigint", [(i, i + 1) for i in range(12) if i != 8]
    )
    expected = {frozenset(range(9)), frozenset(range(9, 13))}
    assert get_components(connected_components(edges_df)) == expected


def test_frequent_itemsets_match_fp_growth(spark):
    rng = random.Random(3)
    basket_items = [
        sorted({*rng.sample(range(6), rng.randrange(7)), *rng.sample(range(30), 2)})
        for _ in range(99)
    ]
    basket_items.append(list(range(300)))
    baskets_df = create_df(
        spark, "order_id bigint, items array<bigint>", enumerate(basket_items)
    )
    fp_growth_df = FPGrowth(minSupport=0.045).fit(baskets_df).freqItemsets
    expected = rows(fp_growth_df.select(sort_array("items"), "freq"))
    actual_df = mine_frequent_itemsets(
        baskets_df, min_baskets=1, min_support=Fraction(5, 100)
    )
    assert rows(actual_df.select(sort_array("itemset"), "n_baskets")) == expected
    assert max(len(items) for items, _ in expected) == 7
