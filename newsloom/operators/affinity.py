"""Market basket analysis: co-purchases, product groups, itemsets, rules and recommendations."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_intersect,
    array_join,
    array_min,
    array_remove,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    forall,
    inline,
    lit,
    md5,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from newsloom.operators.components import connected_components
from newsloom.operators.cooccurrence import count_cooccurrences
from newsloom.operators.joins import fits_broadcast, lookup_join
from newsloom.operators.ranking import add_row_index, top_k_per_group
from newsloom.sources.scratch import checkpoint, materialize


def product_sets(lines: DataFrame) -> DataFrame:
    """Return materialised ``order_id, items`` rows with the distinct product ids of each order.

    Products are deduplicated before the shuffle, so basket size is bounded by the product count.
    """
    valid_lines = lines.filter(
        col("order_id").isNotNull() & col("product_id").isNotNull()
    )
    return materialize(
        valid_lines.groupBy("order_id").agg(collect_set("product_id").alias("items"))
    )


def find_bought_together(
    baskets: DataFrame, k: int = 10, min_baskets: int = 2
) -> DataFrame:
    """Return the top ``k`` co-purchased products for each product, with confidence and lift."""
    confidence = col("n_both") / col("n_item")
    return count_cooccurrences(_to_weighted_sets(baskets), min_baskets, top=k).select(
        col("item").alias("product_id"),
        "place",
        col("other").alias("other_id"),
        "n_both",
        confidence.alias("confidence"),
        (confidence * baskets.count() / col("n_other")).alias("lift"),
    )


def group_products(
    baskets: DataFrame,
    min_baskets: int = 3,
    min_support: Fraction = Fraction(1, 5000),
    min_lift: int = 10,
) -> DataFrame:
    """Group products into the connected components of the graph of high-lift pairs."""
    n_baskets = baskets.count()
    min_count = max(min_baskets, math.ceil(n_baskets * min_support))
    # A pair's lift is at most n_baskets / n_item, so prune products too frequent to reach min_lift.
    pairs = count_cooccurrences(
        _to_weighted_sets(baskets), min_count, n_baskets // min_lift
    )
    n_both, n_item, n_other = (
        col(c).cast("decimal(18, 0)") for c in ("n_both", "n_item", "n_other")
    )
    high_lift_pairs = pairs.filter(n_both * n_baskets >= n_item * n_other * min_lift)
    edges = checkpoint(high_lift_pairs.select(col("item").alias("node"), "other"))

    degrees = edges.groupBy("node").agg(count("*").alias("n_links"))
    members = checkpoint(connected_components(edges).join(degrees, "node"))
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(members, groups, "component").select(
        col("node").alias("product_id"), "group_id", "group_size", "n_links"
    )


def mine_frequent_itemsets(
    baskets: DataFrame, min_baskets: int = 5, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return ``itemset, n_baskets, support`` for every frequent itemset, with items rarest first.

    Each pass extends an itemset by one more common product that forms a frequent pair with each of
    its items. A pass is a join and a count, so no task holds all of a product's baskets in memory.
    """
    n_baskets = baskets.count()
    min_count = max(min_baskets, math.ceil(n_baskets * min_support))
    singletons = (
        baskets.select(explode("items").alias("item"))
        .groupBy("item")
        .agg(count("*").alias("n_baskets"))
        .filter(col("n_baskets") >= min_count)
        .select(array("item").alias("itemset"), "n_baskets")
    )
    pairs = checkpoint(
        count_cooccurrences(_to_weighted_sets(baskets), min_count)
        .filter(array("n_item", "item") < array("n_other", "other"))
        .select(array("item").alias("itemset"), col("other").alias("last"), "n_both")
        .withColumnRenamed("n_both", "n_baskets")
    )
    all_levels = reduce(
        DataFrame.unionByName, _grow_itemsets(baskets, pairs, min_count), pairs
    )
    itemsets = all_levels.select(
        array_append("itemset", col("last")).alias("itemset"), "n_baskets"
    )
    return checkpoint(
        singletons.unionByName(itemsets).withColumn(
            "support", col("n_baskets") / max(n_baskets, 1)
        )
    )


def derive_association_rules(
    itemsets: DataFrame, min_confidence: float = 0.5
) -> DataFrame:
    """Return the ``antecedent -> consequent_id`` rules that meet ``min_confidence``."""
    candidate_rules = (
        itemsets.filter(size("itemset") > 1)
        .withColumn("consequent_id", explode("itemset"))
        .withColumn("antecedent", array_remove("itemset", col("consequent_id")))
    )
    antecedents = itemsets.select("itemset", "n_baskets").toDF(
        "antecedent", "n_antecedent"
    )
    singletons = itemsets.filter(size("itemset") == 1)
    consequents = singletons.select(col("itemset")[0], "support").toDF(
        "consequent_id", "base_rate"
    )
    can_broadcast = fits_broadcast(itemsets)
    rules = (
        lookup_join(candidate_rules, antecedents, "antecedent", fits=can_broadcast)
        .withColumn("confidence", col("n_baskets") / col("n_antecedent"))
        .filter(col("confidence") >= min_confidence)
    )
    return lookup_join(rules, consequents, "consequent_id", fits=can_broadcast).select(
        "antecedent",
        "consequent_id",
        "n_baskets",
        "support",
        "confidence",
        (col("confidence") / col("base_rate")).alias("lift"),
    )


def recommend(baskets: DataFrame, rules: DataFrame, k: int = 3) -> DataFrame:
    """Recommend up to ``k`` products not yet in each basket, ranked by matching rule confidence."""
    consequent = struct(col("consequent_id").alias("product_id"), "confidence")
    by_antecedent = rules.groupBy(col("antecedent").alias("itemset"))
    grouped_rules = checkpoint(
        by_antecedent.agg(collect_list(consequent).alias("offers"))
    )
    rule_products = grouped_rules.select(
        explode(concat("itemset", "offers.product_id"))
    )
    candidates = (
        _join_contained_itemsets(
            _filter_basket_products(baskets, rule_products), grouped_rules
        )
        .select("order_id", "items", inline("offers"))
        .filter(~array_contains("items", col("product_id")))
        .groupBy("order_id", "product_id")
        .agg(F.max("confidence").alias("confidence"))
    )
    top_k = top_k_per_group(
        candidates, ["order_id"], [desc("confidence"), "product_id"], k
    )
    return top_k.select("order_id", "place", "product_id", "confidence")


def evaluate_hit_rates(
    baskets: DataFrame, k: int = 3, held_out_share: float = 0.25
) -> DataFrame:
    """Compute the leave-one-out hit rate at ``k`` on held-out baskets for each ``method``.

    Rules mined from the training baskets are compared with a baseline of the ``k`` best sellers not
    in the basket. The split and the hidden products are chosen by id hash, so runs are reproducible.
    """
    order_key = col("order_id").cast("string")
    is_held_out = md5(order_key) < f"{int(held_out_share * 16**4):04x}"
    train_baskets = baskets.filter(~is_held_out)
    hashed_items = transform(
        "items",
        lambda item: struct(md5(concat_ws(":", order_key, item)), item.alias("id")),
    )
    test_baskets = materialize(
        baskets.filter(is_held_out & (size("items") > 1))
        .withColumn("hidden", array_min(hashed_items)["id"])
        .withColumn("items", array_remove("items", col("hidden")))
    )
    rule_recs = recommend(
        test_baskets, derive_association_rules(mine_frequent_itemsets(train_baskets)), k
    )
    recs_by_order = rule_recs.groupBy("order_id").agg(
        collect_list("product_id").alias("rules")
    )
    return (
        test_baskets.join(recs_by_order, "order_id", "left")
        .join(
            _find_missing_best_sellers(test_baskets, train_baskets, k),
            "order_id",
            "left",
        )
        .unpivot("hidden", ["rules", "best_sellers"], "method", "offered")
        .groupBy("method")
        .agg(
            count("*").alias("n_baskets"),
            count_if(size("offered") > 0).alias("n_offered"),
            count_if(array_contains("offered", col("hidden"))).alias("n_hits"),
        )
        .withColumn("hit_rate", col("n_hits") / col("n_baskets"))
    )


def format_itemset(itemset: Column | str) -> Column:
    """Format an itemset as comma-separated product ids in ascending order."""
    return array_join(sort_array(itemset).cast("array<string>"), ",")


def _find_missing_best_sellers(
    baskets: DataFrame, train_baskets: DataFrame, k: int
) -> DataFrame:
    """Return ``order_id, best_sellers`` with the top ``k`` products by sales not in each basket."""
    sales = train_baskets.select(explode("items").alias("item")).groupBy("item").count()
    ranking = add_row_index(sales, [desc("count"), "item"], "rank").drop("count")
    candidate_ranks = explode(sequence(lit(0), size("items") + k - 1)).alias("rank")
    top_sellers = (
        lookup_join(baskets.select("order_id", candidate_ranks), ranking, "rank")
        .groupBy("order_id")
        .agg(sort_array(collect_list(struct("rank", "item")))["item"].alias("leaders"))
    )
    missing = F.slice(array_except("leaders", "items"), 1, k).alias("best_sellers")
    return top_sellers.join(baskets, "order_id").select("order_id", missing)


def _grow_itemsets(
    baskets: DataFrame, pairs: DataFrame, min_count: int
) -> list[DataFrame]:
    """Return frequent itemsets of size three and up, as one ``itemset, last`` DataFrame per size."""
    pairs_by_item = checkpoint(
        pairs.groupBy(col("itemset")[0])
        .agg(collect_list("last"))
        .toDF("last", "partners")
    )
    can_broadcast = fits_broadcast(pairs_by_item)
    baskets = baskets.withColumn("count", lit(1))
    levels = [pairs]
    while True:
        prefix_groups = (
            levels[-1].groupBy("itemset").agg(collect_list("last").alias("siblings"))
        )
        exploded = prefix_groups.withColumn("last", explode("siblings"))
        candidates = checkpoint(
            lookup_join(exploded, pairs_by_item, "last", fits=can_broadcast)
            .select(
                array_append("itemset", col("last")).alias("itemset"),
                array_intersect("siblings", "partners").alias("extensions"),
            )
            .filter(size("extensions") > 0)
        )
        if candidates.isEmpty():
            return levels[1:]
        # Prune baskets to the candidate products, then merge identical baskets and sum their counts.
        candidate_products = candidates.select(explode(concat("itemset", "extensions")))
        baskets = materialize(
            _filter_basket_products(baskets, candidate_products, "count")
            .filter(size("items") >= len(levels) + 2)
            .groupBy("items")
            .agg(F.min("order_id").alias("order_id"), F.sum("count").alias("count"))
        )
        support_counts = (
            _join_contained_itemsets(baskets, candidates)
            .withColumn("last", explode(array_intersect("extensions", "items")))
            .groupBy("itemset", "last")
            .agg(F.sum("count").alias("n_baskets"))
        )
        levels.append(materialize(support_counts.filter(col("n_baskets") >= min_count)))


def _join_contained_itemsets(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Join baskets to the itemsets they contain, using the first (rarest) item as the join key."""
    exploded = baskets.withColumn("anchor", explode("items"))
    joined = lookup_join(
        exploded, itemsets.withColumn("anchor", col("itemset")[0]), "anchor"
    )
    return joined.filter(forall("itemset", lambda item: array_contains("items", item)))


def _filter_basket_products(
    baskets: DataFrame, product_ids: DataFrame, *extra_cols: str
) -> DataFrame:
    exploded = baskets.select("order_id", *extra_cols, explode("items").alias("item"))
    filtered = lookup_join(
        exploded, product_ids.toDF("item").distinct(), "item", "left_semi"
    )
    items = sort_array(collect_list("item")).alias("items")
    return filtered.groupBy("order_id", *extra_cols).agg(items)


def _to_weighted_sets(baskets: DataFrame) -> DataFrame:
    return baskets.select(col("order_id").alias("set_id"), "items", lit(1).alias("n"))
