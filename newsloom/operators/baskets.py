"""Validate order lines, aggregate them into baskets, and parse legacy basket exports."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    explode,
    flatten,
    length,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from newsloom.functions.arrays import let_bind, string_array
from newsloom.functions.weights import coalesce_zero
from newsloom.operators.joins import lookup_join
from newsloom.operators.ranking import add_row_index
from newsloom.settings import MAX_BASKET_LINES
from newsloom.sources.scratch import checkpoint

# Basket delimiters and product name separator in the legacy export format.
LEGACY_PREFIX = "[WrappedArray("
LEGACY_SUFFIX = ")]"
LEGACY_SEPARATOR = ", "


def validate_order_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` column, which is null for valid lines.

    Lines read from a file may list their ``unparsable`` fields, which are then reported as
    unparsable rather than missing.
    """
    known_products = products.select("product_id", lit(True).alias("known"))
    unparsable = col("unparsable") if "unparsable" in lines.columns else array()

    def get_null_reason(col_name: str) -> Column:
        is_unparsable = array_contains(unparsable, col_name)
        return when(is_unparsable, f"unparsable_{col_name}").otherwise(
            f"missing_{col_name}"
        )

    reason = (
        when(col("order_id").isNull(), get_null_reason("order_id"))
        .when(col("product_id").isNull(), get_null_reason("product_id"))
        .when(col("known").isNull(), "unknown_product")
    )
    joined = lookup_join(lines, known_products, "product_id", "left")
    return joined.select(*lines.columns, reason.alias("reason"))


def merge_order_lines(validated_lines: DataFrame) -> DataFrame:
    """Aggregate the valid lines into one row per order and product."""
    cart_position = col("add_to_cart_order")
    reordered = col("reordered")
    return (
        validated_lines.filter(col("reason").isNull())
        .groupBy("order_id", "product_id")
        .agg(
            F.min(when(cart_position > 0, cart_position)).alias("add_to_cart_order"),
            F.max(when(reordered.isin(0, 1), reordered)).alias("reordered"),
            count("*").alias("n_lines"),
        )
    )


def compute_reorder_rates(entries: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each product's order count, reorder rate, mean cart position and rank by orders."""
    sales = entries.groupBy("product_id").agg(
        count("*").alias("n_orders"),
        avg("reordered").alias("reorder_rate"),
        avg("add_to_cart_order").alias("mean_cart_place"),
    )
    rates = products.join(sales, "product_id", "left").withColumn(
        "n_orders", coalesce_zero("n_orders")
    )
    ranked = add_row_index(rates, [desc("n_orders"), "product_id"], "place")
    return ranked.withColumn("place", col("place") + 1)


def build_named_baskets(
    lines: DataFrame, products: DataFrame, key_range: Column | None = None
) -> DataFrame:
    """Return ``order_id, items`` with each order's sorted product names, including duplicates.

    Only the two id columns are shuffled, once, and names are joined afterwards. Given a store's
    ``key_range`` for the order, and if ``products`` can be broadcast, each partition spans few ranges.
    """
    ids = lines.select("order_id", "product_id").dropna()
    if key_range is None:
        partitioned = ids.repartition("order_id")
        group_keys = ["order_id"]
    else:
        n_partitions, partition_id = _plan_range_partitions(ids, key_range)
        # Also grouping by partition id tells Spark that each order's rows are already co-located.
        partitioned = ids.repartitionById(n_partitions, partition_id)
        group_keys = ["order_id", partition_id.alias("task")]
    named_lines = lookup_join(
        partitioned, products.dropna(subset="product_name"), "product_id"
    )
    items = sort_array(collect_list("product_name")).alias("items")
    return named_lines.groupBy(group_keys).agg(items).select("order_id", "items")


def _plan_range_partitions(lines: DataFrame, key_range: Column) -> tuple[int, Column]:
    """Return the partition count and each order's partition id, so partitions share few key ranges.

    A store has a bounded number of ranges. Their cumulative line counts give offsets, which are
    split evenly into partitions, and an order's hash sets its offset within its range. Unlike the
    sampling in ``repartitionByRange``, these exact counts also bound the partition size.
    """
    spark = lines.sparkSession
    counts = dict(lines.groupBy(key_range).count().collect())
    n_lines = sum(counts.values()) or 1
    min_partitions = math.ceil(n_lines / MAX_BASKET_LINES.of(spark))
    n_partitions = max(min_partitions, 2 * spark.sparkContext.defaultParallelism)

    sizes = (counts.get(range_id, 0) for range_id in range(max(counts, default=0) + 1))
    starts = string_array([str(n) for n in accumulate(sizes, initial=0)]).cast(
        "array<bigint>"
    )
    start = starts[key_range]
    end = starts[key_range + 1]
    offset = start + pmod(xxhash64("order_id"), end - start)
    return n_partitions, (offset / n_lines * n_partitions).cast("int")


def merge_stored_baskets(new_baskets: DataFrame, stored: DataFrame) -> DataFrame:
    """Return ``new_baskets`` merged with the items already stored for the same orders."""
    joined = new_baskets.join(
        stored.withColumnRenamed("items", "earlier"), "order_id", "left"
    )
    items = sort_array(concat("items", coalesce("earlier", array())))
    return joined.select("order_id", items.alias("items"))


def format_baskets(baskets: DataFrame) -> DataFrame:
    """Return ``order_id, n_items, basket``, with the items serialised as a JSON list."""
    return baskets.select(
        "order_id",
        size("items").cast("bigint").alias("n_items"),
        to_json("items").alias("basket"),
    )


def is_legacy_basket(line: Column) -> Column:
    return line.startswith(LEGACY_PREFIX) & line.endswith(LEGACY_SUFFIX)


def parse_legacy_baskets(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Parse non-empty legacy baskets into ``line_id, items``, each with a name and a nullable id.

    Names may contain the separator, so matching is greedy from left to right: an item is the
    longest n-gram of tokens that is a product name, or else a single token. Only n-grams with as
    many tokens as some product name are looked up.
    """
    product_lookup = checkpoint(
        products.filter(col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(F.min("product_id").alias("product_id"))
    )
    name_token_counts = collect_set(size(split("product_name", LEGACY_SEPARATOR)))
    ngram_sizes = sorted({1, *product_lookup.agg(name_token_counts).first()[0]})

    line = col("raw_line")
    payload_length = length(line) - len(LEGACY_PREFIX) - len(LEGACY_SUFFIX)
    payload = line.substr(lit(len(LEGACY_PREFIX) + 1), payload_length)
    ngram = array_join(F.slice("pieces", "start", "span"), LEGACY_SEPARATOR)
    ngrams = (
        lines.filter(is_legacy_basket(line) & (payload_length > 0))
        .select("line_id", split(payload, LEGACY_SEPARATOR).alias("pieces"))
        .withColumn("span", explode(lit(ngram_sizes)))
        .filter(col("span") <= size("pieces"))
        .withColumn(
            "start", explode(sequence(lit(1), size("pieces") - col("span") + 1))
        )
        .select("line_id", "start", "span", ngram.alias("product_name"))
    )
    longest_first = (-col("span")).alias("precedence")
    candidate = struct("start", longest_first, "span", "product_name", "product_id")
    return (
        lookup_join(ngrams, product_lookup, "product_name", "left")
        .filter(col("product_id").isNotNull() | (col("span") == 1))
        .groupBy("line_id")
        .agg(sort_array(collect_list(candidate)).alias("candidates"))
        .select("line_id", _select_longest_matches(col("candidates")).alias("items"))
    )


def _select_longest_matches(candidates: Column) -> Column:
    """Select a line's items from its candidate n-grams, sorted by start and then longest first.

    A multi-token n-gram is selected unless it overlaps the previously selected one. Each token
    left uncovered becomes a separate item.
    """

    def get_end(ngram: Column) -> Column:
        return ngram["start"] + ngram["span"] - 1

    def append_if_disjoint(acc: Column, ngram: Column) -> Column:
        overlaps = ngram["start"] <= get_end(try_element_at(acc, lit(-1)))
        return when(overlaps, acc).otherwise(array_append(acc, ngram))

    def add_uncovered_tokens(acc: Column) -> Column:
        covered = flatten(transform(acc, lambda x: sequence(x["start"], get_end(x))))
        uncovered = let_bind(
            F.filter(candidates, lambda ngram: ngram["span"] == 1),
            lambda tokens: transform(
                array_except(tokens["start"], covered), lambda start: tokens[start - 1]
            ),
        )
        return sort_array(concat(acc, uncovered))

    multi_token = F.filter(candidates, lambda ngram: ngram["span"] > 1)
    selected = aggregate(
        multi_token, F.slice(candidates, 1, 0), append_if_disjoint, add_uncovered_tokens
    )
    return transform(
        selected, lambda ngram: ngram.dropFields("start", "precedence", "span")
    )
