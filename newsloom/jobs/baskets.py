"""Jobs that write basket files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, sort_array

from newsloom.operators import baskets
from newsloom.sources import filesystem, readers, writers
from newsloom.sources.scratch import materialize


def build_baskets(
    spark: SparkSession, lines: str, products: str, output: str
) -> DataFrame:
    """Group order lines into a basket of product names per order, and write one basket per line."""
    filesystem.require_path_absent(spark, output)
    baskets_df = materialize(
        baskets.build_named_baskets(
            readers.read_order_lines(spark, lines),
            readers.read_products(spark, products),
        )
    )
    writers.write_baskets(baskets_df, output)
    return baskets.format_baskets(baskets_df)


def import_legacy_baskets(
    spark: SparkSession, export: str, products: str, output: str
) -> DataFrame:
    """Parse a legacy basket export into items with product ids.

    Writes two directories under ``output``: ``baskets``, in the same format as ``build_baskets``,
    and ``quarantine``, which holds the malformed lines.
    """
    filesystem.require_path_absent(spark, output)
    lines = readers.read_lines(spark, export)
    products_df = readers.read_products(spark, products)
    parsed_df = materialize(baskets.parse_legacy_baskets(lines, products_df))
    product_names = sort_array("items.product_name").alias("items")
    writers.write_baskets(parsed_df.select(product_names), f"{output}/baskets")
    malformed_df = lines.filter(~baskets.is_legacy_basket(col("raw_line")))
    writers.write_csv(malformed_df, f"{output}/quarantine")
    items = parsed_df.select("line_id", posexplode("items").alias("pos", "item"))
    return items.select("line_id", "pos", "item.*")
