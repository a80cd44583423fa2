"""Market basket analysis queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from newsloom.jobs import baskets as basket_jobs
from newsloom.operators import affinity, baskets
from newsloom.sources.tables import Tables


def build_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each order's product names into a JSON array."""
    tables = Tables(spark, data_dir)
    return basket_jobs.build_baskets(
        spark, *tables.paths("order_lines", "products"), tables.output()
    )


def import_legacy_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the legacy basket export into items, resolving known product names to ids."""
    tables = Tables(spark, data_dir)
    input_paths = tables.paths("legacy_baskets", "products")
    return basket_jobs.import_legacy_baskets(spark, *input_paths, tables.output())


def product_reorder_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by order count, with their reorder rate and mean cart position."""
    tables = Tables(spark, data_dir)
    products = tables.read("products")
    validated_lines = baskets.validate_order_lines(tables.read("order_lines"), products)
    return baskets.compute_reorder_rates(
        baskets.merge_order_lines(validated_lines), products
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently co-purchased products for each product."""
    return affinity.find_bought_together(_load_baskets(spark, data_dir), k=10)


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components linked by high co-purchase lift."""
    return affinity.group_products(_load_baskets(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the itemsets that occur in at least five baskets and have at least 0.1% support."""
    return affinity.mine_frequent_itemsets(_load_baskets(spark, data_dir)).select(
        affinity.format_itemset("itemset").alias("itemset"),
        size("itemset").alias("n_products"),
        "n_baskets",
        "support",
    )


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive association rules with at least 50% confidence from the frequent itemsets."""
    rules = affinity.derive_association_rules(
        affinity.mine_frequent_itemsets(_load_baskets(spark, data_dir))
    )
    return rules.withColumn("antecedent", affinity.format_itemset("antecedent"))


def basket_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to three additional products per basket using the association rules."""
    product_sets = _load_baskets(spark, data_dir)
    return affinity.recommend(
        product_sets,
        affinity.derive_association_rules(
            affinity.mine_frequent_itemsets(product_sets)
        ),
        k=3,
    )


def recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rules' leave-one-out hit rate on held-out baskets with a best-seller baseline."""
    return affinity.evaluate_hit_rates(_load_baskets(spark, data_dir), k=3)


def _load_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return affinity.product_sets(Tables(spark, data_dir).read("order_lines"))
