"""Streaming job that builds baskets from order lines."""

from pyspark.sql import DataFrame, SparkSession

from newsloom.operators.baskets import (
    format_baskets,
    merge_stored_baskets,
    build_named_baskets,
)
from newsloom.operators.joins import fits_broadcast, filter_by_keys
from newsloom.settings import MAX_KEYS_PER_RANGE
from newsloom.sources import readers, schemas
from newsloom.sources.scratch import materialize
from newsloom.sources.store import Commit, TableStore, key_range
from newsloom.streaming.runner import run_stream


def stream_baskets(
    spark: SparkSession,
    lines: str,
    products: str,
    output: str,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert each order's basket into ``baskets`` as its lines arrive, no matter how late.

    State is kept in the stored table, so completed orders use no memory.
    """
    store = TableStore(spark, output)
    product_names = readers.read_products(spark, products)

    def upsert_baskets(batch_df: DataFrame, commit: Commit) -> None:
        is_first_batch = "baskets" not in store.tables()
        # Baskets are built and written in the same tasks, unless a shuffle join separates the steps.
        pre_partitioned = is_first_batch and fits_broadcast(product_names)
        partition_expr = (
            key_range("order_id", MAX_KEYS_PER_RANGE.of(spark))
            if pre_partitioned
            else None
        )
        upserts = build_named_baskets(batch_df, product_names, partition_expr)
        if not is_first_batch:
            batch_baskets = materialize(upserts)
            stored_baskets = filter_by_keys(
                store.read("baskets", around=batch_baskets), batch_baskets, "order_id"
            )
            upserts = merge_stored_baskets(batch_baskets, stored_baskets)
        commit.upsert("baskets", upserts, "order_id", pre_partitioned)

    stream_df = readers.read_stream(
        spark,
        lines,
        schemas.ORDER_LINES,
        files_per_batch=files_per_batch,
        multiLine=False,
    )
    run_stream(stream_df, store, upsert_baskets, interval=interval)
    return format_baskets(store.read("baskets"))
