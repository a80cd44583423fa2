"""Streaming jobs that consume the article change feed.

Messages are accepted however late they arrive, so no job uses a watermark. Deduplication relies on
lookups in the stored tables, which makes it independent of executor memory and batch boundaries.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from newsloom.functions.dates import utc_day
from newsloom.jobs.updates import initialize_assignments
from newsloom.operators import changes
from newsloom.operators.corpus import clean_articles
from newsloom.operators.coverage import detect_count_spikes, count_articles_by_topic
from newsloom.operators.joins import filter_by_keys
from newsloom.operators.model import ScoringModel
from newsloom.operators.scoring import assign_best_topic
from newsloom.sources import readers, schemas
from newsloom.sources.models import load_model
from newsloom.sources.scratch import materialize
from newsloom.sources.store import Commit, TableStore
from newsloom.streaming.runner import run_stream


def stream_assign_topics(
    spark: SparkSession,
    model: str,
    feed: str,
    output: str,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Label deduplicated feed messages with a saved model and append them to ``assignments``."""
    scoring_model = load_model(TableStore(spark, model))
    store = TableStore(spark, output)

    def append_assignments(batch_df: DataFrame, commit: Commit) -> None:
        new_assignments = _label_new_versions(
            batch_df, scoring_model, store, "assignments", "doc_id", "title"
        )
        commit.append("assignments", new_assignments, "feed_id")

    run_stream(
        _read_feed_stream(spark, feed, files_per_batch),
        store,
        append_assignments,
        interval=interval,
    )
    return store.read("assignments")


def stream_daily_topic_counts(
    spark: SparkSession,
    model: str,
    feed: str,
    output: str,
    *,
    late_after_hours: int = 24,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``daily_counts`` of messages per topic and log late arrivals in ``late_messages``."""
    scoring_model = load_model(TableStore(spark, model))
    store = TableStore(spark, output)
    late_threshold_micros = timedelta(hours=late_after_hours) // timedelta(
        microseconds=1
    )
    is_late = (
        unix_micros("received_at") - unix_micros("changed_at") > late_threshold_micros
    )

    def update_daily_counts(batch_df: DataFrame, commit: Commit) -> None:
        new_messages = _label_new_versions(
            batch_df,
            scoring_model,
            store,
            "messages",
            "doc_id",
            "changed_at",
            "received_at",
        )
        new_messages = commit.append(
            "messages", new_messages.drop("label", "score"), "feed_id"
        )
        commit.append("late_messages", new_messages.filter(is_late))
        counts = new_messages.select(
            utc_day("changed_at").alias("news_day"),
            "topic_id",
            (~is_late).cast("bigint").alias("n_on_time"),
            is_late.cast("bigint").alias("n_late"),
        )
        if "daily_counts" in store.tables():
            counts = counts.unionByName(store.read("daily_counts"))
        sum_exprs = (F.sum(name).alias(name) for name in ("n_on_time", "n_late"))
        commit.replace(
            "daily_counts", counts.groupBy("news_day", "topic_id").agg(*sum_exprs)
        )

    run_stream(
        _read_feed_stream(spark, feed, files_per_batch),
        store,
        update_daily_counts,
        interval=interval,
    )
    return store.read("daily_counts")


def stream_topic_bursts(
    spark: SparkSession,
    model: str,
    feed: str,
    output: str,
    *,
    days: int = 7,
    factor: int = 2,
    min_messages: int = 3,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``alerts`` for days when a topic's message count spikes above its trailing mean.

    Every batch recomputes the alerts from ``daily_counts``, so an alert appears as soon as its
    condition is met, and late messages can correct or retract it.
    """
    scoring_model = load_model(TableStore(spark, model))
    store = TableStore(spark, output)
    news_day = utc_day("changed_at").alias("news_day")

    def update_alerts(batch_df: DataFrame, commit: Commit) -> None:
        new_messages = _label_new_versions(
            batch_df, scoring_model, store, "messages", "changed_at"
        )
        new_messages = commit.append(
            "messages", new_messages.select("feed_id", "topic_id", news_day), "feed_id"
        )
        # A message excluded from the counts still marks its day as covered by the feed.
        covered_days = batch_df.select(lit(None), news_day, lit(0))
        counts = new_messages.select("topic_id", "news_day", lit(1).alias("n")).union(
            covered_days
        )
        if "daily_counts" in store.tables():
            counts = counts.union(store.read("daily_counts"))
        merged_counts = counts.groupBy("topic_id", "news_day").agg(
            F.sum("n").alias("n")
        )
        daily_counts = commit.replace("daily_counts", merged_counts)
        first_day = daily_counts.agg(F.min("news_day")).scalar()
        topic_counts = daily_counts.dropna(subset="topic_id")
        commit.replace(
            "alerts",
            detect_count_spikes(topic_counts, first_day, days, factor, min_messages),
        )

    run_stream(
        _read_feed_stream(spark, feed, files_per_batch),
        store,
        update_alerts,
        interval=interval,
    )
    return store.read("alerts")


def stream_live_topic_totals(
    spark: SparkSession,
    corpus: str,
    catalog: str,
    feed: str,
    output: str,
    *,
    stop_words: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each topic's article count as articles are added, revised and withdrawn.

    ``assignments`` and ``totals`` are updated in the same commit. Totals are updated incrementally
    from each batch's deltas, so the full corpus is counted only once.
    """
    store = TableStore(spark, output)
    initialize_assignments(store, corpus, catalog, stop_words)
    model = load_model(store)

    def get_totals() -> DataFrame:
        if "totals" in store.tables():
            return store.read("totals")
        counts = count_articles_by_topic(
            changes.drop_deleted(store.read("assignments")), model.topics
        )
        return counts.select(
            "topic_id", col("n").alias("n_start"), col("n").alias("n_now")
        )

    def apply_changes(batch_df: DataFrame, commit: Commit) -> None:
        stored_assignments = store.read("assignments", around=batch_df)
        upserts = materialize(
            changes.build_assignment_upserts(batch_df, stored_assignments, model)
        )
        commit.upsert("assignments", upserts.drop("stored"), "doc_id")
        deltas = changes.compute_topic_deltas(upserts).withColumnRenamed(
            "step", "n_now"
        )
        sum_exprs = (F.sum(name).alias(name) for name in ("n_start", "n_now"))
        totals_with_deltas = get_totals().unionByName(deltas, allowMissingColumns=True)
        commit.replace("totals", totals_with_deltas.groupBy("topic_id").agg(*sum_exprs))

    run_stream(
        _read_feed_stream(spark, feed, files_per_batch),
        store,
        apply_changes,
        interval=interval,
    )
    return get_totals()


def _read_feed_stream(
    spark: SparkSession, path: str, files_per_batch: int | None
) -> DataFrame:
    return readers.read_stream(
        spark, path, schemas.ARTICLE_FEED, files_per_batch=files_per_batch
    )


def _label_new_versions(
    batch_df: DataFrame,
    model: ScoringModel,
    store: TableStore,
    dedup_table: str,
    *extra_columns: str,
) -> DataFrame:
    """Label the batch's article versions whose ``feed_id`` is not already in ``dedup_table``."""
    versions = batch_df.filter(~col("withdrawn")).select(
        "feed_id", *extra_columns, "content"
    )
    docs = materialize(
        model.count_terms(clean_articles(versions)).dropDuplicates(["feed_id"])
    )
    if dedup_table in store.tables():
        processed_ids = filter_by_keys(
            store.read(dedup_table, around=docs).select("feed_id"), docs, "feed_id"
        )
        docs = materialize(docs.join(processed_ids, "feed_id", "left_anti"))
    return assign_best_topic(docs, model, key="feed_id")
