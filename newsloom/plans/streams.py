"""Queries that run each stream over all input in a data directory and return its output."""

from pyspark.sql import DataFrame, SparkSession

from newsloom.plans.archive import Archive
from newsloom.streaming import baskets, counts, feed


def stream_assign_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a topic to every article version in the feed using the archive's saved model."""
    archive = Archive(spark, data_dir)
    model = archive.saved_model()
    feed_path = archive.path("article_feed")
    return feed.stream_assign_topics(spark, model, feed_path, archive.output())


def stream_daily_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed messages per day and topic, reporting late arrivals separately."""
    archive = Archive(spark, data_dir)
    model = archive.saved_model()
    feed_path = archive.path("article_feed")
    return feed.stream_daily_topic_counts(spark, model, feed_path, archive.output())


def stream_topic_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a topic's message count reached twice its mean over the previous 7 days."""
    archive = Archive(spark, data_dir)
    model = archive.saved_model()
    feed_path = archive.path("article_feed")
    return feed.stream_topic_bursts(spark, model, feed_path, archive.output())


def stream_live_topic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles per topic before and after applying the feed."""
    archive = Archive(spark, data_dir)
    return archive.run(
        feed.stream_live_topic_totals, "articles", "topic_catalog", "article_feed"
    )


def stream_topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled headlines per topic and year."""
    archive = Archive(spark, data_dir)
    input_paths = archive.paths("labelled_news", "topic_catalog")
    return counts.stream_topic_trends(spark, *input_paths, archive.output())


def stream_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's document frequency, IDF and first-seen timestamp."""
    return Archive(spark, data_dir).run(counts.stream_document_frequency, "articles")


def stream_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a basket of product names for each order."""
    archive = Archive(spark, data_dir)
    return baskets.stream_baskets(
        spark, *archive.paths("order_lines", "products"), archive.output()
    )
