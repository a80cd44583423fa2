"""Batch updates and backfills of stored tables."""

from pyspark.sql import DataFrame, SparkSession

from newsloom.jobs import backfill, updates
from newsloom.plans.archive import Archive


def merge_article_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's inserts, updates and deletes into the corpus."""
    archive = Archive(spark, data_dir)
    return updates.merge_article_feed(
        spark, *archive.paths("articles", "article_feed"), archive.output()
    )


def upsert_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stored assignments, relabelling only the articles changed by the feed."""
    archive = Archive(spark, data_dir)
    return archive.run(
        updates.upsert_assignments, "articles", "topic_catalog", "article_feed"
    )


def refresh_idf_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog term's document frequency and IDF before and after applying the feed."""
    archive = Archive(spark, data_dir)
    input_paths = archive.paths("articles", "article_feed")
    return updates.refresh_idf_model(
        spark, archive.saved_model(), *input_paths, archive.output()
    )


def restate_topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles per topic and year before and after the feed, with deltas by cause."""
    archive = Archive(spark, data_dir)
    return archive.run(
        updates.restate_topic_trends, "articles", "article_feed", "topic_catalog"
    )


def update_story_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed to the story threads, extending, merging and splitting them as needed."""
    return Archive(spark, data_dir).run(
        updates.update_story_threads, "articles", "article_feed"
    )


def backfill_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the whole archive's assignments by month and return per-month statistics."""
    return Archive(spark, data_dir).run(
        backfill.backfill_assignments, "articles", "topic_catalog"
    )
