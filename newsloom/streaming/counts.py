"""Streaming jobs that keep running counts in Spark's state store and commit them after each batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    broadcast,
    col,
    count,
    explode,
    lit,
)

from newsloom.functions.text import ALL_ARTICLES_TERM, split_words
from newsloom.functions.weights import smooth_idf
from newsloom.jobs.inputs import load_topics
from newsloom.operators import labelled_news
from newsloom.operators.corpus import clean_articles
from newsloom.operators.joins import fits_broadcast, lookup_join
from newsloom.sources import readers, schemas
from newsloom.sources.scratch import materialize
from newsloom.sources.store import Commit, TableStore
from newsloom.streaming.runner import run_stream


def stream_topic_trends(
    spark: SparkSession,
    labelled: str,
    catalog: str,
    output: str,
    *,
    years: Sequence[int] = labelled_news.TREND_YEARS,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the yearly ``trends`` table as files of labelled headlines arrive.

    The state holds one row of counts per label, so it does not grow with the number of headlines.
    """
    topics = load_topics(spark, catalog)
    store = TableStore(spark, output)
    news = readers.read_stream(
        spark,
        labelled,
        schemas.LABELLED_NEWS,
        schemas.LABELLED_NEWS_HEADER,
        files_per_batch,
    )

    known_labels = labelled_news.map_labels_to_classes(topics).select("topic")
    if fits_broadcast(known_labels):
        # Unknown labels do not affect the trends, so keep them out of the state store.
        news = news.join(broadcast(known_labels), "topic", "left_semi")

    def write_trends(label_counts: DataFrame, commit: Commit) -> None:
        series = labelled_news.build_trend_series(
            topics, materialize(label_counts), years
        )
        commit.replace(
            "trends", series.select("topic_id", "label", "news_year", "n", "total")
        )

    run_stream(
        labelled_news.count_labels(news, years),
        store,
        write_trends,
        "complete",
        interval,
    )
    return store.read("trends")


def stream_document_frequency(
    spark: SparkSession,
    corpus: str,
    output: str,
    *,
    stop_words: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each term's document frequency in ``frequencies`` as articles arrive.

    Each batch upserts only the terms it updated and saves the corpus size in the same commit.
    """
    store = TableStore(spark, output)
    stop_words_df = readers.read_stop_words(spark, stop_words).toDF("term")
    if interval:
        readers.wait_for_first_file(spark, corpus)
    articles = readers.read_stream(
        spark, corpus, schemas.ARTICLES, files_per_batch=files_per_batch, by_name=True
    )
    distinct_terms = array_union(split_words("content"), array(lit(ALL_ARTICLES_TERM)))
    running_counts = (
        clean_articles(articles)
        .select("published_at", explode(distinct_terms).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("df"), F.min("published_at").alias("first_seen"))
    )

    def upsert_frequencies(updated_counts: DataFrame, commit: Commit) -> None:
        updated_counts = materialize(updated_counts)
        term_counts = updated_counts.filter(col("term") != ALL_ARTICLES_TERM)
        commit.upsert(
            "frequencies",
            lookup_join(term_counts, stop_words_df, "term", "left_anti"),
            "term",
        )
        commit.note(
            "n_docs",
            updated_counts.agg(F.max("df")).first()[0] or store.note("n_docs", 0),
        )

    run_stream(
        running_counts, store, upsert_frequencies, "update", interval, state_grows=True
    )
    n_docs = lit(store.note("n_docs")).cast("bigint")
    idf = smooth_idf(col("df"), n_docs)
    frequencies = store.read("frequencies")
    return frequencies.select(
        "term", n_docs.alias("n_docs"), "df", idf.alias("idf"), "first_seen"
    )
