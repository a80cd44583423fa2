"""Group articles into story threads by shared keywords and publication time."""

from dataclasses import dataclass
from datetime import timedelta
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    get,
    lag,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    unix_micros,
    when,
)

from newsloom.functions.weights import argmax
from newsloom.operators.components import connected_components
from newsloom.operators.joins import lookup_join
from newsloom.operators.vocabulary import heaviest_terms, weigh_terms
from newsloom.sources.scratch import materialize


@dataclass(frozen=True)
class LinkRule:
    """Two articles are linked if they share ``n_shared`` keywords and are at most ``gap`` apart."""

    n_keywords: int = 5
    n_shared: int = 3
    gap: timedelta = timedelta(hours=72)

    @property
    def gap_micros(self) -> int:
        return self.gap // timedelta(microseconds=1)


def build_story_threads(docs: DataFrame, rule: LinkRule = LinkRule()) -> DataFrame:
    """Return ``doc_id, thread_id, thread_size, started_at`` for each doc.

    ``docs`` must be materialized and include ``published_at``. A thread is a connected component of
    linked articles, identified by its lowest ``doc_id``.
    """
    articles = docs.select("doc_id", "published_at")
    return group_into_threads(
        materialize(with_keywords(articles, weigh_terms(docs), rule)), rule
    )


def with_keywords(
    articles: DataFrame, weighted_terms: DataFrame, rule: LinkRule
) -> DataFrame:
    """Add each article's top-weighted terms as a sorted ``keywords`` array (null if it has none)."""
    keywords = sort_array(collect_list("term")).alias("keywords")
    keywords_by_doc = (
        heaviest_terms(weighted_terms, rule.n_keywords).groupBy("doc_id").agg(keywords)
    )
    return articles.join(keywords_by_doc, "doc_id", "left")


def group_into_threads(article_keywords: DataFrame, rule: LinkRule) -> DataFrame:
    """Like :func:`build_story_threads`, for materialized articles that already have ``keywords``."""
    articles = article_keywords.select("doc_id", "published_at")
    edges = _build_spanning_edges(
        build_blocking_keys(article_keywords, rule), rule.gap_micros
    )
    components = connected_components(edges).withColumnRenamed("node", "doc_id")
    members = materialize(components.join(articles, "doc_id"))
    threads = members.groupBy("component").agg(
        F.min("doc_id").alias("thread_id"),
        count("*").alias("thread_size"),
        F.min("published_at").alias("started_at"),
    )
    threaded = lookup_join(
        members.drop("published_at"), materialize(threads), "component"
    )
    return articles.join(threaded, "doc_id", "left").select(
        "doc_id",
        coalesce("thread_id", "doc_id").alias("thread_id"),
        coalesce("thread_size", lit(1)).alias("thread_size"),
        coalesce("started_at", "published_at").alias("started_at"),
    )


def summarize_threads(threads: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the time span, first article and most frequent topic of each multi-article thread.

    ``assignments`` must include ``title``, ``publication`` and ``published_at``. The topic is null
    only if no article in the thread has one.
    """
    members = threads.filter("thread_size > 1").select("doc_id", "thread_id")
    article_struct = struct("published_at", "doc_id", "title", "publication")
    topic_stats = (
        members.join(assignments, "doc_id")
        .groupBy("thread_id", "topic_id")
        .agg(
            count("*").alias("n"),
            F.min(article_struct).alias("opening"),
            F.max("published_at").alias("ended_at"),
        )
    )
    first_article = F.min("opening")
    return topic_stats.groupBy("thread_id").agg(
        F.sum("n").alias("n_articles"),
        first_article["published_at"].alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *(
            first_article[name].alias(f"first_{name}")
            for name in ("doc_id", "title", "publication")
        ),
        argmax("topic_id", col("n")).alias("topic_id"),
    )


def build_blocking_keys(
    article_keywords: DataFrame, rule: LinkRule, *passthrough_cols: str
) -> DataFrame:
    """Return ``doc_id, shared, time, slot`` for each combination of ``rule.n_shared`` keywords.

    ``slot`` is the start of a time bucket of width ``rule.gap``, so linked articles always fall in
    the same or adjacent buckets.
    """
    keyword_combinations = (
        when(
            size("keywords") > indices[-1],
            concat_ws(" ", *(get("keywords", index) for index in indices)),
        )
        for indices in combinations(range(rule.n_keywords), rule.n_shared)
    )
    published_micros = unix_micros("published_at")
    return article_keywords.dropna(subset=["published_at", "keywords"]).select(
        "doc_id",
        *passthrough_cols,
        explode(array_compact(array(*keyword_combinations))).alias("shared"),
        published_micros.alias("time"),
        (published_micros - pmod(published_micros, lit(rule.gap_micros))).alias("slot"),
    )


def _build_spanning_edges(blocking_keys: DataFrame, gap_micros: int) -> DataFrame:
    """Build a linear number of edges with the same connected components as all pairwise links.

    Articles with the same keyword combination and time bucket are all linked, so each gets an edge
    to the bucket's lowest id. Consecutive buckets are linked if the last article of the earlier
    bucket is within ``gap_micros`` of the first article of the later one.
    """
    buckets = blocking_keys.groupBy("shared", "slot").agg(
        F.min("doc_id").alias("anchor"),
        F.min("time").alias("first"),
        F.max("time").alias("last"),
        (count("*") > 1).alias("crowded"),
    )
    bucket_window = Window.partitionBy("shared").orderBy("slot")
    is_within_gap = col("first") - lag("last").over(bucket_window) <= gap_micros
    buckets = materialize(
        buckets.withColumn(
            "earlier", when(is_within_gap, lag("anchor").over(bucket_window))
        )
        .filter(col("crowded") | col("earlier").isNotNull())
        .drop("first", "last")
    )
    intra_bucket_edges = lookup_join(
        blocking_keys, buckets.filter("crowded"), ["shared", "slot"]
    )
    inter_bucket_edges = buckets.filter(col("earlier").isNotNull())
    return intra_bucket_edges.select("doc_id", "anchor").union(
        inter_bucket_edges.select("anchor", "earlier")
    )
