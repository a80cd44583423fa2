"""Incrementally update stored story threads as articles are added, revised and withdrawn.

A stored row has an article's keywords, timestamp and thread, but not its text. A change can only
split the article's previous thread or merge the threads it now links to, so only those threads are
recomputed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_distinct, explode, lit, when

from newsloom.operators import changes, threads
from newsloom.operators.corpus import clean_articles, count_all_terms
from newsloom.operators.joins import lookup_join
from newsloom.operators.threads import LinkRule
from newsloom.operators.vocabulary import weigh_by
from newsloom.sources.scratch import materialize

_THREAD_COLUMNS = ("thread_id", "thread_size", "started_at", "n_previous_threads")


def build_initial_threads(
    docs: DataFrame, doc_freqs: DataFrame, n_docs: int, rule: LinkRule = LinkRule()
) -> DataFrame:
    """Build the archive's threads in the schema that :func:`compute_thread_upserts` expects."""
    articles = docs.select("doc_id", "published_at")
    weighted_terms = weigh_by(docs, doc_freqs, n_docs)
    article_keywords = materialize(
        threads.with_keywords(articles, weighted_terms, rule)
    )
    threaded = article_keywords.join(
        threads.group_into_threads(article_keywords, rule), "doc_id"
    ).withColumns(
        {
            "previous_thread_id": col("thread_id"),
            "n_previous_threads": lit(1).cast("bigint"),
        }
    )
    return changes.with_archive_version(threaded).drop("origin")


def compute_thread_upserts(
    feed: DataFrame,
    stored: DataFrame,
    stop_words: DataFrame,
    doc_freqs: DataFrame,
    n_docs: int,
    rule: LinkRule = LinkRule(),
) -> DataFrame:
    """Return the thread rows to upsert, weighting keywords by the archive's document frequencies."""
    is_removed = col("withdrawn") | col("content").isNull()
    content = when(is_removed, "").otherwise(col("content")).alias("content")
    version_cols = *changes.VERSION_COLUMNS, is_removed.alias("removed")
    messages = feed.select("doc_id", *version_cols, "published_at", content)
    with_counts = count_all_terms(clean_articles(messages), stop_words)
    docs = materialize(
        changes.get_unapplied_messages(
            with_counts, stored, "thread_id", "previous_thread_id"
        )
    )
    articles = docs.select("*", "stored.*").drop("term_counts", "stored")
    weighted_terms = weigh_by(docs, doc_freqs, n_docs)
    changed = materialize(threads.with_keywords(articles, weighted_terms, rule))

    unchanged = lookup_join(
        changes.drop_deleted(stored), changed.select("doc_id"), "doc_id", "left_anti"
    )
    affected_threads = (
        changed.select("thread_id")
        .union(_find_candidate_threads(unchanged, changed, rule))
        .distinct()
    )
    neighbours = lookup_join(
        unchanged, materialize(affected_threads), "thread_id", "left_semi"
    )
    members = neighbours.drop(*_THREAD_COLUMNS).unionByName(
        changes.drop_deleted(changed).drop(*_THREAD_COLUMNS)
    )
    members = materialize(members)
    threaded = materialize(
        members.join(threads.group_into_threads(members, rule), "doc_id")
    )
    n_previous = count_distinct("previous_thread_id").alias("n_previous_threads")
    with_counts = lookup_join(
        threaded, threaded.groupBy("thread_id").agg(n_previous), "thread_id"
    )
    tombstones = changed.filter("removed").drop("thread_id")
    return with_counts.unionByName(tombstones, allowMissingColumns=True).select(
        *stored.columns
    )


def _find_candidate_threads(
    unchanged: DataFrame, changed: DataFrame, rule: LinkRule
) -> DataFrame:
    """Return the ``thread_id`` of unchanged articles that could link to a changed article.

    Candidates share a keyword combination with it in the same or an adjacent time bucket.
    """
    nearby_buckets = array(
        *(col("slot") + offset * rule.gap_micros for offset in (-1, 0, 1))
    )
    probe_keys = threads.build_blocking_keys(changed, rule).select(
        "shared", explode(nearby_buckets).alias("slot")
    )
    unchanged_keys = threads.build_blocking_keys(unchanged, rule, "thread_id")
    return lookup_join(
        unchanged_keys, probe_keys.distinct(), probe_keys.columns, "left_semi"
    ).select("thread_id")
