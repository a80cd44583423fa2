"""Jobs that apply the change feed to stored tables.

Each job writes only the changed rows, in a single commit. An interrupted run leaves the previous
state intact, and replaying messages that were already applied is a no-op.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from newsloom.jobs.inputs import load_corpus, load_topics
from newsloom.operators import changes, restatement, thread_updates
from newsloom.operators.corpus import count_all_terms
from newsloom.operators.model import (
    ScoringModel,
    update_model,
    compute_document_frequency,
    fit_corpus,
    fit_docs,
)
from newsloom.operators.scoring import assign_best_topic
from newsloom.sources import readers
from newsloom.sources.models import load_model, save_model
from newsloom.sources.scratch import materialize
from newsloom.sources.store import TableStore


def merge_article_feed(
    spark: SparkSession, corpus: str, feed: str, output: str
) -> DataFrame:
    """Merge article inserts, updates and deletes into a table initialized from ``corpus``."""
    store = TableStore(spark, output)
    if "articles" not in store.tables():
        with store.commit() as commit:
            archive = changes.with_archive_version(readers.read_corpus(spark, corpus))
            commit.replace("articles", archive, "doc_id")
    messages = readers.read_feed(spark, feed)
    upserts = changes.build_corpus_upserts(
        messages, store.read("articles", around=messages)
    )
    with store.commit() as commit:
        commit.upsert("articles", upserts, "doc_id")
    return changes.drop_deleted(store.read("articles")).drop("changed_at", "removed")


def initialize_assignments(
    store: TableStore, corpus: str, catalog: str, stop_words: str | None
) -> None:
    """Store the archive's assignments and their model, unless the assignments already exist."""
    if "assignments" in store.tables():
        return
    spark = store.spark
    stop_list = readers.read_stop_words(spark, stop_words)
    docs, model = fit_corpus(
        load_corpus(spark, corpus), load_topics(spark, catalog), stop_list
    )
    with store.commit() as commit:
        save_model(commit, model)
        commit.replace(
            "assignments",
            changes.build_initial_assignments(assign_best_topic(docs, model)),
            "doc_id",
        )


def upsert_assignments(
    spark: SparkSession,
    corpus: str,
    catalog: str,
    feed: str,
    output: str,
    *,
    stop_words: str | None = None,
) -> DataFrame:
    """Relabel only the articles that the feed changed, without refitting the archive's model."""
    store = TableStore(spark, output)
    initialize_assignments(store, corpus, catalog, stop_words)
    messages = readers.read_feed(spark, feed)
    stored_assignments = store.read("assignments", around=messages)
    upserts = changes.build_assignment_upserts(
        messages, stored_assignments, load_model(store)
    )
    with store.commit() as commit:
        commit.upsert("assignments", upserts.drop("stored"), "doc_id")
    return changes.drop_deleted(store.read("assignments")).select(
        "doc_id", "topic_id", "label", "score", "origin", "previous_topic_id"
    )


def refresh_idf_model(
    spark: SparkSession, model: str, corpus: str, feed: str, output: str
) -> DataFrame:
    """Update the model incrementally from the changed articles, and save it.

    The result matches a full refit after applying the feed. ``model`` must have been fitted on
    ``corpus``. Returns each term's IDF in the original and the refreshed model.
    """
    original_model = load_model(TableStore(spark, model))
    store = TableStore(spark, output)
    has_revisions = "revisions" in store.tables()
    latest_model = load_model(store) if has_revisions else original_model
    revisions = changes.compute_term_revisions(
        readers.read_feed(spark, feed),
        store.read("revisions") if has_revisions else None,
        readers.read_corpus(spark, corpus),
        latest_model,
    )
    with store.commit() as commit:
        refreshed_model = update_model(
            latest_model, commit.upsert("revisions", revisions, "doc_id")
        )
        save_model(commit, refreshed_model)
    return _get_document_frequencies(original_model, "before").join(
        _get_document_frequencies(refreshed_model, "after"), "term"
    )


def restate_topic_trends(
    spark: SparkSession,
    corpus: str,
    feed: str,
    catalog: str,
    output: str,
    *,
    stop_words: str | None = None,
) -> DataFrame:
    """Apply the full feed, refit and relabel, and break down the changes in yearly topic counts.

    A single commit replaces ``model``, ``assignments``, ``counts`` and ``moves``, which lists the
    articles whose topic or year changed.
    """
    docs, model = fit_corpus(
        load_corpus(spark, corpus, "published_at"),
        load_topics(spark, catalog),
        readers.read_stop_words(spark, stop_words),
    )
    revised_docs = restatement.apply_feed_revisions(
        docs, readers.read_feed(spark, feed), model
    )
    refitted_model = fit_docs(revised_docs, model.terms)
    with TableStore(spark, output).commit() as commit:
        save_model(commit, refitted_model)
        new_assignments = commit.replace(
            "assignments", assign_best_topic(revised_docs, refitted_model)
        )
        transitions = materialize(
            restatement.compute_assignment_changes(
                assign_best_topic(docs, model), new_assignments
            )
        )
        commit.replace("moves", transitions.filter(col("cause").isNotNull()))
        return commit.replace(
            "counts", restatement.compute_restated_counts(transitions)
        )


def update_story_threads(
    spark: SparkSession,
    corpus: str,
    feed: str,
    output: str,
    *,
    stop_words: str | None = None,
) -> DataFrame:
    """Apply the feed to the stored story ``threads``, merging and splitting only affected threads.

    The first run builds the threads from ``corpus`` and stores its document ``frequencies``. Later
    runs do not read the corpus.
    """
    store = TableStore(spark, output)
    stop_list = readers.read_stop_words(spark, stop_words)
    if "threads" not in store.tables():
        docs = materialize(
            count_all_terms(load_corpus(spark, corpus, "published_at"), stop_list)
        )
        n_docs = docs.count()
        with store.commit() as commit:
            commit.note("n_docs", n_docs)
            frequencies = commit.replace(
                "frequencies", compute_document_frequency(docs)
            )
            initial_threads = thread_updates.build_initial_threads(
                docs, frequencies, n_docs
            )
            commit.replace("threads", initial_threads, "doc_id")
    upserts = thread_updates.compute_thread_upserts(
        readers.read_feed(spark, feed),
        store.read("threads"),
        stop_list,
        store.read("frequencies"),
        store.note("n_docs"),
    )
    with store.commit() as commit:
        commit.upsert("threads", upserts, "doc_id")
    history_cols = "previous_thread_id", "n_previous_threads"
    threads = changes.drop_deleted(store.read("threads"))
    return threads.select(
        "doc_id", "thread_id", "thread_size", "started_at", *history_cols
    )


def compact_table(spark: SparkSession, store: str, table: str) -> DataFrame:
    """Compact a stored table that has accumulated many commits, to speed up reads."""
    return TableStore(spark, store).compact(table)


def _get_document_frequencies(model: ScoringModel, suffix: str) -> DataFrame:
    n_docs = lit(model.n_docs).cast("bigint")
    term_stats = model.terms.select("term", n_docs, "df", "idf").distinct()
    return term_stats.toDF("term", f"n_{suffix}", f"df_{suffix}", f"idf_{suffix}")
