"""Test that incremental and streaming results are unaffected by batching, restarts and reruns."""

from functools import partial

import pytest

from newsloom.jobs import updates
from newsloom.jobs.backfill import backfill_assignments
from newsloom.plans import streams_sql, updates_sql
from newsloom.sources.store import TableStore
from newsloom.streaming import baskets, counts, feed
from tests.odd_tables import ARTICLES, ARTICLE_FEED, ROWS_BY_TABLE, write_table
from tests.support import (
    assert_tables_equal,
    rows,
    run_duckdb_sql,
    stop_at_commit,
    write_file,
)


@pytest.fixture(scope="module")
def model(odd):
    return odd.saved_model()


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes a slice of an edge-case table as a separate input file."""

    def write_batch(table: str, start: int, end: int | None) -> None:
        write_table(
            tmp_path / "inbox" / f"{start}.parquet",
            table,
            ROWS_BY_TABLE[table][start:end],
        )

    return write_batch


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.mark.parametrize(
    "name",
    [
        "merge_article_feed",
        "upsert_assignments",
        "refresh_idf_model",
        "update_story_threads",
    ],
)
def test_feed_updates_are_atomic_and_idempotent(
    spark, odd, odd_folder, model, inbox, deliver, store, name
):
    corpus, catalog, stop_words = odd.paths("articles", "topic_catalog", "stop_words")
    job = {
        "merge_article_feed": partial(updates.merge_article_feed, spark, corpus),
        "upsert_assignments": partial(
            updates.upsert_assignments, spark, corpus, catalog, stop_words=stop_words
        ),
        "refresh_idf_model": partial(updates.refresh_idf_model, spark, model, corpus),
        "update_story_threads": partial(
            updates.update_story_threads, spark, corpus, stop_words=stop_words
        ),
    }[name]

    deliver("article_feed", 0, 9)
    job(inbox, store.path)
    snapshot = {table: rows(store.read(table)) for table in store.tables()}
    deliver("article_feed", 9, None)
    with stop_at_commit(1):
        job(inbox, store.path)
    assert {table: rows(store.read(table)) for table in store.tables()} == snapshot

    # Run on the second file alone; it contains messages older than those already applied.
    expected = run_duckdb_sql(getattr(updates_sql, name.upper()), odd_folder)
    assert_tables_equal(job(f"{inbox}/9.parquet", store.path), expected)
    assert_tables_equal(job(inbox, store.path), expected)


def test_backfill_resumes_and_reprocesses_selected_months(
    spark, odd, odd_folder, store, tmp_path
):
    def run_backfill(corpus, **options):
        catalog, stop_words = odd.paths("topic_catalog", "stop_words")
        return backfill_assignments(
            spark,
            corpus,
            catalog,
            store.path,
            stop_words=stop_words,
            months_per_commit=4,
            **options,
        )

    def get_data_files():
        return set(store.read("assignments").inputFiles())

    with stop_at_commit(3):
        run_backfill(odd.path("articles"))
    files_before_resume = get_data_files()
    assert store.partitions("assignments") == [
        "2014-06",
        "2015-12",
        "2016-01",
        "2016-05",
    ]
    summary_df = run_backfill(odd.path("articles"))
    assert_tables_equal(
        summary_df, run_duckdb_sql(updates_sql.BACKFILL_ASSIGNMENTS, odd_folder)
    )
    files_after_resume = get_data_files()
    assert files_before_resume < files_after_resume

    empty_articles = [
        (doc_id, title, "", *rest) for doc_id, title, _, *rest in ARTICLES
    ]
    corrected_path = write_table(tmp_path / "blank.parquet", "articles", empty_articles)
    reprocessed_df = run_backfill(corrected_path, redo=["2017-03"])
    assert set(rows(reprocessed_df)) - set(rows(summary_df)) == {
        ("2017-03", 4, 0, 0, 4, None)
    }
    assert all(
        "news_month=2017-03" in file for file in files_after_resume ^ get_data_files()
    )


STREAM_SOURCE_TABLES = {
    "stream_assign_topics": "article_feed",
    "stream_daily_topic_counts": "article_feed",
    "stream_topic_bursts": "article_feed",
    "stream_live_topic_totals": "article_feed",
    "stream_topic_trends": "labelled_news",
    "stream_document_frequency": "articles",
    "stream_baskets": "order_lines",
}


@pytest.mark.parametrize("name", STREAM_SOURCE_TABLES)
def test_stream_recovers_from_two_failures(
    spark, odd, odd_folder, model, inbox, deliver, store, name
):
    corpus, catalog, stop_words = odd.paths("articles", "topic_catalog", "stop_words")
    stream = {
        "stream_assign_topics": partial(feed.stream_assign_topics, spark, model, inbox),
        "stream_daily_topic_counts": partial(
            feed.stream_daily_topic_counts, spark, model, inbox
        ),
        "stream_topic_bursts": partial(feed.stream_topic_bursts, spark, model, inbox),
        "stream_live_topic_totals": partial(
            feed.stream_live_topic_totals,
            spark,
            corpus,
            catalog,
            inbox,
            stop_words=stop_words,
        ),
        "stream_topic_trends": partial(
            counts.stream_topic_trends, spark, inbox, catalog
        ),
        "stream_document_frequency": partial(
            counts.stream_document_frequency, spark, inbox, stop_words=stop_words
        ),
        "stream_baskets": partial(
            baskets.stream_baskets, spark, inbox, odd.path("products")
        ),
    }[name]
    run = partial(stream, store.path, files_per_batch=1)

    deliver(STREAM_SOURCE_TABLES[name], 0, 5)
    with stop_at_commit(2 if name == "stream_live_topic_totals" else 1, published=True):
        run()
    deliver(STREAM_SOURCE_TABLES[name], 5, 10)
    deliver(STREAM_SOURCE_TABLES[name], 10, None)
    with stop_at_commit(2):
        run()
    assert store.note("last_batch") == 1
    assert_tables_equal(
        run(), run_duckdb_sql(getattr(streams_sql, name.upper()), odd_folder)
    )


def test_late_messages_are_deduplicated(spark, model, store, tmp_path):
    feed_path = write_table(tmp_path / "feed.parquet", "article_feed", ARTICLE_FEED * 2)
    feed.stream_daily_topic_counts(spark, model, feed_path, store.path)
    assert rows(store.read("late_messages"), "feed_id") == [(2,), (9,), (10,), (12,)]


def test_csv_stream_handles_initially_empty_source(spark, odd, inbox, store, tmp_path):
    (tmp_path / "inbox").mkdir()
    run = partial(
        counts.stream_topic_trends, spark, inbox, odd.path("topic_catalog"), store.path
    )
    assert set(rows(run(), "n", "total")) == {(0, 0)}
    write_file(
        tmp_path / "inbox" / "1.csv", 'News,Topic,Year\r\n"A, b","news,",2017\r\n'
    )
    assert rows(run().filter("n > 0")) == [(1, "news", 2017, 1, 1)]


def test_corpus_stream_resolves_columns_and_uses_rocksdb_state_store(
    spark, store, tmp_path
):
    write_file(tmp_path / "in" / "1.csv", 'Content,title\n"war\nand peace",A\nwar,B\n')
    frequencies_df = counts.stream_document_frequency(
        spark, str(tmp_path / "in"), store.path
    )
    assert rows(frequencies_df, "term", "n_docs", "df") == [
        ("peace", 2, 1),
        ("war", 2, 2),
    ]
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "store/_stream/offsets/0").read_text()
    )
