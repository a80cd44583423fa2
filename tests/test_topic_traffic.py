"""Test that LDA collects each term's counts to the driver once, regardless of task or step count."""

import random

import numpy as np
import pytest

from newsloom.jobs import discovery
from newsloom.operators.corpus import tokenize
from newsloom.operators.discovery import LdaSettings
from newsloom.operators.evolution import fit_yearly_topics
from tests.odd_tables import at, write_table
from tests.support import create_df

LARGE_VOCABULARY_SIZE = 5000
# Enough bytes for each term and one frequency, but not for its count in every topic.
VOCABULARY_BYTES = 20 * LARGE_VOCABULARY_SIZE


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    """Write four files of synthetic articles with a shared vocabulary and return the directory."""
    rng = random.Random(3)
    corpus_dir = tmp_path_factory.mktemp("parts") / "articles.parquet"
    corpus_dir.mkdir()
    bodies = [" ".join(f"w{n}" for n in rng.sample(range(100), 10)) for _ in range(400)]
    articles = [
        (n, None, body, None, at(f"{2016 + n % 2}-06-01"))
        for n, body in enumerate(bodies)
    ]
    for offset in range(0, 400, 100):
        write_table(
            corpus_dir / f"{offset}.parquet",
            "articles",
            articles[offset : offset + 100],
        )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def wordy_corpus(tmp_path_factory):
    """Write synthetic articles with no terms in common and return the path.

    Only a few of the ``LARGE_VOCABULARY_SIZE`` terms can be among a topic's top terms.
    """
    bodies = [
        " ".join(f"w{n}" for n in range(offset, LARGE_VOCABULARY_SIZE, 100))
        for offset in range(100)
    ]
    articles = [(n, None, body, None, None) for n, body in enumerate(bodies)]
    return write_table(
        tmp_path_factory.mktemp("wordy") / "articles.parquet", "articles", articles
    )


@pytest.fixture
def repeats(spark, monkeypatch):
    """Record the maximum number of entries for any one term in each collected model."""
    df_class = type(spark.range(0))
    max_occurrences = []
    original_to_arrow = df_class.toArrow

    def to_arrow_spy(df):
        table = original_to_arrow(df)
        if "totals" in table.column_names:
            term_ids = np.frombuffer(b"".join(table["terms"].to_pylist()), np.int32)
            max_occurrences.append(np.bincount(term_ids).max(initial=0))
        return table

    monkeypatch.setattr(df_class, "toArrow", to_arrow_spy)
    return max_occurrences


@pytest.fixture
def sizes(spark, monkeypatch):
    """Record the size in bytes of each Arrow table collected to the driver."""
    df_class = type(spark.range(0))
    collected_bytes = []
    original_to_arrow = df_class.toArrow

    def to_arrow_spy(df):
        table = original_to_arrow(df)
        collected_bytes.append(table.nbytes)
        return table

    monkeypatch.setattr(df_class, "toArrow", to_arrow_spy)
    return collected_bytes


def estimate_model_bytes(n_topics):
    """Return a byte budget covering each corpus term's ID, frequencies and per-topic counts."""
    return 100 * (32 + 8 * n_topics)


def test_choose_topic_count_collects_each_term_once_per_model(
    spark, corpus, repeats, tmp_path
):
    discovery.choose_topic_count(spark, corpus, str(tmp_path / "out"), counts=(2, 3))
    assert repeats == [1] * 2


def test_fit_yearly_topics_collects_each_term_once_per_year(spark, corpus, repeats):
    tokenized_df = tokenize(
        spark.read.parquet(corpus), create_df(spark, "word string", [("the",)])
    )
    fit_yearly_topics(tokenized_df, 2, LdaSettings(passes=1))
    assert repeats == [1] * 2


def test_extend_catalog_collects_each_term_once(spark, corpus, repeats, tmp_path):
    catalog_path = write_table(
        tmp_path / "old.parquet", "topic_catalog", [(1, '["w0"]', "[]")]
    )
    discovery.extend_catalog(
        spark, corpus, catalog_path, str(tmp_path / "out"), topics=1
    )
    assert repeats == [1]


def test_article_topic_mixtures_collects_each_term_once(
    spark, corpus, repeats, tmp_path
):
    discovery.article_topic_mixtures(spark, corpus, str(tmp_path / "model"), topics=2)
    assert repeats == [1]


def test_discover_and_assign_collects_each_term_once(spark, corpus, repeats, tmp_path):
    discovery.discover_and_assign(spark, corpus, str(tmp_path / "out"), topics=2)
    assert repeats == [1]


def test_discover_topics_collects_each_term_once(spark, corpus, repeats, tmp_path):
    discovery.discover_topics(spark, corpus, str(tmp_path / "catalog"), topics=2)
    assert repeats == [1]


def test_fit_yearly_topics_collects_at_most_one_model_per_year(spark, corpus, sizes):
    tokenized_df = tokenize(
        spark.read.parquet(corpus), create_df(spark, "word string", [("the",)])
    )
    assert sorted(fit_yearly_topics(tokenized_df, 2, LdaSettings(passes=1))) == [
        2016,
        2017,
    ]
    assert 0 < sum(sizes) <= estimate_model_bytes(2 + 2)


def test_extend_catalog_collects_at_most_one_model(spark, corpus, sizes, tmp_path):
    catalog_path = write_table(
        tmp_path / "old.parquet", "topic_catalog", [(1, '["w0"]', "[]")]
    )
    discovery.extend_catalog(
        spark, corpus, catalog_path, str(tmp_path / "out"), topics=1
    )
    assert 0 < sum(sizes) <= estimate_model_bytes(4)


def test_article_topic_mixtures_collects_new_model_only_once(
    spark, corpus, sizes, tmp_path
):
    model_path = str(tmp_path / "model")
    fitted_df = discovery.article_topic_mixtures(spark, corpus, model_path, topics=4)
    assert 0 < sum(sizes) <= estimate_model_bytes(4)
    inferred_df = discovery.article_topic_mixtures(spark, corpus, model_path)
    assert sorted(fitted_df.collect()) == sorted(inferred_df.collect())


def test_discover_and_assign_collects_at_most_one_model(spark, corpus, sizes, tmp_path):
    assignments_df = discovery.discover_and_assign(
        spark, corpus, str(tmp_path / "out"), topics=2
    )
    assert assignments_df.count() == 400
    assert 0 < sum(sizes) <= estimate_model_bytes(2)


def test_extra_training_pass_does_not_increase_collected_bytes(
    spark, corpus, sizes, tmp_path
):
    discovery.discover_topics(spark, corpus, str(tmp_path / "one"), topics=2, passes=1)
    single_pass_sizes = list(sizes)
    discovery.discover_topics(spark, corpus, str(tmp_path / "two"), topics=2, passes=2)
    assert single_pass_sizes and sizes == single_pass_sizes * 2


def test_extend_catalog_collects_only_top_term_counts(
    spark, wordy_corpus, sizes, tmp_path
):
    catalog_path = write_table(
        tmp_path / "old.parquet", "topic_catalog", [(1, '["w0"]', "[]")]
    )
    new_terms_df = discovery.extend_catalog(
        spark, wordy_corpus, catalog_path, str(tmp_path / "out"), topics=1
    )
    assert new_terms_df.count() == 5
    assert 0 < sum(sizes) <= VOCABULARY_BYTES


def test_discover_and_assign_collects_only_top_term_counts(
    spark, wordy_corpus, sizes, tmp_path
):
    assignments_df = discovery.discover_and_assign(
        spark, wordy_corpus, str(tmp_path / "out"), topics=4
    )
    assert assignments_df.count() == 100
    assert 0 < sum(sizes) <= VOCABULARY_BYTES


def test_discover_topics_collects_only_top_term_counts(
    spark, wordy_corpus, sizes, tmp_path
):
    terms_df = discovery.discover_topics(
        spark, wordy_corpus, str(tmp_path / "catalog"), passes=1
    )
    assert terms_df.count() == 20 * 5
    assert 0 < sum(sizes) <= VOCABULARY_BYTES
