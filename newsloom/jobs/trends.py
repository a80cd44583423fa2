"""Jobs that count topics by year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from newsloom.functions.dates import utc_year
from newsloom.functions.text import ARTEFACTS, WORD_PATTERN
from newsloom.jobs.inputs import load_corpus, load_topics
from newsloom.operators import labelled_news
from newsloom.operators.coverage import compute_yearly_shares
from newsloom.operators.model import fit_corpus, get_profile
from newsloom.operators.scoring import assign_best_topic, propagate_labels_by_title
from newsloom.reporting import log_rows
from newsloom.sources import filesystem, readers, writers
from newsloom.sources.models import save_model
from newsloom.sources.scratch import checkpoint, materialize
from newsloom.sources.store import TableStore


def topic_trends(
    spark: SparkSession,
    labelled: str,
    catalog: str,
    *,
    years: Sequence[int] = labelled_news.TREND_YEARS,
) -> DataFrame:
    """Count labelled headlines per topic, in total and by year, and return the trend series."""
    news = readers.read_labelled_news(spark, labelled)
    log_rows("First labelled headlines:", news, limit=2)
    counts = labelled_news.count_labels(news, years)
    series = checkpoint(
        labelled_news.build_trend_series(load_topics(spark, catalog), counts, years)
    )
    totals = series.filter(col("news_year") == years[0]).select(
        "topic_id", "label", "total"
    )
    log_rows("Totals in catalog order:", totals.orderBy("topic_id"), limit=10_000)
    return series


def topic_headlines(
    spark: SparkSession,
    labelled: str,
    catalog: str,
    *,
    label: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """List the headlines for a label (default: the most frequent), optionally filtered by year."""
    news = readers.read_labelled_news(spark, labelled)
    return labelled_news.get_topic_headlines(
        news, load_topics(spark, catalog), label, year
    )


def corpus_topic_trends(
    spark: SparkSession,
    corpus: str,
    catalog: str,
    output: str,
    *,
    stop_words: str | None = None,
    profile: str = "standard",
    corpus_size: int | None = None,
    artefacts: Sequence[str] = ARTEFACTS,
    word_pattern: str = WORD_PATTERN,
) -> DataFrame:
    """Label raw articles and count them by topic and year.

    Writes two CSV directories under ``output``: ``labelled_news``, which ``topic_trends`` can read,
    and ``trends``. See ``assign_topics`` for the options.
    """
    filesystem.require_path_absent(spark, output)
    docs, model = fit_corpus(
        load_corpus(spark, corpus, "title", "published_at", artefacts=artefacts),
        load_topics(spark, catalog),
        readers.read_stop_words(spark, stop_words),
        get_profile(profile, corpus_size),
        word_pattern,
    )
    assignments = materialize(assign_best_topic(docs, model))
    _write_labelled_news(assignments, f"{output}/labelled_news")
    trends = checkpoint(compute_yearly_shares(assignments, model.topics))
    writers.write_csv(trends.orderBy("topic_id", "news_year"), f"{output}/trends")
    return trends


def legacy_trend_chart(
    spark: SparkSession,
    corpus: str,
    catalog: str,
    output: str,
    *,
    stop_words: str | None = None,
    profile: str = "compat",
    corpus_size: int = 30,
) -> DataFrame:
    """Run the legacy pipeline from raw articles to the trend chart series.

    Articles that share a title take the label of the last one. Writes three outputs under
    ``output``: ``model``, the ``labelled_news`` CSV directory, and the ``trends`` that
    ``topic_trends`` aggregates from it.
    """
    filesystem.require_path_absent(spark, output)
    docs, model = fit_corpus(
        load_corpus(spark, corpus, "title", "published_at"),
        load_topics(spark, catalog),
        readers.read_stop_words(spark, stop_words),
        get_profile(profile, corpus_size),
    )
    with TableStore(spark, f"{output}/model").commit() as commit:
        save_model(commit, model)
    labelled_path = f"{output}/labelled_news"
    _write_labelled_news(
        propagate_labels_by_title(assign_best_topic(docs, model), "published_at"),
        labelled_path,
    )
    series = topic_trends(spark, labelled_path, catalog)
    writers.write_csv(series.orderBy("topic_id", "news_year"), f"{output}/trends")
    return series


def _write_labelled_news(assignments: DataFrame, path: str) -> None:
    news = assignments.select("title", "label", utc_year("published_at"))
    writers.write_labelled_news(news.toDF("news", "topic", "news_year"), path)
