"""Backfill topic assignments for the whole archive into a table partitioned by month."""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, when

from newsloom.functions.dates import utc_period
from newsloom.jobs.inputs import load_topics
from newsloom.operators.corpus import clean_articles, count_listed_terms
from newsloom.operators.model import (
    ScoringModel,
    build_catalog_terms,
    fit_docs,
    get_matchable_terms,
)
from newsloom.operators.scoring import assign_best_topic
from newsloom.sources import readers
from newsloom.sources.models import load_model, save_model
from newsloom.sources.scratch import materialize
from newsloom.sources.store import TableStore

MONTH_COLUMN = "news_month"


def backfill_assignments(
    spark: SparkSession,
    corpus: str,
    catalog: str,
    output: str,
    *,
    stop_words: str | None = None,
    redo: Sequence[str] = (),
    months_per_commit: int = 24,
) -> DataFrame:
    """Label the archive into a table partitioned by month, and return per-month statistics.

    The model is fitted once on the whole archive and saved. Later runs process only missing
    partitions and the months listed in ``redo``. Articles without a body get a null label.
    """
    store = TableStore(spark, output)
    articles = _load_dated_articles(spark, corpus)
    months = {month for (month,) in articles.select(MONTH_COLUMN).distinct().collect()}
    pending_months = sorted(
        months.difference(store.partitions("assignments")).union(redo)
    )

    if "model" in store.tables():
        model = load_model(store)
        docs = materialize(
            model.count_terms(articles.filter(col(MONTH_COLUMN).isin(pending_months)))
        )
    else:
        stop_words_df = readers.read_stop_words(spark, stop_words)
        terms = build_catalog_terms(load_topics(spark, catalog), stop_words_df)
        docs = materialize(count_listed_terms(articles, get_matchable_terms(terms)))
        model = fit_docs(docs.filter("has_body"), terms)
        with store.commit() as commit:
            save_model(commit, model)

    for batch in batched(pending_months, months_per_commit):
        _backfill_months(store, docs, model, batch)
    if "assignments" not in store.tables():
        _backfill_months(store, docs, model, ())
    return _summarize_by_month(store.read("assignments"))


def _load_dated_articles(spark: SparkSession, corpus: str) -> DataFrame:
    """Load and clean all articles. Those without a body are kept to avoid a second text scan."""
    articles = readers.read_corpus(spark, corpus).select(
        "doc_id",
        "title",
        utc_period("published_at", "yyyy-MM").alias(MONTH_COLUMN),
        col("content").isNotNull().alias("has_body"),
        coalesce("content", lit("")).alias("content"),
    )
    return clean_articles(articles)


def _backfill_months(
    store: TableStore, docs: DataFrame, model: ScoringModel, months: Sequence[str]
) -> None:
    assignments = assign_best_topic(
        docs.filter(col(MONTH_COLUMN).isin(list(months))), model
    )
    masked_cols = {
        name: when(col("has_body"), col(name)) for name in ("label", "score")
    }
    # Rebalance by month to avoid small files and to split oversized partitions.
    output_df = (
        assignments.withColumns(masked_cols)
        .drop("has_body")
        .hint("rebalance", MONTH_COLUMN)
    )
    with store.commit() as commit:
        commit.replace_partitions("assignments", output_df, MONTH_COLUMN, months)


def _summarize_by_month(assignments: DataFrame) -> DataFrame:
    is_labelled = col("topic_id").isNotNull()
    has_body = col("label").isNotNull()
    return assignments.groupBy(MONTH_COLUMN).agg(
        count("*").alias("n_articles"),
        count_if(~has_body).alias("n_no_content"),
        count_if(is_labelled).alias("n_labelled"),
        count_if(has_body & ~is_labelled).alias("n_unlabelled"),
        avg(when(is_labelled, col("score"))).alias("mean_score"),
    )
