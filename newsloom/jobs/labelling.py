"""Jobs that label articles with the topics of a catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from newsloom.functions.text import ARTEFACTS, WORD_PATTERN
from newsloom.jobs.inputs import load_corpus, load_topics, ingest_deliveries
from newsloom.operators import evaluation, scoring
from newsloom.operators.catalog import to_catalog
from newsloom.operators.corpus import count_all_terms, count_listed_terms
from newsloom.operators.model import (
    STANDARD_PROFILE,
    build_catalog_terms,
    fit_corpus,
    fit_docs,
    fit_model,
    get_matchable_terms,
    get_profile,
)
from newsloom.operators.refinement import refine_topics
from newsloom.operators.text_rules import compare_tokenization_rules
from newsloom.reporting import log_rows
from newsloom.sources import filesystem, readers, writers
from newsloom.sources.models import load_model, save_model
from newsloom.sources.scratch import materialize
from newsloom.sources.store import Commit, TableStore


def assign_topics(
    spark: SparkSession,
    corpus: str,
    catalog: str,
    output: str,
    *,
    stop_words: str | None = None,
    profile: str = "standard",
    corpus_size: int | None = None,
    by_title: bool = False,
    header: bool = False,
    artefacts: Sequence[str] = ARTEFACTS,
    word_pattern: str = WORD_PATTERN,
) -> DataFrame:
    """Label every article with its most similar topic, and write title and label as CSV.

    The ``compat`` profile applies the legacy scoring rules, which assume a corpus of 30 articles
    unless ``corpus_size`` is given. With ``by_title``, articles that share a title all take the
    topic of the last one. ``artefacts`` are removed from the text, which is then tokenized with the
    Java regex ``word_pattern``. The output directory must not exist.
    """
    scoring_profile = get_profile(profile, corpus_size)
    filesystem.require_path_absent(spark, output)
    docs, model = fit_corpus(
        load_corpus(spark, corpus, "title", artefacts=artefacts),
        load_topics(spark, catalog),
        readers.read_stop_words(spark, stop_words),
        scoring_profile,
        word_pattern,
    )
    assignments = scoring.assign_best_topic(docs, model)
    assignments = (
        scoring.propagate_labels_by_title(assignments)
        if by_title
        else materialize(assignments)
    )
    writers.write_assignments(assignments, output, header)
    log_rows(
        "First assignments:",
        assignments.orderBy("doc_id").select("title", "label"),
        limit=5,
    )
    return assignments


def fit_idf_model(
    spark: SparkSession,
    corpus: str,
    catalog: str,
    model: str,
    *,
    stop_words: str | None = None,
    profile: str = "standard",
    corpus_size: int | None = None,
) -> DataFrame:
    """Fit the scoring model and save it, so that articles can be labelled without the corpus."""
    scoring_profile = get_profile(profile, corpus_size)
    stop_list = readers.read_stop_words(spark, stop_words)
    inputs = load_corpus(spark, corpus), load_topics(spark, catalog), stop_list
    fitted_model = (
        fit_model(*inputs)
        if scoring_profile == STANDARD_PROFILE
        else fit_corpus(*inputs, scoring_profile)[1]
    )
    store = TableStore(spark, model)
    with store.commit() as commit:
        save_model(commit, fitted_model)
    saved_model = load_model(store)
    n_docs = lit(saved_model.n_docs).cast("bigint").alias("n_docs")
    return saved_model.terms.select(
        "topic_id", "pos", "term", n_docs, "df", "idf", "unit_weight"
    )


def label_csv_deliveries(
    spark: SparkSession, model: str, deliveries: str, output: str
) -> DataFrame:
    """Label newly delivered article files with a saved model and append them to ``assignments``.

    A rerun skips files that have already been fully processed.
    """
    saved_model = load_model(TableStore(spark, model))

    def label_batch(records: DataFrame, commit: Commit) -> None:
        corpus = records.select("line_id", "title", "content")
        commit.append(
            "assignments", scoring.label_with_model(corpus, saved_model, key="line_id")
        )

    store = TableStore(spark, output)
    ingest_deliveries(store, deliveries, label_batch)
    return store.read("assignments")


def catalog_migration(
    spark: SparkSession,
    corpus: str,
    old_catalog: str,
    new_catalog: str,
    output: str,
    *,
    stop_words: str | None = None,
) -> DataFrame:
    """Write each article's topic under two catalogs as Parquet, and count the topic transitions."""
    filesystem.require_path_absent(spark, output)
    stop_list = readers.read_stop_words(spark, stop_words)
    old_terms = build_catalog_terms(load_topics(spark, old_catalog), stop_list)
    new_terms = build_catalog_terms(load_topics(spark, new_catalog), stop_list)
    combined_terms = get_matchable_terms(old_terms).unionByName(
        get_matchable_terms(new_terms)
    )
    docs = materialize(count_listed_terms(load_corpus(spark, corpus), combined_terms))

    transitions = docs
    for topic_col, terms in (("old_topic_id", old_terms), ("new_topic_id", new_terms)):
        assigned = scoring.with_winner(transitions, fit_docs(docs, terms))
        transitions = assigned.select(
            *transitions.columns, col("topic_id").alias(topic_col)
        )
    transitions = transitions.drop("term_counts")
    transitions.write.parquet(output)

    saved_transitions = spark.read.schema(transitions.schema).parquet(output)
    counts = evaluation.count_transitions(
        saved_transitions, "old_topic_id", "new_topic_id"
    )
    return evaluation.flag_main_target(counts, "old_topic_id", "new_topic_id")


def compare_text_rules(
    spark: SparkSession,
    corpus: str,
    catalog: str,
    output: str,
    *,
    stop_words: str | None = None,
    artefacts: Sequence[str] = ARTEFACTS,
    word_pattern: str = WORD_PATTERN,
) -> DataFrame:
    """Write a Parquet report of how other text rules affect each article's tokens and topic."""
    filesystem.require_path_absent(spark, output)
    articles = readers.read_corpus(spark, corpus)
    topics = load_topics(spark, catalog)
    stop_list = readers.read_stop_words(spark, stop_words)
    comparison = compare_tokenization_rules(
        articles, topics, stop_list, artefacts, word_pattern
    )
    comparison.write.parquet(output)
    return spark.read.schema(comparison.schema).parquet(output)


def refine_catalog(
    spark: SparkSession,
    corpus: str,
    catalog: str,
    output: str,
    *,
    stop_words: str | None = None,
    passes: int = 5,
    terms_per_topic: int = 5,
) -> DataFrame:
    """Adapt a catalog's terms to the corpus, and write the result as a catalog file."""
    filesystem.require_path_absent(spark, output)
    stop_list = readers.read_stop_words(spark, stop_words)
    docs = materialize(count_all_terms(load_corpus(spark, corpus), stop_list))
    terms = build_catalog_terms(load_topics(spark, catalog), stop_list)
    refined_terms = refine_topics(docs, terms, passes, terms_per_topic)
    writers.write_catalog(to_catalog(refined_terms), output)
    return refined_terms.drop("weight")
