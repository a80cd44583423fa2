"""Quality checks for the topic catalogs, scoring rules and manual labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, lit

from newsloom.functions.text import UNICODE_ARTEFACTS, UNICODE_WORD_PATTERN
from newsloom.jobs import labelling
from newsloom.operators import audit, evaluation, labelled_news, refinement
from newsloom.operators.catalog import explode_topic_terms
from newsloom.operators.corpus import count_listed_terms
from newsloom.operators.model import (
    COMPAT_PROFILE,
    fit_corpus,
    fit_docs,
    get_matchable_terms,
)
from newsloom.operators.scoring import assign_best_topic, with_winner
from newsloom.plans.archive import CATALOGS, Archive
from newsloom.sources.scratch import materialize


def substring_frequency_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how substring matches in longer words inflate each catalog term's document frequency."""
    archive = Archive(spark, data_dir)
    return audit.compare_token_and_substring_counts(
        archive.tokens(), explode_topic_terms(archive.topics())
    )


def compare_text_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each article's tokens and topic change when accents and hyphens are preserved."""
    rules = {"artefacts": UNICODE_ARTEFACTS, "word_pattern": UNICODE_WORD_PATTERN}
    job = labelling.compare_text_rules
    return Archive(spark, data_dir).run(job, "articles", "topic_catalog", **rules)


def profile_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count topic transitions when switching from the legacy to the standard scoring rules."""
    archive = Archive(spark, data_dir)
    docs, compat_model = fit_corpus(
        archive.corpus(), archive.topics(), archive.read("stop_words"), COMPAT_PROFILE
    )
    compat_assignments = with_winner(docs, compat_model).selectExpr(
        *docs.columns, "topic_id AS compat_topic_id", "n_matched = 0 AS is_unsupported"
    )
    assignments = assign_best_topic(
        compat_assignments, fit_docs(docs, compat_model.terms)
    )
    assignments = assignments.withColumnRenamed("topic_id", "standard_topic_id")
    n_unsupported = count_if("is_unsupported").alias("n_unsupported")
    return evaluation.count_transitions(
        assignments, "compat_topic_id", "standard_topic_id", n_unsupported
    )


def catalog_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count topic transitions when switching from the main to the fine catalog."""
    return Archive(spark, data_dir).run(
        labelling.catalog_migration, "articles", *CATALOGS.values()
    )


def audit_topic_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate topics, terms absent from the corpus and topics that are never assigned."""
    return audit.audit_topics(*Archive(spark, data_dir).fit())


def topic_term_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a topic's articles containing each of its terms by year, to detect declining usage."""
    return audit.compute_term_usage_by_year(
        *Archive(spark, data_dir).fit("published_at")
    )


def topic_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute topic coherence for both catalogs from term co-occurrence in articles."""
    archive = Archive(spark, data_dir)
    main_terms, fine_terms = (
        archive.terms(table).withColumn("catalog_name", lit(name))
        for name, table in CATALOGS.items()
    )
    terms = main_terms.unionByName(fine_terms)
    docs = materialize(count_listed_terms(archive.corpus(), get_matchable_terms(terms)))
    return audit.coherence(docs, terms.select("catalog_name", "topic_id", "term"))


def suggest_topic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest ten new terms for each topic and for the unlabelled articles."""
    archive = Archive(spark, data_dir)
    return refinement.suggest_terms(archive.all_term_counts(), archive.terms(), k=10)


def refine_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the main catalog's terms against the corpus for five iterations."""
    return Archive(spark, data_dir).run(
        labelling.refine_catalog, "articles", "topic_catalog"
    )


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headlines that have conflicting labels, each with its majority label."""
    return labelled_news.find_conflicting_labels(
        Archive(spark, data_dir).read("labelled_news")
    )


def assignment_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 of the cosine assignment against the labelled headlines."""
    archive = Archive(spark, data_dir)
    return evaluation.class_metrics(
        evaluation.confusion_matrix(_load_assignments_with_ground_truth(archive)),
        archive.topics(),
    )


def assignment_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix of the cosine assignment against the manual labels."""
    return evaluation.confusion_matrix(
        _load_assignments_with_ground_truth(Archive(spark, data_dir))
    )


def score_cutoff_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retained label count and precision per topic at each score threshold."""
    return evaluation.compute_cutoff_curve(
        _load_assignments_with_ground_truth(Archive(spark, data_dir))
    )


def _load_assignments_with_ground_truth(archive: Archive) -> DataFrame:
    news = archive.read("labelled_news")
    return labelled_news.with_true_topic(
        archive.assignments("title"), news, archive.topics()
    )
