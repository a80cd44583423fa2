"""Queries that assign topics to articles and explain the scores."""

from pyspark.sql import DataFrame, SparkSession

from newsloom.jobs import labelling
from newsloom.jobs.inputs import load_topics
from newsloom.operators import dense, scoring
from newsloom.operators.model import COMPAT_PROFILE, STANDARD_PROFILE, fit_profiles
from newsloom.operators.vocabulary import assign_by_weights
from newsloom.plans.archive import Archive

EMBEDDING_DIMENSIONS = 64


def assign_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each article the catalog topic with the highest TF-IDF cosine similarity."""
    return Archive(spark, data_dir).run(
        labelling.assign_topics, "articles", "topic_catalog"
    )


def assign_topics_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each article a topic using the legacy scoring rules."""
    archive = Archive(spark, data_dir)
    return archive.run(
        labelling.assign_topics, "articles", "topic_catalog", profile="compat"
    )


def assign_topics_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign articles that share a title the topic of the one with the highest ``doc_id``."""
    return scoring.propagate_labels_by_title(
        Archive(spark, data_dir).assignments("title")
    )


def assign_topics_fine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign topics from the large, manually edited catalog, logging its malformed rows."""
    archive = Archive(spark, data_dir)
    topics = load_topics(spark, archive.path("fine_catalog"))
    return scoring.label_articles(
        archive.articles(), topics, archive.read("stop_words")
    )


def assign_topics_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign topics using the catalog's term weights and each article's full vocabulary."""
    archive = Archive(spark, data_dir)
    return assign_by_weights(archive.all_term_counts(), archive.topics())


def top_topics_per_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-scoring topics for each article."""
    return scoring.get_top_topics(*Archive(spark, data_dir).fit(), k=3)


def ambiguous_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles whose top two topic scores differ by at most 0.02, for manual review."""
    return scoring.find_ambiguous_docs(*Archive(spark, data_dir).fit(), max_margin=0.02)


def article_topic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every article-topic pair using both the standard and the legacy rules."""
    archive = Archive(spark, data_dir)
    inputs = archive.corpus(), archive.topics(), archive.read("stop_words")
    docs, models = fit_profiles(*inputs, [STANDARD_PROFILE, COMPAT_PROFILE])
    return scoring.score_matrix(docs, dict(zip(["score", "compat_score"], models)))


def explain_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each article's top score into per-term counts, weights and unit vector values."""
    return scoring.explain_best_topics(*Archive(spark, data_dir).fit())


def topic_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog terms found in each article, with their counts and TF-IDF weights."""
    return scoring.term_weights(*Archive(spark, data_dir).fit())


def fit_idf_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model and return each catalog term's saved frequency, IDF and unit weight."""
    return Archive(spark, data_dir).run(
        labelling.fit_idf_model, "articles", "topic_catalog"
    )


def assign_dense_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to the nearest class centroid by cosine similarity."""
    unit_vectors = dense.normalize_embeddings(
        Archive(spark, data_dir).read("embeddings"), EMBEDDING_DIMENSIONS
    )
    return dense.assign_nearest_class(
        unit_vectors, dense.compute_class_centroids(unit_vectors)
    )
