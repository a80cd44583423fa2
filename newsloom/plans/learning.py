"""Topic modelling, clustering and classification queries."""

from pyspark.sql import DataFrame, SparkSession

from newsloom.jobs import classifiers, discovery
from newsloom.operators.clustering import cluster_docs
from newsloom.operators.evolution import link_topics_across_years, fit_yearly_topics
from newsloom.plans.archive import Archive
from newsloom.sources.scratch import materialize


def discover_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn 20 topics of five weighted terms each using latent Dirichlet allocation (LDA)."""
    return Archive(spark, data_dir).run(discovery.discover_topics, "articles")


def discover_and_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a catalog from the corpus and assign each article one of its topics."""
    return Archive(spark, data_dir).run(discovery.discover_and_assign, "articles")


def extend_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn five new topics from poorly matched articles and count the assignments to each."""
    return Archive(spark, data_dir).run(
        discovery.extend_catalog, "articles", "topic_catalog"
    )


def article_topic_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's distribution over 20 learned topics."""
    return Archive(spark, data_dir).run(discovery.article_topic_mixtures, "articles")


def choose_topic_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the held-out perplexity and coherence of catalogs with 10, 20 and 40 topics."""
    return Archive(spark, data_dir).run(discovery.choose_topic_count, "articles")


def topic_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track which learned topics continue, split, merge, appear or vanish from year to year."""
    tokenized = materialize(Archive(spark, data_dir).tokens("published_at"))
    return link_topics_across_years(spark, fit_yearly_topics(tokenized))


def cluster_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each article to one of 20 clusters by TF-IDF cosine, with its similarity score."""
    return cluster_docs(Archive(spark, data_dir).all_term_counts(), k=20)


def classify_headlines_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict topics for 2017 headlines using logistic regression trained on 2016 headlines."""
    archive = Archive(spark, data_dir)
    job = classifiers.classify_headlines
    return archive.run(job, "labelled_news", "topic_catalog", kind="linear")


def classify_headlines_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict topics for 2017 headlines using a random forest trained on 2016 headlines."""
    archive = Archive(spark, data_dir)
    job = classifiers.classify_headlines
    return archive.run(job, "labelled_news", "topic_catalog", kind="forest").drop(
        "probability"
    )


def tune_headline_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cross-validated accuracy across headline classifier types and hyperparameters."""
    job = classifiers.tune_headline_classifier
    return Archive(spark, data_dir).run(job, "labelled_news", "topic_catalog")


def classify_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the bodies of articles with labelled headlines and predict every article's topic."""
    job = classifiers.classify_articles
    return Archive(spark, data_dir).run(
        job, "articles", "labelled_news", "topic_catalog"
    )
