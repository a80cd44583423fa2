"""Queries for topic coverage over time and by publication."""

from pyspark.sql import DataFrame, SparkSession

from newsloom.jobs import trends
from newsloom.operators import coverage, labelled_news
from newsloom.operators.model import fit_docs
from newsloom.operators.scoring import with_winner
from newsloom.plans.archive import Archive


def topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled headlines per topic, overall and for 2016 and 2017, with chart coordinates."""
    input_paths = Archive(spark, data_dir).paths("labelled_news", "topic_catalog")
    return trends.topic_trends(spark, *input_paths)


def topic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank topics by their share of labelled headlines, with growth from 2016 to 2017."""
    archive = Archive(spark, data_dir)
    return labelled_news.rank_topics(archive.read("labelled_news"), archive.topics())


def headlines_of_topic_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2017 headlines of the topic with the most headlines overall."""
    input_paths = Archive(spark, data_dir).paths("labelled_news", "topic_catalog")
    return trends.topic_headlines(spark, *input_paths, year=2017)


def corpus_topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archive's articles per assigned topic and year."""
    return Archive(spark, data_dir).run(
        trends.corpus_topic_trends, "articles", "topic_catalog"
    )


def legacy_trend_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the archive's trend chart coordinates using the legacy scoring and title rules."""
    return Archive(spark, data_dir).run(
        trends.legacy_trend_chart, "articles", "topic_catalog"
    )


def top_articles_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-scoring articles per topic and year."""
    assignments = Archive(spark, data_dir).assignments("title", "published_at")
    return coverage.get_top_articles(assignments, k=20)


def topic_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's gap-filled monthly count, share and three-month rolling share."""
    archive = Archive(spark, data_dir)
    return coverage.compute_monthly_shares(
        archive.assignments("published_at"), archive.topics()
    )


def topic_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a topic's count reached three times its mean over the previous 28 days."""
    return coverage.detect_bursts(Archive(spark, data_dir).assignments("published_at"))


def publication_topic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each publication's topic shares and their lift over the corpus-wide shares."""
    return coverage.compute_publication_shares(
        Archive(spark, data_dir).assignments("publication")
    )


def topic_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often pairs of topics occur in the same article."""
    return coverage.compute_topic_cooccurrence(
        *Archive(spark, data_dir).fit(), min_score=0.5
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate assignment score quantiles per topic, to help choose a threshold for weak labels."""
    return coverage.compute_score_quantiles(Archive(spark, data_dir).assignments())


def approx_topic_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct terms in each topic's articles, by year and overall."""
    archive = Archive(spark, data_dir)
    docs = archive.all_term_counts("published_at")
    return coverage.estimate_vocabulary_sizes(
        with_winner(docs, fit_docs(docs, archive.terms()))
    )


def estimate_topic_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each topic's share of the corpus by labelling a 10% sample of the articles."""
    return coverage.compute_sampled_shares(
        *Archive(spark, data_dir).fit(), fraction=0.1
    )
