"""Text cleaning, tokenisation and vocabulary queries over the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, size

from newsloom.functions.text import count_artefacts, split_words
from newsloom.operators import vocabulary
from newsloom.operators.corpus import clean_articles, count_all_terms, filter_words
from newsloom.operators.labelled_news import TREND_YEARS
from newsloom.plans.archive import Archive


def clean_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop articles with null content, then remove and count encoding artefacts."""
    articles = Archive(spark, data_dir).articles("title")
    n_removed = count_artefacts("title") + count_artefacts("content")
    return clean_articles(articles.withColumn("n_removed", n_removed))


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's tokens in order, with counts before and after stop word removal."""
    archive = Archive(spark, data_dir)
    words = archive.corpus().select("doc_id", split_words("content").alias("words"))
    words = words.withColumn("n_words", size("words").cast("bigint"))
    return filter_words(words, "words", archive.read("stop_words"), keep=False).select(
        "doc_id",
        array_join("words", " ").alias("tokens"),
        "n_words",
        size("words").cast("bigint").alias("n_tokens"),
    )


def corpus_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every term with its counts and IDF, indexed by descending frequency."""
    archive = Archive(spark, data_dir)
    terms = vocabulary.build_vocabulary(
        count_all_terms(archive.corpus(), archive.read("stop_words"))
    )
    return vocabulary.number_terms(terms).select(
        "term", "term_index", "occurrences", "df", "idf"
    )


def article_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's top five terms by TF-IDF weight."""
    return vocabulary.keywords(Archive(spark, data_dir).all_term_counts(), k=5)


def rising_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 rising and top 100 falling terms from 2016 to 2017."""
    return vocabulary.shifting_terms(
        Archive(spark, data_dir).tokens("published_at"), *TREND_YEARS
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop word candidates: terms estimated to make up at least 0.1% of all tokens."""
    return vocabulary.frequent_terms(Archive(spark, data_dir).tokens(), share=0.001)
