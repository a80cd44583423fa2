"""Jobs that train topic models on a corpus."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from newsloom.functions.weights import quantize_score, coalesce_zero
from newsloom.jobs.inputs import load_tokenized_corpus
from newsloom.operators import discovery
from newsloom.operators.catalog import parse_catalog, to_catalog, explode_topic_terms
from newsloom.operators.corpus import count_listed_tokens
from newsloom.operators.discovery import LdaSettings, LearnedTopics
from newsloom.operators.extension import discover_missing_topics
from newsloom.operators.joins import lookup_join
from newsloom.operators.model import build_catalog_terms, fit_docs, get_matchable_terms
from newsloom.operators.scoring import assign_best_topic
from newsloom.sources import filesystem, readers, writers
from newsloom.sources.scratch import checkpoint, materialize
from newsloom.sources.store import TableStore


def discover_topics(
    spark: SparkSession,
    corpus: str,
    output: str,
    *,
    stop_words: str | None = None,
    topics: int = 20,
    terms_per_topic: int = 5,
    min_share: float = LdaSettings.min_share,
    max_share: float = LdaSettings.max_share,
    passes: int = LdaSettings.passes,
) -> DataFrame:
    """Fit an LDA model and write each topic's most probable terms to a catalog file.

    The vocabulary is limited to terms with a relative document frequency between ``min_share``
    and approximately ``max_share``.
    """
    filesystem.require_path_absent(spark, output)
    settings = LdaSettings(min_share=min_share, max_share=max_share, passes=passes)
    tokenized = load_tokenized_corpus(spark, corpus, stop_words)
    topic_model = discovery.learn_topics(tokenized, topics, settings, collect=False)
    terms = topic_model.terms(terms_per_topic)
    writers.write_catalog(to_catalog(terms), output)
    return terms


def discover_and_assign(
    spark: SparkSession,
    corpus: str,
    output: str,
    *,
    stop_words: str | None = None,
    topics: int = 20,
    terms_per_topic: int = 5,
) -> DataFrame:
    """Learn a ``catalog`` from a corpus, then use it to write the articles' ``assignments``.

    The catalog is committed separately, so a rerun after an interruption reuses it.
    """
    store = TableStore(spark, output)
    tokenized = load_tokenized_corpus(spark, corpus, stop_words)
    if "catalog" not in store.tables():
        topic_model = discovery.learn_topics(tokenized, topics, collect=False)
        with store.commit() as commit:
            commit.replace("catalog", to_catalog(topic_model.terms(terms_per_topic)))
    stop_words_df = readers.read_stop_words(spark, stop_words)
    with store.commit() as commit:
        return commit.replace(
            "assignments", _label(tokenized, store.read("catalog"), stop_words_df)
        )


def extend_catalog(
    spark: SparkSession,
    corpus: str,
    catalog: str,
    output: str,
    *,
    stop_words: str | None = None,
    min_score: float = 0.5,
    topics: int = 5,
) -> DataFrame:
    """Add topics for the articles that score below ``min_score``, and relabel the whole corpus.

    Writes the extended ``catalog`` as CSV and the ``assignments`` as Parquet under ``output``.
    Returns the new topics' terms, with counts of the low-scoring and other articles assigned to
    each topic.
    """
    filesystem.require_path_absent(spark, output)
    stop_words_df = readers.read_stop_words(spark, stop_words)
    old_catalog = readers.read_catalog(spark, catalog)
    tokenized = load_tokenized_corpus(spark, corpus, stop_words)
    is_weak = (quantize_score("score") < quantize_score(lit(min_score))).alias(
        "is_weak"
    )
    weak_flags = _label(tokenized, old_catalog, stop_words_df).select("doc_id", is_weak)
    tokenized = materialize(lookup_join(tokenized, weak_flags, "doc_id"))

    existing_terms = explode_topic_terms(parse_catalog(old_catalog)).select("term")
    topic_id = col("number") + (old_catalog.agg(F.max("topic_id")).first()[0] or 0)
    new_terms = checkpoint(
        discover_missing_topics(tokenized, existing_terms, topics).withColumn(
            "topic_id", topic_id
        )
    )
    extended_catalog = old_catalog.unionByName(to_catalog(new_terms))
    writers.write_catalog(extended_catalog, f"{output}/catalog")

    assignments = _label(tokenized, extended_catalog, stop_words_df)
    assignments.drop("is_weak").write.parquet(f"{output}/assignments")
    topic_counts = assignments.groupBy("topic_id").agg(
        count_if("is_weak").alias("n_weak"), count_if(~col("is_weak")).alias("n_taken")
    )
    counts = coalesce_zero("n_weak"), coalesce_zero("n_taken")
    return new_terms.join(topic_counts, "topic_id", "left").select(
        "topic_id", "pos", "term", *counts
    )


def article_topic_mixtures(
    spark: SparkSession,
    corpus: str,
    model: str,
    *,
    stop_words: str | None = None,
    topics: int = 20,
) -> DataFrame:
    """Infer each article's distribution over the learned topics.

    The first run fits the model and saves it with its vocabulary. Later runs apply the saved
    model, to the same articles or to new ones.
    """
    tokenized = load_tokenized_corpus(spark, corpus, stop_words)
    store = TableStore(spark, model)
    if "topics" in store.tables():
        topic_model = LearnedTopics.from_table(store.read("topics"))
    else:
        topic_model = discovery.learn_topics(tokenized, topics)
        with store.commit() as commit:
            commit.replace("topics", topic_model.table())
    return discovery.infer_topic_mixtures(tokenized, topic_model)


def choose_topic_count(
    spark: SparkSession,
    corpus: str,
    output: str,
    *,
    stop_words: str | None = None,
    counts: Sequence[int] = (10, 20, 40),
    terms_per_topic: int = 5,
) -> DataFrame:
    """Evaluate topic counts on held-out articles, and write the best model as a catalog file."""
    filesystem.require_path_absent(spark, output)
    metrics, best_model = discovery.compare_topic_counts(
        load_tokenized_corpus(spark, corpus, stop_words), counts
    )
    writers.write_catalog(to_catalog(best_model.terms(terms_per_topic)), output)
    return metrics


def _label(
    tokenized: DataFrame, catalog: DataFrame, stop_words: DataFrame
) -> DataFrame:
    terms = build_catalog_terms(parse_catalog(catalog), stop_words)
    docs = materialize(count_listed_tokens(tokenized, get_matchable_terms(terms)))
    return assign_best_topic(docs, fit_docs(docs, terms))
