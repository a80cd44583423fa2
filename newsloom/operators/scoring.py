"""Score docs against a model and assign topics.

A score is the cosine similarity between a topic's IDF vector and the article's TF-IDF vector,
restricted to that topic's terms. With ``u`` the topic's unit vector and ``a`` an absent term's TF::

    score = (a + sum((tf - a) * u**2)) / sqrt(a**2 + sum((tf**2 - a**2) * u**2))

The sums cover only the terms present in the article. The best topic has the highest positive score
to nine decimal places, with ties broken by lowest topic id. Small catalogs are scored per row
without a shuffle (``row_scoring``), and large catalogs use a join (``join_scoring``).
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from newsloom.functions.labels import NO_TOPIC
from newsloom.functions.vectors import l2_normalize, multiply
from newsloom.functions.weights import quantize_score, log_tf
from newsloom.operators import join_scoring, row_scoring
from newsloom.operators.catalog import find_canonical_topics
from newsloom.operators.corpus import clean_articles
from newsloom.operators.joins import lookup_join
from newsloom.operators.model import (
    STANDARD_PROFILE,
    ScoringProfile,
    ScoringModel,
    fit_corpus,
)
from newsloom.sources.scratch import checkpoint, materialize


def label_articles(
    articles: DataFrame,
    topics: DataFrame,
    stop_words: DataFrame,
    profile: ScoringProfile = STANDARD_PROFILE,
) -> DataFrame:
    """Clean raw articles, fit a model, and run :func:`assign_best_topic` on those with content."""
    return assign_best_topic(
        *fit_corpus(clean_articles(articles), topics, stop_words, profile)
    )


def label_with_model(
    corpus: DataFrame, model: ScoringModel, key: str = "doc_id"
) -> DataFrame:
    """Run :func:`assign_best_topic` on cleaned articles that the model was not fitted on."""
    docs = model.count_terms(corpus)
    return assign_best_topic(
        materialize(docs) if model.few_terms is None else docs, model, key
    )


def assign_best_topic(
    docs: DataFrame, model: ScoringModel, key: str = "doc_id"
) -> DataFrame:
    """Replace each doc's term counts with its best topic's ``topic_id``, ``label`` and ``score``."""
    return fill_unassigned(
        with_winner(docs, model, key).drop("term_counts", "n_matched")
    )


def fill_unassigned(assignments: DataFrame) -> DataFrame:
    """Fill in the label ``none`` and a score of 0 for rows with no assigned topic."""
    return assignments.fillna({"label": NO_TOPIC, "score": 0.0})


def with_winner(docs: DataFrame, model: ScoringModel, key: str = "doc_id") -> DataFrame:
    """Add the best topic's ``topic_id``, ``label``, ``n_matched`` and ``score`` (null if none)."""
    if model.few_terms is None:
        return join_scoring.with_best_topic(docs, model, key)
    return row_scoring.with_winner(docs, model)


def score_matrix(docs: DataFrame, models: dict[str, ScoringModel]) -> DataFrame:
    """Return ``doc_id, topic_id, n_matched`` for every doc and topic, with one score per model.

    The models must share a catalog. The keys of ``models`` become the score column names.
    """
    is_large = any(model.few_terms is None for model in models.values())
    return (join_scoring if is_large else row_scoring).score_matrix(docs, models)


def rankings(docs: DataFrame, model: ScoringModel) -> DataFrame:
    """Return ``doc_id, ranking``, listing the topics that share a term with each doc, best first.

    Each element has ``topic_id``, ``label``, ``score`` and ``rank``, the quantized score used for
    comparisons. Docs that share no term with any topic may be omitted.
    """
    return (join_scoring if model.few_terms is None else row_scoring).rankings(
        docs, model
    )


def get_top_topics(docs: DataFrame, model: ScoringModel, k: int = 3) -> DataFrame:
    """Return each doc's top ``k`` topics with at least one matching term, ranked by ``place``."""
    top_topics = posexplode(F.slice("ranking", 1, k)).alias("ahead", "topic")
    rank = (col("ahead") + 1).alias("place")
    return (
        rankings(docs, model)
        .select("doc_id", top_topics)
        .select("doc_id", rank, "topic.topic_id", "topic.label", "topic.score")
        .filter(col("score") > 0)
    )


def find_ambiguous_docs(
    docs: DataFrame, model: ScoringModel, max_margin: float = 0.02
) -> DataFrame:
    """Return the docs whose top two topic scores differ by at most ``max_margin``.

    Topics that duplicate an earlier topic's terms are excluded, as they are not real alternatives.
    """
    canonical_ids = (
        find_canonical_topics(model.terms)
        .filter("topic_id = original")
        .select("topic_id")
    )
    deduplicated_model = replace(
        model, terms=checkpoint(model.terms.join(canonical_ids, "topic_id"))
    )
    best = get("ranking", 0)
    runner_up = get("ranking", 1)
    is_within_margin = best["rank"] - runner_up["rank"] <= quantize_score(
        lit(max_margin)
    )
    return (
        rankings(docs, deduplicated_model)
        .filter(is_within_margin & (runner_up["score"] > 0))
        .select(
            "doc_id",
            best["topic_id"],
            best["score"],
            runner_up["topic_id"],
            runner_up["score"],
        )
        .toDF("doc_id", "topic_id", "score", "rival_topic_id", "rival_score")
    )


def explain_best_topics(docs: DataFrame, model: ScoringModel) -> DataFrame:
    """Return the article and topic unit vectors for each doc's best topic, one row per topic term."""
    vector = sort_array(collect_list(struct("pos", "term", "idf", "unit_weight")))
    topic_vectors = model.terms.groupBy("topic_id").agg(vector.alias("vector"))
    assignments = with_winner(docs, model)

    def get_occurrences(term: Column) -> Column:
        position = array_position("term_counts.term", term).cast("int")
        return coalesce(get("term_counts", position - 1)["occurrences"], lit(0)).cast(
            "bigint"
        )

    def compute_tf(count: Column) -> Column:
        return when(count > 0, log_tf(count)).otherwise(model.profile.absent_tf)

    doc_vectors = (
        lookup_join(assignments, topic_vectors, "topic_id", fits=model.is_small)
        .withColumn("occurrences", transform("vector.term", get_occurrences))
        .withColumn(
            "tfidf", multiply(transform("occurrences", compute_tf), "vector.idf")
        )
        .withColumn("article_unit", l2_normalize("tfidf"))
    )
    exploded_terms = inline(
        arrays_zip("vector", "occurrences", "tfidf", "article_unit")
    )
    return doc_vectors.select("doc_id", "topic_id", exploded_terms).select(
        "doc_id",
        "topic_id",
        "vector.pos",
        "vector.term",
        "occurrences",
        "tfidf",
        "article_unit",
        col("vector.unit_weight").alias("topic_unit"),
    )


def term_weights(docs: DataFrame, model: ScoringModel) -> DataFrame:
    """Return ``doc_id, term, occurrences, tf, tfidf`` for each catalog term present in a doc."""
    doc_terms = docs.select("doc_id", inline("term_counts"))
    idf = model.terms.select("term", "idf").distinct()
    return lookup_join(doc_terms, idf, "term", fits=model.is_small).select(
        "doc_id",
        "term",
        col("occurrences").cast("bigint"),
        log_tf("occurrences").alias("tf"),
        (log_tf("occurrences") * col("idf")).alias("tfidf"),
    )


def propagate_labels_by_title(
    assignments: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Give articles sharing a title the assignment of the one with the highest id, ``source_doc_id``.

    Articles with a null title keep their own assignment. Only duplicate titles are joined back.
    """
    assignment = struct(
        col("doc_id").alias("source_doc_id"), "topic_id", "label", "score"
    )
    assignments = materialize(assignments)
    duplicate_titles = materialize(
        assignments.filter(col("title").isNotNull())
        .groupBy("title")
        .agg(F.max(assignment).alias("last"), F.count("*").alias("n"))
        .filter(col("n") > 1)
    )
    joined = lookup_join(assignments, duplicate_titles, "title", "left")
    resolved = joined.withColumn("last", coalesce("last", assignment))
    return resolved.select("doc_id", "title", *passthrough_cols, "last.*")
