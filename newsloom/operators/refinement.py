"""Refine a catalog using the most representative tokens in each topic's articles.

``docs`` must be materialized with counts for all tokens. ``terms`` comes from
``build_catalog_terms``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, col, count, explode, lit, struct

from newsloom.functions.text import ALL_ARTICLES_TERM
from newsloom.functions.weights import quantize_score, coalesce_zero
from newsloom.operators.joins import lookup_join
from newsloom.operators.model import build_model
from newsloom.operators.ranking import top_k_per_group
from newsloom.operators.scoring import assign_best_topic, with_winner
from newsloom.operators.vocabulary import build_vocabulary
from newsloom.sources.scratch import checkpoint, materialize


def suggest_terms(
    docs: DataFrame, terms: DataFrame, k: int = 10, min_articles: int = 2
) -> DataFrame:
    """Return the top ``k`` tokens not in the catalog, for each topic and for unlabelled articles."""
    vocabulary = build_vocabulary(docs)
    model = build_model(terms, vocabulary, docs.count())
    candidates = _score_candidate_terms(
        with_winner(docs, model), vocabulary, min_articles
    )
    candidates = lookup_join(candidates, terms.select("term"), "term", "left_anti")
    return _select_top_terms(candidates, k).select(
        "topic_id", "place", "term", "n_articles", "weight"
    )


def refine_topics(
    docs: DataFrame, terms: DataFrame, max_iterations: int = 5, k: int = 5
) -> DataFrame:
    """Iteratively label the docs and replace each topic's terms with its docs' top ``k`` tokens.

    Returns ``topic_id, pos, term, weight, n_articles``. A topic with no assigned docs keeps its terms.
    """
    vocabulary = build_vocabulary(docs)
    n_docs = docs.count()
    model = build_model(terms, vocabulary, n_docs)
    for _ in range(max_iterations):
        assignments = with_winner(docs, model).filter(col("topic_id").isNotNull())
        top_terms = checkpoint(
            _select_top_terms(_score_candidate_terms(assignments, vocabulary), k)
            .select("topic_id", (col("place") - 1).alias("pos"), "term", "weight")
            .withColumn("is_stop_word", lit(False))
        )
        unassigned_topic_terms = model.terms.join(top_terms, "topic_id", "left_anti")
        previous_terms = model.terms.select("topic_id", "pos", "term")
        updated_terms = materialize(
            top_terms.unionByName(unassigned_topic_terms, allowMissingColumns=True)
        )
        model = build_model(updated_terms, vocabulary, n_docs)
        if _have_same_rows(
            previous_terms, updated_terms.select(*previous_terms.columns)
        ):
            break
    topic_counts = (
        assign_best_topic(docs, model)
        .groupBy("topic_id")
        .agg(count("*").alias("n_articles"))
    )
    columns = (
        "topic_id",
        "pos",
        "term",
        coalesce_zero("weight"),
        coalesce_zero("n_articles"),
    )
    return checkpoint(
        model.terms.join(topic_counts, "topic_id", "left").select(*columns)
    )


def _score_candidate_terms(
    assignments: DataFrame, vocabulary: DataFrame, min_articles: int = 1
) -> DataFrame:
    """Score each token as the fraction of a topic's articles that contain it, times its IDF."""
    term = explode(array_append("term_counts.term", ALL_ARTICLES_TERM)).alias("term")
    # Wrap topic_id in a struct for a null-safe join key, since unlabelled articles have a null topic.
    counts = materialize(
        assignments.select(struct("topic_id").alias("group"), term)
        .groupBy("group", "term")
        .agg(count("*").alias("n_articles"))
        .filter(col("n_articles") >= min_articles)
    )
    topic_sizes = counts.filter(col("term") == ALL_ARTICLES_TERM).selectExpr(
        "group", "n_articles AS size"
    )
    weight = col("n_articles") / col("size") * col("idf")
    return lookup_join(counts.join(vocabulary, "term"), topic_sizes, "group").select(
        "group.topic_id", "term", "n_articles", weight.alias("weight")
    )


def _select_top_terms(candidates: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(
        candidates, ["topic_id"], [quantize_score("weight").desc(), "term"], k
    )


def _have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Return whether two DataFrames have the same rows. Neither may contain duplicates."""
    return (
        left.unionByName(right)
        .groupBy(*left.columns)
        .count()
        .filter("count = 1")
        .isEmpty()
    )
