"""Score documents against a catalog of any size by joining document terms to topic terms.

Cost scales with the number of matches rather than articles times topics. The compact documents are
shuffled once by key, before any scoring. ``docs_df`` is read twice, so it should be materialised.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lit,
    map_from_entries,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    try_element_at,
    when,
)

from newsloom.functions.weights import candidate, log_tf, ratio_or_zero
from newsloom.operators.catalog import add_topic_index
from newsloom.operators.joins import lookup_join, validate_join_key
from newsloom.operators.model import ScoringModel
from newsloom.sources.scratch import checkpoint


def compute_topic_scores(
    docs_df: DataFrame, model: ScoringModel, key: str = "doc_id"
) -> DataFrame:
    """Return ``key, topic_id, n_matched, score`` for each document-topic pair sharing a term."""
    validate_join_key(docs_df, key)
    score = _cosine_similarity(
        col("unit_weight"), col("blank_score"), model.profile.absent_tf
    )
    return (
        lookup_join(
            _explode_term_counts(docs_df, key), model.terms, "term", fits=model.is_small
        )
        .groupBy(key, "topic_id")
        .agg(count("*").cast("int").alias("n_matched"), score.alias("score"))
    )


def select_best_topic(scores: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return the row with the highest positive score for each key.

    Scores are compared to nine decimal places, with ties broken by the lowest ``topic_id``.
    """
    value_cols = [name for name in scores.columns if name != key]
    best = F.max(candidate(col("score"), col("topic_id"), *value_cols)).alias("best")
    best_df = scores.filter(col("score") > 0).groupBy(key).agg(best)
    return best_df.select(key, *(f"best.{name}" for name in value_cols))


def with_best_topic(docs_df: DataFrame, model: ScoringModel, key: str) -> DataFrame:
    """Add the best topic's ``topic_id``, ``label``, ``n_matched`` and ``score`` (null if none)."""
    if model.profile.absent_tf:
        best_df = _select_best_of_all_topics(docs_df, model, key)
    else:
        best_df = select_best_topic(compute_topic_scores(docs_df, model, key), key)
    labelled_df = lookup_join(best_df, model.topics, "topic_id", fits=model.is_small)
    joined_df = docs_df.join(labelled_df, key, "left")
    return joined_df.select(*docs_df.columns, "topic_id", "label", "n_matched", "score")


def rankings(docs_df: DataFrame, model: ScoringModel) -> DataFrame:
    """Return ``doc_id, ranking``: the topics that share a term with each document, best first."""
    scores_df = lookup_join(
        compute_topic_scores(docs_df, model),
        model.topics,
        "topic_id",
        fits=model.is_small,
    )
    entry = candidate(col("score"), col("topic_id"), "topic_id", "label", "score")
    ranking = sort_array(collect_list(entry), asc=False)
    return scores_df.groupBy("doc_id").agg(ranking.alias("ranking"))


def score_matrix(docs_df: DataFrame, models: dict[str, ScoringModel]) -> DataFrame:
    """Return one row per document-topic pair, with one score column per model.

    Only matched topics are scored and shuffled. Rows for unmatched topics are generated within
    each document's partition.
    """
    join_keys = ["topic_id", "pos", "term"]
    weights = struct("unit_weight", "blank_score")
    model_term_dfs = (
        model.terms.select(*join_keys, weights.alias(name))
        for name, model in models.items()
    )
    terms_df = checkpoint(
        reduce(lambda left, right: left.join(right, join_keys), model_term_dfs)
    )
    blank_scores = (col(name)["blank_score"].alias(name) for name in models)
    topics_df = checkpoint(
        add_topic_index(terms_df.filter("pos = 0").select("topic_id", *blank_scores))
    )

    def build_score_column(name: str) -> Column:
        model_weights = col(name)
        absent_tf = models[name].profile.absent_tf
        return _cosine_similarity(
            model_weights["unit_weight"], model_weights["blank_score"], absent_tf
        ).alias(name)

    matched_df = (
        lookup_join(_explode_term_counts(docs_df, "doc_id"), terms_df, "term")
        .groupBy("doc_id", "topic_id")
        .agg(
            count("*").cast("int").alias("n_matched"), *map(build_score_column, models)
        )
        .select(
            "doc_id", struct("topic_id", struct("n_matched", *models)).alias("entry")
        )
        .groupBy("doc_id")
        .agg(map_from_entries(collect_list("entry")).alias("matched"))
    )
    topic_indices = explode(sequence(lit(0), lit(topics_df.count() - 1))).alias(
        "topic_index"
    )
    matrix_df = (
        docs_df.select("doc_id")
        .join(matched_df, "doc_id", "left")
        .select("*", topic_indices)
    )
    matrix_df = lookup_join(matrix_df, topics_df, "topic_index")
    return matrix_df.withColumn("cell", try_element_at("matched", "topic_id")).select(
        "doc_id",
        "topic_id",
        coalesce("cell.n_matched", lit(0)).alias("n_matched"),
        *(coalesce(f"cell.{name}", name).alias(name) for name in models),
    )


def _explode_term_counts(docs_df: DataFrame, key: str) -> DataFrame:
    return docs_df.repartition(key).select(key, inline("term_counts"))


def _cosine_similarity(
    unit_weight: Column, blank_score: Column, absent_tf: float
) -> Column:
    tf = log_tf("occurrences")
    squared_weight = unit_weight * unit_weight
    baseline = F.max(blank_score)
    dot_product = absent_tf * baseline + F.sum((tf - absent_tf) * squared_weight)
    squared_norm = absent_tf**2 * baseline + F.sum(
        (tf * tf - absent_tf**2) * squared_weight
    )
    return ratio_or_zero(dot_product, sqrt(squared_norm))


def _select_best_of_all_topics(
    docs_df: DataFrame, model: ScoringModel, key: str
) -> DataFrame:
    """Select each document's best topic, including topics with no matching terms.

    Unmatched topics all score 1, so only the first needs to be compared with the matched topics.
    """
    eligible_df = model.terms.filter("pos = 0 AND blank_score > 0").select("topic_id")
    topics_df = checkpoint(add_topic_index(eligible_df))

    def build_candidate(score: Column, index: Column, n_matched: Column) -> Column:
        fields = (
            index.alias("topic_index"),
            n_matched.alias("n_matched"),
            score.alias("score"),
        )
        return candidate(score, index, *fields)

    best_match = F.max(
        build_candidate(col("score"), col("topic_index"), col("n_matched"))
    )
    matched_df = (
        lookup_join(
            compute_topic_scores(docs_df, model, key),
            topics_df,
            "topic_id",
            fits=model.is_small,
        )
        .groupBy(key)
        .agg(best_match.alias("best"), collect_list("topic_index").alias("taken"))
    )
    matched_indices = coalesce("taken", array())
    first_unmatched = array_min(
        array_except(sequence(lit(0), size(matched_indices)), matched_indices)
    )
    unmatched_candidate = when(
        first_unmatched < topics_df.count(),
        build_candidate(lit(1.0), first_unmatched, lit(0)),
    )
    best_df = (
        docs_df.select(key)
        .join(matched_df, key, "left")
        .select(key, inline(array(greatest("best", unmatched_candidate))))
    )
    assigned_df = lookup_join(best_df, topics_df, "topic_index", fits=model.is_small)
    return assigned_df.select(key, "topic_id", "n_matched", "score")
