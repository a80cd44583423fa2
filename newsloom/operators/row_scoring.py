"""Score docs without a shuffle by embedding a small catalog in the query plan as a literal.

All functions require a model whose ``few_terms`` is not None.
"""

import json
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_intersect,
    array_max,
    array_position,
    arrays_overlap,
    col,
    from_json,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from newsloom.functions.arrays import let_bind, evaluate_once, string_array
from newsloom.functions.weights import candidate, quantize_score, log_tf, ratio_or_zero
from newsloom.operators.model import ScoringModel

_TOPICS = (
    "array<struct<topic_id: bigint, label: string, blank_score: double, "
    "terms: array<string>, shares: array<double>>>"
)


def with_winner(docs: DataFrame, model: ScoringModel) -> DataFrame:
    """Add the best topic's ``topic_id``, ``label``, ``n_matched`` and ``score`` (null if none)."""
    quantized_scores = transform(
        "scores", lambda score: when(score > 0, quantize_score(score))
    )
    best_index = let_bind(
        quantized_scores,
        lambda arr: array_position(arr, array_max(arr)).cast("int") - 1,
    )
    topic = get(_build_topics_literal(model), col("best"))
    return (
        docs.select("*", evaluate_once(scores=_scores(model)))
        .select("*", evaluate_once(best=best_index))
        .select(
            *docs.columns,
            topic["topic_id"].alias("topic_id"),
            topic["label"].alias("label"),
            when(col("best").isNotNull(), _count_matches(topic)).alias("n_matched"),
            get("scores", col("best")).alias("score"),
        )
    )


def rankings(docs: DataFrame, model: ScoringModel) -> DataFrame:
    """Return ``doc_id, ranking``, listing the topics that share a term with each doc, best first."""

    def build_entry(topic: Column, score: Column) -> Column:
        topic_fields = (topic[name].alias(name) for name in ("topic_id", "label"))
        entry = candidate(score, topic["topic_id"], *topic_fields, score.alias("score"))
        return when(arrays_overlap(topic["terms"], "term_counts.term"), entry)

    matched_topics = array_compact(
        zip_with(_build_topics_literal(model), _scores(model), build_entry)
    )
    return docs.select(
        "doc_id", evaluate_once(ranking=sort_array(matched_topics, asc=False))
    )


def score_matrix(docs: DataFrame, models: dict[str, ScoringModel]) -> DataFrame:
    """Return one row per doc and topic, with a score column for each model."""
    scored = docs.select(
        "*", evaluate_once(**{name: _scores(model) for name, model in models.items()})
    )
    topics = posexplode(_build_topics_literal(next(iter(models.values())))).alias(
        "index", "topic"
    )
    return scored.select("*", topics).select(
        "doc_id",
        "topic.topic_id",
        _count_matches(col("topic")).alias("n_matched"),
        *(get(name, col("index")).alias(name) for name in models),
    )


def _get_distinct_terms(model: ScoringModel) -> list[str]:
    return sorted({row.term for row in model.few_terms})


def _build_topics_literal(model: ScoringModel) -> Column:
    """Build a literal array of the topics, ordered by ``topic_id``.

    ``shares`` is a dense vector of squared unit weights, aligned with :func:`_get_distinct_terms`.
    """
    vocabulary = _get_distinct_terms(model)
    topics = []
    for topic_id, group in groupby(model.few_terms, key=lambda row: row.topic_id):
        rows = list(group)
        squared_weights = {row.term: row.unit_weight**2 for row in rows}
        topics.append(
            {
                "topic_id": topic_id,
                "label": f"{rows[0].label}{model.profile.label_suffix}",
                "blank_score": rows[0].blank_score,
                "terms": list(squared_weights),
                "shares": [squared_weights.get(term, 0.0) for term in vocabulary],
            }
        )
    return from_json(lit(json.dumps(topics)), _TOPICS)


def _scores(model: ScoringModel) -> Column:
    """Return an array of a doc's topic scores, ordered by ``topic_id``."""
    vocabulary = _get_distinct_terms(model)
    absent_tf = model.profile.absent_tf

    def build_match(entry: Column) -> Column:
        term_index = (
            array_position(string_array(vocabulary), entry["term"]).cast("int") - 1
        )
        tf = log_tf(entry["occurrences"])
        tf_deltas = (tf - absent_tf).alias("gain"), (tf * tf - absent_tf**2).alias(
            "squared_gain"
        )
        return struct(term_index.alias("slot"), *tf_deltas)

    def score_topic(matches: Column, topic: Column) -> Column:
        def weighted_sum(baseline: float, field: str) -> Column:
            return aggregate(
                matches,
                baseline * topic["blank_score"],
                lambda acc, match: acc + match[field] * topic["shares"][match["slot"]],
            )

        return ratio_or_zero(
            weighted_sum(absent_tf, "gain"),
            sqrt(weighted_sum(absent_tf**2, "squared_gain")),
        )

    matched_terms = F.filter(
        "term_counts", lambda entry: entry["term"].isin(vocabulary)
    )
    return let_bind(
        transform(matched_terms, build_match),
        lambda matches: transform(
            _build_topics_literal(model), lambda topic: score_topic(matches, topic)
        ),
    )


def _count_matches(topic: Column) -> Column:
    return size(array_intersect("term_counts.term", topic["terms"]))
