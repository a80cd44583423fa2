"""Discover new topics from articles that match the existing catalog poorly."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, explode

from newsloom.operators.discovery import (
    LABEL_TERMS,
    LdaSettings,
    collect_terms,
    learn_topics,
)
from newsloom.operators.joins import lookup_join

_NEW_TERMS_SCHEMA = "number bigint, pos int, term string, weight double"

# Number of candidate topics to fit per requested topic. Only the most distinctive are kept.
_THEMES_PER_TOPIC = 4


def discover_missing_topics(
    tokenized_df: DataFrame,
    excluded_terms_df: DataFrame,
    n_topics: int,
    settings: LdaSettings = LdaSettings(),
) -> DataFrame:
    """Return ``number, pos, term, weight`` for new topics learned from ``is_weak`` articles.

    LDA fits candidate topics on all such articles, ignoring the terms in ``excluded_terms_df``.
    A term's score is its count in the candidate times the ratio of that count to its corpus count,
    so new topics take few articles from other topics. Topics are numbered from 1. The result is
    empty if there are fewer than five eligible terms.
    """
    spark = tokenized_df.sparkSession
    weak_df = tokenized_df.filter("is_weak")
    term_counts_df = (
        tokenized_df.select("is_weak", explode("tokens").alias("term"))
        .groupBy("term")
        .agg(count("*").alias("in_all"), count_if("is_weak").alias("in_weak"))
        .filter(col("in_weak") > settings.min_share * weak_df.count())
    )
    eligible_terms = collect_terms(
        lookup_join(
            term_counts_df.drop("in_weak"), excluded_terms_df, "term", "left_anti"
        )
    )
    if eligible_terms.num_rows < LABEL_TERMS:
        return spark.createDataFrame([], _NEW_TERMS_SCHEMA)

    vocabulary = eligible_terms["term"].combine_chunks()
    corpus_counts = eligible_terms["in_all"].to_numpy()

    def score_terms(topic_term_counts: np.ndarray, term_ids: np.ndarray) -> np.ndarray:
        return topic_term_counts**2 / corpus_counts[term_ids]

    candidates = learn_topics(
        weak_df, _THEMES_PER_TOPIC * n_topics, settings, vocabulary, collect=False
    )
    term_ids, topic_term_counts, weights = candidates.model.shortlist(
        LABEL_TERMS, score_terms
    )
    terms = vocabulary.take(term_ids)
    scores = score_terms(topic_term_counts, term_ids)
    top_terms = (-scores).argsort(axis=1, stable=True)[:, :LABEL_TERMS]
    ranked_topics = (
        -np.take_along_axis(scores, top_terms, axis=1).sum(axis=1)
    ).argsort(stable=True)
    rows = [
        (number, pos, terms[term].as_py(), float(weights[topic, term]))
        for number, topic in enumerate(ranked_topics[:n_topics], start=1)
        for pos, term in enumerate(
            sorted(top_terms[topic], key=lambda term: -weights[topic, term])
        )
    ]
    return spark.createDataFrame(rows, _NEW_TERMS_SCHEMA)
