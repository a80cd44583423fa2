"""Evaluate alternative text cleaning and tokenization rules before adopting them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_except, size

from newsloom.functions.arrays import count_terms
from newsloom.functions.text import clean_text, split_words
from newsloom.operators.corpus import filter_words, drop_null_content
from newsloom.operators.model import build_catalog_terms, fit_docs, get_matchable_terms
from newsloom.operators.scoring import assign_best_topic
from newsloom.sources.scratch import materialize

_RULE_VERSIONS = ("old", "new")


def compare_tokenization_rules(
    articles: DataFrame,
    topics: DataFrame,
    stop_words: DataFrame,
    artefacts: Sequence[str],
    word_pattern: str,
) -> DataFrame:
    """Label raw articles under both the default and the given rules, in one pass over the text.

    ``n_lost`` and ``n_gained`` count the distinct tokens found only by the old or only by the new
    rules. Each version uses its own document frequencies to produce a ``topic_id`` and ``score``.
    """
    terms = build_catalog_terms(topics, stop_words)
    df = drop_null_content(articles).select(
        "doc_id",
        split_words(clean_text("content")).alias("old"),
        split_words(clean_text("content", artefacts), word_pattern).alias("new"),
    )
    for version in _RULE_VERSIONS:
        df = filter_words(df, version, stop_words, keep=False)
    n_lost, n_gained = (
        size(array_except(*pair)).cast("bigint")
        for pair in (_RULE_VERSIONS, _RULE_VERSIONS[::-1])
    )
    df = df.withColumns({"n_lost": n_lost, "n_gained": n_gained})
    for version in _RULE_VERSIONS:
        filtered = filter_words(df, version, get_matchable_terms(terms), keep=True)
        df = filtered.withColumn(version, count_terms(version))

    df = materialize(df)
    for version in _RULE_VERSIONS:
        docs = df.withColumnRenamed(version, "term_counts")
        renames = {name: f"{version}_{name}" for name in ("topic_id", "score")}
        df = (
            assign_best_topic(docs, fit_docs(docs, terms))
            .drop("label")
            .withColumnsRenamed(renames)
        )
    return df
