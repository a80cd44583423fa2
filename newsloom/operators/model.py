"""Fit the scoring model: the IDF and L2-normalized topic weight of every catalog term."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    concat,
    count,
    explode,
    lit,
    posexplode,
    sqrt,
)

from newsloom.functions.text import WORD_PATTERN
from newsloom.functions.weights import coalesce_zero, ratio_or_zero, smooth_idf
from newsloom.operators.catalog import explode_topic_terms
from newsloom.operators.corpus import (
    count_listed_terms,
    count_listed_tokens,
    find_substrings,
    tokenize,
)
from newsloom.operators.joins import fits_broadcast
from newsloom.settings import MAX_ROW_SCORED_TERMS
from newsloom.sources.scratch import checkpoint, materialize


@dataclass(frozen=True)
class ScoringProfile:
    """Configuration for scoring articles.

    ``absent_tf`` is the TF of a term missing from an article. With ``substring_df``, an article
    counts toward a term's document frequency if any token contains the term as a substring.
    ``corpus_size``, if set, overrides the article count. ``label_suffix`` is appended to every label.
    """

    absent_tf: float = 0.0
    substring_df: bool = False
    corpus_size: int | None = None
    label_suffix: str = ""


STANDARD_PROFILE = ScoringProfile()

# Legacy scoring rules. A topic with no matching terms in an article gets the maximum score of 1, so
# use this profile only to keep scores comparable with earlier runs.
COMPAT_PROFILE = ScoringProfile(
    absent_tf=1.0, substring_df=True, corpus_size=30, label_suffix=","
)


def get_profile(name: str, corpus_size: int | None = None) -> ScoringProfile:
    """Return the ``standard`` or ``compat`` profile, optionally overriding its corpus size."""
    profiles = {"standard": STANDARD_PROFILE, "compat": COMPAT_PROFILE}
    if name not in profiles:
        raise ValueError(
            f"Unknown scoring profile '{name}'; choose from {', '.join(profiles)}"
        )
    profile = profiles[name]
    return profile if corpus_size is None else replace(profile, corpus_size=corpus_size)


@dataclass(frozen=True)
class ScoringModel:
    """A fitted model that can score articles without the training corpus.

    ``terms`` has one row per topic and distinct term:
    ``topic_id, label, pos, term, weight, is_stop_word, df, idf, unit_weight, blank_score``.
    ``blank_score`` is the topic's score for an article that contains none of its terms.
    """

    terms: DataFrame
    n_docs: int
    profile: ScoringProfile = STANDARD_PROFILE

    @cached_property
    def few_terms(self) -> list[Row] | None:
        """The rows of ``terms`` sorted by topic, or None if too many to embed in a query plan."""
        limit = MAX_ROW_SCORED_TERMS.of(self.terms.sparkSession)
        rows = self.terms.take(limit + 1)
        return (
            sorted(rows, key=lambda row: row.topic_id) if len(rows) <= limit else None
        )

    @cached_property
    def is_small(self) -> bool:
        """Whether ``terms``, and therefore any aggregate of it, is small enough to broadcast."""
        return fits_broadcast(self.terms)

    @property
    def topics(self) -> DataFrame:
        """The ``topic_id`` and ``label`` of every topic."""
        label = concat("label", lit(self.profile.label_suffix)).alias("label")
        return self.terms.filter(col("pos") == 0).select("topic_id", label)

    def count_terms(self, corpus: DataFrame) -> DataFrame:
        """Count the model's terms in each article and return docs ready for scoring."""
        return count_listed_terms(corpus, get_matchable_terms(self.terms))


def build_catalog_terms(topics: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Explode topics into terms and flag the stop words, which never match a token exactly."""
    is_stop_word = stop_words.filter(col("word") == col("term").outer()).exists()
    return checkpoint(
        explode_topic_terms(topics).select("*", is_stop_word.alias("is_stop_word"))
    )


def get_matchable_terms(terms: DataFrame) -> DataFrame:
    """Return the catalog's ``term`` column, excluding stop words."""
    return terms.filter(~col("is_stop_word")).select("term")


def compute_document_frequency(
    docs: DataFrame, terms_col: Column | str = "term_counts.term"
) -> DataFrame:
    """Return ``term, df`` document frequencies. Arrays in ``terms_col`` must have no duplicates."""
    return (
        docs.select(explode(terms_col).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("df"))
    )


def build_model(
    terms: DataFrame,
    doc_freqs: DataFrame,
    n_docs: int,
    profile: ScoringProfile = STANDARD_PROFILE,
) -> ScoringModel:
    """Build a model from :func:`build_catalog_terms` output and ``term, df`` document frequencies.

    Unseen terms get a document frequency of 0.
    """
    columns = ["topic_id", "label", "pos", "term", "weight", "is_stop_word"]
    l2_norm = sqrt(F.sum(col("idf") * col("idf")).over(Window.partitionBy("topic_id")))
    blank_score = ((l2_norm > 0) & lit(profile.absent_tf > 0)).cast("double")
    weighted_terms = (
        terms.select(*columns)
        .join(doc_freqs.select("term", "df"), "term", "left")
        .select(*columns, coalesce_zero("df"))
        .withColumn("idf", smooth_idf(col("df"), n_docs))
        .withColumns(
            {"unit_weight": ratio_or_zero("idf", l2_norm), "blank_score": blank_score}
        )
    )
    return ScoringModel(checkpoint(weighted_terms), n_docs, profile)


def fit_docs(docs: DataFrame, terms: DataFrame) -> ScoringModel:
    """Fit a standard-profile model on docs whose term counts cover at least the catalog terms."""
    return build_model(terms, compute_document_frequency(docs), docs.count())


def fit_corpus(
    corpus: DataFrame,
    topics: DataFrame,
    stop_words: DataFrame,
    profile: ScoringProfile = STANDARD_PROFILE,
    word_pattern: str = WORD_PATTERN,
) -> tuple[DataFrame, ScoringModel]:
    """Return docs ready for scoring and the model fitted on them, scanning the text only once."""
    docs, (model,) = fit_profiles(corpus, topics, stop_words, [profile], word_pattern)
    return docs, model


def fit_profiles(
    corpus: DataFrame,
    topics: DataFrame,
    stop_words: DataFrame,
    profiles: Sequence[ScoringProfile],
    word_pattern: str = WORD_PATTERN,
) -> tuple[DataFrame, list[ScoringModel]]:
    """Like :func:`fit_corpus`, but fit several profiles from one document frequency aggregation."""
    terms = build_catalog_terms(topics, stop_words)
    if any(profile.substring_df for profile in profiles):
        with_substrings = find_substrings(
            tokenize(corpus, stop_words, word_pattern), terms.select("term")
        )
        term_counts = count_listed_tokens(with_substrings, get_matchable_terms(terms))
    else:
        term_counts = count_listed_terms(
            corpus, get_matchable_terms(terms), word_pattern
        )
    docs = materialize(term_counts)

    terms_by_profile = array(
        *("contained" if p.substring_df else "term_counts.term" for p in profiles)
    )
    doc_freqs = (
        docs.select(posexplode(terms_by_profile).alias("profile", "terms"))
        .select("profile", explode("terms").alias("term"))
        .groupBy("profile", "term")
        .agg(count("*").alias("df"))
    )
    if len(profiles) > 1:
        doc_freqs = checkpoint(doc_freqs)
    models = []
    for index, profile in enumerate(profiles):
        profile_doc_freqs = doc_freqs.filter(col("profile") == index)
        n_docs = docs.count() if profile.corpus_size is None else profile.corpus_size
        models.append(build_model(terms, profile_doc_freqs, n_docs, profile))
    return docs.drop("contained"), models


def fit_model(
    corpus: DataFrame, topics: DataFrame, stop_words: DataFrame
) -> ScoringModel:
    """Fit a standard-profile model in one pass, shuffling and storing only per-term counts."""
    terms = build_catalog_terms(topics, stop_words)
    docs = count_listed_terms(corpus, get_matchable_terms(terms))
    # Append a null sentinel term to every article; its document frequency is the corpus size.
    terms_with_sentinel = array_append("term_counts.term", lit(None).cast("string"))
    doc_freqs = checkpoint(compute_document_frequency(docs, terms_with_sentinel))
    return build_model(terms, doc_freqs, doc_freqs.agg(F.max("df")).first()[0] or 0)


def update_model(model: ScoringModel, revisions: DataFrame) -> ScoringModel:
    """Incrementally update a model for changed articles, giving the same result as a full refit.

    ``revisions`` has one row per changed article, with its distinct catalog terms before and after
    the change in ``old_terms`` and ``terms``. Each is null if the article is absent at that point.
    """

    def doc_freq_deltas(column: str, delta: int) -> DataFrame:
        return revisions.select(explode(column).alias("term"), lit(delta).alias("df"))

    counts = model.terms.select("term", "df").distinct()
    counts = counts.unionByName(doc_freq_deltas("terms", 1)).unionByName(
        doc_freq_deltas("old_terms", -1)
    )
    n_docs_delta = revisions.agg(count("terms") - count("old_terms")).first()[0]
    doc_freqs = counts.groupBy("term").agg(F.sum("df").alias("df"))
    return build_model(model.terms, doc_freqs, model.n_docs + n_docs_delta)
