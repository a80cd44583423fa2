"""Topic modelling over a full corpus with latent Dirichlet allocation (LDA).

At most the topic-term matrix is kept in memory. A term must appear in a minimum share of the
articles, so the vocabulary size is bounded by the average number of terms per article divided by
that share, regardless of corpus size.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    avg,
    col,
    count,
    exp,
    explode,
    lit,
    log,
    pmod,
    posexplode_outer,
    size,
    xxhash64,
)

from newsloom.functions.arrays import string_array
from newsloom.functions.vectors import dot
from newsloom.operators import lda
from newsloom.operators.audit import coherence
from newsloom.operators.corpus import count_listed_tokens
from newsloom.operators.joins import lookup_join
from newsloom.operators.model import compute_document_frequency
from newsloom.sources.scratch import checkpoint, materialize

LABEL_TERMS = 5

# A larger vocabulary raises an error instead of being truncated.
MAX_TERMS = 2_000_000


@dataclass(frozen=True)
class LdaSettings:
    """Vocabulary and training settings for LDA.

    A term is excluded if its document frequency is below ``min_share * n_docs`` or above
    ``max_share * n_docs + slack``. All other terms are used. Each of the ``passes`` trains on
    every article.
    """

    min_share: float = 0.0002
    max_share: float = 0.25
    slack: int = 20
    passes: int = 3
    seed: int = 7


@dataclass(frozen=True)
class LearnedTopics:
    """A fitted LDA model: a vocabulary and a topic-term matrix of expected ``counts``."""

    spark: SparkSession
    vocabulary: pa.Array
    model: np.ndarray | lda.StoredCounts

    @cached_property
    def counts(self) -> np.ndarray:
        """The full topic-term matrix. A stored ``model`` is collected once, on first access."""
        return (
            self.model.collect()
            if isinstance(self.model, lda.StoredCounts)
            else self.model
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "LearnedTopics":
        """Rebuild a model from the output of :meth:`table`."""
        terms, counts = table.select("term", "counts").toArrow().sort_by("term").columns
        return cls(
            table.sparkSession,
            terms.combine_chunks(),
            np.stack(counts.to_numpy(), axis=1),
        )

    def table(self) -> DataFrame:
        """Return each ``term`` with per-topic arrays of expected ``counts`` and ``probabilities``."""
        offsets = np.arange(0, self.counts.size + 1, len(self.counts), np.int32)
        matrices = self.counts, lda.probabilities(self.counts)
        arrays = (
            pa.ListArray.from_arrays(offsets, matrix.T.ravel()) for matrix in matrices
        )
        names = ["term", "counts", "probabilities"]
        return self.spark.createDataFrame(pa.table([self.vocabulary, *arrays], names))

    def leading_terms(self, per_topic: int) -> list[list[tuple[str, float]]]:
        """Return each topic's most probable terms with their probabilities."""
        if isinstance(self.model, lda.StoredCounts):
            term_indices, _, weights = self.model.shortlist(per_topic)
            terms = self.vocabulary.take(term_indices)
        else:
            terms, weights = self.vocabulary, lda.probabilities(self.model)
        return [
            [
                (terms[i].as_py(), row[i])
                for i in (-row).argsort(stable=True)[:per_topic]
            ]
            for row in weights
        ]

    def labels(self) -> list[str]:
        """Return each topic's five most probable terms as a comma-separated label."""
        return [
            ",".join(term for term, _ in terms)
            for terms in self.leading_terms(LABEL_TERMS)
        ]

    def terms(self, per_topic: int) -> DataFrame:
        """Return :meth:`leading_terms` as ``topic_id, pos, term, weight``. Topic ids start at 1."""
        rows = [
            {"topic_id": topic_id, "pos": np.int32(pos), "term": term, "weight": weight}
            for topic_id, terms in enumerate(self.leading_terms(per_topic), start=1)
            for pos, (term, weight) in enumerate(terms)
        ]
        return self.spark.createDataFrame(pa.Table.from_pylist(rows))

    def with_mixture(self, tokenized: DataFrame) -> DataFrame:
        """Add ``mixture``, the topic proportions; uniform if all tokens are out of vocabulary."""
        mixture = lda.mixture(self.spark, self.vocabulary, self.counts)
        return tokenized.withColumn("mixture", mixture)


def select_vocabulary(tokenized: DataFrame, settings: LdaSettings) -> pa.Array:
    """Return the sorted terms whose document frequency is within the configured bounds."""
    n_docs = tokenized.count()
    min_doc_freq = settings.min_share * n_docs
    max_doc_freq = settings.max_share * n_docs + settings.slack
    frequencies = compute_document_frequency(tokenized, array_distinct("tokens"))
    terms = collect_terms(
        frequencies.filter(col("df").between(min_doc_freq, max_doc_freq)).select("term")
    )
    if not terms.num_rows:
        raise ValueError("Topics cannot be learned from a corpus without usable tokens")
    return terms["term"].combine_chunks()


def collect_terms(vocabulary: DataFrame) -> pa.Table:
    """Collect a vocabulary into an Arrow table sorted by ``term``."""
    terms = vocabulary.limit(MAX_TERMS + 1).toArrow()
    if terms.num_rows > MAX_TERMS:
        raise ValueError(
            f"There are over {MAX_TERMS} terms. Raise their least share of articles."
        )
    return terms.sort_by("term")


def learn_topics(
    tokenized: DataFrame,
    n_topics: int = 20,
    settings: LdaSettings = LdaSettings(),
    vocabulary: pa.Array | None = None,
    *,
    collect: bool = True,
) -> LearnedTopics:
    """Fit LDA on materialised ``tokens``, deriving the vocabulary from them unless one is given.

    With ``collect=False`` the model stays in a scratch table, where its top terms can be queried.
    """
    return _fit_lda_models(tokenized, [n_topics], settings, vocabulary, collect)[
        n_topics
    ]


def _fit_lda_models(
    tokenized: DataFrame,
    topic_counts: Sequence[int],
    settings: LdaSettings,
    vocabulary: pa.Array | None = None,
    collect: bool = True,
) -> dict[int, LearnedTopics]:
    terms = select_vocabulary(tokenized, settings) if vocabulary is None else vocabulary
    bag_of_words = lda.build_bag_of_words(tokenized, terms)
    fit = lda.fit_counts if collect else lda.fit_stored
    models = {
        n: fit(bag_of_words, len(terms), n, settings.passes, settings.seed)
        for n in topic_counts
    }
    return {
        n: LearnedTopics(tokenized.sparkSession, terms, model)
        for n, model in models.items()
    }


def infer_topic_mixtures(tokenized: DataFrame, model: LearnedTopics) -> DataFrame:
    """Return ``doc_id, topic_id, label, proportion`` for each topic and each article with tokens."""
    topic_id = col("index") + 1
    label = string_array(model.labels())[col("index")]
    return (
        model.with_mixture(tokenized.filter(size("tokens") > 0))
        .select("doc_id", posexplode_outer("mixture").alias("index", "proportion"))
        .select("doc_id", topic_id.cast("bigint"), label, "proportion")
        .toDF("doc_id", "topic_id", "label", "proportion")
    )


def compare_topic_counts(
    tokenized: DataFrame,
    counts: Sequence[int] = (10, 20, 40),
    held_out_share: float = 0.2,
    settings: LdaSettings = LdaSettings(),
) -> tuple[DataFrame, LearnedTopics]:
    """Fit one model per topic count and return the held-out metrics along with the best model.

    The best model has the lowest ``perplexity``. Articles are split by a hash of their tokens, so
    that reprints cannot leak between the training and held-out sets.
    """
    is_held_out = pmod(xxhash64("tokens"), lit(10_000)) < held_out_share * 10_000
    training = tokenized.filter(~is_held_out)
    held_out = tokenized.filter(is_held_out)
    models = _fit_lda_models(training, counts, settings)

    def union_across_models(
        build_table: Callable[[LearnedTopics], DataFrame],
    ) -> DataFrame:
        tables = (
            build_table(m).select(lit(n).alias("n_topics"), "*")
            for n, m in models.items()
        )
        return reduce(DataFrame.unionByName, tables)

    terms = checkpoint(
        union_across_models(
            lambda model: model.terms(LABEL_TERMS).select("topic_id", "term")
        )
    )
    topic_coherence = coherence(
        materialize(count_listed_tokens(held_out, terms.select("term"))), terms
    )
    coherences = topic_coherence.groupBy("n_topics").agg(
        avg("coherence").alias("coherence")
    )
    perplexities = union_across_models(
        lambda model: _compute_perplexity(held_out, model)
    )
    metrics = checkpoint(perplexities.join(coherences, "n_topics"))
    best_n_topics = metrics.orderBy(asc_nulls_last("perplexity"), "n_topics").first()[
        "n_topics"
    ]
    return (
        metrics.withColumn("is_best", col("n_topics") == best_n_topics),
        models[best_n_topics],
    )


def _compute_perplexity(held_out: DataFrame, model: LearnedTopics) -> DataFrame:
    """Compute held-out perplexity by document completion.

    Each article's mixture is inferred from the tokens at even positions and used to predict those
    at odd positions.
    """

    def select_by_parity(parity: int) -> Column:
        return F.filter("tokens", lambda _, position: position % 2 == parity)

    probabilities = checkpoint(model.table().drop("counts"))
    split_docs = held_out.select(
        select_by_parity(0).alias("tokens"), select_by_parity(1).alias("hidden")
    )
    target_tokens = model.with_mixture(split_docs).select(
        "mixture", explode("hidden").alias("term")
    )
    return lookup_join(target_tokens, probabilities, "term").agg(
        count("*").alias("n_held_out_tokens"),
        exp(-avg(log(dot("mixture", "probabilities")))).alias("perplexity"),
    )
