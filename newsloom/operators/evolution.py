"""Track how learned topics evolve from year to year."""

from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from newsloom.functions.dates import utc_year
from newsloom.operators.discovery import (
    LdaSettings,
    LearnedTopics,
    select_vocabulary,
    learn_topics,
)

_EVENT_SCHEMA = (
    "from_year int, to_year int, from_topic_id bigint, from_label string, "
    "to_topic_id bigint, to_label string, similarity double, event string"
)
# Event type, keyed by (source has multiple successors, target has multiple predecessors).
_LINK_EVENT_TYPES = {
    (False, False): "continue",
    (True, False): "split",
    (False, True): "merge",
    (True, True): "split_and_merge",
}


def fit_yearly_topics(
    tokenized_df: DataFrame, n_topics: int = 20, settings: LdaSettings = LdaSettings()
) -> dict[int, LearnedTopics]:
    """Fit a topic model for each UTC year, using a shared vocabulary.

    Articles without tokens are ignored. Each year's topic count is capped at its article count.
    """
    articles_df = tokenized_df.filter(size("tokens") > 0).withColumn(
        "year", utc_year("published_at")
    )
    counts_by_year = dict(
        articles_df.filter(col("year").isNotNull()).groupBy("year").count().collect()
    )
    vocabulary = select_vocabulary(tokenized_df, settings) if counts_by_year else None
    return {
        year: learn_topics(
            articles_df.filter(col("year") == year),
            min(n_topics, n_articles),
            settings,
            vocabulary,
        )
        for year, n_articles in counts_by_year.items()
    }


def link_topics_across_years(
    spark: SparkSession,
    topics_by_year: Mapping[int, LearnedTopics],
    min_similarity: float = 0.5,
) -> DataFrame:
    """Link topics in successive years by the cosine similarity of their full term-count vectors.

    Topics are linked when their similarity is at least ``min_similarity``. The ``event`` is
    ``split`` if the source topic has multiple successors, ``merge`` if the target topic has
    multiple predecessors, ``split_and_merge`` if both, and ``continue`` otherwise. A topic with no
    successor gets a ``vanish`` row, and a topic with no predecessor gets an ``appear`` row.
    """
    rows = [
        (from_year, to_year, *event)
        for from_year, to_year in pairwise(sorted(topics_by_year))
        for event in _generate_evolution_events(
            topics_by_year[from_year], topics_by_year[to_year], min_similarity
        )
    ]
    return spark.createDataFrame(rows, _EVENT_SCHEMA)


def _generate_evolution_events(
    from_topics: LearnedTopics, to_topics: LearnedTopics, min_similarity: float
) -> Iterator[tuple]:
    norm_products = np.outer(
        *(np.linalg.norm(topics.counts, axis=1) for topics in (from_topics, to_topics))
    )
    similarities = (
        from_topics.counts
        @ to_topics.counts.T
        / np.where(norm_products > 0, norm_products, 1)
    )
    is_linked = similarities >= min_similarity
    n_successors = is_linked.sum(axis=1)
    n_predecessors = is_linked.sum(axis=0)
    sources, targets = (
        list(enumerate(topics.labels(), start=1)) for topics in (from_topics, to_topics)
    )
    for source, target in np.argwhere(is_linked):
        event = _LINK_EVENT_TYPES[n_successors[source] > 1, n_predecessors[target] > 1]
        yield *sources[source], *targets[target], float(
            similarities[source, target]
        ), event
    for source in np.flatnonzero(n_successors == 0):
        yield *sources[source], None, None, None, "vanish"
    for target in np.flatnonzero(n_predecessors == 0):
        yield None, None, *targets[target], None, "appear"
