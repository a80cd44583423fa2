"""Restate yearly topic counts after applying the change feed, attributing each change to a cause.

An article's *cell* is its grouping key: a struct of ``topic_id`` and ``news_year``, both nullable.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from newsloom.functions.dates import utc_year
from newsloom.operators import changes
from newsloom.operators.joins import lookup_join
from newsloom.operators.model import ScoringModel
from newsloom.sources.scratch import materialize


def apply_feed_revisions(
    docs: DataFrame, feed: DataFrame, model: ScoringModel
) -> DataFrame:
    """Apply the feed to docs with ``published_at``, flagging upserted rows as ``is_revised``."""
    messages = changes.count_message_terms(feed, model, "published_at")
    latest_messages = materialize(changes.get_latest_messages(messages))
    unchanged = lookup_join(
        docs, latest_messages.select("doc_id"), "doc_id", "left_anti"
    )
    revised = changes.drop_deleted(latest_messages).select(
        *docs.columns, lit(True).alias("is_revised")
    )
    return unchanged.withColumn("is_revised", lit(False)).unionByName(revised)


def compute_assignment_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two sets of assignments and return ``doc_id, before, after, cause``.

    ``cause`` is null if the article's topic and year are unchanged.
    """
    cell = struct("topic_id", utc_year("published_at").alias("news_year"))
    cause = (
        when(isnull("before"), "added")
        .when(isnull("after"), "removed")
        .when(col("before").eqNullSafe(col("after")), None)
        .when(col("is_revised"), "revised")
        .otherwise("refitted")
    )
    return (
        before.select("doc_id", cell.alias("before"))
        .join(
            after.select("doc_id", cell.alias("after"), "is_revised"), "doc_id", "full"
        )
        .select("doc_id", "before", "after", cause.alias("cause"))
    )


def compute_restated_counts(assignment_changes: DataFrame) -> DataFrame:
    """Return before and after article counts per topic and year, with the net change by cause."""
    deltas = (
        struct(col(column).alias("cell"), lit(delta).alias("step"))
        for column, delta in (("before", -1), ("after", 1))
    )

    def net_change(cause: str) -> Column:
        return F.sum(when(col("cause") == cause, col("step")).otherwise(0))

    return (
        assignment_changes.select("cause", inline(array(*deltas)))
        .filter(col("cell").isNotNull())
        .groupBy("cell.topic_id", "cell.news_year")
        .agg(
            count_if(col("step") < 0).alias("n_before"),
            net_change("added").alias("n_added"),
            (-net_change("removed")).alias("n_removed"),
            net_change("revised").alias("net_revised"),
            net_change("refitted").alias("net_refitted"),
            count_if(col("step") > 0).alias("n_after"),
        )
    )
