"""Apply the change feed to tables keyed by ``doc_id``.

Each stored row records the version of the message that wrote it, and a withdrawn article is kept
as a tombstone marked ``removed``. Duplicate and stale messages are therefore no-ops, regardless of
arrival order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from newsloom.functions.text import clean_text
from newsloom.operators.joins import filter_by_keys
from newsloom.operators.model import ScoringModel
from newsloom.operators.scoring import assign_best_topic
from newsloom.sources.scratch import materialize

# Ordering key for an article's messages. The highest version takes precedence.
VERSION_COLUMNS = ("changed_at", "feed_id")

_ARTICLE_COLUMNS = ("title", "content", "publication", "published_at")


def with_archive_version(df: DataFrame) -> DataFrame:
    """Mark rows as archive rows, with a null version that sorts before every message."""
    return df.select(
        "*",
        lit("kept").alias("origin"),
        lit(None).cast("timestamp").alias("changed_at"),
        lit(None).cast("bigint").alias("feed_id"),
        lit(False).alias("removed"),
    )


def drop_deleted(stored: DataFrame) -> DataFrame:
    """Filter out soft-deleted rows."""
    return stored.filter(~col("removed"))


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message for each article.

    Partial aggregation means that each task shuffles only one message per article.
    """
    message = struct(*(name for name in messages.columns if name != "doc_id"))
    latest = messages.groupBy("doc_id").agg(
        max_by(message, struct(*VERSION_COLUMNS)).alias("message")
    )
    return latest.select("doc_id", "message.*")


def build_corpus_upserts(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows to upsert into a stored corpus."""
    messages = feed.select(
        "doc_id", *_ARTICLE_COLUMNS, *VERSION_COLUMNS, col("withdrawn").alias("removed")
    )
    return get_unapplied_messages(messages, stored, "origin").select(
        "doc_id", *_ARTICLE_COLUMNS, _change_origin(), *VERSION_COLUMNS, "removed"
    )


def build_initial_assignments(assignments: DataFrame) -> DataFrame:
    """Convert assignments to the schema that :func:`build_assignment_upserts` maintains."""
    previous_topic_id = col("topic_id").alias("previous_topic_id")
    return with_archive_version(
        assignments.select("doc_id", "topic_id", "label", "score", previous_topic_id)
    )


def build_assignment_upserts(
    feed: DataFrame, stored: DataFrame, model: ScoringModel
) -> DataFrame:
    """Return the assignment rows to upsert, each with the row it replaces in a ``stored`` struct."""
    stored_cols = ("origin", "topic_id", "previous_topic_id", "removed")
    changes = materialize(
        get_unapplied_messages(count_message_terms(feed, model), stored, *stored_cols)
    )
    relabelled = assign_best_topic(changes, model).withColumns(
        {
            "origin": _change_origin(),
            "previous_topic_id": col("stored.previous_topic_id"),
        }
    )
    return relabelled.select(*stored.columns, "stored")


def compute_topic_deltas(changes: DataFrame) -> DataFrame:
    """Return ``topic_id, step`` deltas: +1 for each change's new topic and -1 for its old topic."""
    increments = drop_deleted(changes).select("topic_id", lit(1).alias("step"))
    decrements = drop_deleted(changes.select("stored.*")).select(
        "topic_id", lit(-1).alias("step")
    )
    return increments.unionByName(decrements)


def compute_term_revisions(
    feed: DataFrame,
    applied_revisions: DataFrame | None,
    archive: DataFrame,
    model: ScoringModel,
) -> DataFrame:
    """Return ``doc_id``, version, ``terms`` and ``old_terms`` for each article the feed changes.

    ``applied_revisions`` holds the ``terms`` of previously revised articles. For any other article
    the old terms come from the archive, where only the changed articles are tokenised.
    """
    terms = when(~col("removed"), col("term_counts.term")).alias("terms")
    messages = count_message_terms(feed, model).select(
        "doc_id", *VERSION_COLUMNS, terms
    )
    applied = (
        messages.filter(lit(False)) if applied_revisions is None else applied_revisions
    )
    changes = materialize(get_unapplied_messages(messages, applied, "terms"))

    first_changes = changes.filter(col("stored").isNull())
    originals = filter_by_keys(
        archive.select("doc_id", "content"), first_changes, "doc_id"
    )
    archived = _count_article_terms(
        originals.withColumn("removed", col("content").isNull()), model
    )
    old_terms = coalesce("stored.terms", "archived").alias("old_terms")
    joined = changes.join(
        archived.select("doc_id", terms.alias("archived")), "doc_id", "left"
    )
    return joined.select(*messages.columns, old_terms)


def count_message_terms(
    feed: DataFrame, model: ScoringModel, *extra_cols: str
) -> DataFrame:
    """Reduce message bodies to term counts up front, to avoid shuffling the full text."""
    removed = (col("withdrawn") | col("content").isNull()).alias("removed")
    return _count_article_terms(
        feed.select("doc_id", *VERSION_COLUMNS, removed, *extra_cols, "content"), model
    )


def _count_article_terms(articles: DataFrame, model: ScoringModel) -> DataFrame:
    body = when(col("removed"), "").otherwise(clean_text("content"))
    return model.count_terms(articles.withColumn("content", body))


def get_unapplied_messages(
    messages: DataFrame, stored: DataFrame, *stored_cols: str
) -> DataFrame:
    """Return each article's latest message if it is newer than the stored row, or there is none.

    The stored row's ``stored_cols`` are attached as a ``stored`` struct.
    """
    latest = materialize(get_latest_messages(messages))
    existing = filter_by_keys(
        stored.select("doc_id", *VERSION_COLUMNS, *stored_cols), latest, "doc_id"
    )
    existing = existing.select(
        "doc_id",
        struct(*VERSION_COLUMNS).alias("applied"),
        struct(*stored_cols).alias("stored"),
    )
    is_newer = col("applied").isNull() | (struct(*VERSION_COLUMNS) > col("applied"))
    return latest.join(existing, "doc_id", "left").filter(is_newer).drop("applied")


def _change_origin() -> Column:
    was_in_archive = col("stored.origin").isin("kept", "updated")
    return when(was_in_archive, "updated").otherwise("inserted").alias("origin")
