"""Match the text labels of headlines to catalog topics and aggregate their counts.

Rows are pre-aggregated by label text before joining to the catalog, so a heavily skewed label or
headline contributes only one row per task to the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from newsloom.functions.dates import parse_year
from newsloom.functions.labels import (
    NO_TOPIC,
    strip_trailing_comma,
    label_variants,
    split_label_terms,
    term_set,
)
from newsloom.functions.weights import argmax, coalesce_zero
from newsloom.operators.catalog import add_topic_index
from newsloom.operators.joins import lookup_join
from newsloom.operators.ranking import add_row_index_small
from newsloom.sources.scratch import checkpoint, materialize

TREND_YEARS = (2016, 2017)

# Vertical offset added to each count, along with the topic index, to separate the chart series.
CHART_OFFSET = 6.0


def count_labels(
    labelled_df: DataFrame, years: Sequence[int] = TREND_YEARS
) -> DataFrame:
    """Count rows per ``topic`` label: ``total`` overall and ``n_<year>`` by raw year string."""
    yearly_counts = (
        count_if(col("news_year") == str(year)).alias(f"n_{year}") for year in years
    )
    return labelled_df.groupBy("topic").agg(count("*").alias("total"), *yearly_counts)


def join_label_counts(topics_df: DataFrame, label_counts_df: DataFrame) -> DataFrame:
    """Join label counts to every topic. Topics that share a label each get the full counts."""
    count_cols = [name for name in label_counts_df.columns if name != "topic"]
    group_cols = [
        name for name in topics_df.columns if name not in ("terms", "weights")
    ]
    return (
        _explode_label_spellings(topics_df)
        .join(label_counts_df, "topic", "left")
        .groupBy(*group_cols)
        .agg(*(F.sum(coalesce_zero(name)).alias(name) for name in count_cols))
    )


def build_trend_series(
    topics_df: DataFrame, label_counts_df: DataFrame, years: Sequence[int] = TREND_YEARS
) -> DataFrame:
    """Return ``topic_id, label, total, news_year, n, y`` per topic and year, including zeros."""
    points = (
        struct(lit(y).alias("news_year"), col(f"n_{y}").alias("n")) for y in years
    )
    return (
        join_label_counts(add_topic_index(topics_df), label_counts_df)
        .select("topic_id", "label", "total", "topic_index", inline(array(*points)))
        .withColumn("y", col("n") + col("topic_index") + CHART_OFFSET)
        .drop("topic_index")
    )


def rank_topics(
    labelled_df: DataFrame, topics_df: DataFrame, years: tuple[int, int] = TREND_YEARS
) -> DataFrame:
    """Rank topics by total row count, with counts for both years, share of all rows and growth."""
    start_count, end_count = (col(f"n_{year}") for year in years)
    label_counts_df = checkpoint(count_labels(labelled_df, years))
    n_rows = label_counts_df.agg(F.sum("total")).first()[0] or 0
    topic_counts_df = checkpoint(join_label_counts(topics_df, label_counts_df))
    return add_row_index_small(
        topic_counts_df, [desc("total"), "topic_id"], "ahead"
    ).select(
        "topic_id",
        "label",
        start_count,
        end_count,
        (col("total") - start_count - end_count).alias("n_other"),
        "total",
        try_divide("total", lit(n_rows)).alias("share"),
        try_divide(end_count - start_count, start_count).alias("growth"),
        (col("ahead") + 1).cast("int").alias("place"),
    )


def filter_by_label(
    labelled_df: DataFrame, label: str, year: int | None = None
) -> DataFrame:
    """Filter rows by label, with or without a trailing comma, and optionally by year."""
    filtered_df = labelled_df.filter(col("topic").isin(label, f"{label},"))
    return (
        filtered_df
        if year is None
        else filtered_df.filter(col("news_year") == str(year))
    )


def get_topic_headlines(
    labelled_df: DataFrame,
    topics_df: DataFrame,
    label: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Return ``topic_id, label, news`` for a label, defaulting to the most frequent topic's label.

    ``topic_id`` is the lowest ID with that label, or null if the label is not in the catalog.
    """
    if label is None:
        topic_counts_df = join_label_counts(topics_df, count_labels(labelled_df, ()))
        topic_row = topic_counts_df.orderBy(desc("total"), "topic_id").first()
    else:
        topic_row = (
            _explode_label_spellings(topics_df)
            .filter(col("topic") == label)
            .orderBy("topic_id")
            .first()
        )
    if topic_row is not None:
        label = topic_row["label"]
    headlines_df = (
        labelled_df.filter(lit(False))
        if label is None
        else filter_by_label(labelled_df, label, year)
    )
    return headlines_df.select(
        lit(topic_row["topic_id"] if topic_row else None)
        .cast("bigint")
        .alias("topic_id"),
        lit(label).cast("string").alias("label"),
        "news",
    )


def resolve_labels(labelled_df: DataFrame, topics_df: DataFrame) -> DataFrame:
    """Add ``status`` and ``topic_id``, and parse the year, keeping the raw value as ``year_text``.

    The status is ``matched`` if the label matches a spelling of a topic's label, and ``repaired``
    if only their term sets match. Otherwise it is ``missing``, ``none`` or ``unknown``.
    """
    topic = col("topic")
    matched_id = col("matched")
    repaired_id = col("repaired")
    exact_lookup_df = checkpoint(
        map_labels_to_classes(topics_df).withColumnRenamed("topic_id", "matched")
    )
    by_term_set = topics_df.groupBy(term_set("terms").alias("pieces"))
    term_set_lookup_df = checkpoint(
        by_term_set.agg(F.min("topic_id").alias("repaired"))
    )
    joined_df = lookup_join(labelled_df, exact_lookup_df, "topic", "left")
    joined_df = joined_df.withColumn(
        "pieces", when(matched_id.isNull(), term_set(split_label_terms(topic)))
    )
    status = (
        when(topic.isNull() | (topic == ""), "missing")
        .when(topic == NO_TOPIC, "none")
        .when(matched_id.isNotNull(), "matched")
        .when(repaired_id.isNotNull(), "repaired")
        .otherwise("unknown")
    )
    return lookup_join(joined_df, term_set_lookup_df, "pieces", "left").select(
        "news",
        "topic",
        parse_year(col("news_year")).alias("news_year"),
        status.alias("status"),
        when(
            status.isin("matched", "repaired"), coalesce(matched_id, repaired_id)
        ).alias("topic_id"),
        col("news_year").alias("year_text"),
    )


def find_invalid_labels(resolved_df: DataFrame) -> DataFrame:
    """Return the raw values of rows that need manual review, with all failures in ``reason``."""
    status = col("status")
    reason = concat_ws(
        ",",
        when(status.isin("missing", "unknown"), concat(status, lit("_label"))),
        when(col("news_year").isNull(), "unusable_year"),
    )
    checked_df = resolved_df.select(
        "news", "topic", "year_text", reason.alias("reason")
    )
    return checked_df.filter(col("reason") != "")


def find_conflicting_labels(labelled_df: DataFrame) -> DataFrame:
    """Return headlines that have more than one distinct label, with their majority label."""
    votes_df = (
        labelled_df.select("news", strip_trailing_comma("topic").alias("label"))
        .filter((col("news") != "") & (col("label") != ""))
        .groupBy("news", "label")
        .agg(count("*").alias("n"))
    )
    return (
        votes_df.groupBy("news")
        .agg(
            F.sum("n").alias("n_rows"),
            count("*").alias("n_labels"),
            argmax("label", col("n")).alias("majority_label"),
            F.max("n").alias("n_majority"),
        )
        .filter(col("n_labels") > 1)
    )


def map_labels_to_classes(topics_df: DataFrame) -> DataFrame:
    """Return ``topic, topic_id``, mapping each label spelling to its lowest topic ID."""
    return (
        _explode_label_spellings(topics_df)
        .groupBy("topic")
        .agg(F.min("topic_id").alias("topic_id"))
    )


def count_class_votes(labelled_df: DataFrame, topics_df: DataFrame) -> DataFrame:
    """Return ``news, topic_id, n``: the row count for each non-null headline and class."""
    headlines_df = labelled_df.filter(col("news").isNotNull())
    classified_df = lookup_join(
        headlines_df, checkpoint(map_labels_to_classes(topics_df)), "topic"
    )
    return classified_df.groupBy("news", "topic_id").agg(count("*").alias("n"))


def with_true_topic(
    articles_df: DataFrame, labelled_df: DataFrame, topics_df: DataFrame
) -> DataFrame:
    """Add ``true_topic_id``: the majority class of the headline matching ``title``, or null."""
    ground_truth_df = materialize(
        count_class_votes(labelled_df.filter(col("news") != ""), topics_df)
        .groupBy(col("news").alias("title"))
        .agg(argmax("topic_id", col("n")).alias("true_topic_id"))
    )
    return lookup_join(articles_df, ground_truth_df, "title", "left")


def _explode_label_spellings(topics_df: DataFrame) -> DataFrame:
    return topics_df.withColumn("topic", explode(label_variants(col("label"))))
