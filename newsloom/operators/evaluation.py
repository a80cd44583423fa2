"""Compare two labellings of the same articles, or evaluate predictions against ground truth."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
)

from newsloom.functions.weights import SCORE_SCALE, quantize_score, coalesce_zero


def count_transitions(
    labels: DataFrame, source: str, target: str, *extra_aggs: Column
) -> DataFrame:
    """Return the row count ``n`` for each pair of topics and its ``share`` of the source topic."""
    counts = labels.groupBy(source, target).agg(count("*").alias("n"), *extra_aggs)
    return counts.withColumn(
        "share", col("n") / F.sum("n").over(Window.partitionBy(source))
    )


def flag_main_target(counts: DataFrame, source: str, target: str) -> DataFrame:
    """Flag each source's most common target as ``is_main`` in :func:`count_transitions` output."""
    window = Window.partitionBy(source).orderBy(desc("n"), asc_nulls_last(target))
    return counts.withColumn("is_main", row_number().over(window) == 1)


def confusion_matrix(predictions: DataFrame, weight: str | None = None) -> DataFrame:
    """Return ``true_topic_id, topic_id, n`` for the rows that have a ground-truth topic."""
    n = count("*") if weight is None else F.sum(weight)
    with_ground_truth = predictions.filter(col("true_topic_id").isNotNull())
    return with_ground_truth.groupBy("true_topic_id", "topic_id").agg(n.alias("n"))


def accuracy(confusion: DataFrame) -> DataFrame:
    """Aggregate a confusion matrix into one row with ``n_evaluated`` and ``accuracy``."""
    n_correct = when(col("true_topic_id") == col("topic_id"), col("n")).otherwise(0)
    return confusion.agg(
        coalesce(F.sum("n"), lit(0)).alias("n_evaluated"),
        try_divide(F.sum(n_correct), F.sum("n")).alias("accuracy"),
    )


def compute_cutoff_curve(assignments: DataFrame, step_pct: int = 5) -> DataFrame:
    """Compute each topic's share of retained articles and precision at every score cut-off.

    ``assignments`` have a ``true_topic_id`` where it is known. They are first bucketed by the
    highest cut-off they meet, so only the bucket counts are replicated across cut-offs.
    """
    score_bucket = floor(quantize_score("score") * 100 / SCORE_SCALE).alias("reached")
    is_correct = col("true_topic_id") == col("topic_id")
    bucket_counts = (
        assignments.filter(col("topic_id").isNotNull())
        .groupBy("topic_id", score_bucket)
        .agg(
            count("*").alias("n_kept"),
            count("true_topic_id").alias("n_checked"),
            count_if(is_correct).alias("n_correct"),
        )
    )

    def sum_retained(column: str) -> Column:
        return F.sum(
            when(col("reached") >= col("cutoff_pct"), col(column)).otherwise(0)
        )

    cutoffs = sequence(lit(0), lit(100), lit(step_pct))
    return (
        bucket_counts.withColumn("cutoff_pct", explode(cutoffs))
        .groupBy("topic_id", "cutoff_pct")
        .agg(
            *(
                sum_retained(name).alias(name)
                for name in ("n_kept", "n_checked", "n_correct")
            ),
            (sum_retained("n_kept") / F.sum("n_kept")).alias("kept_share"),
            try_divide(sum_retained("n_correct"), sum_retained("n_checked")).alias(
                "precision_rate"
            ),
        )
    )


def class_metrics(confusion: DataFrame, topics: DataFrame) -> DataFrame:
    """Compute counts, precision, recall and F1 per topic. A rate is null if its denominator is 0."""

    def sum_if(condition: Column, name: str) -> Column:
        return F.sum(when(condition, col("n"))).alias(name)

    is_true, is_predicted = (
        col(c) == col("class") for c in ("true_topic_id", "topic_id")
    )
    classes = explode(array_distinct(array("true_topic_id", "topic_id")))
    counts = (
        confusion.withColumn("class", classes)
        .groupBy("class")
        .agg(
            sum_if(is_true, "n_true"),
            sum_if(is_predicted, "n_predicted"),
            sum_if(is_true & is_predicted, "n_correct"),
        )
        .withColumnRenamed("class", "topic_id")
    )
    return (
        topics.join(counts, "topic_id", "left")
        .select(
            "topic_id",
            coalesce_zero("n_true"),
            coalesce_zero("n_predicted"),
            coalesce_zero("n_correct"),
        )
        .withColumns(
            {
                "precision_rate": try_divide("n_correct", "n_predicted"),
                "recall_rate": try_divide("n_correct", "n_true"),
                "f1": try_divide(
                    2 * col("n_correct"), col("n_true") + col("n_predicted")
                ),
            }
        )
    )
