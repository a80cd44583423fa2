"""Classify dense vectors, such as embeddings, by cosine similarity."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    avg,
    col,
    collect_list,
    explode,
    floor,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from newsloom.functions.arrays import evaluate_once
from newsloom.functions.vectors import (
    dot,
    from_ml_vector,
    l2_norm,
    l2_normalize,
    to_ml_vector,
    deserialize_vector,
    vector_rejection_reason,
)
from newsloom.functions.weights import candidate
from newsloom.operators.joins import lookup_join
from newsloom.operators.ranking import add_row_index_small
from newsloom.reporting import log_rows
from newsloom.sources.scratch import checkpoint

# Maximum number of class centroids packed into one row for comparison with a vector.
MAX_CLASSES_PER_ROW = 1024


def unpack_vectors(packed: DataFrame) -> DataFrame:
    """Deserialise the ``packed`` text into ``vector``, with a rejection ``reason`` if invalid."""
    parsed = packed.select("*", evaluate_once(vector=deserialize_vector(col("packed"))))
    return parsed.withColumn("reason", vector_rejection_reason(col("vector")))


def get_rejected_vectors(unpacked: DataFrame) -> DataFrame:
    return unpacked.filter(col("reason").isNotNull()).drop("vector")


def unit_vectors(unpacked: DataFrame) -> DataFrame:
    """Return ``vec_id, vector, norm, unit`` for valid vectors; ``unit`` is a dense MLlib vector."""
    return unpacked.filter(col("reason").isNull()).select(
        "vec_id",
        "vector",
        l2_norm("vector").alias("norm"),
        to_ml_vector(l2_normalize("vector")).alias("unit"),
    )


def explode_vector_elements(vectors: DataFrame) -> DataFrame:
    """Explode the output of :func:`unit_vectors` into one row per element."""
    arrays = vectors.select(
        "vec_id", "norm", "vector", from_ml_vector(col("unit")).alias("unit")
    )
    elements = posexplode(arrays_zip("vector", "unit")).alias("pos", "element")
    return arrays.select("vec_id", "norm", elements).select(
        "vec_id",
        "pos",
        col("element.vector").alias("raw_value"),
        "norm",
        col("element.unit").alias("unit_value"),
    )


def normalize_packed_vectors(packed: DataFrame) -> DataFrame:
    """Return the raw and normalised elements of text-encoded vectors. Log and drop invalid ones."""
    unpacked = unpack_vectors(packed)
    rejected = get_rejected_vectors(unpacked).select("vec_id", "reason")
    log_rows("Rejected vectors:", rejected, level=logging.WARNING)
    return explode_vector_elements(unit_vectors(unpacked))


def normalize_embeddings(embeddings: DataFrame, dimensions: int) -> DataFrame:
    """Return ``vec_id, label, unit`` for embeddings with ``dimensions`` finite elements."""
    vector = col("embedding").cast("array<double>")
    valid = embeddings.filter(
        (size(vector) == dimensions) & vector_rejection_reason(vector).isNull()
    )
    return valid.select("vec_id", "label", l2_normalize(vector).alias("unit"))


def compute_class_centroids(vectors: DataFrame) -> DataFrame:
    """Return ``label, direction``: the L2-normalised mean of each label's unit vectors."""
    means = (
        vectors.filter(col("label").isNotNull())
        .select("label", posexplode_outer("unit").alias("pos", "value"))
        .groupBy("label", "pos")
        .agg(avg("value").alias("value"))
        .groupBy("label")
        .agg(sort_array(collect_list(struct("pos", "value")))["value"].alias("mean"))
    )
    return checkpoint(means.select("label", l2_normalize("mean").alias("direction")))


def assign_nearest_class(
    vectors: DataFrame, centroids: DataFrame, per_row: int = MAX_CLASSES_PER_ROW
) -> DataFrame:
    """Assign each vector to the class with the highest positive cosine similarity.

    Returns ``vec_id, best_label, score``, with a null label and a score of 0 if no similarity is
    positive. With up to ``per_row`` classes, vectors are classified map-side, without a shuffle.
    """
    groups = checkpoint(
        add_row_index_small(centroids, ["label"], "index")
        .groupBy(floor(col("index") / per_row).cast("int").alias("group"))
        .agg(collect_list(struct("label", "direction")).alias("classes"))
    )
    n_groups = max(groups.count(), 1)
    replicated = vectors.withColumn(
        "group", explode(sequence(lit(0), lit(n_groups - 1)))
    )
    scores = transform("classes", lambda c: dot(col("unit"), c["direction"]))
    candidates = zip_with(
        scores,
        "classes.label",
        lambda score, label: candidate(
            score, label, label.alias("label"), score.alias("score")
        ),
    )
    best = lookup_join(replicated, groups, "group", "left").select(
        "vec_id", array_max(candidates).alias("best")
    )
    if n_groups > 1:
        best = best.groupBy("vec_id").agg(F.max("best").alias("best"))
    has_match = col("best.rank") > 0
    return best.select(
        "vec_id",
        when(has_match, col("best.label")).alias("best_label"),
        when(has_match, col("best.score")).otherwise(0.0).alias("score"),
    )
