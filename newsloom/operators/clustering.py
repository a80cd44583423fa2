"""Cluster articles by the cosine similarity of their TF-IDF vectors, without a topic catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    arrays_zip,
    col,
    collect_list,
    count,
    element_at,
    expr,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from newsloom.functions.vectors import l2_normalize
from newsloom.functions.weights import candidate, ratio_or_zero
from newsloom.operators.joins import head_tail_join, lookup_join
from newsloom.operators.vocabulary import weigh_terms
from newsloom.sources.scratch import materialize

# Number of candidate articles sampled per cluster when choosing the initial centroids.
_CANDIDATES = 8
# Number of consecutively numbered vectors whose cluster ids are packed into one row (a run).
_RUN_LENGTH = 1024


def cluster_docs(
    docs: DataFrame, k: int = 20, iterations: int = 5, seed: int = 7
) -> DataFrame:
    """Cluster docs with spherical k-means and return ``doc_id, cluster_id, similarity``.

    ``docs`` must be materialised and have term counts for all tokens. Clustering uses the full
    vocabulary, with the centroids stored in a table keyed by term. ``similarity`` is the cosine
    similarity between an article and its cluster's centroid. ``cluster_id`` and ``similarity`` are
    null for an article with a zero vector.
    """
    vectors = _build_unit_vectors(docs)
    seed_ids = _select_seed_ids(vectors, k, seed)
    initial_cluster = array_position(
        lit(seed_ids).cast("array<bigint>"), col("doc_id")
    ).cast("int")
    members = vectors.filter(col("doc_id").isin(seed_ids)).withColumn(
        "cluster_id", initial_cluster
    )

    def to_candidate(cosine: Column, index: Column) -> Column:
        return candidate(cosine, index, (index + 1).alias("cluster_id"))

    nearest = array_max(transform("cosines", to_candidate))["cluster_id"].alias(
        "cluster_id"
    )
    for _ in range(iterations):
        members = _with_clusters(
            vectors,
            _compute_centroid_similarities(vectors, members, k).select(
                "number", nearest
            ),
        )

    similarity = element_at("cosines", col("cluster_id")).alias("similarity")
    assignments = members.select("number", "doc_id", "cluster_id")
    scored = assignments.join(
        _compute_centroid_similarities(vectors, members, k), "number"
    )
    scored = scored.select("doc_id", "cluster_id", similarity)
    return docs.select("doc_id").join(scored, "doc_id", "left")


def _build_unit_vectors(docs: DataFrame) -> DataFrame:
    """L2-normalise each non-zero vector into the arrays ``term`` and ``unit``, sorted by term.

    ``number`` is consecutive within each partition and starts at a multiple of ``_RUN_LENGTH``.
    """
    return materialize(
        weigh_terms(docs)
        .filter(col("weight") > 0)
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("term", "weight"))).alias("entries"))
        .select("doc_id", "entries.term", l2_normalize("entries.weight").alias("unit"))
        .withColumn("number", monotonically_increasing_id())
    )


def _with_clusters(vectors: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add each vector's ``cluster_id`` from ``assignments``, which must cover every ``number``.

    Packed into runs, assignments take only a few bytes each. They are joined to the vectors as a
    lookup table, which avoids rewriting the vectors.
    """
    run = expr(f"number DIV {_RUN_LENGTH}").alias("run")
    ordered_ids = sort_array(collect_list(struct("number", "cluster_id")))["cluster_id"]
    runs = materialize(assignments.groupBy(run).agg(ordered_ids.alias("cluster_ids")))
    cluster_id = get("cluster_ids", (col("number") % _RUN_LENGTH).cast("int")).alias(
        "cluster_id"
    )
    return lookup_join(vectors.select("*", run), runs, "run").select(
        *vectors.columns, cluster_id
    )


def _select_seed_ids(vectors: DataFrame, k: int, seed: int) -> list[int]:
    """Select up to ``k`` seed article ids by farthest-first traversal of a random sample."""
    sample = vectors.orderBy(xxhash64("doc_id", lit(seed))).take(_CANDIDATES * k)
    candidates = {row.doc_id: dict(zip(row.term, row.unit)) for row in sample}
    max_similarity = dict.fromkeys(candidates, 0.0)
    seed_ids = []
    while candidates and len(seed_ids) < k:
        seed_ids.append(min(candidates, key=max_similarity.get))
        seed_vector = candidates.pop(seed_ids[-1])
        for doc_id, vector in candidates.items():
            cosine = sum(
                weight * seed_vector.get(term, 0) for term, weight in vector.items()
            )
            max_similarity[doc_id] = max(max_similarity[doc_id], cosine)
    return seed_ids


def _compute_centroid_similarities(
    vectors: DataFrame, members: DataFrame, k: int
) -> DataFrame:
    """Return ``number, cosines``: each vector's cosine similarity to every cluster centroid."""
    entries = inline(arrays_zip("term", "unit"))
    centroid_cols = [f"centre_{n}" for n in range(k)]
    sums = (F.sum(when(col("cluster_id") == n + 1, col("unit"))) for n in range(k))
    centroids = materialize(
        members.select("cluster_id", entries)
        .groupBy("term")
        .agg(count("*"), *sums)
        .toDF("term", "holders", *centroid_cols)
    )
    norms = centroids.agg(
        *(sqrt(F.sum(col(name) ** 2)) for name in centroid_cols)
    ).first()
    dot_products = (F.sum(col("unit") * col(name)) for name in centroid_cols)
    cosines = zip_with(
        array(*dot_products), lit([norm or 0.0 for norm in norms]), ratio_or_zero
    )
    return (
        head_tail_join(
            vectors.select("number", entries), centroids, ["term"], "holders"
        )
        .groupBy("number")
        .agg(cosines.alias("cosines"))
    )
