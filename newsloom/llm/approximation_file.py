"""Exact top-k inner product search using a vector-approximation file (VA-file).

The VA-file stores only the quantization cell index of each vector component. A scan of the file
computes lower and upper bounds on every score, and prunes vectors whose upper bound is below the
k-th highest lower bound. The remaining candidates are reranked with their exact vectors, in bands
of descending upper bound, until no unscored candidate could displace the k-th result (Weber, Schek
and Blott, "A quantitative analysis and performance study for similarity-search methods in
high-dimensional spaces", VLDB 1998). The scan never reads the exact vectors.
"""

import heapq
import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    desc,
    floor,
    lit,
    size,
    transform,
    zip_with,
)

from newsloom.llm import vector_search
from newsloom.llm.vector_search import to_embedding_matrix
from newsloom.operators.joins import fits_broadcast
from newsloom.operators.ranking import top_k_per_group
from newsloom.sources.scratch import materialize

# One row per VA-file page. Each page has its own grid, so an outlier coarsens only one page.
_PAGE = """vec_id bigint, length bigint, ids array<bigint>,
    low array<bigint>, width array<bigint>, cells binary"""
_PAGE_COMPONENTS = 1 << 15
_QUERIES_AT_ONCE = 32
# The first band holds _FIRST_BAND * k candidates per query. Each later band covers the given
# fraction of the range from the highest remaining upper bound down to the k-th score.
_FIRST_BAND = 8
_LATER_BANDS = (1 / 3, 1 / 2)
# Exceeds the magnitude of any score, so bounds can be clipped to it without losing information.
_BEYOND_SCORES = 92 * 10**17
# Inner products of vectors whose scaled L2 norm is at most this value cannot overflow int64.
_SAFE_LENGTH = 3e9


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    scale: float = 256,
    cell_bits: int = 6,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for the ``k`` highest scores of each query.

    Each component ``x`` is quantized to ``floor(scale * x)``, and the score is the integer inner
    product. Ties are broken by the smaller id, and a query has fewer than ``k`` rows only if there
    are fewer candidates. A vector whose scaled L2 norm exceeds 3e9 bypasses the VA-file and is
    scored with arbitrary-precision integers. An ``OverflowError`` is raised only if a top-k score
    does not fit in 64 bits. See :mod:`newsloom.llm.vector_search` for the other edge cases.
    """
    if not 1 <= cell_bits <= 8:
        raise ValueError("A cell number has between 1 and 8 bits.")
    exact_vectors = materialize(
        vector_search.drop_excess_duplicates(_quantize_vectors(vectors, scale), k)
    )
    query_vectors = materialize(_quantize_vectors(queries, scale))
    candidates = vector_search.search_in_rounds(
        materialize(
            exact_vectors.mapInArrow(
                lambda batches: _build_pages(batches, cell_bits), _PAGE
            )
        ),
        vector_search.count_components(exact_vectors),
        query_vectors,
        lambda pages, block: _scan(pages, block, k, cell_bits),
        "query_id bigint, vec_id bigint, score bigint, bound bigint",
        desc("score"),
        k,
    )
    best = _rerank_candidates(
        candidates.drop("score"),
        exact_vectors,
        query_vectors.toDF("query_id", "query"),
        k,
    )
    return _merge_large_norm_pairs(best, vectors, queries, k, scale)


def _clean_vectors(df: DataFrame) -> DataFrame:
    return vector_search.deduplicate_by_id(vector_search.filter_finite_vectors(df))


def _scale_embedding(scale: float) -> Column:
    return transform("embedding", lambda x: x.cast("double") * scale)


def _exceeds_safe_norm(scale: float) -> Column:
    return (
        aggregate(_scale_embedding(scale), lit(0.0), lambda acc, x: acc + x * x)
        > _SAFE_LENGTH**2
    )


def _quantize_vectors(df: DataFrame, scale: float) -> DataFrame:
    safe_vectors = _clean_vectors(df).filter(~_exceeds_safe_norm(scale))
    return safe_vectors.withColumn(
        "embedding", transform(_scale_embedding(scale), lambda x: floor(x))
    )


def _merge_large_norm_pairs(
    best: DataFrame, vectors: DataFrame, queries: DataFrame, k: int, scale: float
) -> DataFrame:
    """Merge into ``best`` the pairs in which the vector, the query or both exceed the safe norm."""
    has_large_norm = _exceeds_safe_norm(scale)
    if all(
        vector_search.filter_finite_vectors(df).filter(has_large_norm).isEmpty()
        for df in (vectors, queries)
    ):
        return best
    vectors = materialize(
        vector_search.drop_excess_duplicates(_clean_vectors(vectors), k)
    )
    queries = materialize(_clean_vectors(queries))
    subsets = (vectors.filter(has_large_norm), queries), (
        vectors.filter(~has_large_norm),
        queries.filter(has_large_norm),
    )
    for vector_subset, query_subset in subsets:
        matches = vector_search.search_in_rounds(
            vector_subset.withColumn("length", size("embedding")),
            vector_search.count_components(vector_subset),
            query_subset,
            lambda segment, block: _score_with_overflow(segment, block, k, scale),
            "query_id bigint, vec_id bigint, score bigint, overflow bigint",
            desc("score"),
            k,
        )
        best = best.unionByName(matches, allowMissingColumns=True)
    order_by = [coalesce("overflow", lit(0)).desc(), desc("score"), "vec_id"]
    best = materialize(top_k_per_group(best, ["query_id"], order_by, k))
    if overflow_row := best.filter(col("score").isNull()).first():
        raise OverflowError(
            f"The score of query {overflow_row.query_id} and vector {overflow_row.vec_id} does not fit 64 bits."
        )
    return best.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _score_with_overflow(
    segment: pa.Table, block: pa.Table, k: int, scale: float
) -> pa.Table:
    """Return the top ``k`` matches per query, scored with arbitrary-precision integers.

    A score that overflows int64 is returned as null, with its sign in ``overflow``.
    """

    def quantize(x: float) -> int:
        return math.floor(
            x * scale if math.isfinite(x * scale) else Fraction(x) * Fraction(scale)
        )

    quantize_array = np.frompyfunc(quantize, 1, 1)
    vectors, queries = (
        quantize_array(to_embedding_matrix(table).astype(float))
        for table in (segment, block)
    )
    ids, matches = segment["vec_id"].to_pylist(), []
    for query_id, query in zip(block["vec_id"].to_pylist(), queries):
        candidates = (pair for pair in zip(vectors @ query, ids) if pair[1] != query_id)
        for score, vec_id in heapq.nsmallest(
            k, candidates, key=lambda pair: (-pair[0], pair[1])
        ):
            overflow = (score >= 2**63) - (score < -(2**63))
            matches.append((query_id, vec_id, None if overflow else score, overflow))
    column_names = ["query_id", "vec_id", "score", "overflow"]
    return pa.table(
        [pa.array([row[i] for row in matches], pa.int64()) for i in range(4)],
        column_names,
    )


def _build_pages(
    batches: Iterator[pa.RecordBatch], cell_bits: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = batch["embedding"].value_lengths()
        for dim in dims.unique().to_pylist():
            rows, page_size = (
                batch.filter(pc.equal(dims, dim)),
                64 + _PAGE_COMPONENTS // dim,
            )
            pages = (
                rows.slice(start, page_size)
                for start in range(0, rows.num_rows, page_size)
            )
            yield pa.RecordBatch.from_pylist(
                [_encode_page(page, cell_bits) for page in pages]
            )


def _encode_page(batch: pa.RecordBatch, cell_bits: int) -> dict:
    ids = batch["vec_id"].to_numpy()
    vectors = to_embedding_matrix(batch)
    low = vectors.min(axis=0)
    width = ((vectors.max(axis=0) - low) >> cell_bits) + 1
    cell_indices = ((vectors - low) // width).astype(np.uint8).reshape(-1, 1)
    packed_cells = np.packbits(
        np.unpackbits(cell_indices, axis=1, count=cell_bits, bitorder="little")
    )
    grid = {"low": low, "width": width, "cells": packed_cells.tobytes()}
    return {"vec_id": ids[0], "length": len(low), "ids": ids, **grid}


def _decode_cell_centres(page: dict, cell_bits: int) -> np.ndarray:
    shape = len(page["ids"]), page["length"], cell_bits
    bits = np.unpackbits(np.frombuffer(page["cells"], np.uint8), count=np.prod(shape))
    cell_indices = np.packbits(bits.reshape(shape), axis=2, bitorder="little")[:, :, 0]
    return page["low"] + (cell_indices + 0.5) * page["width"] - 0.5


def _scan(segment: pa.Table, block: pa.Table, k: int, cell_bits: int) -> pa.Table:
    """Return top-k candidates with lower (``score``) and upper (``bound``) score bounds."""
    pages = segment.to_pylist()
    ids = np.hstack([page["ids"] for page in pages])
    page_sizes = [len(page["ids"]) for page in pages]
    centres = np.vstack([_decode_cell_centres(page, cell_bits) for page in pages])
    low, width = (np.array([page[name] for page in pages]) for name in ("low", "width"))
    # Maximum quantization error per component, plus a margin for rounding in the products.
    max_error = (width - 1) / 2 + 1e-11 * (np.abs(low) + (width << cell_bits))

    candidates = []
    for batch in block.to_batches(_QUERIES_AT_ONCE):
        query_ids = batch["vec_id"].to_numpy()
        queries = to_embedding_matrix(batch).astype(np.float64)
        estimates = queries @ centres.T
        margins = (np.abs(queries) @ max_error.T).repeat(page_sizes, axis=1)
        not_self = query_ids[:, None] != ids
        lower_bounds = np.where(not_self, estimates - margins, -np.inf)
        kth_idx = max(len(ids) - k, 0)
        kth_lower_bound = np.partition(lower_bounds, kth_idx, axis=1)[:, kth_idx, None]
        threshold = batch["bar"].fill_null(-_BEYOND_SCORES).to_numpy()[:, None]
        query_idx, vec_idx = np.nonzero(
            not_self & (estimates + margins >= np.maximum(kth_lower_bound, threshold))
        )
        bounds = (
            lower_bounds[query_idx, vec_idx],
            estimates[query_idx, vec_idx] + margins[query_idx, vec_idx],
        )
        bounds = np.floor(np.clip(bounds, -_BEYOND_SCORES, _BEYOND_SCORES)).astype(
            np.int64
        )
        column_names = ["query_id", "vec_id", "score", "bound"]
        candidates.append(
            pa.table([query_ids[query_idx], ids[vec_idx], *bounds], column_names)
        )
    return pa.concat_tables(candidates)


def _rerank_candidates(
    candidates: DataFrame, exact_vectors: DataFrame, queries: DataFrame, k: int
) -> DataFrame:
    """Rerank the candidates by exact score, one band at a time.

    No single task has to collect all the candidates of a query.
    """
    products = zip_with("query", "embedding", lambda a, b: a * b)
    score = aggregate(products, lit(0).cast("bigint"), lambda acc, x: acc + x).alias(
        "score"
    )

    def score_band(band: DataFrame, best: DataFrame | None = None) -> DataFrame:
        band = band.select("query_id", "vec_id")
        vectors = exact_vectors.join(
            broadcast(band) if fits_broadcast(band) else band, "vec_id"
        )
        scored = vectors.join(queries, "query_id").select("query_id", "vec_id", score)
        merged = scored if best is None else scored.unionByName(best.drop("rank"))
        return materialize(vector_search.rank_top_k(merged, desc("score"), k))

    def prune_candidates(unscored: DataFrame, best: DataFrame) -> DataFrame:
        kth_result = best.filter(col("rank") == k).withColumnRenamed(
            "vec_id", "last_id"
        )
        can_enter_top_k = array("bound", "last_id") > array("score", "vec_id")
        joined = unscored.select(*candidates.columns).join(kth_result, "query_id")
        return materialize(joined.filter(can_enter_top_k))

    pending = materialize(candidates)
    first_band = top_k_per_group(
        pending, ["query_id"], [desc("bound"), "vec_id"], _FIRST_BAND * k
    )
    best = score_band(first_band := materialize(first_band))
    pending = prune_candidates(
        pending.join(first_band, ["query_id", "vec_id"], "left_anti"), best
    )
    for fraction in _LATER_BANDS:
        if pending.isEmpty():
            return best
        cutoff = (1 - fraction) * F.max("bound") + fraction * F.max("score")
        with_cutoff = pending.join(
            pending.groupBy("query_id").agg(cutoff.alias("floor")), "query_id"
        )
        best = score_band(with_cutoff.filter(col("bound") >= col("floor")), best)
        pending = prune_candidates(
            with_cutoff.filter(col("bound") < col("floor")), best
        )
    return best if pending.isEmpty() else score_band(pending, best)
