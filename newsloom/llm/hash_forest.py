"""Approximate nearest neighbour search with an LSH forest.

Each tree is a sorted array of 64-bit hashes, with one bit per random hyperplane. A query descends
to its longest prefix match in every tree, then ascends all trees in lockstep, one bit at a time,
to collect more candidates (Bawa, Condie and Ganesan, "LSH Forest", WWW 2005).

The number of candidates is not capped. The ascent stops at the root, or earlier once a vector as
close as the current k-th result would have been found with the target probability (Aumüller,
Christiani, Pagh and Vesterli, "PUFFINN", ESA 2019). Each segment of vectors has its own forest, and
results from earlier segments count towards the top k, so the ascent shortens as the table grows.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, exists, size

from newsloom.llm import vector_search
from newsloom.llm.vector_search import to_embedding_matrix
from newsloom.sources.scratch import materialize

_HASH_BITS = 64
# For each prefix length from 0 to 64, a mask of the hash bits after the prefix.
_SUFFIX_MASKS = np.array(
    [(1 << _HASH_BITS - depth) - 1 for depth in range(_HASH_BITS + 1)], np.uint64
)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.95,
    trees: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's approximate ``k`` nearest vectors.

    ``score`` is the exact Euclidean distance, and ties are broken by the smaller id. Each true
    neighbour is found with probability at least ``recall``; 1 makes the search exhaustive. A query
    returns fewer than ``k`` rows only if there are fewer candidates. Zero vectors are excluded; see
    :mod:`newsloom.llm.vector_search` for other edge cases.
    """

    def clean_vectors(df: DataFrame) -> DataFrame:
        is_nonzero = exists("embedding", lambda component: component != 0)
        return vector_search.deduplicate_by_id(
            vector_search.filter_finite_vectors(df).filter(is_nonzero)
        )

    def search_segment(segment: pa.Table, query_block: pa.Table) -> pa.Table:
        forest = LSHForest(
            segment["vec_id"].to_numpy(), to_embedding_matrix(segment), trees, seed
        )
        query_ids = query_block["vec_id"].to_numpy()
        query_rows = zip(
            query_ids,
            to_embedding_matrix(query_block),
            query_block["bar"].fill_null(math.inf).to_numpy(),
        )
        ids, scores = zip(
            *(
                forest.search(qid, query, k, recall, bound)
                for qid, query, bound in query_rows
            )
        )
        result_query_ids = query_ids.repeat(
            [len(neighbour_ids) for neighbour_ids in ids]
        )
        return pa.table(
            {
                "query_id": result_query_ids,
                "vec_id": np.hstack(ids),
                "score": np.hstack(scores),
            }
        )

    indexed_df = materialize(
        vector_search.drop_excess_duplicates(clean_vectors(vectors), k)
    )
    candidates_df = vector_search.search_in_rounds(
        indexed_df.withColumn("length", size("embedding")),
        vector_search.count_components(indexed_df),
        materialize(clean_vectors(queries)),
        search_segment,
        "query_id bigint, vec_id bigint, score double",
        asc("score"),
        k,
    )
    return vector_search.rank_top_k(candidates_df, asc("score"), k)


class LSHForest:
    """An LSH forest over one segment of non-zero vectors."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, trees: int, seed: int
    ) -> None:
        self._ids = ids
        self._vectors = vectors.astype(np.float64)
        norms = np.linalg.norm(self._vectors, axis=1)
        self._norm_range = norms.min(), norms.max()
        self._planes = np.random.default_rng(seed).standard_normal(
            (trees, vectors.shape[1], _HASH_BITS)
        )
        self._strings = np.stack(
            [_pack_sign_bits(self._vectors @ planes) for planes in self._planes]
        )
        self._members = self._strings.argsort(axis=1).astype(np.int32).ravel()
        self._strings.sort(axis=1)

    def search(
        self,
        query_id: int,
        query: np.ndarray,
        k: int,
        recall: float,
        bar: float = math.inf,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of up to ``k`` neighbours within distance ``bar``, nearest first."""
        query = query.astype(np.float64)
        lows, highs = self._prefix_ranges(query)
        is_seen = self._ids == query_id
        ids = np.empty(0, np.int64)
        distances = np.empty(0)
        low = high = lows[_HASH_BITS]
        for depth in range(np.flatnonzero((highs > lows).any(axis=1))[-1], -1, -1):
            positions = _expand_ranges(
                np.hstack([lows[depth], high]), np.hstack([low, highs[depth]])
            )
            low, high = lows[depth], highs[depth]
            candidates = self._members[positions]
            unseen = np.unique(candidates[~is_seen[candidates]])
            is_seen[unseen] = True
            ids = np.hstack([ids, self._ids[unseen]])
            distances = np.hstack(
                [distances, np.linalg.norm(self._vectors[unseen] - query, axis=1)]
            )
            top_k = np.lexsort([ids, distances])[:k]
            top_k = top_k[distances[top_k] <= bar]
            ids, distances = ids[top_k], distances[top_k]
            radius = distances[-1] if len(ids) == k else bar
            if (
                radius < math.inf
                and self._chance_of_missing(query, radius, depth) < 1 - recall
            ):
                break
        return ids, distances

    def _prefix_ranges(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of members sharing the query's hash prefix, by prefix length and tree."""
        lows, highs = [], []
        for tree, (hashes, query_hash) in enumerate(
            zip(self._strings, _pack_sign_bits(query @ self._planes))
        ):
            lows.append(
                tree * len(hashes) + hashes.searchsorted(query_hash & ~_SUFFIX_MASKS)
            )
            highs.append(
                tree * len(hashes)
                + hashes.searchsorted(query_hash | _SUFFIX_MASKS, "right")
            )
        return np.transpose(lows), np.transpose(highs)

    def _chance_of_missing(
        self, query: np.ndarray, distance: float, depth: int
    ) -> float:
        """Upper-bound the probability that all trees miss a vector within ``distance`` at ``depth``."""
        query_norm = np.linalg.norm(query)
        # Worst case: the norm in the segment's range that allows the widest angle at this distance.
        worst_norm = np.clip(
            math.sqrt(max(query_norm**2 - distance**2, 0)), *self._norm_range
        )
        cosine = np.clip(
            (query_norm**2 + worst_norm**2 - distance**2)
            / (2 * query_norm * worst_norm),
            -1,
            1,
        )
        collision_prob = 1 - math.acos(cosine) / math.pi
        return (1 - collision_prob**depth) ** len(self._planes)


def _pack_sign_bits(projections: np.ndarray) -> np.ndarray:
    return np.packbits(projections > 0, axis=1).view(np.uint64).ravel()


def _expand_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integers in each half-open range ``[start, end)``."""
    lengths = ends - starts
    return np.arange(lengths.sum()) + (ends - lengths.cumsum()).repeat(lengths)
