import math

import numpy as np
import pyarrow as pa
import pytest

from newsloom.llm import approximation_file, vector_search
from newsloom.llm.approximation_file import top_inner_products
from newsloom.llm.hash_forest import LSHForest, find_nearest_neighbours
from newsloom.llm.vector_search import SEGMENT_COMPONENTS
from tests.llm.samples import with_colliding_columns
from tests.support import create_df, rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"
INVALID_VECTORS = [None, [], [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]


@pytest.fixture(scope="module")
def points():
    """Vectors with widely varying norms; a third are duplicates or near-duplicates of one vector."""
    rng = np.random.default_rng(17)
    values = rng.normal(size=(1200, 24)) * rng.lognormal(size=(1200, 1))
    values[::3] = 5 * values[1]
    values[::6] += rng.normal(scale=0.01, size=(200, 24))
    return values.astype(np.float32).astype(np.float64)


@pytest.fixture(params=[20_000, 3_000], ids=["one wave", "three waves"])
def tables(spark, points, configure, monkeypatch, request):
    configure(SEGMENT_COMPONENTS.key, request.param)
    monkeypatch.setattr(vector_search, "_WAVE_GROWTH", 4)
    monkeypatch.setattr(approximation_file, "_PAGE_COMPONENTS", 0)
    vectors_df = create_df(spark, VECTORS_SCHEMA, enumerate(points.tolist()))
    return vectors_df, vectors_df.filter("vec_id % 10 = 0")


def brute_force_knn(costs, k):
    for query_id in range(0, len(costs), 10):
        neighbour_ids = [
            n
            for n in np.argsort(costs[query_id], kind="stable").tolist()
            if n != query_id
        ]
        yield from (
            (query_id, rank, vec_id)
            for rank, vec_id in enumerate(neighbour_ids[:k], start=1)
        )


@pytest.mark.parametrize("recall", [0.95, 1])
def test_nearest_neighbours_meet_recall_target_with_exact_distances(
    tables, points, recall
):
    distances = np.array([np.linalg.norm(points - point, axis=1) for point in points])
    actual = sorted(find_nearest_neighbours(*tables, 10, recall).collect())
    expected = list(brute_force_knn(distances, 10))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        row.score == pytest.approx(distances[row.query_id, row.vec_id])
        for row in actual
    )
    hits = {row[::2] for row in expected} & {
        (row.query_id, row.vec_id) for row in actual
    }
    assert len(hits) >= recall * len(expected)
    assert recall < 1 or [row[:3] for row in actual] == expected


@pytest.mark.parametrize("cell_bits", [1, 6])
def test_top_inner_products_are_exact_regardless_of_quantization(
    tables, points, cell_bits
):
    quantized = np.floor(256 * points).astype(np.int64)
    scores = quantized @ quantized.T
    expected = [(*row, scores[row[0], row[2]]) for row in brute_force_knn(-scores, 5)]
    assert rows(top_inner_products(*tables, cell_bits=cell_bits)) == expected


@pytest.mark.parametrize("segments", [1, 7, 8, 65, 4000])
def test_search_rounds_cover_every_segment_once(segments):
    assert [
        n for search_round in vector_search._plan_rounds(segments) for n in search_round
    ] == list(range(segments))


def test_forest_search_applies_inclusive_distance_threshold():
    forest = LSHForest(
        np.arange(1, 9), np.array([[n, 0.0] for n in range(1, 9)]), trees=4, seed=0
    )
    ids, distances = forest.search(1, np.array([1.0, 0.0]), k=5, recall=1, bar=2.0)
    assert ids.tolist() == [2, 3] and distances.tolist() == [1.0, 2.0]


def test_scan_applies_inclusive_score_threshold():
    vectors = pa.record_batch(
        {"vec_id": range(1, 9), "embedding": [[n] for n in range(1, 9)]}
    )
    segment = pa.Table.from_batches(
        approximation_file._build_pages([vectors], cell_bits=6)
    )
    query_block = pa.table(
        {"vec_id": [20, 30], "embedding": [[1], [1]], "bar": [7, None]}
    )
    candidates = approximation_file._scan(
        segment, query_block, k=3, cell_bits=6
    ).to_pylist()
    pairs = [(row["query_id"], row["vec_id"]) for row in candidates]
    assert pairs == [(20, 7), (20, 8), (30, 6), (30, 7), (30, 8)]
    assert all(row["score"] <= row["vec_id"] <= row["bound"] for row in candidates)


@pytest.fixture(scope="module")
def odd_vectors(spark):
    values = [
        (1, [3.0, 0.0]),
        (1, [3.0, 0.0]),
        (1, [9.0, 9.0]),
        (2, [0.0, 4.0]),
        (3, [0.0, -4.0]),
    ]
    values += [
        (4, [0.0, -0.0]),
        (5, [1.0]),
        (6, [-1.0]),
        (7, [1.0, 1.0, 1.0]),
        (None, [3.0, 0.0]),
    ]
    values += [(8, [3e38, 0.0]), *enumerate(INVALID_VECTORS, start=10)]
    return with_colliding_columns(create_df(spark, VECTORS_SCHEMA, values))


def test_nearest_neighbours_handle_edge_case_vectors(odd_vectors):
    result_df = find_nearest_neighbours(
        odd_vectors, odd_vectors.filter("vec_id NOT IN (2, 3, 8)"), k=2
    )
    assert rows(result_df) == [
        (1, 1, 2, 5.0),
        (1, 2, 3, 5.0),
        (5, 1, 6, 2.0),
        (6, 1, 5, 2.0),
    ]


def test_top_inner_products_handle_edge_case_vectors(odd_vectors):
    queries_df = odd_vectors.filter("vec_id NOT IN (1, 3, 6)")
    with pytest.raises(OverflowError, match="query 8 and vector 1"):
        top_inner_products(odd_vectors, queries_df, scale=1)
    result_df = top_inner_products(
        odd_vectors, queries_df.filter("vec_id IS DISTINCT FROM 8"), scale=1
    )
    query_2_matches = [(2, 1, 1, 0), (2, 2, 4, 0), (2, 3, 8, 0), (2, 4, 3, -16)]
    zero_vector_matches = [(4, 1, 1, 0), (4, 2, 2, 0), (4, 3, 3, 0), (4, 4, 8, 0)]
    assert rows(result_df) == [*query_2_matches, *zero_vector_matches, (5, 1, 6, -1)]


def test_large_norm_vectors_are_valid_candidates_and_queries(spark):
    values = [
        (1, [1.0, 1.0]),
        (2, [2.0, 0.0]),
        (3, [2.0**44, 1.0]),
        (4, [-(2.0**44), 0.0]),
    ]
    vectors_df = create_df(spark, VECTORS_SCHEMA, values)
    expected = [
        (1, 1, 3, 2**60 + 2**16),
        (2, 1, 3, 2**61),
        (3, 1, 2, 2**61),
        (4, 1, 1, -(2**60)),
    ]
    assert rows(top_inner_products(vectors_df, vectors_df, k=1)) == expected


def test_scores_beyond_double_precision_stay_exact(spark):
    values = [(n, [2.0**31, float(n)]) for n in range(1, 60)]
    vectors_df = create_df(spark, VECTORS_SCHEMA, values)
    result_df = top_inner_products(
        vectors_df, vectors_df.filter("vec_id = 1"), k=1, scale=1
    )
    assert rows(result_df) == [(1, 1, 59, 2**62 + 59)]
