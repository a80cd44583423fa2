"""Test that approximate queries stay within their documented error bounds."""

import math
import random
from collections import Counter, defaultdict

import pytest
from newsloom.plans import (
    assignment_sql,
    stories_sql,
    text,
    text_sql,
    trends,
    trends_sql,
)
from tests.odd_tables import write_edge_case_tables
from tests.support import run_duckdb_sql


@pytest.fixture(params=["sample", "odd"])
def folder(request, data_root, odd_folder):
    return data_root / "sf0.01" if request.param == "sample" else odd_folder


def get_exact_rows(statement, folder) -> list[tuple]:
    return [
        tuple(row.values()) for row in run_duckdb_sql(statement, folder).to_pylist()
    ]


def test_frequent_terms(spark, folder):
    exact_counts = dict(get_exact_rows(text_sql.EXACT_TERM_OCCURRENCES, folder))
    total = sum(exact_counts.values())
    estimates = text.approx_frequent_terms(spark, str(folder)).collect()
    assert {row.term for row in estimates} >= {
        t for t, n in exact_counts.items() if n >= total / 1000
    }
    for term, estimate, n_tokens in estimates:
        assert n_tokens == total
        assert abs(estimate - exact_counts[term]) <= total / 2000 <= exact_counts[term]


def test_topic_vocabulary(spark, folder):
    exact_counts = {
        row[:4]: row[4]
        for row in get_exact_rows(trends_sql.EXACT_TOPIC_VOCABULARY, folder)
    }
    estimates = trends.approx_topic_vocabulary(spark, str(folder)).collect()
    assert {row[:4]: row[4] for row in estimates} == pytest.approx(
        exact_counts, rel=0.05, abs=3
    )


def test_score_quantiles(spark, folder):
    scores = defaultdict(list)
    for *_, topic_id, _, score in get_exact_rows(assignment_sql.ASSIGN_TOPICS, folder):
        scores[topic_id].append(score)
    quantiles = trends.approx_score_quantiles(spark, str(folder)).collect()
    assert len(quantiles) == 5 * len(scores.keys() - {None})
    for topic_id, pct, n, value in quantiles:
        ranked = enumerate(sorted(scores[topic_id]), start=1)
        rank_errors = [
            abs(rank - n * pct / 100) for rank, s in ranked if math.isclose(s, value)
        ]
        assert n == len(scores[topic_id])
        assert min(rank_errors) <= 0.01 * n + 1


def test_sampled_shares(spark, folder):
    exact_counts = Counter(
        row[2] for row in get_exact_rows(assignment_sql.ASSIGN_TOPICS, folder)
    )
    shares = trends.estimate_topic_shares(spark, str(folder)).collect()
    (n_sampled,) = {row.n_sampled for row in shares}
    assert {row.topic_id for row in shares} >= {*exact_counts, None}
    assert sum(row.n for row in shares) == n_sampled
    assert (
        abs(n_sampled - exact_counts.total() / 10)
        <= 1.5 * math.sqrt(exact_counts.total()) + 1
    )
    for topic_id, n, _, share in shares:
        expected = exact_counts[topic_id] / exact_counts.total() * n_sampled
        assert n <= exact_counts[topic_id]
        assert abs(n - expected) <= 5 * math.sqrt(expected) + 3
        assert share == (n / n_sampled if n_sampled else None)


def validate_neighbours_and_get_recall(result_df, folder) -> float:
    """Validate each returned pair and return the recall against the exact top-5 neighbours."""
    pairs = get_exact_rows(stories_sql.SIMILAR_ARTICLE_PAIRS, folder)
    cosines = {(doc_id, other_id): cosine for doc_id, _, other_id, cosine in pairs}
    neighbours_by_doc = defaultdict(list)
    for doc_id, rank, other_id, cosine in sorted(result_df.collect()):
        assert cosine == pytest.approx(cosines[doc_id, other_id], abs=1e-12)
        neighbours_by_doc[doc_id].append((-round(cosine, 9), other_id))
        assert rank == len(neighbours_by_doc[doc_id]) <= 5
    assert all(
        neighbours == sorted(set(neighbours))
        for neighbours in neighbours_by_doc.values()
    )
    expected = [(doc_id, other_id) for doc_id, rank, other_id, _ in pairs if rank <= 5]
    return sum(
        any(o == other for _, o in neighbours_by_doc[doc]) for doc, other in expected
    ) / len(expected)


def write_corpus(bodies, folder):
    articles = [(doc_id, None, body, None, None) for doc_id, body in enumerate(bodies)]
    return write_edge_case_tables(folder, articles=articles)
