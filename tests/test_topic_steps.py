"""Test the LDA training steps, which pass the full model to every task."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from newsloom.operators import lda
from tests.support import create_df

VOCABULARY = [f"w{n}" for n in range(30)]


def build_bags_of_words(spark, documents):
    tokenized_df = create_df(
        spark, "tokens array<string>", [(tokens,) for tokens in documents]
    )
    return lda.build_bag_of_words(tokenized_df, pa.array(VOCABULARY))


def fit_in_memory(bow_table, n_topics, passes, seed):
    counts_by_batch = np.zeros((lda.BATCHES, n_topics, len(VOCABULARY)))
    noise = np.random.default_rng(seed).gamma(100, 0.01, counts_by_batch.shape[1:])
    for step in range(passes * lda.BATCHES):
        weights = lda._compute_term_weights(
            counts_by_batch.sum(axis=0) + noise * max(0, 1 - step / lda.BATCHES)
        )
        batch_id = step % lda.BATCHES
        batch_table, counts_by_batch[batch_id] = (
            bow_table.filter(pc.field("batch") == batch_id),
            0,
        )
        columns = (batch_table[name].combine_chunks() for name in ("terms", "counts"))
        for _, term_ids, expected_counts in lda._infer_topic_proportions(
            *columns, weights, lda._LEARNING_STEPS
        ):
            counts_by_batch[batch_id] += [
                np.bincount(term_ids, row, len(VOCABULARY)) for row in expected_counts
            ]
    return counts_by_batch.sum(axis=0)


@pytest.mark.parametrize("n_articles", [0, 1, 200])
def test_distributed_fit_matches_in_memory_fit(
    spark, configure, monkeypatch, n_articles
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    monkeypatch.setattr(lda, "_TERMS_IN_A_ROW", 8)
    rng = random.Random(4)
    bow_df = build_bags_of_words(
        spark, [rng.choices(VOCABULARY[n % 3 :: 3], k=12) for n in range(n_articles)]
    )
    actual = lda.fit_counts(bow_df, len(VOCABULARY), n_topics=3, passes=2, seed=7)
    expected = fit_in_memory(bow_df.toArrow(), n_topics=3, passes=2, seed=7)
    assert actual == pytest.approx(expected, abs=1e-3)
    assert actual.sum() == pytest.approx(12 * n_articles)


def test_each_task_reads_model_once_without_broadcast_or_shuffle(spark):
    joined_df = lda._attach_packed_model(
        spark.range(0, 9, 1, 3), spark.range(5).toDF("first")
    )
    model_sizes = [row.model and len(row.model) for row in joined_df.collect()]
    assert model_sizes == [5, None, None] * 3
    assert "Exchange" not in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("n_articles", [0, 1, 200])
def test_shortlist_contains_top_terms_of_full_model(spark, monkeypatch, n_articles):
    monkeypatch.setattr(lda, "_TERMS_IN_A_ROW", 8)
    rng = random.Random(4)
    bow_df = build_bags_of_words(
        spark, [rng.choices(VOCABULARY[n % 3 :: 3], k=12) for n in range(n_articles)]
    )
    stored_model = lda.fit_stored(bow_df, len(VOCABULARY), n_topics=3, passes=1, seed=7)
    full_counts = stored_model.collect()

    def weight_by_term_id(counts, term_ids):
        return counts * term_ids

    def get_top_indices(scores, top_k):
        return (-scores).argsort(axis=1, stable=True)[:, :top_k]

    for top_k in (1, 3, len(VOCABULARY) + 1):
        term_ids, counts, weights = stored_model.shortlist(top_k)
        expected = get_top_indices(lda.probabilities(full_counts), top_k)
        assert np.array_equal(term_ids[get_top_indices(weights, top_k)], expected)
        assert np.array_equal(counts, full_counts[:, term_ids])
        assert weights == pytest.approx(
            lda.probabilities(full_counts)[:, term_ids], rel=1e-12
        )

        term_ids, counts, _ = stored_model.shortlist(top_k, weight_by_term_id)
        expected = get_top_indices(
            weight_by_term_id(full_counts, np.arange(len(VOCABULARY))), top_k
        )
        assert np.array_equal(
            term_ids[get_top_indices(weight_by_term_id(counts, term_ids), top_k)],
            expected,
        )
