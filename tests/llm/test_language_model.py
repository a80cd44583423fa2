import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from newsloom.llm.count_tables import LogFrequencyFilter, quantize_counts
from newsloom.llm.language_model import (
    BLOCK_TEXT_BYTES,
    MODEL_BYTES,
    fit_language_model,
)
from newsloom.llm.ngram_counts import split_by_block
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import rows


@pytest.fixture(scope="module")
def training():
    rng = random.Random(14)
    texts = [
        generate_text(rng, rng.randint(1, 80), lang)
        for lang in SYLLABLES
        for _ in range(100)
    ]
    return texts + EDGE_CASE_TEXTS + ["The SAME old line"] * 150


@pytest.fixture(scope="module")
def held_out():
    rng = random.Random(15)
    return [generate_text(rng, 60, lang) for lang in SYLLABLES for _ in range(20)]


@pytest.fixture(scope="module", params=[2, 3])
def model(spark, training, request):
    return fit_language_model(documents(spark, training), request.param)


def iter_token_contexts(text, order):
    """Yield each token with its contexts, shortest first. An empty token marks BOS and EOS."""
    tokens = [b"", *(text or "").encode().lower().split(), b""]
    for pos in range(1, len(tokens)):
        yield tokens[pos], [
            tuple(tokens[pos - n : pos]) for n in range(min(order, pos + 1))
        ]


def compute_reference_scores(training, texts, order):
    counts_by_context = defaultdict(Counter)
    for token, contexts in (
        event for text in training for event in iter_token_contexts(text, order)
    ):
        for context in contexts:
            counts_by_context[context][token] += 1
    unigram_counts = counts_by_context[()]
    total = counts_by_context[()].total()
    for text in texts:
        token_stats = []
        for token, contexts in iter_token_contexts(text, order):
            prob = unigram_prob = (unigram_counts[token] + 0.1) / (
                total + 0.1 * (len(unigram_counts) + 1)
            )
            for successor_counts in filter(
                None, map(counts_by_context.get, contexts[1:])
            ):
                discounted_counts = quantize_counts(
                    np.array(list(successor_counts.values())) - 1
                )
                context_total = quantize_counts(discounted_counts.sum())
                n_successors = quantize_counts(len(successor_counts))
                token_count = quantize_counts(max(successor_counts[token] - 1, 0))
                prob = (token_count + n_successors * prob) / (
                    context_total + n_successors
                )
            token_stats.append(
                (1, token in unigram_counts, math.log10(unigram_prob), math.log10(prob))
            )
        yield np.sum(token_stats, axis=0)


def test_log_frequency_filter_never_undercounts_and_rarely_overcounts():
    rng = np.random.default_rng(16)
    hashes, absent_hashes = np.sort(
        rng.integers(2**64, size=(2, 50_000), dtype=np.uint64)
    )
    counts = np.minimum(rng.zipf(1.5, len(hashes)), 10**14)
    blocks = [
        LogFrequencyFilter.pack(hashes[r], counts[r])
        for _, r in split_by_block(hashes, 7)
    ]
    frequency_filter = LogFrequencyFilter.unpack(blocks)
    assert np.abs(quantize_counts(counts) / counts - 1).max() <= 0.25
    overcounts = frequency_filter.look_up(hashes) - quantize_counts(counts)
    assert overcounts.min() == 0 and (overcounts > 0).mean() < 0.004
    assert (frequency_filter.look_up(absent_hashes) > 0).mean() < 0.004


def test_scores_match_reference_implementation(spark, model, training, held_out):
    texts = (
        held_out
        + EDGE_CASE_TEXTS
        + training[:20]
        + ["never seen before", "the same OLD line"]
    )
    actual = np.array(
        rows(model.score(with_colliding_columns(documents(spark, texts))))
    )[:, 1:]
    expected = np.array(
        list(compute_reference_scores(training, texts, model.smoothing.order))
    )
    assert actual[:, :3] == pytest.approx(expected[:, :3], abs=1e-5)
    # A false positive in the filter occasionally changes one token's score in a text.
    assert (np.abs(actual[:, 3] - expected[:, 3]) < 1e-5).mean() > 0.4
    assert actual[:, 3].sum() == pytest.approx(expected[:, 3].sum(), rel=0.003)
    assert model.smoothing.train_tokens == sum(
        len(list(iter_token_contexts(text, 1))) for text in training
    )


def test_model_beats_unigram_baseline_and_penalizes_shuffled_words(
    spark, model, held_out
):
    texts = ["the same old line", "line old same the", *held_out]
    ordered, shuffled, *held_out_rows = sorted(
        model.score(documents(spark, texts)).collect()
    )
    assert ordered.score > ordered.base_score > shuffled.score
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )


def test_scores_match_when_model_exceeds_broadcast_limit(
    spark, model, held_out, configure
):
    docs = documents(spark, held_out + EDGE_CASE_TEXTS + [" ".join(held_out) * 30])
    docs = docs.union(docs)
    broadcast_scores = rows(model.score(docs))
    configure(MODEL_BYTES.key, 0)
    configure(BLOCK_TEXT_BYTES.key, 60_000)
    assert rows(model.score(docs)) == broadcast_scores
    assert model.score(docs.limit(0)).isEmpty()


def test_empty_training_set_gives_zero_scores(spark):
    scored_df = fit_language_model(documents(spark, [])).score(
        documents(spark, [None, "a b"])
    )
    assert rows(scored_df) == [(0, 1, 0, 0.0, 0.0), (1, 3, 0, 0.0, 0.0)]


@pytest.mark.parametrize("training", [[], ["a a a"]])
def test_non_broadcast_scoring_handles_lookups_in_empty_blocks(
    spark, configure, training
):
    model = fit_language_model(documents(spark, training))
    docs = documents(spark, [None, "a a", " ".join("abcdefghijklmnopqrstuvwxyz")])
    broadcast_scores = rows(model.score(docs))
    configure(MODEL_BYTES.key, -1)
    assert rows(model.score(docs)) == broadcast_scores
