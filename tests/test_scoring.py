"""Test scoring and topic assignment on a corpus small enough to verify by hand."""

import math

import pytest
from pyspark.ml.feature import IDF, CountVectorizer

from newsloom.operators import dense, scoring
from newsloom.operators.catalog import (
    parse_catalog,
    get_rejected_topics,
    explode_topic_terms,
)
from newsloom.operators.corpus import clean_articles, tokenize
from newsloom.operators.model import (
    COMPAT_PROFILE,
    STANDARD_PROFILE,
    fit_corpus,
    fit_model,
    get_profile,
)
from newsloom.settings import MAX_ROW_SCORED_TERMS
from newsloom.sources import schemas
from newsloom.sources.readers import read_stop_words
from tests.support import create_df, rows

COURT = "court,law,case,judge,trial"
WAR = "war,army,attack,border,troops"


@pytest.fixture(scope="module")
def inputs(spark):
    bodies = [
        "The court and the court: law, law, case, judge, trial.",
        "War! War, war and the army.",
        "An award for software.",
        "Court, war.",
        "the and of",
        None,
    ]
    catalog_rows = [
        (1, '["court","law","case","judge","trial"]', None),
        (2, '["war","army","attack","border","troops"]', None),
    ]
    return (
        clean_articles(
            create_df(
                spark, "doc_id bigint, content string", enumerate(bodies, start=1)
            )
        ),
        parse_catalog(create_df(spark, schemas.CATALOG, catalog_rows)),
        read_stop_words(spark, None),
    )


@pytest.fixture(scope="module", params=[250, 0], ids=["in_the_row", "by_join"])
def either_way(spark, request):
    spark.conf.set(MAX_ROW_SCORED_TERMS.key, str(request.param))
    yield
    spark.conf.unset(MAX_ROW_SCORED_TERMS.key)


@pytest.fixture(scope="module")
def standard(inputs, either_way):
    return fit_corpus(*inputs, STANDARD_PROFILE)


@pytest.fixture(scope="module")
def compat(inputs, either_way):
    return fit_corpus(*inputs, COMPAT_PROFILE)


def test_document_frequency_counts_tokens_or_substrings_by_profile(standard, compat):
    term_filter = "term IN ('court', 'law', 'war', 'troops')"
    assert rows(standard[1].terms.filter(term_filter), "term", "df", "idf") == [
        ("court", 2, 0.693147),
        ("law", 1, 1.098612),
        ("troops", 0, 1.791759),
        ("war", 2, 0.693147),
    ]
    assert rows(compat[1].terms.filter(term_filter), "term", "df", "idf") == [
        ("court", 2, 2.335375),
        ("law", 1, 2.74084),
        ("troops", 0, 3.433987),
        ("war", 3, 2.047693),
    ]


def test_score_matrix_for_both_profiles(standard, compat):
    scores_df = scoring.score_matrix(
        standard[0], {"standard": standard[1], "compat": compat[1]}
    )
    assert rows(scores_df, "doc_id", "topic_id", "standard", "compat") == [
        (1, 1, 0.966757, 0.966317),
        (1, 2, 0, 1),
        (2, 1, 0, 1),
        (2, 2, 0.361211, 0.961698),
        (3, 1, 0, 1),
        (3, 2, 0, 1),
        (4, 1, 0.30085, 1),
        (4, 2, 0.206029, 1),
        (5, 1, 0, 1),
        (5, 2, 0, 1),
    ]


def test_standard_profile_assigns_best_topic_with_matching_label(standard):
    assert rows(scoring.assign_best_topic(*standard)) == [
        (1, 1, COURT, 0.966757),
        (2, 2, WAR, 0.361211),
        (3, None, "none", 0),
        (4, 1, COURT, 0.30085),
        (5, None, "none", 0),
    ]


def test_compat_profile_prefers_first_unmentioned_topic(compat):
    remaining_rows = [(doc_id, 1, f"{COURT},", 1) for doc_id in range(2, 6)]
    assert rows(scoring.assign_best_topic(*compat)) == [
        (1, 2, f"{WAR},", 1),
        *remaining_rows,
    ]


def test_compat_profile_never_assigns_topic_with_all_zero_idfs(
    spark, inputs, either_way
):
    corpus_df, _, stop_words = inputs
    catalog_rows = [(1, '["court"]', None), (2, '["war","army"]', None)]
    topics_df = parse_catalog(create_df(spark, schemas.CATALOG, catalog_rows))
    profile = get_profile("compat", corpus_size=2)
    assignments_df = scoring.assign_best_topic(
        *fit_corpus(corpus_df, topics_df, stop_words, profile)
    )
    assert rows(assignments_df, "topic_id") == [(2,)] * 5
    # The IDF of "war" is negative here, and the word occurs three times in the article.
    topic_vector = (math.log(3 / 4), math.log(3 / 2))
    article_vector = ((1 + math.log(3)) * topic_vector[0], topic_vector[1])
    dot_product = (
        article_vector[0] * topic_vector[0] + article_vector[1] * topic_vector[1]
    )
    cosine = dot_product / math.hypot(*article_vector) / math.hypot(*topic_vector)
    assert assignments_df.filter("doc_id = 2").first().score == pytest.approx(cosine)

    single_topic_df = scoring.assign_best_topic(
        *fit_corpus(corpus_df, topics_df.filter("topic_id = 1"), stop_words, profile)
    )
    assert (
        rows(single_topic_df, "topic_id", "label", "score") == [(None, "none", 0)] * 5
    )


def test_idf_matches_mllib(inputs):
    corpus_df, _, stop_words = inputs
    tokenized_df = tokenize(corpus_df, stop_words)
    vectorizer = CountVectorizer(inputCol="tokens", outputCol="counts").fit(
        tokenized_df
    )
    idf = (
        IDF(inputCol="counts", outputCol="weights")
        .fit(vectorizer.transform(tokenized_df))
        .idf
    )
    expected = dict(zip(vectorizer.vocabulary, idf.toArray()))
    observed_terms = fit_model(*inputs).terms.filter("df > 0").collect()
    assert len(observed_terms) == 7
    assert [row.idf for row in observed_terms] == pytest.approx(
        [expected[row.term] for row in observed_terms]
    )


def test_get_profile_rejects_unknown_name():
    with pytest.raises(ValueError, match="standard, compat"):
        get_profile("legacy")


def test_duplicate_term_keeps_first_position_and_weight(spark):
    catalog_df = create_df(
        spark, schemas.CATALOG, [(1, '["War","war","army"]', "[3,2,1]")]
    )
    terms_df = explode_topic_terms(parse_catalog(catalog_df))
    assert rows(terms_df, "pos", "term", "weight") == [(0, "war", 3), (1, "army", 1)]


def test_rejected_topics_include_reason(odd):
    reasons = dict(
        rows(get_rejected_topics(odd.read("fine_catalog")), "topic_id", "reason")
    )
    assert reasons.keys() == {3, 4, 5, 6, 7, 8, 10}
    assert [reasons[topic_id] for topic_id in (3, 4, 6)] == [
        "missing_terms",
        "not_json",
        "not_a_list_of_strings",
    ]


def test_dense_assignment_is_unchanged_when_centroids_span_multiple_rows(odd):
    unit_vectors = dense.normalize_embeddings(odd.read("embeddings"), 64)
    centroids = dense.compute_class_centroids(unit_vectors)
    baseline = rows(dense.assign_nearest_class(unit_vectors, centroids))
    assert (
        rows(dense.assign_nearest_class(unit_vectors, centroids, per_row=1)) == baseline
    )
    assert [label for _, label, _ in baseline] == [2, 1, 2, None, None, 2]
