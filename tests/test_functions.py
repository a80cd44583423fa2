"""Tests for column expressions. The malformed strings are synthetic test data."""

import random
from collections import Counter
from datetime import date

import pytest
from pyspark.ml.feature import Normalizer, RegexTokenizer, StopWordsRemover
from pyspark.sql.functions import col, lit

from newsloom.functions import arrays, dates, json_lists, labels, text, vectors, weights
from newsloom.operators.corpus import tokenize
from newsloom.sources.readers import read_stop_words
from tests.odd_tables import at
from tests.support import create_df

X = "x"


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, data_type, *values):
        df = create_df(spark, f"{X} {data_type}", [(value,) for value in values])
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def test_artefacts_are_removed_in_one_pass(evaluate):
    texts = ("‚ÄúHi‚Äù", "ÄÄöî", "cafÄ√© Äô äö", None)
    assert evaluate(text.clean_text(X), "string", *texts) == [
        "‚Hi‚",
        "Äî",
        "caf Äô äö",
        None,
    ]
    assert evaluate(text.count_artefacts(X), "string", *texts) == [2, 1, 1, 0]


def test_custom_artefacts_are_matched_literally(evaluate):
    assert evaluate(text.clean_text(X, ("a.b", "(")), "string", "a.b(axb") == ["axb"]


def test_split_words_matches_ascii_word_characters(evaluate):
    (words,) = evaluate(text.split_words(X), "string", "U.S. e-mail in 2016, café_x")
    assert words == ["u", "s", "e", "mail", "in", "2016", "caf", "_x"]


def test_split_words_is_locale_independent(spark, evaluate):
    locale_class = spark.sparkContext._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr-TR"))
    try:
        assert evaluate(text.split_words(X), "string", "INDIA é") == [["india"]]
    finally:
        locale_class.setDefault(original_locale)


def test_tokenize_matches_mllib(spark, data_root):
    articles_df = spark.read.parquet(str(data_root / "sf0.001" / "articles.parquet"))
    corpus_df = articles_df.select("doc_id", "content").dropna()
    tokenizer = RegexTokenizer(
        inputCol="content", outputCol="words", pattern=r"\w+", gaps=False
    )
    remover = StopWordsRemover(inputCol="words", outputCol="tokens")
    expected_df = remover.transform(tokenizer.transform(corpus_df)).select(
        "doc_id", "tokens"
    )
    tokenized_df = tokenize(corpus_df, read_stop_words(spark, None))
    assert dict(tokenized_df.collect()) == dict(expected_df.collect())


def test_membership_filter_preserves_order_and_duplicates_with_sql_characters(evaluate):
    members = ["the", "it's", "a\\b", "${x}"]
    words = ["war", "the", "it's", "war", "a\\b", "${x}"]
    data_type = "array<string>"
    assert evaluate(
        arrays.filter_by_membership(X, members, keep=False), data_type, words
    ) == [["war", "war"]]
    assert evaluate(
        arrays.filter_by_membership(X, members, keep=True), data_type, words
    ) == [members]
    assert evaluate(
        arrays.filter_by_membership(X, [], keep=True), data_type, words
    ) == [[]]


def test_count_terms_matches_python_counter(evaluate):
    rng = random.Random(1)
    token_lists = [
        [],
        ["a"],
        *(rng.choices("abcdefg", k=size) for size in range(2, 30)),
    ]
    counts = evaluate(arrays.count_terms(X), "array<string>", *token_lists)
    assert [list(map(tuple, c)) for c in counts] == [
        sorted(Counter(t).items()) for t in token_lists
    ]


def test_sum_by_key_aggregates_duplicate_keys(evaluate):
    data_type = "array<struct<key: int, value: double>>"
    sums = evaluate(arrays.sum_by_key(X), data_type, [(2, 1.0), (1, 0.5), (2, 3.0)], [])
    assert [list(map(tuple, entries)) for entries in sums] == [[(1, 0.5), (2, 4.0)], []]


def test_idf_is_zero_at_corpus_size_and_negative_above_it(evaluate):
    idf = evaluate(weights.smooth_idf(col(X), 30), "int", 30, 61)
    assert idf == pytest.approx([0, -0.693147], abs=1e-6)


def test_scores_are_quantized_to_nine_decimals(evaluate):
    low, high, higher = evaluate(
        weights.quantize_score(X), "double", 1 - 1e-15, 1.0, 1 + 1e-9
    )
    assert low == high < higher


@pytest.mark.parametrize(
    "damaged",
    [
        '["a",1]',
        '["a",null]',
        "['a']",
        '["a"',
        '["a"] x',
        '["a",]',
        '"a"',
        '[["a"]]',
        "",
    ],
)
def test_malformed_string_lists_parse_to_null(evaluate, damaged):
    assert evaluate(json_lists.parse_string_list(col(X)), "string", damaged) == [None]


def test_valid_lists_parse_regardless_of_length(evaluate):
    long_list = "[" + ", ".join(['"a\\"b"'] * 50_000) + "]"
    strings = evaluate(
        json_lists.parse_string_list(col(X)), "string", " [ ]\n", long_list
    )
    assert strings == [[], ['a"b'] * 50_000]
    numbers = evaluate(
        json_lists.parse_number_list(col(X)), "string", "[1, -2.5E-1]", '["1"]'
    )
    assert numbers == [[1.0, -0.25], None]


def test_parses_legacy_labels(evaluate):
    assert (
        evaluate(labels.split_label_terms(X), "string", "a,b,", " a ,,b")
        == [["a", "b"]] * 2
    )
    assert evaluate(labels.strip_trailing_comma(X), "string", "a,", "a,,", "a,\n") == [
        "a",
        "a,",
        "a,\n",
    ]


def test_date_and_year_parsing_is_strict(evaluate):
    date_strings = ("2016-02-29", "2015-02-29", "2016-2-1", "2016-02-01\n")
    parsed = evaluate(dates.parse_iso_date(col(X)), "string", *date_strings)
    assert parsed == [date(2016, 2, 29), None, None, None]
    year_strings = ("2016", " 2016", "2016.0", "17", "２０１６")
    assert (
        evaluate(dates.parse_year(col(X)), "string", *year_strings)
        == [2016] + [None] * 4
    )


def test_utc_period_ignores_session_time_zone(evaluate, configure):
    configure("spark.sql.session.timeZone", "Pacific/Kiritimati")
    timestamps = (at("2016-12-31T23:59:59"), at("1969-12-31T23:59:59.5"), None)
    days = evaluate(dates.utc_period(X, "yyyy-MM-dd"), "timestamp", *timestamps)
    assert days == ["2016-12-31", "1969-12-31", "unknown"]


def test_vectors_round_trip_through_serialization_and_mllib(evaluate):
    values = ([0.1, -1e-300, 1 / 3, 1.7976931348623157e308], [], None)
    deserialized = vectors.deserialize_vector(vectors.serialize_vector(col(X)))
    round_tripped = vectors.from_ml_vector(vectors.to_ml_vector(deserialized))
    assert evaluate(round_tripped, "array<double>", *values) == list(values)


def test_invalid_serialized_vectors_have_rejection_reason(evaluate):
    reason = vectors.vector_rejection_reason(vectors.deserialize_vector(col(X)))
    reasons = evaluate(
        reason, "string", "1.0,2.5", None, "", "1,x", "1,", "NaN", "-Infinity"
    )
    assert reasons == [None, "missing", "empty", *["not_a_number"] * 3, "infinite"]


def test_l2_normalize_matches_mllib(spark):
    df = create_df(spark, "x array<double>", [([3.0, 4.0],), ([0.0, 0.0],)])
    df = df.withColumn("vector", vectors.to_ml_vector(col(X)))
    df = Normalizer(inputCol="vector", outputCol="unit").transform(df)
    (unit, mllib_unit), (zero, mllib_zero) = df.select(
        vectors.l2_normalize(X), "unit"
    ).collect()
    assert unit == pytest.approx(mllib_unit.toArray()) == [0.6, 0.8]
    assert zero == list(mllib_zero) == [0, 0]


def test_cosine_with_zero_vector_is_zero(evaluate):
    cosine = vectors.cosine(X, lit([1.0, 0.0]))
    assert evaluate(cosine, "array<double>", [3.0, 4.0], [0.0, 0.0]) == [0.6, 0.0]
