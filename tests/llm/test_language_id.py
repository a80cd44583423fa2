import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsloom.llm.context_tree import ContextTree, extract_byte_ngrams
from newsloom.llm.language_id import fit_language_identifier, filter_by_language
from tests.llm import samples
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
)
from tests.support import create_df, rows


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(6)
    examples = [
        (generate_text(rng, 40, lang), lang) for lang in SYLLABLES for _ in range(60)
    ]
    examples += [(None, "aa"), ("", "dd"), ("unlabelled words", None)] + examples[
        :1
    ] * 100
    training_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, *example, None) for doc_id, example in enumerate(examples)],
    )
    return fit_language_identifier(training_df, sample_bytes=4000)


def build_context_tree(text, order):
    return ContextTree(
        *np.unique(extract_byte_ngrams([text], order), return_counts=True), order
    )


def compute_reference_bits(training_text, text, order):
    training_text, text, bits = (
        b"\xff" * order + training_text,
        b"\xff" * order + text,
        0,
    )
    for pos in range(order, len(text)):
        excluded = set()
        for depth in range(order, -1, -1):
            counts = Counter(
                training_text[i]
                for i in range(order, len(training_text))
                if training_text[i - depth : i] == text[pos - depth : pos]
                and training_text[i] not in excluded
            )
            if counts:
                bits -= math.log2(
                    (counts[text[pos]] or len(counts)) / (counts.total() + len(counts))
                )
            if text[pos] in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@settings(deadline=None, database=None)
@given(
    st.text("abé", min_size=1, max_size=40),
    st.text("abéz", max_size=20),
    st.integers(0, 4),
)
def test_code_lengths_match_reference_ppm_coder(training_text, text, order):
    bits = (
        build_context_tree(training_text.encode(), order)
        .code_lengths(extract_byte_ngrams([text.encode()], order))
        .sum()
    )
    assert bits == pytest.approx(
        compute_reference_bits(training_text.encode(), text.encode(), order)
    )


@pytest.mark.parametrize("context", [b"abr", b"zra", b"zzz", b"\xff\xff\xff"])
def test_byte_probabilities_sum_to_one(context):
    ngrams = (int.from_bytes(context) << 8) + np.arange(256)
    assert np.exp2(
        -build_context_tree(b"abracadabra", 3).code_lengths(ngrams)
    ).sum() == pytest.approx(1)


def predict_languages(spark, identifier, texts):
    predictions_df = documents(spark, texts).select(
        "doc_id", identifier.identify("text")
    )
    return [(lang, score) for _, (lang, score, _) in rows(predictions_df)]


def test_identifies_language_of_held_out_texts(spark, identifier):
    rng = random.Random(7)
    languages = list(SYLLABLES) * 30
    predictions = predict_languages(
        spark,
        identifier,
        [generate_text(rng, rng.randint(4, 60), lang) for lang in languages],
    )
    assert identifier.languages == list(SYLLABLES)
    assert [lang for lang, score in predictions if 0.9 < score <= 1] == languages


def test_prediction_uses_full_text(spark, identifier):
    rng = random.Random(8)
    text = generate_text(rng, 30_000, "aa") + " " + generate_text(rng, 400_000, "bb")
    assert predict_languages(spark, identifier, [text]) == [("bb", 1.0)]


def test_texts_without_letters_are_undetermined_and_dropped(spark, identifier):
    predictions = predict_languages(spark, identifier, EDGE_CASE_TEXTS)
    assert predictions[:4] == [("und", 0.0)] * 4 and all(
        lang in SYLLABLES for lang, _ in predictions[4:]
    )

    texts = [*EDGE_CASE_TEXTS[:4], "kalo mita", "schei ungör"]
    docs = samples.with_colliding_columns(documents(spark, texts))
    filtered_df = filter_by_language(docs.union(docs), identifier)
    assert rows(filtered_df, "doc_id") == [(4,), (4,), (5,), (5,)]
    samples.assert_input_columns_preserved(filtered_df)
    assert rows(filter_by_language(docs, identifier, languages=["bb"]), "doc_id") == [
        (5,)
    ]


def test_filter_drops_unknown_languages_but_keeps_texts_with_foreign_quotes(
    spark, identifier
):
    rng = random.Random(9)
    foreign_texts = [
        "漢字で書かれた文章です。" * 20,
        "λέξεις σε άλλη γραφή",
        rng.randbytes(90).hex(),
    ]
    texts = [
        f"{generate_text(rng, 40)} 漢字 {generate_text(rng, 40)}",
        "kalo Q",
        *foreign_texts,
    ]
    assert rows(filter_by_language(documents(spark, texts), identifier), "doc_id") == [
        (0,),
        (1,),
    ]
    lenient_df = filter_by_language(
        documents(spark, texts), identifier, max_bits_per_byte=math.inf
    )
    assert lenient_df.count() == len(texts)


def test_ties_resolve_to_first_language_even_if_text_exceeds_sample_bytes(spark):
    same_text_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, "same text", "zz", None), (None, "same text", "yy", None)],
    )
    assert predict_languages(
        spark, fit_language_identifier(same_text_df, sample_bytes=1), ["same"]
    ) == [("yy", 0.5)]


def test_empty_training_set_predicts_undetermined_and_keeps_texts_with_letters(spark):
    empty_identifier = fit_language_identifier(create_df(spark, DOCUMENTS_SCHEMA, []))
    assert predict_languages(spark, empty_identifier, ["words"]) == [("und", 0.0)]
    assert rows(
        filter_by_language(documents(spark, ["words", "1"]), empty_identifier), "doc_id"
    ) == [(0,)]
