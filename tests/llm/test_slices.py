"""Tests that a text's result does not depend on which slice of a task's batch contains it."""

import random

import pytest
from pyspark.sql.functions import broadcast

from newsloom.llm.language_id import fit_language_identifier
from newsloom.llm.language_model import fit_language_model
from newsloom.llm.simhash import fingerprint
from newsloom.llm.tokenizer import Tokenizer
from newsloom.llm.toxicity import Dictionaries, ToxicityModel
from newsloom.llm.workers import SLICE_BYTES
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    TOXIC_WORDS,
    SYLLABLES,
    add_toxic_words,
    generate_text,
)
from tests.support import create_df


def toxicity(docs, _):
    model = ToxicityModel(Dictionaries.of(TOXIC_WORDS, [], 8), 1, (-3.0, 1.0, 0.1))
    return docs.select("doc_id", model.score("text"))


def languages(docs, examples):
    return docs.select("doc_id", fit_language_identifier(examples).identify("text"))


def likelihoods(docs, examples):
    return fit_language_model(examples).score(docs)


def fingerprints(docs, _):
    return docs.select("doc_id", fingerprint("text"))


def token_ids(docs, _):
    return docs.select("doc_id", Tokenizer(docs.sparkSession).encode_and_verify("text"))


@pytest.mark.parametrize(
    "operator", [toxicity, languages, likelihoods, fingerprints, token_ids]
)
def test_results_are_consistent_across_batch_slices(spark, operator):
    rng = random.Random(18)
    examples = [
        (add_toxic_words(rng, generate_text(rng, 2000, lang)), lang)
        for lang in SYLLABLES
    ]
    n_copies = 5 * SLICE_BYTES // sum(len(text) for text, _ in examples)
    examples += [(None, None), ("", None)]
    docs = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, *example, None) for doc_id, example in enumerate(examples)],
    )
    batch_df = spark.range(n_copies, numPartitions=1).crossJoin(broadcast(docs))
    assert operator(batch_df, docs).distinct().count() == len(examples)
