import random
from string import ascii_lowercase

import pyarrow as pa
import pytest

from newsloom.llm import toxicity
from newsloom.llm.toxicity import (
    drop_toxic,
    fit_toxicity_model,
    build_labelled_examples,
)
from newsloom.settings import MAX_BROADCAST_BYTES
from tests.llm import samples
from tests.llm.samples import (
    TOXIC_WORDS,
    EDGE_CASE_TEXTS,
    documents,
    add_toxic_words,
    generate_text,
)
from tests.support import create_df, rows

EXAMPLES_SCHEMA = "text string, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    non_toxic = [
        (generate_text(rng, rng.randint(5, 150)) + " grobnikation", 0)
        for _ in range(400)
    ]
    toxic = [
        (add_toxic_words(rng, generate_text(rng, rng.randint(5, 150))), 1)
        for _ in range(60)
    ]
    toxic += [
        (f"{generate_text(rng, rng.randint(5, 60))} {word}", 1)
        for word in TOXIC_WORDS * 8
    ]
    duplicates = [("kalo bystander grobnik mita", 1)] * 200
    edge_cases = [(text, label) for text in EDGE_CASE_TEXTS for label in (0, None)]
    return fit_toxicity_model(
        create_df(spark, EXAMPLES_SCHEMA, non_toxic + toxic + duplicates + edge_cases)
    )


def scores(spark, model, texts):
    return [
        s
        for _, s in rows(documents(spark, texts).select("doc_id", model.score("text")))
    ]


def test_classifies_held_out_texts_correctly(spark, model):
    rng = random.Random(4)
    clean_texts = [generate_text(rng, rng.randint(1, 400)) for _ in range(100)]
    actual = scores(
        spark, model, clean_texts + [add_toxic_words(rng, text) for text in clean_texts]
    )
    assert max(actual[:100]) < 0.5 <= min(actual[100:])


def test_detects_toxic_suffix_in_long_text_ignoring_case_and_punctuation(spark, model):
    rng = random.Random(5)
    long_text = generate_text(rng, 20_000)
    toxic_suffix = "".join(
        f" {generate_text(rng, 8)} {word.upper()}!!!" for word in TOXIC_WORDS * 3
    )
    clean_score, toxic_score = scores(
        spark, model, [long_text, long_text + toxic_suffix]
    )
    assert clean_score < 0.5 <= toxic_score


def test_look_alikes_and_benign_words_in_duplicated_examples_are_not_flagged(
    spark, model
):
    assert max(scores(spark, model, ["grobnikation " * 40, "bystander " * 40])) < 0.5


def test_edge_case_rows_score_low_and_pass_through_unchanged(spark, model):
    actual = scores(spark, model, EDGE_CASE_TEXTS)
    assert actual[0] == actual[1] and all(0 <= score < 0.5 for score in actual)
    docs_df = samples.with_colliding_columns(
        documents(spark, [" ".join(TOXIC_WORDS * 5), *EDGE_CASE_TEXTS])
    )
    filtered_df = drop_toxic(docs_df.union(docs_df), model)
    assert rows(filtered_df.groupBy("doc_id").count()) == [
        (n + 1, 2) for n in range(len(EDGE_CASE_TEXTS))
    ]
    samples.assert_input_columns_preserved(filtered_df)


@pytest.mark.parametrize("labels", [[], [0], [1]])
def test_empty_or_single_class_training_set_flags_nothing(spark, labels):
    examples = [(f"grobnik {n} grobnik", label) for label in labels for n in range(30)]
    assert (
        scores(
            spark,
            fit_toxicity_model(create_df(spark, EXAMPLES_SCHEMA, examples)),
            ["grobnik"],
        )[0]
        < 0.5
    )


def test_detects_every_word_in_large_toxic_vocabulary(spark):
    # Synthetic toxic words generated from random letters.
    rng = random.Random(6)
    toxic_words = ["".join(rng.choices(ascii_lowercase, k=10)) for _ in range(24_000)]
    tokens = [
        word for _ in range(16) for word in rng.sample(toxic_words, len(toxic_words))
    ]
    toxic = [(" ".join(tokens[n : n + 40]), 1) for n in range(0, len(tokens), 40)]
    non_toxic = [(generate_text(rng, 200), 0) for _ in range(500)] * 20
    model = fit_toxicity_model(create_df(spark, EXAMPLES_SCHEMA, toxic + non_toxic))
    savings, _ = model.dictionaries.savings(pa.array(toxic_words))
    assert (savings >= model.threshold).sum() == len(toxic_words)
    clean_score, toxic_score = scores(
        spark, model, [generate_text(rng, 200), " ".join(sorted(toxic_words)[-40:])]
    )
    assert clean_score < 0.5 <= toxic_score


def test_word_selection_returns_all_words_or_raises(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_CANDIDATES_AT_ONCE", 3)
    toxic_words = [word + word[::-1] for word in TOXIC_WORDS]
    benign_words = [f"{word}ish" for word in toxic_words]
    counts = [
        *((word, 50, 0) for word in toxic_words),
        *((word, 0, 50) for word in benign_words),
    ]
    counts_df = create_df(
        spark, "word string, n_toxic bigint, n_ordinary bigint", counts
    )
    assert sorted(toxicity._select_look_alikes(counts_df, toxic_words)) == sorted(
        benign_words
    )
    monkeypatch.setattr(toxicity, "MAX_WORDS", 3)
    with pytest.raises(ValueError, match="at most 3 words"):
        toxicity._select_toxic_words(counts_df)


def test_handles_duplicate_conflicting_and_null_labels(spark):
    labels = [(0, 0), (0, 0), (1, 0), (1, 1), (2, None), (None, 1), (9, 1)]
    labels_df = create_df(spark, "doc_id bigint, toxic int", labels)
    assert rows(build_labelled_examples(documents(spark, list("abcd")), labels_df)) == [
        ("a", 0),
        ("b", 1),
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_labels_join_to_documents_at_every_bit_position(
    spark, configure, broadcast_bytes
):
    configure(MAX_BROADCAST_BYTES.key, broadcast_bytes)
    ids = [-(2**63), *range(-130, 130), 2**63 - 1]
    labels = [(n, int(n % 5 < 3)) for n in ids if n % 7 != 3]
    docs_df = create_df(
        spark, "doc_id bigint, text string", [(n, str(n)) for n in [*ids, None]]
    )
    examples_df = build_labelled_examples(
        docs_df, create_df(spark, "doc_id bigint, toxic int", labels)
    )
    assert rows(examples_df) == sorted((str(n), toxic) for n, toxic in labels)


def test_labels_are_broadcast_with_a_budget_of_one_byte_per_label(spark, configure):
    configure(MAX_BROADCAST_BYTES.key, 100_000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.range(100_000).selectExpr(
        "id AS doc_id", "string(id) AS text", "id % 2 AS toxic"
    )
    examples_df = build_labelled_examples(df, df)
    plan = examples_df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert rows(examples_df.groupBy("toxic").count()) == [(0, 50_000), (1, 50_000)]
