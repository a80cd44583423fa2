import random

import pytest

import corpus_pipeline
from tests.llm import samples
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    add_toxic_words,
    generate_text,
)
from tests.support import create_df, rows

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write a corpus with IDs 0-299 clean, 300s toxic, 400s without letters, 500s near-duplicates."""
    rng = random.Random(20)
    languages = list(SYLLABLES)
    lengths = [1500, 1500, *(rng.randint(20, 90) for _ in range(358))]
    texts = {
        doc_id: generate_text(rng, length, languages[doc_id % 3])
        for doc_id, length in enumerate(lengths)
    }
    texts |= {doc_id: add_toxic_words(rng, texts[doc_id]) for doc_id in range(300, 360)}
    texts |= {
        400: None,
        401: "",
        402: "1 2 3",
        501: texts[0].upper(),
        502: texts[1] + " ei",
    }
    records = [
        (doc_id, text, languages[doc_id % 3] if doc_id % 7 else None)
        for doc_id, text in texts.items()
    ]
    records = [
        (*row, [None, "x", "y", "y"][row[0] % 4]) for row in records + records[:5]
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    create_df(spark, DOCUMENTS_SCHEMA, records).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    labels = [(doc_id, int(doc_id >= 300)) for doc_id in range(360) if doc_id % 4]
    create_df(spark, LABELS_SCHEMA, labels).write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return corpus_dir


def test_each_stage_processes_previous_stage_output(spark, corpus, tmp_path):
    docs = samples.with_colliding_columns(
        spark.read.parquet(str(corpus / "documents.parquet"))
    )
    input_dtypes, ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        samples.assert_input_columns_preserved(docs)
        stage(spark, docs, str(corpus)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        ids_by_stage[name] = [doc_id for (doc_id,) in rows(docs, "doc_id")]

    clean_ids = sorted([*range(300), *range(5)])
    assert ids_by_stage["toxicity"] == [*clean_ids, 400, 401, 402, 501, 502]
    assert ids_by_stage["language_id"] == [*clean_ids, 501, 502]
    assert ids_by_stage["near_dedup"] == list(range(300))
    assert (
        400 < len(ids_by_stage["mixing"]) < 500
        and max(map(ids_by_stage["mixing"].count, range(300))) == 2
    )
    assert ids_by_stage["sentencepiece"] == ids_by_stage["mixing"]
    assert docs.filter("n_tokens = 0 OR NOT round_trip").isEmpty()
    assert rows(corpus_pipeline.run(spark, str(corpus))) == rows(docs)


def test_empty_input_produces_empty_output(spark, tmp_path):
    for name, schema in (("documents", DOCUMENTS_SCHEMA), ("labels", LABELS_SCHEMA)):
        create_df(spark, schema, []).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
