"""Training data pipeline: filter, deduplicate, mix and encode raw documents into token ids.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last return rows of ``docs`` unchanged, including extra columns. Empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from newsloom.llm.language_id import fit_language_identifier, filter_by_language
from newsloom.llm.mixing import mix_sources
from newsloom.llm.queries import MIX_PARAMS, NEAR_DUPLICATE_PARAMS, encoded, read_table
from newsloom.llm.simhash import drop_near_duplicates
from newsloom.llm.toxicity import (
    drop_toxic,
    fit_toxicity_model,
    build_labelled_examples,
)
from newsloom.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table.

    Null text is scored as an empty string. If no model can be trained, all documents are kept.
    """
    examples = build_labelled_examples(docs, read_table(spark, sf_dir, "labels"))
    return drop_toxic(docs, fit_toxicity_model(examples))


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no single known language.

    The identifier is trained on rows with a language label and applied to all rows.
    """
    return filter_by_language(docs, fit_language_identifier(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id from each group of exact or near duplicates."""
    return drop_near_duplicates(docs, **NEAR_DUPLICATE_PARAMS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, keeping its id, to reach the target mix of sources.

    A null source is treated as a separate source. A document with no words is included once.
    """
    return mix_sources(docs, **MIX_PARAMS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, token_ids, n_tokens, round_trip`` per row. Null text has null token ids."""
    return encoded(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the ``documents`` table, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
