"""Queries that run each operator on a full table in a data directory, with production settings."""

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
)

from newsloom.llm import approximation_file, hash_forest, mixing, sharding, simhash
from newsloom.llm.columns import in_fold
from newsloom.llm.extraction import extract_text
from newsloom.llm.language_id import fit_language_identifier
from newsloom.llm.language_model import fit_language_model
from newsloom.llm.tokenizer import Tokenizer
from newsloom.llm.toxicity import fit_toxicity_model, build_labelled_examples
from newsloom.sources.splits import repartition_small_input
from newsloom.sources.tables import Tables

NEAR_DUPLICATE_PARAMS = {"shingle_words": 3, "max_distance": 2}


def cycling_weights(sources: list[str | None]) -> list[int]:
    """Return one weight per source, cycling through 5, 2 and 1."""
    return list(itertools.islice(itertools.cycle([5, 2, 1]), len(sources)))


MIX_PARAMS = {"weights": cycling_weights, "volume": 1.5, "max_copies": 2}


def read_table(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    """Read a table. A single small file is repartitioned by its first column to use all cores."""
    path = Tables(spark, sf_dir).path(table_name)
    df = spark.read.parquet(path)
    return repartition_small_input(df, path, df.columns[0])


def encoded(docs: DataFrame) -> DataFrame:
    """Tokenize each row with the default model into ``doc_id, token_ids, n_tokens, round_trip``."""
    encoded_col = (
        Tokenizer(docs.sparkSession).encode_and_verify("text").alias("encoded")
    )
    n_tokens = coalesce(array_size("encoded.token_ids"), lit(0)).cast("bigint")
    return docs.select("doc_id", encoded_col).select(
        "doc_id", "encoded.token_ids", n_tokens.alias("n_tokens"), "encoded.round_trip"
    )


def sentencepiece_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    return encoded(read_table(spark, sf_dir, "documents"))


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbours for each embedding whose id is a multiple of 100."""
    vectors = spark.read.parquet(Tables(spark, sf_dir).path("embeddings"))
    return hash_forest.find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 100 == 0), k=10
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5 times the corpus size."""
    plan_df = mixing.plan_mix(read_table(spark, sf_dir, "documents"), **MIX_PARAMS)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the article from each web page as plain text."""
    texts_df = extract_text(read_table(spark, sf_dir, "pages"))
    return texts_df.withColumn("n_chars", length("text").cast("bigint"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out 20% of the labels."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = in_fold("doc_id", 0, 5)
    train_labels = read_table(spark, sf_dir, "labels").filter(~is_held_out)
    model = fit_toxicity_model(build_labelled_examples(docs, train_labels))
    scored_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    docs = read_table(spark, sf_dir, "documents")
    groups_df = simhash.find_near_duplicate_groups(docs, **NEAR_DUPLICATE_PARAMS)
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model of the corpus, holding out 10%."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = in_fold("doc_id", 0, 10)
    model = fit_language_model(docs.filter(~is_held_out))
    train_tokens = (
        lit(model.smoothing.train_tokens).cast("bigint").alias("train_tokens")
    )
    count_cols = "n_tokens", "n_known", train_tokens
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), *count_cols, "base_score", "score"
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents as 16 shards of nearly equal byte size and list the rows written."""
    docs = read_table(spark, sf_dir, "documents")
    return sharding.write_shards(
        docs, Tables(spark, sf_dir).output(), shards=16
    ).select(
        "doc_id",
        sharding.stored_size("text").alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = in_fold("doc_id", 2, 4)
    prediction = (
        fit_language_identifier(docs.filter(~is_held_out))
        .identify("text")
        .alias("verdict")
    )
    return docs.select("doc_id", is_held_out.alias("held_out"), prediction).select(
        "doc_id", "held_out", col("verdict.lang").alias("lang_pred"), "verdict.score"
    )


def top_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top five integer inner products for each embedding whose id is a multiple of 50."""
    vectors = spark.read.parquet(Tables(spark, sf_dir).path("embeddings"))
    queries = vectors.filter(col("vec_id") % 50 == 0)
    return approximation_file.top_inner_products(vectors, queries, k=5, scale=256)
