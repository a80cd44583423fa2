"""Jobs that ingest delivered files into validated tables and quarantine invalid rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from newsloom.functions.dates import utc_day, utc_midnight
from newsloom.jobs.inputs import load_topics, ingest_deliveries
from newsloom.operators import baskets, dense
from newsloom.operators.catalog import (
    add_topic_index,
    get_rejected_topics,
    explode_topic_terms,
)
from newsloom.operators.changes import drop_deleted, with_archive_version
from newsloom.operators.labelled_news import resolve_labels, find_invalid_labels
from newsloom.sources import readers, writers
from newsloom.sources.store import Commit, TableStore


def ingest_corpus_csv(spark: SparkSession, deliveries: str, output: str) -> DataFrame:
    """Ingest delivered article files into a corpus table that every other job can read.

    Reruns process only new files. An article's id is its line id, so it is stable across runs.
    Returns all records from both ``articles`` and ``quarantine``.
    """

    def append_articles(records: DataFrame, commit: Commit) -> None:
        articles = records.select(
            col("line_id").alias("doc_id"),
            "title",
            "content",
            "publication",
            utc_midnight("published_on").alias("published_at"),
        )
        commit.append("articles", with_archive_version(articles))

    store = TableStore(spark, output)
    ingest_deliveries(store, deliveries, append_articles)
    valid_df = drop_deleted(store.read("articles")).select(
        col("doc_id").alias("line_id"),
        lit("ok").alias("status"),
        "title",
        "publication",
        utc_day("published_at").alias("published_on"),
        "content",
    )
    quarantined_df = store.read("quarantine").drop("file_name", "raw_line")
    return valid_df.unionByName(quarantined_df, allowMissingColumns=True)


def load_topic_catalog(
    spark: SparkSession, catalog: str, *, rejected: str | None = None
) -> DataFrame:
    """Validate a catalog and return the terms of its valid topics.

    Invalid topics are logged with the rejection reason, and written as CSV to ``rejected`` if set.
    """
    if rejected:
        writers.write_csv(
            get_rejected_topics(readers.read_catalog(spark, catalog)), rejected
        )
    terms = explode_topic_terms(add_topic_index(load_topics(spark, catalog)))
    return terms.select("topic_id", "topic_index", "label", "pos", "term", "weight")


def ingest_labelled_news(
    spark: SparkSession, labelled: str, catalog: str, output: str
) -> DataFrame:
    """Parse the years of labelled headlines and resolve their labels to topic ids.

    All rows are written to ``labelled_news``. Those with a missing or unknown label or an invalid
    year are also written to ``quarantine``. A rerun overwrites both tables.
    """
    resolved_df = resolve_labels(
        readers.read_labelled_news(spark, labelled), load_topics(spark, catalog)
    )
    with TableStore(spark, output).commit() as commit:
        written_df = commit.replace("labelled_news", resolved_df)
        commit.replace("quarantine", find_invalid_labels(written_df))
    return written_df.drop("year_text")


def ingest_order_lines(
    spark: SparkSession, lines: str, products: str, output: str
) -> DataFrame:
    """Merge order lines into ``order_entries``, and write invalid lines to ``quarantine``.

    Rejected lines keep their raw text and file name. A rerun overwrites both tables.
    """
    validated_df = baskets.validate_order_lines(
        readers.read_raw_order_lines(spark, lines),
        readers.read_products(spark, products),
    )
    with TableStore(spark, output).commit() as commit:
        commit.replace("quarantine", validated_df.filter(col("reason").isNotNull()))
        return commit.replace("order_entries", baskets.merge_order_lines(validated_df))


def normalize_vectors(spark: SparkSession, vectors: str, output: str) -> DataFrame:
    """Parse text-serialized vectors, L2-normalize them and write the ``unit_vectors`` table.

    Missing, empty or non-finite vectors go to ``quarantine``. A rerun overwrites both tables.
    """
    parsed_df = dense.unpack_vectors(readers.read_packed_vectors(spark, vectors))
    with TableStore(spark, output).commit() as commit:
        commit.replace("quarantine", dense.get_rejected_vectors(parsed_df))
        return commit.replace("unit_vectors", dense.unit_vectors(parsed_df))
