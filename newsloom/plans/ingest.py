"""Queries that ingest source files into validated tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from newsloom.jobs import ingest, labelling
from newsloom.plans.archive import CATALOGS, Archive


def ingest_corpus_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the article CSV into typed, cleaned records, flagging malformed ones."""
    archive = Archive(spark, data_dir)
    return ingest.ingest_corpus_csv(spark, archive.path("corpus_csv"), archive.output())


def label_csv_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign topics to incoming CSV articles using the saved model fitted on the archive."""
    archive = Archive(spark, data_dir)
    model = archive.saved_model()
    csv_path = archive.path("corpus_csv")
    return labelling.label_csv_deliveries(spark, model, csv_path, archive.output())


def load_topic_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the terms of the main and fine catalogs, with positions, weights and labels."""
    archive = Archive(spark, data_dir)
    main_terms, fine_terms = (
        ingest.load_topic_catalog(spark, archive.path(table)).select(
            lit(name).alias("catalog_name"), "*"
        )
        for name, table in CATALOGS.items()
    )
    return main_terms.unionByName(fine_terms)


def ingest_labelled_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the labelled headlines, casting years and resolving labels to topic ids."""
    archive = Archive(spark, data_dir)
    input_paths = archive.paths("labelled_news", "topic_catalog")
    return ingest.ingest_labelled_news(spark, *input_paths, archive.output())


def ingest_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate order lines and deduplicate them to one row per order and known product."""
    archive = Archive(spark, data_dir)
    return ingest.ingest_order_lines(
        spark, *archive.paths("order_lines", "products"), archive.output()
    )
