"""Loading and ingestion helpers shared by several jobs."""

import logging
from collections.abc import Callable, Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from newsloom.functions.text import ARTEFACTS
from newsloom.operators.catalog import parse_catalog, get_rejected_topics
from newsloom.operators.corpus import clean_articles, tokenize
from newsloom.operators.deliveries import parse_deliveries
from newsloom.reporting import log_rows
from newsloom.sources import readers
from newsloom.sources.scratch import materialize
from newsloom.sources.store import Commit, TableStore

FILES_PER_COMMIT = 10_000


def load_topics(spark: SparkSession, path: str) -> DataFrame:
    """Load a catalog's valid topics, and log the invalid ones with their rejection reason."""
    catalog = readers.read_catalog(spark, path)
    log_rows(
        f"Skipped topics of {path}:",
        get_rejected_topics(catalog),
        level=logging.WARNING,
    )
    return parse_catalog(catalog)


def load_corpus(
    spark: SparkSession,
    path: str,
    *extra_cols: str,
    artefacts: Sequence[str] = ARTEFACTS,
) -> DataFrame:
    """Load and clean the articles that have a body, also selecting ``extra_cols``."""
    articles = readers.read_corpus(spark, path).select("doc_id", *extra_cols, "content")
    return clean_articles(articles, artefacts)


def load_tokenized_corpus(
    spark: SparkSession, path: str, stop_words: str | None, *extra_cols: str
) -> DataFrame:
    """Tokenize and materialize the result of :func:`load_corpus` for multi-pass jobs."""
    corpus = load_corpus(spark, path, *extra_cols)
    return materialize(tokenize(corpus, readers.read_stop_words(spark, stop_words)))


def ingest_deliveries(
    store: TableStore, path: str, write_valid: Callable[[DataFrame, Commit], None]
) -> None:
    """Ingest delivered files not yet recorded in ``store``, passing valid rows to ``write_valid``.

    Invalid rows are appended to the ``quarantine`` table. File names are recorded in ``files`` in
    the same commit, so each file is processed exactly once across reruns.
    """
    new_files = readers.read_file_names(store.spark, path)
    if "files" in store.tables():
        new_files = new_files.join(store.read("files"), "file_name", "left_anti")
    file_names = (name for (name,) in new_files.orderBy("file_name").toLocalIterator())
    for batch in batched(file_names, FILES_PER_COMMIT):
        _commit_delivery(store, path, batch, write_valid)
    if "files" not in store.tables():
        _commit_delivery(store, path, (), write_valid)


def _commit_delivery(
    store: TableStore, path: str, file_names: Sequence[str], write_valid: Callable
) -> None:
    last_id = store.note("last_line_id", 0)
    lines = readers.read_lines(store.spark, path, file_names, first_id=last_id + 1)
    records = parse_deliveries(lines)
    is_valid = col("status") == "ok"
    with store.commit() as commit:
        write_valid(records.filter(is_valid), commit)
        commit.append("quarantine", records.filter(~is_valid).drop("content"))
        last_id_per_file = lines.groupBy("file_name").agg(
            F.max("line_id").alias("last_line_id")
        )
        processed_files = commit.append("files", last_id_per_file)
        commit.note(
            "last_line_id",
            processed_files.agg(F.max("last_line_id")).first()[0] or last_id,
        )
