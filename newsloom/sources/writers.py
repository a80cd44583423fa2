"""CSV and text writers for downstream consumers. Existing output is never overwritten."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_json

from newsloom.sources import schemas

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame, path: str, header: bool = True, append: bool = False
) -> None:
    """Write CSV with quotes escaped by doubling and whitespace preserved, as the readers expect."""
    mode = "append" if append else "errorifexists"
    df.write.options(**_CSV_OPTIONS).csv(path, mode=mode, header=header)


def write_assignments(
    assignments: DataFrame, path: str, header: bool = False, append: bool = False
) -> None:
    """Write each article's ``title`` and ``label``."""
    write_csv(assignments.select("title", "label"), path, header, append)


def write_labelled_news(news: DataFrame, path: str) -> None:
    """Write ``news, topic, news_year`` as CSV with the labelled-news header."""
    write_csv(
        news.select("news", "topic", "news_year").toDF(*schemas.LABELLED_NEWS_HEADER),
        path,
    )


def write_catalog(catalog: DataFrame, path: str) -> None:
    """Write ``topic_id, terms, term_weights`` as a catalog CSV, sorted by ``topic_id``."""
    sorted_catalog = catalog.select("topic_id", "terms", "term_weights").orderBy(
        "topic_id"
    )
    write_csv(sorted_catalog.toDF(*schemas.CATALOG_HEADER), path)


def write_baskets(baskets: DataFrame, path: str) -> None:
    """Write each basket's ``items`` as one JSON array per line, so names can contain commas."""
    baskets.select(to_json("items")).write.text(path)
