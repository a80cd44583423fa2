"""Readers for all input datasets.

Besides the input's own CSV or text format, a path may contain Parquet. A batch input may also be a
table stored by another job, referenced as ``STORE/TABLE``.
"""

import time
from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    from_csv,
    lit,
    lower,
    trim,
    when,
)
from pyspark.sql.types import StructType

from newsloom.functions.arrays import evaluate_once, string_array
from newsloom.functions.text import lower_case
from newsloom.operators.joins import validate_join_key
from newsloom.sources import csv_format, filesystem, schemas
from newsloom.sources.scratch import materialize
from newsloom.sources.splits import (
    POSITION_COLUMNS,
    assign_ids_in_file_order,
    repartition_small_input,
    with_file_position,
)
from newsloom.sources.store import TableStore


def read_corpus(spark: SparkSession, path: str, **csv_options) -> DataFrame:
    """Read raw articles.

    Columns are resolved by name, and only ``title`` and ``content`` are required. Without a
    ``doc_id`` column, articles get sequential ids from 1 in file order. A CSV file is rejected if
    any of its ids is null, duplicated or not an integer.
    """
    articles = _try_read_table(spark, path)
    is_csv = articles is None
    if is_csv:
        options = csv_format.resolve_reader_options(spark, **csv_options)
        csv_schema = csv_format.resolve_schema_by_name(
            spark, path, schemas.ARTICLES, options
        )
        articles = csv_format.load(spark, path, csv_schema, options)
    _require_columns(articles, ("title", "content"), path)
    if "doc_id" not in articles.columns:
        known_columns = [
            c
            for c in StructType.fromDDL(schemas.ARTICLES).names
            if c in articles.columns
        ]
        positioned_df = articles if is_csv else with_file_position(articles)
        articles = assign_ids_in_file_order(
            positioned_df.select(*known_columns, *POSITION_COLUMNS), "doc_id"
        )
    elif is_csv:
        articles = materialize(_conform_to_schema(articles, schemas.ARTICLES))
        validate_join_key(articles, "doc_id")
    return repartition_small_input(
        _conform_to_schema(articles, schemas.ARTICLES), path, "doc_id"
    )


def read_catalog(spark: SparkSession, path: str, **csv_options) -> DataFrame:
    """Read a topic catalog, leaving its JSON arrays unparsed."""
    return _read_with_schema(
        spark, path, schemas.CATALOG, schemas.CATALOG_HEADER, **csv_options
    )


def read_labelled_news(spark: SparkSession, path: str, **csv_options) -> DataFrame:
    """Read labelled headlines with all columns as strings."""
    return _read_with_schema(
        spark, path, schemas.LABELLED_NEWS, schemas.LABELLED_NEWS_HEADER, **csv_options
    )


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    return _read_with_schema(spark, path, schemas.ARTICLE_FEED)


def read_order_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read order lines. Non-integer CSV fields are read as null."""
    return _read_with_schema(spark, path, schemas.ORDER_LINES, multiLine=False)


def read_raw_order_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read order lines with their source ``file_name`` and ``raw_line`` (null for non-CSV input).

    ``unparsable`` lists the non-null fields that cannot be cast to an integer.
    """
    audit_schema = "file_name string, raw_line string, unparsable array<string>"
    if _try_read_table(spark, path) is not None:
        return _conform_to_schema(
            read_order_lines(spark, path), f"{schemas.ORDER_LINES}, {audit_schema}"
        )
    schema = StructType.fromDDL(schemas.ORDER_LINES)
    options = csv_format.resolve_reader_options(spark)
    dialect = {name: options[name] for name in ("sep", "escape") if name in options}
    if (
        csv_format.resolve_schema_by_name(
            spark, path, schemas.ORDER_LINES, options
        ).names
        != schema.names
    ):
        raise ValueError(f"The CSV header does not conform to the schema in {path}")
    raw_fields = from_csv(
        "raw_line", ", ".join(f"{name} string" for name in schema.names), dialect
    )
    lines = spark.read.schema("raw_line string").text(path)
    lines = lines.select(
        "*",
        col("_metadata.file_path").alias("file_name"),
        evaluate_once(texts=raw_fields),
    )
    parsed_fields = {
        field.name: col("texts")[field.name].try_cast(field.dataType)
        for field in schema
    }
    cast_failures = (
        when(value.isNull() & col("texts")[name].isNotNull(), name)
        for name, value in parsed_fields.items()
    )
    return lines.filter(~lower("texts.order_id").eqNullSafe("order_id")).select(
        *(value.alias(name) for name, value in parsed_fields.items()),
        "file_name",
        "raw_line",
        array_compact(array(*cast_failures)).alias("unparsable"),
    )


def read_products(spark: SparkSession, path: str) -> DataFrame:
    return _read_with_schema(spark, path, schemas.PRODUCTS)


def read_packed_vectors(spark: SparkSession, path: str) -> DataFrame:
    return _read_with_schema(spark, path, schemas.PACKED_VECTORS, multiLine=False)


def read_texts(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Read a single string column from Parquet or a text file with one value per line."""
    if _is_parquet(spark, path):
        return _read_with_schema(spark, path, f"`{column}` string")
    return spark.read.text(path).toDF(column)


def read_stop_words(spark: SparkSession, path: str | None) -> DataFrame:
    """Read stop words from Parquet or text (one per line), defaulting to Spark's English list."""
    if path is None:
        default_words = StopWordsRemover.loadDefaultStopWords("english")
        return spark.range(0, 1, 1, 1).select(
            explode(string_array(default_words)).alias("word")
        )
    if _is_parquet(spark, path):
        return _read_with_schema(spark, path, schemas.STOP_WORDS)
    return spark.read.text(path).select(lower_case(trim("value")).alias("word"))


def read_file_names(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_name`` values of :func:`read_lines` without reading the lines."""
    if _is_parquet(spark, path):
        return (
            _read_with_schema(spark, path, schemas.FILE_LINES)
            .select("file_name")
            .distinct()
        )
    listing = spark.read.format("binaryFile").load(path)
    return listing.select(col("_metadata.file_path").alias("file_name"))


def read_lines(
    spark: SparkSession,
    path: str,
    files: Sequence[str] | None = None,
    first_id: int = 1,
) -> DataFrame:
    """Read unparsed lines as ``line_id, file_name, raw_line``, optionally limited to ``files``.

    Text lines get sequential ids from ``first_id`` in file order. Parquet input keeps its own ids.
    """

    def filter_by_files(lines: DataFrame, file_column: str) -> DataFrame:
        return (
            lines if files is None else lines.filter(col(file_column).isin(list(files)))
        )

    if _is_parquet(spark, path):
        parquet_df = spark.read.parquet(path)
        _require_columns(parquet_df, ("line_id", "raw_line"), path)
        lines_with_ids = filter_by_files(
            _conform_to_schema(parquet_df, schemas.FILE_LINES), "file_name"
        )
    else:
        text_df = filter_by_files(
            spark.read.schema("raw_line string").text(path), "_metadata.file_path"
        )
        lines_with_ids = assign_ids_in_file_order(
            with_file_position(text_df), "line_id", first_id
        )
    return repartition_small_input(lines_with_ids, path, "line_id")


def read_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    header: Sequence[str] | None = None,
    files_per_batch: int | None = None,
    by_name: bool = False,
    **csv_options,
) -> DataFrame:
    """Stream Parquet files, or CSV files with headers, as they arrive in a directory.

    An empty directory is treated as a CSV source unless it is named ``*.parquet``. With
    ``by_name``, CSV files may have any columns, as long as they all match the first file.
    """
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source_path = path
    if filesystem.is_file(spark, path):
        # A file stream requires a directory or glob, so express a single file as a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        source_path = f"{parent_dir}{separator}{{{file_name}}}"
    if _is_parquet(spark, path):
        return reader.schema(schema).parquet(source_path)
    options = csv_format.resolve_reader_options(spark, **csv_options)
    if by_name and _has_files(spark, path):
        csv_schema = csv_format.resolve_schema_by_name(spark, path, schema, options)
        return _conform_to_schema(
            csv_format.scan_csv(reader, source_path, csv_schema, options), schema
        )
    csv_schema = csv_format.resolve_schema_by_position(schema, header)
    return csv_format.scan_csv(reader, source_path, csv_schema, options).toDF(
        *StructType.fromDDL(schema).names
    )


def wait_for_first_file(spark: SparkSession, path: str) -> None:
    """Block until the directory contains a file from which a stream can resolve its columns."""
    while not _has_files(spark, path):
        time.sleep(1)


def _has_files(spark: SparkSession, path: str) -> bool:
    return filesystem.is_file(spark, path) or filesystem.has_glob_match(
        spark, f"{path}/[^_.]*"
    )


def _read_with_schema(
    spark: SparkSession,
    path: str,
    schema: str,
    header: Sequence[str] | None = None,
    **csv_options,
) -> DataFrame:
    df = _try_read_table(spark, path)
    if df is None:
        options = csv_format.resolve_reader_options(spark, **csv_options)
        df = csv_format.load(
            spark, path, csv_format.resolve_schema_by_position(schema, header), options
        )
        return df.drop(*POSITION_COLUMNS).toDF(*StructType.fromDDL(schema).names)
    _require_columns(df, StructType.fromDDL(schema).names, path)
    return _conform_to_schema(df, schema)


def _try_read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """Read Parquet files or a stored table's current rows. Return None for any other path."""
    if _is_parquet(spark, path):
        return spark.read.parquet(path)
    store_dir, _, table_name = path.rstrip("/").rpartition("/")
    store = TableStore(spark, store_dir or ".")
    if table_name not in store.tables():
        return None
    df = store.read(table_name)
    return df.filter(~col("removed")) if "removed" in df.columns else df


def _is_parquet(spark: SparkSession, path: str) -> bool:
    has_parquet_suffix = path.rstrip("/").endswith(".parquet")
    return has_parquet_suffix or filesystem.has_glob_match(spark, f"{path}/*.parquet")


def _require_columns(df: DataFrame, columns: Sequence[str], path: str) -> None:
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"The table at {path} has no column {' or '.join(missing)}")


def _conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the schema's columns, filling missing columns with nulls."""
    fields = StructType.fromDDL(schema)
    columns = (col(name) if name in df.columns else lit(None) for name in fields.names)
    return df.select(
        *(c.cast(f.dataType).alias(f.name) for c, f in zip(columns, fields))
    )
