"""Read CSV files with a header row against a declared schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import array, col, from_csv, inline
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from newsloom.settings import changed_setting
from newsloom.sources import filesystem
from newsloom.sources.csv_records import read_records
from newsloom.sources.splits import POSITION_COLUMNS, with_file_position

# Quotes inside a field are doubled, and a backslash is a literal character. Every file's header
# is validated against the schema. A custom null marker distinguishes "" from a missing field.
DEFAULT_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "enforceSchema": False,
    "nullValue": "\0",
}

# Options that can be overridden for every reader with spark.newsloom.csv.<option>.
DIALECT_OPTIONS = ("encoding", "escape", "multiLine", "sep")

_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


def resolve_reader_options(spark: SparkSession, **overrides) -> dict:
    """Merge the defaults, the session's dialect and ``overrides``, in increasing precedence."""
    dialect = {
        name: spark.conf.get(f"spark.newsloom.csv.{name}", None)
        for name in DIALECT_OPTIONS
    }
    return {
        **DEFAULT_OPTIONS,
        **{name: value for name, value in dialect.items() if value},
        **overrides,
    }


def resolve_schema_by_position(
    schema_ddl: str, header: Sequence[str] | None
) -> StructType:
    """Return the declared schema, with columns renamed by position if ``header`` is given."""
    schema = StructType.fromDDL(schema_ddl)
    names = header or schema.names
    return StructType(
        [StructField(name, field.dataType) for name, field in zip(names, schema)]
    )


def resolve_schema_by_name(
    spark: SparkSession, path: str, schema_ddl: str, options: dict
) -> StructType:
    """Build a schema from the lowercased header, using declared types and defaulting to string."""
    types = {field.name: field.dataType for field in StructType.fromDDL(schema_ddl)}
    header = [name.lower() for name in spark.read.options(**options).csv(path).columns]
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in header]
    )


def scan_csv(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    schema: StructType,
    options: dict,
) -> DataFrame:
    """Read files with a header row using Spark's built-in CSV reader."""
    if _get_header_names(schema) != schema.names:
        options = {**options, "enforceSchema": True}
    return reader.schema(schema).options(**options).csv(path)


def load(
    spark: SparkSession, path: str, schema: StructType, options: dict
) -> DataFrame:
    """Read CSV files with a header row and append ``POSITION_COLUMNS`` to each record.

    Uncompressed UTF-8 files larger than one split are read by multiple tasks.
    """
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    separator = options.get("sep", ",")
    is_multiline = str(options["multiLine"]).lower() == "true"
    can_split = (
        options.get("encoding", "UTF-8").upper() == "UTF-8" and len(separator) == 1
    )
    if not (
        is_multiline
        and can_split
        and filesystem.has_file_larger_than(spark, path, split_bytes)
    ):
        return with_file_position(scan_csv(spark.read, path, schema, options))

    # Both passes must see the same splits, even if executors are added or removed between them.
    with changed_setting(
        spark, _MIN_PARTITIONS_CONF, spark.sparkContext.defaultParallelism
    ):
        records = read_records(spark, path, separator, options["escape"])
    parser_options = {
        name: str(value) for name, value in options.items() if name != "header"
    }
    is_header = (col("_split") == 0) & (col("_row") == 0)
    for file, header in records.filter(is_header).select("_file", "record").collect():
        if (
            header.replace('"', "").lower()
            != separator.join(_get_header_names(schema)).lower()
        ):
            raise ValueError(
                f"The CSV header does not conform to the schema in {file}: {header}"
            )
    positional_ddl = ", ".join(
        f"c{n} {field.dataType.simpleString()}" for n, field in enumerate(schema)
    )
    parsed = inline(array(from_csv("record", positional_ddl, parser_options)))
    return (
        records.filter(~is_header)
        .select(parsed, *POSITION_COLUMNS)
        .toDF(*schema.names, *POSITION_COLUMNS)
    )


def _get_header_names(schema: StructType) -> list[str]:
    """Return the header names, mapping Spark's generated ``_c<n>`` names back to empty strings."""
    return [
        "" if name == f"_c{position}" else name
        for position, name in enumerate(schema.names)
    ]
