"""Strict parsing of delivered article files, with one record per line.

Spark's CSV reader silently repairs stray and missing quotes. Malformed lines must be detected
instead, so each line is validated against a regex for the record format.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, lit, regexp_extract, replace, when

from newsloom.functions.arrays import evaluate_once
from newsloom.functions.dates import parse_iso_date
from newsloom.functions.text import clean_text

DELIVERY_FIELDS = ("title", "publication", "date", "content")

# A field is either fully quoted with inner quotes doubled, or contains no commas or quotes.
# Possessive quantifiers keep the JVM regex engine from recursing on long bodies.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_RECORD_PATTERN = rf"\A{','.join([_FIELD_PATTERN] * len(DELIVERY_FIELDS))}\z"


def parse_deliveries(lines: DataFrame) -> DataFrame:
    """Parse lines into records with a ``status`` of ``ok``, ``no_content`` or ``malformed``.

    Titles and bodies are cleaned. ``raw_line`` is kept only for malformed records, whose parsed
    fields are all null. Empty lines and headers are skipped.
    """
    line = col("raw_line")
    records = lines.filter((line != "") & (line != ",".join(DELIVERY_FIELDS)))
    fields = {
        name: _extract_field(col("sound"), index)
        for index, name in enumerate(DELIVERY_FIELDS)
    }
    parsed = (
        records.select(
            "*", evaluate_once(sound=when(line.rlike(_RECORD_PATTERN), line))
        )
        .select("*", evaluate_once(**fields))
        .withColumns({name: _unquote_field(col(name)) for name in DELIVERY_FIELDS})
    )
    is_malformed = col("sound").isNull()
    status = (
        when(is_malformed, "malformed")
        .when(col("content").isNull(), "no_content")
        .otherwise("ok")
    )
    return parsed.select(
        "line_id",
        status.alias("status"),
        clean_text("title").alias("title"),
        "publication",
        parse_iso_date(col("date")).alias("published_on"),
        clean_text("content").alias("content"),
        "file_name",
        when(is_malformed, line).alias("raw_line"),
    )


def _extract_field(record: Column, position: int) -> Column:
    return regexp_extract(
        record, rf"\A(?:{_FIELD_PATTERN},){{{position}}}({_FIELD_PATTERN})", 1
    )


def _unquote_field(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
