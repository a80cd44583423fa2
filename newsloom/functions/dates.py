"""Date functions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_format,
    date_from_unix_date,
    floor,
    lit,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
    when,
    year,
)

SECONDS_PER_DAY = 86_400


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def utc_year(timestamp: Column | str) -> Column:
    return year(utc_day(timestamp))


def utc_period(timestamp: Column | str, pattern: str) -> Column:
    """Format the timestamp's UTC date with a pattern such as ``yyyy-MM``; ``unknown`` if null."""
    day = utc_day(timestamp).cast("timestamp_ntz")
    return coalesce(date_format(day, pattern), lit("unknown"))


def utc_midnight(day: Column | str) -> Column:
    return timestamp_seconds(unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-mm-dd`` format; return null for anything else."""
    return when(text.rlike(r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))


def parse_year(text: Column) -> Column:
    """Parse a year of exactly four digits; return null for anything else."""
    return when(text.rlike(r"\A\d{4}\z"), text.try_cast("int"))
