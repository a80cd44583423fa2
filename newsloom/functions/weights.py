"""Term weighting, safe division and fixed-precision score comparison."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    floor,
    lit,
    log,
    struct,
    try_divide,
    when,
)

SCORE_SCALE = 10**9


def log_tf(occurrences: Column | str) -> Column:
    """Return the sublinear term frequency ``1 + ln(occurrences)``, for counts of at least 1."""
    return 1 + log(occurrences)


def smooth_idf(doc_freq: Column, n_docs: Column | int) -> Column:
    """Return ``ln((n_docs + 1) / (doc_freq + 1))``, which is negative if ``doc_freq > n_docs``."""
    return log((n_docs + 1) / (doc_freq + 1))


def quantize_score(score: Column | str) -> Column:
    """Round a score to nine decimals as a scaled integer, so summation order cannot affect ties."""
    score_col = col(score) if isinstance(score, str) else score
    return floor(score_col * SCORE_SCALE + 0.5)


def candidate(score: Column, tiebreaker: Column, *values: Column | str) -> Column:
    """Wrap ``values`` in a struct whose max has the highest score, then the lowest tiebreaker."""
    return struct(
        quantize_score(score).alias("rank"),
        bitwise_not(tiebreaker).alias("tie"),
        *values
    )


def argmax(value: Column | str, score: Column) -> Column:
    """Aggregate to the non-null ``value`` with the highest ``score``; ties go to the lowest one."""
    value = col(value) if isinstance(value, str) else value
    sort_key = struct((-score).alias("deficit"), value.alias("value"))
    return F.min(when(value.isNotNull(), sort_key))["value"]


def ratio_or_zero(dividend: Column | str, divisor: Column | str) -> Column:
    """Return ``dividend / divisor``, or 0 if the divisor is 0 or either operand is null."""
    return coalesce(try_divide(dividend, divisor), lit(0.0))


def coalesce_zero(column: str) -> Column:
    """Replace nulls, such as those from an outer join, with 0 and keep the column name."""
    return coalesce(column, lit(0)).alias(column)
