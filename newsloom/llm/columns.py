"""Column expressions shared by several operators."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length, regexp_count

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def byte_count(text: Column | str) -> Column:
    """Return the length in UTF-8 bytes, or 0 for null."""
    return coalesce(octet_length(text), lit(0)).cast("bigint")


def in_fold(key_col: str, fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of the key, cast to string, modulo ``n_folds`` equals ``fold``.

    Null keys belong to no fold.
    """
    return (crc32(col(key_col).cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )
