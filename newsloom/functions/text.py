"""Text cleaning and tokenization."""

import os
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    collate,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
)

# Mojibake left by quotes, dashes and accents when UTF-8 text is decoded as Mac Roman.
ARTEFACTS = ("Äö", "Äî", "Äú", "Ä√©", "Äù")

# A word is a run of ASCII letters, digits and underscores.
WORD_PATTERN = r"\w+"

# Unicode-aware rules: one extra artefact, and a word pattern that preserves accents and hyphens.
UNICODE_ARTEFACTS = (*ARTEFACTS, "Äô")
UNICODE_WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}_]++(?:-[\p{L}\p{M}\p{Nd}_]++)*+"

# Sentinel term added to every article so that one aggregation counts both articles and terms.
# Words are never empty, so it cannot collide with a real term.
ALL_ARTICLES_TERM = ""


def clean_text(text: Column | str, artefacts: Sequence[str] = ARTEFACTS) -> Column:
    """Remove encoding artefacts in a single pass. Any formed by a removal are left in place."""
    return regexp_replace(text, _build_alternation_regex(artefacts), "")


def count_artefacts(text: Column | str, artefacts: Sequence[str] = ARTEFACTS) -> Column:
    """Count the artefacts that :func:`clean_text` removes; return 0 for null text."""
    return coalesce(
        regexp_count(text, lit(_build_alternation_regex(artefacts))), lit(0)
    ).cast("bigint")


def lower_case(text: Column | str) -> Column:
    """Lowercase using Unicode rules. Spark's plain ``lower`` depends on each JVM's locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def split_words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Tokenize text into lowercase words, preserving order and duplicates."""
    return regexp_extract_all(lower_case(text), lit(pattern), 0)


def _build_alternation_regex(literals: Sequence[str]) -> str:
    # Factoring out the common prefix makes JVM regex matching more than twice as fast.
    prefix = os.path.commonprefix(list(literals))
    suffixes = "|".join(re.escape(literal[len(prefix) :]) for literal in literals)
    return f"{re.escape(prefix)}(?:{suffixes})"
