"""Topic labels: a topic's terms joined by commas. Legacy files add a trailing comma."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    concat,
    lit,
    regexp_replace,
    sort_array,
    split,
    transform,
    trim,
)

from newsloom.functions.text import lower_case

NO_TOPIC = "none"


def topic_label(terms: Column | str) -> Column:
    return array_join(terms, ",")


def label_variants(label: Column) -> Column:
    """Return both accepted forms of a label: without and with a trailing comma."""
    return array(label, concat(label, lit(",")))


def strip_trailing_comma(text: Column | str) -> Column:
    """Remove a single trailing comma, if present."""
    return regexp_replace(text, r",\z", "")


def split_label_terms(text: Column | str) -> Column:
    """Split a label on commas, trimming spaces and dropping empty terms."""
    return array_remove(transform(split(text, ","), lambda term: trim(term)), "")


def lowercase_terms(terms: Column | str) -> Column:
    return transform(terms, lower_case)


def term_set(terms: Column | str) -> Column:
    """Normalize a term list into a comparison key that ignores case, order and duplicates."""
    return sort_array(array_distinct(lowercase_terms(terms)))
