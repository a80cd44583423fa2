"""Array helpers that process each document within its row to avoid a shuffle."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    expr,
    from_json,
    get,
    greatest,
    inline_outer,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)


def let_bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Otherwise Spark re-evaluates an expression used inside an array lambda for every element.
    """
    return transform(F.array(value), body)[0]


def evaluate_once(**columns: Column) -> Column:
    """Wrap expensive columns in a generator so that a ``select`` evaluates them once per row.

    Spark inlines a projected expression into every filter that uses it, but not generator output.
    """
    fields = (value.alias(name) for name, value in columns.items())
    return inline_outer(F.array(struct(*fields)))


def filter_by_membership(column: str, values: Iterable[str], *, keep: bool) -> Column:
    """Keep or drop the given strings in an array column, preserving order and duplicates."""
    # A SQL string needs a single JVM call, whereas ``isin`` makes one call per value.
    literals = ", ".join(_quote_sql_string(word) for word in sorted(set(values)))
    predicate = f"word IN ({literals})" if literals else "false"
    return expr(f"filter(`{column}`, word -> {'' if keep else 'NOT '}({predicate}))")


def string_array(values: Iterable[str]) -> Column:
    """A constant ``array<string>`` of any length, built in a single JVM call."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def count_terms(tokens: Column | str) -> Column:
    """Count tokens into an ``array<struct<term, occurrences>>`` sorted by term."""

    def count_run(array: Column, start: Column, end: Column) -> Column:
        return struct(
            get(array, start).alias("term"), (end - start).alias("occurrences")
        )

    return _aggregate_runs(sort_array(tokens), lambda token: token, count_run)


def sum_by_key(entries: Column | str) -> Column:
    """Sum the values per key in an ``array<struct<key, value>>``, sorted by key."""

    def sum_run(array: Column, start: Column, end: Column) -> Column:
        indices = sequence(start, end - 1)
        total = aggregate(
            indices, lit(0.0), lambda acc, i: acc + get(array, i)["value"]
        )
        return struct(get(array, start)["key"].alias("key"), total.alias("value"))

    return _aggregate_runs(sort_array(entries), lambda entry: entry["key"], sum_run)


def _aggregate_runs(
    sorted_array: Column,
    key_fn: Callable[[Column], Column],
    agg_fn: Callable[[Column, Column, Column], Column],
) -> Column:
    """Apply ``agg_fn(array, start, end)`` to each run of equal keys in a sorted array."""

    def aggregate_array(array: Column) -> Column:
        run_ends = F.filter(
            sequence(lit(1), greatest(size(array), lit(1))),
            lambda end: ~key_fn(get(array, end - 1)).eqNullSafe(
                key_fn(get(array, end))
            ),
        )
        return let_bind(
            run_ends,
            lambda ends: transform(
                ends,
                lambda end, i: agg_fn(array, coalesce(get(ends, i - 1), lit(0)), end),
            ),
        )

    return let_bind(sorted_array, aggregate_array)


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"
