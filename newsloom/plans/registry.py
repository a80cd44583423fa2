"""Registry of built-in queries, keyed by name for the CLI."""

import inspect

from newsloom.plans import (
    assignment,
    baskets,
    ingest,
    learning,
    quality,
    streams,
    text,
    trends,
    updates,
)

_QUERY_MODULES = (
    assignment,
    text,
    trends,
    quality,
    ingest,
    updates,
    streams,
    learning,
    baskets,
)

QUERIES = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
