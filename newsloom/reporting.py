"""Previews and diagnostics for the person running a job, sent through ``logging``."""

import logging

from pyspark.sql import DataFrame

log = logging.getLogger("newsloom")


def log_rows(
    heading: str, rows: DataFrame, limit: int = 100, level: int = logging.INFO
) -> None:
    """Log the first ``limit`` rows untruncated. Nothing is computed if nobody listens."""
    if not log.isEnabledFor(level):
        return
    head = rows.take(limit + 1)
    if head:
        lines = [" | ".join(map(str, row)) for row in [rows.columns, *head[:limit]]]
        more = f"\n(only the first {limit} rows are shown)" if len(head) > limit else ""
        log.log(level, "%s\n%s%s", heading, "\n".join(lines), more)
