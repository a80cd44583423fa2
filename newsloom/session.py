"""Spark session setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "newsloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session without the web UI. Resource sizing is left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # Recording a call site for every column expression triples the time to build a plan.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # With one session per application, artifact isolation only slows down generated code.
            "spark.sql.artifact.isolation.enabled": "false",
            # Iterative jobs have more stages per iteration than the default 100-entry cache holds.
            "spark.sql.codegen.cache.maxEntries": "2000",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()
