"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A query that wraps a job runs it with a new scratch directory as its output. Each ``X_sql`` module
contains reference DuckDB SQL for the queries in ``X``, which the tests use to verify their results.
"""
