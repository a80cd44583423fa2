"""Test helpers for building inputs, running DuckDB, simulating job failures and comparing tables."""

import csv
import importlib.util
import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsloom.sources import filesystem
from newsloom.sources.schemas import TABLES


def run_duckdb_sql(statement: str, folder: Path) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(str(folder / f"{name}.parquet")).create_view(name)
        return connection.sql(statement).to_arrow_table()


def get_reference_sql(query: Callable) -> str | None:
    """Return a query's DuckDB reference SQL from its sibling `_sql` module, or None if absent."""
    sql_module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(sql_module_name) is None:
        return None
    return getattr(
        importlib.import_module(sql_module_name), query.__name__.upper(), None
    )


def create_df(spark: SparkSession, schema: str, values: Iterable[tuple]) -> DataFrame:
    """Create a small JVM-backed DataFrame, so reading it does not start a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in values]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def read_csv_records(folder: Path) -> list[list[str]]:
    """Read the records from all CSV files in a folder without using Spark."""
    records = []
    for part_path in sorted(folder.glob("*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            records.extend(csv.reader(csv_file))
    return records


def write_file(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at_commit(number: int, *, published: bool = False) -> Iterator[None]:
    """Inject and expect a job failure just before or after the nth commit is published."""
    original_publish = filesystem.publish_text
    commit_counter = itertools.count(1)

    def publish_or_fail(*args) -> None:
        should_fail = next(commit_counter) == number
        if published or not should_fail:
            original_publish(*args)
        if should_fail:
            raise Stopped("stopped on purpose")

    with (
        mock.patch.object(filesystem, "publish_text", publish_or_fail),
        pytest.raises(Exception, match="stopped on purpose"),
    ):
        yield


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with doubles rounded to six decimal places."""
    collected = (df.select(*columns) if columns else df).collect()
    rounded = [
        tuple(round(v, 6) if isinstance(v, float) else v for v in row)
        for row in collected
    ]
    return sorted(rounded, key=_sort_key)


def assert_tables_equal(actual: DataFrame, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and small float differences."""
    left = _normalize_table(actual.toArrow())
    right = _normalize_table(expected)
    assert [(f.name, f.type) for f in left.schema] == [
        (f.name, f.type) for f in right.schema
    ]
    assert left.num_rows == right.num_rows
    for found, wanted in zip(_sorted_rows(left), _sorted_rows(right)):
        assert found == wanted or all(
            map(_close, found, wanted)
        ), f"{found} != {wanted}"


def _normalize_table(table: pa.Table) -> pa.Table:
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_keys = [
        (f.name, "ascending") for f in table.schema if not pa.types.is_floating(f.type)
    ]
    return list(
        zip(*(column.to_pylist() for column in table.sort_by(sort_keys).columns))
    )


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
