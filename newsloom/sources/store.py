"""Parquet tables with atomic multi-table commits, so readers never see a partial write.

A commit writes new folders, ``<table>/commit=<number>-<token>``, and then publishes one small
manifest that lists the folders of every table. Readers use the latest manifest. Nothing is
overwritten or deleted, so the output of an interrupted run is simply never referenced. A store
supports only one writer at a time.

A table with an integer key is partitioned by key range, so that key lookups can use partition
pruning.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, desc, expr, lit, pmod
from pyspark.sql.types import IntegralType, StructType

from newsloom.settings import MAX_KEYS_PER_RANGE, changed_setting
from newsloom.sources import filesystem

_MANIFEST_DIR = "_manifests"
_COMMIT_COLUMN = "commit"
_KEY_RANGE_COLUMN = "key_range"
# Range IDs wrap around, which bounds the partition count however sparse the keys are.
_MAX_KEY_RANGES = 4096
# A task that opens fewer files than this writes them concurrently, without sorting its rows first.
_MAX_OPEN_FILES = 4


def key_range(key: str, keys_per_range: int) -> Column:
    """Return an expression that maps the integer ``key`` column to its key range partition."""
    return pmod(expr(f"`{key}` div {keys_per_range}"), lit(_MAX_KEY_RANGES))


@dataclass
class _TableMetadata:
    """A table's manifest entry. Rows in ``upserts`` override base rows in ``folders`` by ``key``.

    Both map a folder to the number of commits it contains, oldest folder first.
    """

    schema: dict
    folders: dict[str, int] = field(default_factory=dict)
    upserts: dict[str, int] = field(default_factory=dict)
    key: str | None = None
    is_partitioned: bool = False
    keys_per_range: int | None = None

    def key_range(self) -> Column:
        return key_range(self.key, self.keys_per_range)


@dataclass
class _Manifest:
    number: int = 0
    tables: dict[str, _TableMetadata] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class TableStore:
    """A set of tables under one root path, read as of the latest completed commit."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._last_seen = 0

    def tables(self) -> list[str]:
        return list(self._manifest().tables)

    def note(self, name: str, default: Any = None) -> Any:
        """Return a metadata value saved by :meth:`Commit.note`, or ``default`` if it is unset."""
        return self._manifest().notes.get(name, default)

    def partitions(self, name: str) -> list[str]:
        """Return the sorted partition values of a partitioned table."""
        table = self._manifest().tables.get(name)
        return sorted(map(_parse_partition_value, table.folders)) if table else []

    def read(self, name: str, around: DataFrame | None = None) -> DataFrame:
        """Read a table's current snapshot. Later commits do not change the returned DataFrame.

        If ``around`` is given and the table is partitioned by key range, prune the scan to the
        partitions covering the keys in ``around``. The result may still include other keys.
        """
        table = self._manifest().tables.get(name)
        if table is None:
            raise FileNotFoundError(f"There is no table '{name}' in {self.path}")
        key_ranges = None
        if around is not None and table.keys_per_range:
            key_ranges = around.agg(collect_set(table.key_range())).first()[0]
        base_df = self._scan(name, table, list(table.folders), key_ranges).drop(
            _COMMIT_COLUMN
        )
        if not table.upserts:
            return base_df
        upserts_df = self._scan(name, table, list(table.upserts), key_ranges)
        unchanged_df = base_df.join(
            upserts_df.select(table.key), table.key, "left_anti"
        )
        return _get_latest_records(upserts_df, table.key).unionByName(unchanged_df)

    @contextmanager
    def commit(self) -> Iterator["Commit"]:
        """Commit the block's writes atomically. Nothing is published if the block raises."""
        manifest = self._manifest()
        manifest.number += 1
        yield Commit(self, manifest)
        path = self._manifest_path(manifest.number)
        filesystem.publish_text(
            self.spark, path, json.dumps(asdict(manifest), indent=1)
        )

    def compact(self, name: str) -> DataFrame:
        """Compact a table's appends and upserts into one folder.

        Tables written with :meth:`Commit.replace_partitions` have neither and are left unchanged.
        """
        df = self.read(name)
        table = self._manifest().tables[name]
        if table.is_partitioned:
            return df
        with self.commit() as commit:
            return commit.replace(name, df, table.key)

    def merge_recent(self, fan_in: int = 16) -> None:
        """Compact each table's latest ``fan_in`` folders while their commit counts are equal.

        When run after every commit, this tiered compaction keeps both the folder count and write
        amplification logarithmic in the number of commits.
        """
        for name in self.tables():
            while self._merge_newest(name, fan_in):
                pass

    def _merge_newest(self, name: str, fan_in: int) -> bool:
        table = self._manifest().tables[name]
        latest_folders = dict(list((table.upserts or table.folders).items())[-fan_in:])
        if (
            table.is_partitioned
            or len(latest_folders) < fan_in
            or len(set(latest_folders.values())) > 1
        ):
            return False
        df = self._scan(name, table, list(latest_folders))
        merged_df = (
            _get_latest_records(df, table.key)
            if table.upserts
            else df.drop(_COMMIT_COLUMN)
        )
        with self.commit() as commit:
            commit.substitute(name, merged_df, list(latest_folders))
        return True

    def _manifest(self) -> _Manifest:
        # Commit numbers have no gaps, so exponential search finds the latest without listing files.
        step = 1
        while step:
            if filesystem.exists(
                self.spark, self._manifest_path(self._last_seen + step)
            ):
                self._last_seen, step = self._last_seen + step, 2 * step
            else:
                step //= 2
        if not self._last_seen:
            return _Manifest()
        raw_manifest = json.loads(
            filesystem.read_text(self.spark, self._manifest_path(self._last_seen))
        )
        tables = {
            name: _TableMetadata(**table)
            for name, table in raw_manifest["tables"].items()
        }
        return _Manifest(raw_manifest["number"], tables, raw_manifest["notes"])

    def _manifest_path(self, commit_number: int) -> str:
        return f"{self.path}/{_MANIFEST_DIR}/{commit_number:010d}.json"

    def _scan(
        self,
        name: str,
        table: _TableMetadata,
        folders: Sequence[str],
        key_ranges: list[int] | None = None,
    ) -> DataFrame:
        schema = StructType.fromJson(table.schema).add(_COMMIT_COLUMN, "string")
        base_path = f"{self.path}/{name}"
        paths = [f"{base_path}/{folder}" for folder in folders]
        if key_ranges is not None:
            patterns = (
                f"{path}/{_KEY_RANGE_COLUMN}={{{','.join(map(str, key_ranges))}}}"
                for path in paths
            )
            paths = [
                pattern
                for pattern in patterns
                if filesystem.has_glob_match(self.spark, pattern)
            ]
        if not paths:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*paths).select(*schema.names)


class Commit:
    """Stages at most one write per table. Returned DataFrames are read back from disk."""

    def __init__(self, store: TableStore, manifest: _Manifest) -> None:
        self._store = store
        self._manifest = manifest
        self._folder = (
            f"{_COMMIT_COLUMN}={manifest.number:010d}-{uuid.uuid4().hex[:12]}"
        )

    def replace(self, name: str, df: DataFrame, key: str | None = None) -> DataFrame:
        self._manifest.tables.pop(name, None)
        return self.append(name, df, key)

    def append(self, name: str, df: DataFrame, key: str | None = None) -> DataFrame:
        """Append ``df`` to a table. For a new table, ``key`` optionally sets the lookup key."""
        self._table(name, df, key).folders[self._folder] = 1
        return self._write(name, df)

    def upsert(
        self, name: str, df: DataFrame, key: str, skip_shuffle: bool = False
    ) -> DataFrame:
        """Upsert ``df`` into a table by ``key``. ``df`` must have one row per key.

        Set ``skip_shuffle`` if ``df`` is already partitioned by :func:`key_range`.
        """
        table = self._table(name, df, key)
        table.key = key
        (table.upserts if table.folders else table.folders)[self._folder] = 1
        return self._write(name, df, skip_shuffle)

    def substitute(
        self, name: str, df: DataFrame, latest_folders: Sequence[str]
    ) -> DataFrame:
        """Replace a table's ``latest_folders`` with ``df``, which holds their compacted rows."""
        table = self._table(name, df)
        commit_counts = table.upserts or table.folders
        commit_counts[self._folder] = sum(
            commit_counts.pop(folder) for folder in latest_folders
        )
        return self._write(name, df)

    def replace_partitions(
        self, name: str, df: DataFrame, column: str, values: Sequence[str]
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving all other partitions unchanged."""
        df.write.partitionBy(column).parquet(self._target(name))
        new_partitions = filesystem.names(
            self._store.spark, f"{self._target(name)}/{column}=*"
        )
        table = self._table(name, df)
        retained_folders = [
            folder
            for folder in table.folders
            if _parse_partition_value(folder) not in values
        ]
        table.folders = dict.fromkeys(
            [*retained_folders, *(f"{self._folder}/{part}" for part in new_partitions)],
            1,
        )
        table.is_partitioned = True

    def note(self, name: str, value: Any) -> None:
        """Save a small JSON metadata value in the manifest, such as the last processed batch."""
        self._manifest.notes[name] = value

    def _table(
        self, name: str, df: DataFrame, key: str | None = None
    ) -> _TableMetadata:
        new_table = _TableMetadata(df.schema.jsonValue(), key=key)
        if key and isinstance(df.schema[key].dataType, IntegralType):
            new_table.keys_per_range = MAX_KEYS_PER_RANGE.of(self._store.spark)
        return self._manifest.tables.setdefault(name, new_table)

    def _write(self, name: str, df: DataFrame, skip_shuffle: bool = False) -> DataFrame:
        table = self._manifest.tables[name]
        target = self._target(name)
        if table.keys_per_range and skip_shuffle:
            config_key = "spark.sql.maxConcurrentOutputFileWriters"
            with changed_setting(df.sparkSession, config_key, _MAX_OPEN_FILES):
                df.withColumn(_KEY_RANGE_COLUMN, table.key_range()).write.parquet(
                    target, partitionBy=_KEY_RANGE_COLUMN
                )
        elif table.keys_per_range:
            rebalanced_df = df.withColumn(_KEY_RANGE_COLUMN, table.key_range()).hint(
                "rebalance", _KEY_RANGE_COLUMN
            )
            rebalanced_df.sortWithinPartitions(
                _KEY_RANGE_COLUMN, table.key
            ).write.parquet(target, partitionBy=_KEY_RANGE_COLUMN)
        else:
            df.write.parquet(target)
        return (
            self._store.spark.read.schema(df.schema).parquet(target).select(*df.columns)
        )

    def _target(self, name: str) -> str:
        return f"{self._store.path}/{name}/{self._folder}"


def _get_latest_records(upserts_df: DataFrame, key: str) -> DataFrame:
    """Return the most recently committed record for each key.

    Skew is not a concern, as each key has at most one row per folder.
    """
    row_number = F.row_number().over(
        Window.partitionBy(key).orderBy(desc(_COMMIT_COLUMN))
    )
    return (
        upserts_df.withColumn("_age", row_number)
        .filter("_age = 1")
        .drop("_age", _COMMIT_COLUMN)
    )


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.rsplit("=", 1)[1])
