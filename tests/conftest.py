import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from newsloom import settings
from newsloom.plans.archive import Archive
from newsloom.session import build_session
from tests.odd_tables import EMPTY_INPUT_TABLES, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "newsloom tests",
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> Path:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def odd(spark, odd_folder) -> Archive:
    return Archive(spark, str(odd_folder))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> Path:
    return write_edge_case_tables(
        tmp_path_factory.mktemp("empty"), **EMPTY_INPUT_TABLES
    )


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def beyond_limits(configure) -> None:
    """Lower the size thresholds to force every operator onto its large-table code path."""
    for limit in (
        settings.MAX_BROADCAST_BYTES,
        settings.MAX_INLINE_WORDS,
        settings.MAX_ROW_SCORED_TERMS,
        settings.MAX_SEARCHED_TERMS,
        settings.MAX_SINGLE_TASK_ROWS,
    ):
        configure(limit.key, 0)
    configure(settings.MAX_PAIRED_ITEMS.key, 2)
