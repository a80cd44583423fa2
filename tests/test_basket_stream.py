"""Test that a basket stream's first batch is shuffled once, then built and written in one stage."""

import re
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from newsloom import settings
from newsloom.streaming.baskets import stream_baskets
from tests.odd_tables import write_table
from tests.support import rows

# All products and orders in these tests are synthetic.
PRODUCTS = [(1, "tea"), (2, "Jam"), (3, None)]


@pytest.fixture
def deliver(tmp_path):
    def write_input_file(name: str, pairs: list[tuple]) -> None:
        order_lines = [
            (order_id, product_id, None, None) for order_id, product_id in pairs
        ]
        write_table(tmp_path / "inbox" / f"{name}.parquet", "order_lines", order_lines)

    return write_input_file


@pytest.fixture
def run(spark, tmp_path):
    products_path = write_table(tmp_path / "products.parquet", "products", PRODUCTS)
    return partial(
        stream_baskets,
        spark,
        str(tmp_path / "inbox"),
        products_path,
        str(tmp_path / "out"),
    )


def test_product_names_are_not_shuffled(deliver, run, monkeypatch, capsys):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    deliver("first", [(7, 1), (7, 2), (8, 1)])
    run()
    last_stage, *earlier_stages = re.split(r"\bExchange ", capsys.readouterr().out)
    assert len(earlier_stages) == 1
    assert "BroadcastHashJoin [product_id" in last_stage


@pytest.mark.parametrize("broadcast_bytes", [settings.MAX_BROADCAST_BYTES.default, 0])
def test_handles_edge_case_and_late_arriving_order_lines(
    deliver, run, configure, broadcast_bytes
):
    configure(settings.MAX_BROADCAST_BYTES.key, broadcast_bytes)
    min_id, max_id = -(2**63), 2**63 - 1
    invalid_lines = [(None, 1), (None, None), (5, None), (5, 3), (5, 99)]
    deliver(
        "first", [(0, 1), (0, 1), (-1, 2), (min_id, 1), (max_id, 1), *invalid_lines]
    )
    unchanged = [(min_id, 1, '["tea"]'), (-1, 1, '["Jam"]')]
    assert rows(run()) == [*unchanged, (0, 2, '["tea","tea"]'), (max_id, 1, '["tea"]')]
    deliver("late", [(0, 2), (max_id, 1), *invalid_lines])
    assert rows(run()) == [
        *unchanged,
        (0, 3, '["Jam","tea","tea"]'),
        (max_id, 2, '["tea","tea"]'),
    ]


@pytest.mark.parametrize("pairs", [[], [(None, 1), (5, None)]])
def test_handles_first_batch_without_baskets(deliver, run, pairs):
    deliver("first", pairs)
    assert rows(run()) == []
    deliver("late", [(5, 1)])
    assert rows(run()) == [(5, 1, '["tea"]')]


@pytest.mark.parametrize(
    "step, n_ranges",
    [(1, 10), (100 * 4096, 1), (100 * 512, 8)],
    ids=["dense", "hot", "sparse"],
)
def test_write_tasks_scale_with_line_count_and_share_few_key_ranges(
    spark, deliver, run, configure, step, n_ranges
):
    n_tasks = 3 * spark.sparkContext.defaultParallelism
    configure(settings.MAX_KEYS_PER_RANGE.key, 100)
    configure(settings.MAX_BASKET_LINES.key, 1000)
    deliver("first", [(n * step, 1) for n in range(1000)] * n_tasks)
    baskets_df = run()
    assert rows(baskets_df, "order_id", "n_items") == [
        (n * step, n_tasks) for n in range(1000)
    ]
    task_ids = [re.search(r"part-\d+", file)[0] for file in baskets_df.inputFiles()]
    assert len(set(task_ids)) > 0.9 * n_tasks and len(task_ids) < n_tasks + n_ranges
