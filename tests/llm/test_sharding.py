import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from newsloom.llm.differencing import (
    BLOCK_ITEMS,
    balance_partitions,
    partition_by_largest_differencing,
)
from newsloom.llm.sharding import assign_shards, read_shards, write_shards
from newsloom.sources.scratch import materialize
from tests.llm import samples
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
)
from tests.support import create_df, rows


def compute_shard_loads(sizes, shard_ids):
    loads = Counter()
    for size, shard in zip(sizes, shard_ids, strict=True):
        loads[shard] += size
    return sorted(loads.values())


@pytest.mark.parametrize(
    "sizes, parts, expected",
    [
        # Greedy assignment would give loads of 13 and 17.
        ([8, 7, 6, 5, 4], 2, [14, 16]),
        ([5, 5, 5, 4, 4, 3, 3, 1], 3, [9, 10, 11]),
        ([100, 1, 1, 1, 1], 3, [2, 2, 100]),
        ([3, 3], 4, [3, 3]),
        ([], 4, []),
    ],
)
def test_largest_differencing_matches_hand_computed_loads(sizes, parts, expected):
    assert (
        compute_shard_loads(sizes, partition_by_largest_differencing(sizes, parts))
        == expected
    )


def test_multilevel_partitioning_balances_skewed_sizes(spark, configure):
    configure(BLOCK_ITEMS.key, 120)
    rng = random.Random(12)
    sizes = [int(rng.lognormvariate(6, 1)) for _ in range(6000)]
    sizes.append(sum(sizes) // 4)
    assignments = rows(
        balance_partitions(
            create_df(spark, "item bigint, size bigint", enumerate(sizes)), 4
        )
    )
    loads = compute_shard_loads(sizes, [partition for _, partition in assignments])
    assert len(loads) == 4 and loads[-1] < 1.002 * loads[0]


def test_write_shards_colocates_duplicate_texts_and_balances_remaining_shards(
    spark, tmp_path
):
    rng = random.Random(13)
    texts = [
        generate_text(rng, rng.randint(1, 60)) for _ in range(600)
    ] + EDGE_CASE_TEXTS[:-1] * 2
    records = [
        (doc_id, text, None, None)
        for doc_id, text in enumerate(texts + ["hot " * 40] * 300)
    ]
    records += [(None, "no id", None, None)] * 2
    docs = samples.with_colliding_columns(create_df(spark, DOCUMENTS_SCHEMA, records))
    stale_df = docs.withColumns({"shard": lit("old"), "slot": lit("old")})
    shards_df = write_shards(stale_df, str(tmp_path / "first"), 5)
    assert rows(shards_df, "doc_id", "text") == rows(docs, "doc_id", "text")
    samples.assert_input_columns_preserved(shards_df)

    written_rows = rows(shards_df, "shard", "slot", "doc_id", "text")
    shard_by_text = {}
    ids_by_shard = defaultdict(list)
    for shard, slot, doc_id, text in written_rows:
        assert shard_by_text.setdefault(text, shard) == shard and slot == len(
            ids_by_shard[shard]
        )
        ids_by_shard[shard].append(-1 if doc_id is None else doc_id)
    assert all(ids == sorted(ids) for ids in ids_by_shard.values())
    *other_loads, hot_load = compute_shard_loads(
        [len((r[3] or "").encode()) + 1 for r in written_rows],
        [r[0] for r in written_rows],
    )
    assert (
        hot_load == 161 * 300
        and len(other_loads) == 4
        and other_loads[-1] - other_loads[0] <= 2
    )

    write_shards(docs.repartition(7), str(tmp_path / "second"), 5)
    rewritten_df = read_shards(spark, str(tmp_path / "second"))
    assert rows(rewritten_df, "shard", "slot", "doc_id", "text") == written_rows


def test_slots_are_contiguous_across_files_without_broadcast(
    spark, tmp_path, configure, beyond_limits
):
    configure("spark.sql.files.maxRecordsPerFile", 3)
    shards_df = write_shards(documents(spark, ["same"] * 40), str(tmp_path / "out"), 16)
    assert rows(shards_df, "shard", "slot", "doc_id") == [(0, n, n) for n in range(40)]
    with pytest.raises(FileExistsError):
        write_shards(shards_df, str(tmp_path / "out"), 16)


def test_duplicates_stay_colocated_and_shards_balanced_with_many_groups_per_bucket(
    spark, monkeypatch
):
    monkeypatch.setattr("newsloom.llm.sharding._CELLS", 1)
    rng = random.Random(17)
    texts = [generate_text(rng, rng.randint(1, 40)) for _ in range(3000)]
    assignments = rows(assign_shards(documents(spark, texts * 2), 4), "text", "shard")
    assert len(assignments) == 2 * len(texts) and len(set(assignments)) == len(
        set(texts)
    )
    loads = compute_shard_loads(
        [len(text.encode()) + 1 for text, _ in assignments],
        [shard for _, shard in assignments],
    )
    assert len(loads) == 4 and loads[-1] < 1.001 * loads[0]


def test_text_is_shuffled_once_without_duplicating_key_columns(
    spark, tmp_path, monkeypatch, capsys
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    docs = documents(spark, ["one", "two", "three"])
    write_shards(docs, str(tmp_path / "out"), 2)
    exchanges = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    shuffled_columns = [re.findall(r"(\w+)#\d+", columns) for columns in exchanges]
    # The last column is the input partition ID, which distinguishes identical rows.
    assert [names[:-1] for names in shuffled_columns if "text" in names] == [
        [*docs.columns, "shard"]
    ]


@pytest.mark.parametrize(
    "pairs, expected",
    [
        ([], []),
        (
            [(2, None), (None, None), (2, None), (2, "long"), (None, "long"), (-1, "")],
            [
                (0, 0, None, "long"),
                (0, 1, 2, "long"),
                (1, 0, None, None),
                (1, 1, 2, None),
                (1, 2, 2, None),
                (2, 0, -1, ""),
            ],
        ),
    ],
    ids=["empty", "odd"],
)
def test_null_and_duplicate_rows_get_distinct_slots(spark, tmp_path, pairs, expected):
    docs = create_df(spark, "doc_id bigint, text string", pairs)
    shards_df = write_shards(docs, str(tmp_path / "out"), 4)
    assert rows(shards_df, "shard", "slot", "doc_id", "text") == expected


def test_identical_rows_are_written_by_multiple_tasks(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs = spark.range(400, numPartitions=4).selectExpr(
        "7L AS doc_id", "'same' AS text"
    )
    shards_df = write_shards(materialize(docs), str(tmp_path / "out"), 2)
    assert rows(shards_df, "shard", "slot") == [(0, n) for n in range(400)]
    assert len(list(tmp_path.glob("out/data/shard=0/*.parquet"))) > 1
