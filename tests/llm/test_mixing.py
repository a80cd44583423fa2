import math
import random
from collections import defaultdict

import pytest

from newsloom.llm.mixing import allocate_capped_targets, mix_sources, plan_mix
from newsloom.llm.queries import MIX_PARAMS
from tests.llm import samples
from tests.llm.samples import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS
from tests.support import create_df, rows


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(11)
    sources = ["a"] * 400 + ["B"] * 30 + ["b"] * 900 + ["é"] * 350 + [None] * 200
    records = [
        (doc_id, "w " * int(rng.lognormvariate(3, 1)), None, source)
        for doc_id, source in enumerate(sources)
    ]
    records += [(None, text, None, "b") for text in EDGE_CASE_TEXTS] + [
        (-1, "w " * 5000, None, "é")
    ]
    return create_df(spark, DOCUMENTS_SCHEMA, records)


@pytest.fixture(scope="module")
def plan(docs):
    return plan_mix(docs, **MIX_PARAMS)


@pytest.fixture(scope="module")
def by_source(plan):
    rows_by_source = defaultdict(list)
    for row in plan.collect():
        rows_by_source[row.source].append(row)
    return rows_by_source


def test_excess_is_redistributed_until_no_target_exceeds_its_cap():
    assert allocate_capped_targets([10, 55, 1000, 1000], [5, 2, 1, 0], 100) == [
        10,
        55,
        35,
        0,
    ]
    assert allocate_capped_targets([10, 0], [1, 1], 100) == [10, 0]


def test_sources_are_weighted_in_code_point_order_and_meet_targets_within_half_a_document(
    by_source,
):
    source_groups = [by_source[source] for source in ("B", "a", "b", "é", None)]
    sizes = [sum(row.size for row in source_rows) for source_rows in source_groups]
    targets = allocate_capped_targets(
        [2 * size for size in sizes], [5, 2, 1, 5, 2], 1.5 * sum(sizes)
    )
    for source_rows, size, target in zip(source_groups, sizes, targets):
        assert {(row.source_size, row.target) for row in source_rows} == {
            (size, target)
        }
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows) / 2


def test_sampling_rates_are_exponentially_tilted_and_meet_targets(by_source):
    for source_rows in by_source.values():
        assert sum(row.size * row.rate for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=1e-5
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in source_rows
            if row.size and row.rate < 2
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
            for row in source_rows
        )
        assert all(row.copies == 1 for row in source_rows if not row.size)


def test_mix_of_repartitioned_input_matches_plan_without_python_udfs(docs, plan):
    mixed_df = mix_sources(
        samples.with_colliding_columns(docs.repartition(5)), **MIX_PARAMS
    )
    expected_counts_df = plan.filter("copies > 0").groupBy("doc_id").sum("copies")
    assert rows(mixed_df.groupBy("doc_id").count()) == rows(expected_counts_df)
    samples.assert_input_columns_preserved(mixed_df)
    physical_plan = mixed_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in physical_plan for node in ("Python", "Arrow", "RDD", "hashpartitioning")
    )


def test_downsampling_with_unlisted_sources_and_duplicate_rows(docs):
    weights = {"b": 1, "absent": 9}
    plan_rows = plan_mix(docs.union(docs), weights, volume=0.01, max_copies=1).collect()
    assert {row.source for row in plan_rows if row.size and row.copies} == {"b"}
    target_size = 0.01 * sum(row.size for row in plan_rows)
    assert sum(row.size * row.copies for row in plan_rows) == pytest.approx(
        target_size, rel=0.05
    )
