"""Compare every query that has an exact result against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from newsloom.plans.registry import QUERIES
from tests.support import assert_tables_equal, run_duckdb_sql, get_reference_sql

EXACT_QUERY_NAMES = [
    name for name, query in QUERIES.items() if get_reference_sql(query)
]


def check(spark, name, folder):
    query = QUERIES[name]
    assert_tables_equal(
        query(spark, str(folder)), run_duckdb_sql(get_reference_sql(query), folder)
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, odd_folder):
    """Run the selected comparisons concurrently, since tiny tables leave most cores idle.

    The session uses a large UTC offset to check that results do not depend on the time zone.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Honolulu")
    folders = {"sample": data_root / "sf0.01", "odd": odd_folder}
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        case: pool.submit(check, session, case[0], folders[case[1]]) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
def test_matches_reference_on_sample_and_edge_case_tables(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize(
    "name",
    [
        "assign_topics",
        "backfill_assignments",
        "ingest_corpus_csv",
        "product_groups",
        "stream_live_topic_totals",
        "topic_monthly_share",
        "topic_totals",
    ],
)
def test_matches_reference_on_empty_tables(spark, empty_folder, name):
    check(spark, name, empty_folder)


@pytest.mark.parametrize(
    "name",
    [
        "article_keywords",
        "assign_topics_compat",
        "audit_topic_catalog",
        "import_legacy_baskets",
        "ingest_labelled_news",
        "products_bought_together",
        "tokenize_corpus",
    ],
)
def test_matches_reference_without_broadcast_or_inlining(
    spark, beyond_limits, odd_folder, name
):
    check(spark, name, odd_folder)
