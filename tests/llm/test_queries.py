"""Tests for the predefined corpus queries on sample and empty tables."""

import html
import re
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from newsloom.llm import queries, queries_sql
from newsloom.llm.extraction import extract_text
from tests.support import assert_tables_equal, create_df, rows

TABLES = ("documents", "labels", "embeddings", "pages")
RANKED_SCHEMA = "query_id bigint, rank int, vec_id bigint"
EXPECTED_SCHEMAS = {
    queries.sentencepiece_tokens: "doc_id bigint, token_ids array<int>, n_tokens bigint",
    queries.nearest_neighbours: f"{RANKED_SCHEMA}, score double",
    queries.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, "
    "taken bigint",
    queries.page_texts: "page_id bigint, url string, text string, n_chars bigint",
    queries.toxicity_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.near_duplicates: "doc_id bigint, fingerprint string, component_id bigint",
    queries.language_model_scores: "doc_id bigint, held_out boolean, n_tokens bigint, "
    "n_known bigint, train_tokens bigint, base_score double, score double",
    queries.balanced_shards: "doc_id bigint, size bigint, text_crc32 bigint, law string, "
    "shard int, slot bigint, grown_shard int",
    queries.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.top_inner_products: f"{RANKED_SCHEMA}, score bigint",
}


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def sql(folder):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        yield connection.sql


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result_with_expected_schema(
    spark, folder, tmp_path, query
):
    for name in TABLES:
        empty_table = pq.read_schema(f"{folder}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    result_df = query(spark, str(tmp_path))
    assert ", ".join(map(" ".join, result_df.dtypes)).startswith(
        EXPECTED_SCHEMAS[query]
    )
    assert result_df.collect() == []


def test_top_inner_products_match_reference_sql(spark, folder, sql):
    expected = sql(queries_sql.TOP_INNER_PRODUCTS).to_arrow_table()
    assert_tables_equal(queries.top_inner_products(spark, folder), expected)


def test_nearest_neighbours_recall_against_exact_search(spark, folder, sql):
    exact_pairs = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in sql(queries_sql.EXACT_NEIGHBOURS).fetchall()
    }
    actual_pairs = rows(queries.nearest_neighbours(spark, folder), "query_id", "vec_id")
    assert len(actual_pairs) == len(exact_pairs) and len(
        exact_pairs.intersection(actual_pairs)
    ) >= 0.9 * len(exact_pairs)


def test_source_mix_sizes_match_reference_sql(spark, folder, sql):
    sizes_df = queries.source_mix(spark, folder).select("doc_id", "size", "source_size")
    assert_tables_equal(sizes_df, sql(queries_sql.SOURCE_SIZES).to_arrow_table())


def test_extracts_articles_with_and_without_semantic_markup(spark, folder, sql):
    pages = sql("SELECT page_id, url, html FROM pages ORDER BY 1").fetchall()
    expected = []
    for page_id, url, page_html in pages:
        article = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        expected.append((page_id, url, "\n".join(filter(None, blocks))))
    assert rows(queries.page_texts(spark, folder)) == [
        (*row, len(row[2])) for row in expected
    ]

    semantic_tag_re = re.compile(r'<(/?)(?:nav|article|footer|div class="ad")>')
    non_semantic_pages = [
        (page_id, url, semantic_tag_re.sub(r"<\1div>", page_html))
        for page_id, url, page_html in pages
    ]
    actual = rows(
        extract_text(
            create_df(
                spark, "page_id bigint, url string, html string", non_semantic_pages
            )
        )
    )
    assert len(set(actual) & set(expected)) >= 0.98 * len(expected)


def test_shards_are_balanced_and_contain_every_document(spark, folder, sql):
    texts = sql("SELECT doc_id, encode(text) FROM documents ORDER BY 1").fetchall()
    shards_df = queries.balanced_shards(spark, folder)
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts]
    assert rows(shards_df, "doc_id", "size", "text_crc32") == expected
    loads = [load for _, load in rows(shards_df.groupBy("shard").sum("size"))]
    assert len(loads) == 16 and max(loads) < 1.001 * min(loads)


def test_language_id_accuracy_on_held_out_documents(spark, folder, sql):
    labels = sql("SELECT doc_id, lang FROM documents").fetchall()
    held_out = {row for row in labels if zlib.crc32(str(row[0]).encode()) % 4 == 2}
    predictions = rows(
        queries.document_languages(spark, folder).filter("held_out"),
        "doc_id",
        "lang_pred",
    )
    assert len(predictions) == len(held_out) and len(
        held_out.intersection(predictions)
    ) >= 0.99 * len(predictions)


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, data_root
):
    data_dir = data_root / "sf0.1"
    scored_df = queries.toxicity_scores(spark, str(data_dir)).filter("held_out")
    labelled_df = scored_df.join(
        spark.read.parquet(str(data_dir / "labels.parquet")), "doc_id"
    )
    (_, false_positive_rate), (_, recall) = rows(
        labelled_df.groupBy("toxic").avg("predicted")
    )
    assert false_positive_rate <= 0.01 and recall >= 0.9
