"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from newsloom import settings
from newsloom.operators import labelled_news, scoring
from newsloom.operators.corpus import count_all_terms
from newsloom.operators.deliveries import parse_deliveries
from newsloom.plans.registry import QUERIES


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def get_shuffle_keys(plan: str) -> set[str]:
    return set(re.findall(r"Exchange \w+\((\w+)#", plan))


def test_text_is_tokenized_once_without_shuffle(odd, plan_of):
    plan = plan_of(count_all_terms(odd.corpus(), odd.read("stop_words")))
    assert "Exchange" not in plan
    assert plan.count("regexp_extract_all") == 1
    assert "PushedFilters: [IsNotNull(content)]" in plan
    assert "ReadSchema: struct<doc_id:bigint,content:string>" in plan


def test_small_catalog_is_scored_without_shuffle(odd, plan_of):
    _, model = odd.fit()
    plan = plan_of(
        scoring.label_with_model(odd.corpus("title"), model).filter("score > 0.5")
    )
    assert "Exchange" not in plan
    assert plan.count("regexp_extract_all") == 1


def test_large_catalog_shuffles_only_by_doc_id_without_content(odd, configure, plan_of):
    configure(settings.MAX_ROW_SCORED_TERMS.key, 0)
    plan = plan_of(scoring.assign_best_topic(*odd.fit("title")))
    assert get_shuffle_keys(plan) == {"doc_id"}
    assert "content" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "article_topic_matrix",
        "assign_dense_vectors",
        "corpus_vocabulary",
        "topic_bursts",
    ],
)
def test_no_cartesian_product_nested_loop_or_python_udf(
    spark, odd_folder, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, str(odd_folder)))
    assert not re.search("CartesianProduct|NestedLoop|EvalPython", plan)


def test_product_pairs_use_partial_aggregation_in_jvm(spark, odd_folder, plan_of):
    plan = plan_of(QUERIES["products_bought_together"](spark, str(odd_folder)))
    assert re.search(r"keys=\[item#\w+, other#\w+\], functions=\[partial_sum", plan)
    assert not re.search("Python|Arrow", plan)


@pytest.mark.parametrize("name", ["corpus_vocabulary", "product_reorder_rates"])
def test_global_row_numbering_avoids_single_partition(spark, odd_folder, plan_of, name):
    assert "SinglePartition" not in plan_of(QUERIES[name](spark, str(odd_folder)))


def test_top_n_limit_is_applied_before_shuffle(spark, odd_folder, plan_of):
    plan = plan_of(QUERIES["top_articles_per_topic"](spark, str(odd_folder)))
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan)


def test_label_and_year_filters_are_pushed_down(odd, plan_of):
    plan = plan_of(labelled_news.filter_by_label(odd.read("labelled_news"), "a", 2017))
    pushed_filters = re.search(r"PushedFilters: \[(.*)\], ReadSchema", plan)[1]
    assert "In(topic, [a,a,])" in pushed_filters
    assert "EqualTo(news_year,2017)" in pushed_filters


def test_status_filter_does_not_reparse_lines(odd, plan_of):
    plan = plan_of(parse_deliveries(odd.read("corpus_csv")).filter("status = 'ok'"))
    assert plan.count("RLIKE(raw_line") == 1
