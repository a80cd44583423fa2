"""Test that trained models recover the three ground-truth topics of a synthetic corpus."""

import json
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from newsloom.jobs import classifiers, discovery, labelling
from newsloom.operators import classifiers as training
from newsloom.operators import discovery as lda
from newsloom.operators.clustering import cluster_docs
from newsloom.operators.evolution import link_topics_across_years, fit_yearly_topics
from newsloom.plans import archive_sql, learning, quality_sql
from newsloom.plans.archive import Archive
from newsloom.sources.readers import read_catalog
from newsloom.sources.scratch import materialize
from tests.odd_tables import at, write_edge_case_tables, write_table
from tests.support import (
    read_csv_records,
    create_df,
    rows,
    run_duckdb_sql,
    stop_at_commit,
)

TOPIC_WORD_PREFIXES = {10: "a", 20: "b", 30: "c"}


def generate_topic_text(rng, topic_id, n_words):
    topic_words = rng.choices(
        [f"{TOPIC_WORD_PREFIXES[topic_id]}{n}" for n in range(12)], k=n_words
    )
    return " ".join([*topic_words, "the", f"noise{rng.randrange(30)}"])


@pytest.fixture(scope="module")
def planted_folder(tmp_path_factory):
    rng, articles, news = random.Random(5), [], []
    for doc_id in range(360):
        topic_id, year = rng.choice(list(TOPIC_WORD_PREFIXES)), 2016 + doc_id % 2
        title = f"{generate_topic_text(rng, topic_id, 3)} {doc_id}"
        articles.append(
            (
                doc_id,
                title,
                generate_topic_text(rng, topic_id, 20),
                None,
                at(f"{year}-06-01"),
            )
        )
        if doc_id < 300:
            label = "".join(f"{TOPIC_WORD_PREFIXES[topic_id]}{n}," for n in range(2))
            news.append((title, label, str(year)))
    edge_case_bodies = (None, "", "the of", articles[0][2])
    articles += [
        (1000 + n, None, body, None, None) for n, body in enumerate(edge_case_bodies)
    ]
    news += [
        (None, "a0,a1", "2017"),
        ("", "none", "2017"),
        ("unheard of", None, "2017"),
    ]
    catalog = [
        (key, json.dumps([f"{prefix}0", f"{prefix}1"]), "[]")
        for key, prefix in TOPIC_WORD_PREFIXES.items()
    ]
    folder = tmp_path_factory.mktemp("planted")
    return write_edge_case_tables(
        folder, articles=articles, labelled_news=news, topic_catalog=catalog
    )


@pytest.fixture(scope="module")
def planted(spark, planted_folder):
    return Archive(spark, str(planted_folder))


def test_discovery_recovers_true_topics_as_usable_catalog(spark, planted, tmp_path):
    corpus = planted.path("articles")
    catalog = str(tmp_path / "catalog")
    terms_df = discovery.discover_topics(
        spark, corpus, catalog, topics=3, terms_per_topic=4
    )
    terms_by_topic = defaultdict(list)
    for topic_id, pos, term, weight in sorted(terms_df.collect()):
        assert pos == len(terms_by_topic[topic_id])
        terms_by_topic[topic_id].append((term, weight))
    assert list(terms_by_topic) == [1, 2, 3]
    prefixes = [
        "".join(term[0] for term, _ in entries) for entries in terms_by_topic.values()
    ]
    assert sorted(prefixes) == ["aaaa", "bbbb", "cccc"]
    for entries in terms_by_topic.values():
        weights = [weight for _, weight in entries]
        assert weights == sorted(weights, reverse=True)
        assert 0 < weights[-1] and sum(weights) <= 1

    assignments_df = labelling.assign_topics(
        spark, corpus, catalog, str(tmp_path / "out")
    )
    labels = {
        ",".join(term for term, _ in entries) for entries in terms_by_topic.values()
    }
    assert {label for (label,) in rows(assignments_df, "label")} == {*labels, "none"}


def test_completed_catalog_is_reused_after_restart(
    spark, planted, tmp_path, monkeypatch
):
    args = (spark, planted.path("articles"), str(tmp_path / "out"))
    with stop_at_commit(2):
        discovery.discover_and_assign(*args, topics=3)
    monkeypatch.delattr(lda, "learn_topics")
    assignments = {
        doc_id: rest for doc_id, *rest in rows(discovery.discover_and_assign(*args))
    }
    assert len(assignments) == 363
    assert read_catalog(spark, str(tmp_path / "out" / "catalog")).count() == 3
    assert assignments[1003] == assignments[0]
    assert assignments[1001] == assignments[1002] == [None, "none", 0]


def test_extend_catalog_adds_missing_topic(spark, planted, tmp_path):
    existing = [
        (k, json.dumps([f"{TOPIC_WORD_PREFIXES[k]}{n}" for n in range(12)]), "[]")
        for k in (10, 20)
    ]
    catalog = write_table(
        tmp_path / "old.parquet", "topic_catalog", [*existing, (25, "broken", "[]")]
    )
    output = tmp_path / "out"
    added_df = discovery.extend_catalog(
        spark, planted.path("articles"), catalog, str(output), topics=1
    )
    n_unmatched = planted.articles().filter("content LIKE 'c%'").count()
    assert [(*row[:2], row[2][0], *row[3:]) for row in rows(added_df)] == [
        (26, pos, "c", n_unmatched, 0) for pos in range(5)
    ]
    extended = rows(read_catalog(spark, str(output / "catalog")))
    assert extended[:2] == existing and [topic_id for topic_id, *_ in extended] == [
        10,
        20,
        25,
        26,
    ]


def test_saved_model_infers_topic_mixtures_for_new_articles(spark, planted, tmp_path):
    model_path = str(tmp_path / "model")
    fitted_df = discovery.article_topic_mixtures(
        spark, planted.path("articles"), model_path, topics=3
    )
    assert (
        rows(fitted_df.groupBy("doc_id").sum("proportion").drop("doc_id"))
        == [(1.0,)] * 361
    )

    bodies = {1: "b1 b2 b3 b4 b5 b6", 2: "unheard", 3: "the"}
    articles = [(doc_id, None, body, None, None) for doc_id, body in bodies.items()]
    corpus = write_table(tmp_path / "new.parquet", "articles", articles)
    inferred_df = discovery.article_topic_mixtures(spark, corpus, model_path)
    assert (
        rows(inferred_df.filter("doc_id > 1"), "doc_id", "proportion")
        == [(2, 0.333333)] * 3
    )
    ((label,),) = rows(inferred_df.filter("doc_id = 1 AND proportion > 0.8"), "label")
    assert label.startswith("b")


def test_too_few_topics_increase_held_out_perplexity(spark, planted, tmp_path):
    corpus = planted.path("articles")
    output = tmp_path / "out"
    metrics_df = discovery.choose_topic_count(spark, corpus, str(output), counts=(2, 4))
    two_topics, four_topics = sorted(metrics_df.collect())
    assert four_topics.perplexity < two_topics.perplexity
    assert (two_topics.is_best, four_topics.is_best) == (False, True)
    assert len(read_csv_records(output)) == 1 + 4


@pytest.mark.parametrize("collected_tasks", [16, 2])
def test_lda_trains_on_all_articles_and_eligible_terms(
    spark, monkeypatch, collected_tasks
):
    monkeypatch.setattr("newsloom.operators.lda._COLLECTED_TASKS", collected_tasks)
    monkeypatch.setattr("newsloom.operators.lda._TERMS_IN_A_ROW", 5000)
    docs = [
        (["everywhere", *(f"t{doc_id}x{n}" for n in range(60))],)
        for doc_id in range(200)
    ]
    tokenized_df = create_df(spark, "tokens array<string>", docs)
    model = lda.learn_topics(tokenized_df, 2, lda.LdaSettings(passes=1))
    assert model.counts.sum(axis=0) == pytest.approx(np.ones(12_000), abs=1e-4)


def test_stable_topics_are_linked_across_years(spark, planted):
    topics = fit_yearly_topics(materialize(planted.tokens("published_at")), n_topics=3)
    links_df = link_topics_across_years(spark, topics)
    actual = {
        (row.from_label[0], row.to_label[0], row.event) for row in links_df.collect()
    }
    assert actual == {
        (prefix, prefix, "continue") for prefix in TOPIC_WORD_PREFIXES.values()
    }


def test_year_with_few_articles_is_not_skipped(spark):
    docs = [([f"old{n}"], at("2015-06-01")) for n in range(3)] + [
        (["new"], at("2016-06-01"))
    ]
    tokenized_df = create_df(
        spark, "tokens array<string>, published_at timestamp", docs
    )
    events_df = link_topics_across_years(
        spark, fit_yearly_topics(tokenized_df, 20, lda.LdaSettings(passes=1))
    )
    assert rows(events_df, "from_year", "event") == [
        (2015, "appear"),
        *[(2015, "vanish")] * 3,
    ]


def test_detects_topic_evolution_events(spark):
    def make_topics(*topic_terms):
        counts = np.array(
            [[term in terms for term in "abcdef"] for terms in topic_terms], float
        )
        return lda.LearnedTopics(spark, pa.array(list("abcdef")), counts)

    topics_by_year = {
        2015: make_topics("ab", "c", "d", "e"),
        2017: make_topics("a", "b", "cd", "f"),
    }
    assert rows(
        link_topics_across_years(spark, topics_by_year),
        "from_topic_id",
        "to_topic_id",
        "event",
    ) == [
        (None, 4, "appear"),
        (1, 1, "split"),
        (1, 2, "split"),
        (2, 3, "merge"),
        (3, 3, "merge"),
        (4, None, "vanish"),
    ]


def test_cluster_similarity_is_exact_cosine_to_centroid(planted, planted_folder):
    vectors = defaultdict(dict)
    for row in run_duckdb_sql(
        f"WITH {archive_sql.CORPUS_CTES} FROM tfidf", planted_folder
    ).to_pylist():
        vectors[row["doc_id"]][row["term"]] = row["weight"]
    unit_vectors = {
        doc_id: {
            term: weight / math.hypot(*vector.values())
            for term, weight in vector.items()
        }
        for doc_id, vector in vectors.items()
    }
    assignments = cluster_docs(planted.all_term_counts(), k=6).collect()
    assert {row.doc_id for row in assignments if row.cluster_id is None} == {1001, 1002}

    centroids = defaultdict(Counter)
    prefixes_by_cluster = defaultdict(set)
    members = [row for row in assignments if row.cluster_id is not None]
    for doc_id, cluster_id, _ in members:
        centroids[cluster_id].update(unit_vectors[doc_id])
        prefixes_by_cluster[cluster_id].add(min(unit_vectors[doc_id])[0])
    assert centroids.keys() <= set(range(1, 7))
    assert all(len(prefixes) == 1 for prefixes in prefixes_by_cluster.values())
    for doc_id, cluster_id, similarity in members:
        dot = sum(
            value * centroids[cluster_id][term]
            for term, value in unit_vectors[doc_id].items()
        )
        assert similarity == pytest.approx(
            dot / math.hypot(*centroids[cluster_id].values())
        )


@pytest.mark.parametrize("kind", ["linear", "forest"])
def test_headline_classifier_accuracy_on_held_out_year(spark, planted, tmp_path, kind):
    inputs = planted.paths("labelled_news", "topic_catalog")
    output = tmp_path / "out"
    predictions = classifiers.classify_headlines(
        spark, *inputs, str(output), kind=kind
    ).collect()
    assert len(predictions) == 152
    assert all(
        row.topic_id in TOPIC_WORD_PREFIXES and 0 < row.probability <= 1
        for row in predictions
    )
    n_correct = sum(
        row.news.startswith(TOPIC_WORD_PREFIXES[row.topic_id]) for row in predictions
    )
    assert n_correct >= 140
    assert read_csv_records(output / "accuracy")[1] == ["150", str(n_correct / 150)]
    assert len(read_csv_records(output / "class_metrics")) == 1 + len(
        TOPIC_WORD_PREFIXES
    )
    assert (
        sum(int(record[2]) for record in read_csv_records(output / "confusion")[1:])
        == 150
    )


def test_predictions_ignore_row_order_and_held_out_labels(spark, planted, tmp_path):
    news = planted.read("labelled_news").collect()
    relabelled = [
        (text, label if year == "2016" else "a0,a1", year) for text, label, year in news
    ]
    catalog = planted.read("topic_catalog").collect()
    folder = write_edge_case_tables(
        tmp_path, labelled_news=relabelled[::-1], topic_catalog=catalog
    )
    expected = rows(learning.classify_headlines_forest(spark, planted.folder))
    assert rows(learning.classify_headlines_forest(spark, str(folder))) == expected


def test_predictions_are_null_without_training_data(spark, tmp_path):
    folder = write_edge_case_tables(tmp_path, labelled_news=[("War", "news", "2017")])
    assert rows(learning.classify_headlines_linear(spark, str(folder))) == [
        ("War", None, None)
    ]


@pytest.mark.parametrize("recipe", [training.LINEAR, training.FOREST, training.BAYES])
def test_trains_on_single_example_without_tokens(spark, recipe):
    train_df = create_df(
        spark, "tokens array<string>, true_topic_id bigint, n bigint", [([], 2**40, 1)]
    )
    test_df = create_df(spark, "tokens array<string>", [(["new"],)])
    assert rows(training.predict(test_df, training.train(train_df, recipe))) == [
        (2**40, 1.0)
    ]


@pytest.mark.parametrize("recipe", [training.LINEAR, training.FOREST, training.BAYES])
def test_rare_terms_remain_predictive_in_large_vocabulary(spark, recipe):
    common_terms = [f"common{n}" for n in range(34_000)]
    examples = [
        ([*common_terms, str(n)], topic_id, 1) for n in range(4) for topic_id in (1, 2)
    ]
    examples += [([f"rare{n // 3}", f"own{n}"], 1 + n // 3 % 2, 1) for n in range(120)]
    train_df = create_df(
        spark, "tokens array<string>, true_topic_id bigint, n bigint", examples
    )
    test_df = create_df(
        spark, "id int, tokens array<string>", [(1, ["rare0"]), (2, ["rare1"])]
    )
    predictions_df = training.predict(test_df, training.train(train_df, recipe))
    assert rows(predictions_df, "id", "topic_id") == [(1, 1), (2, 2)]


def test_cross_validation_saves_best_model(spark, planted, tmp_path):
    inputs = planted.paths("labelled_news", "topic_catalog")
    output = tmp_path / "out"
    metrics = classifiers.tune_headline_classifier(
        spark, *inputs, str(output), folds=2
    ).collect()
    (best,) = (row for row in metrics if row.is_best)
    assert best.accuracy == max(row.accuracy for row in metrics) > 0.9
    headline_df = create_df(spark, "tokens array<string>", [(["c1", "c2", "c3"],)])
    saved_model = training.Classifier.load(spark, str(output / "model"))
    assert training.predict(headline_df, saved_model).first()[0] == 30


def test_article_classifier_outperforms_two_term_catalog(
    spark, planted, planted_folder, tmp_path
):
    inputs = planted.paths("articles", "labelled_news", "topic_catalog")
    output = tmp_path / "out"
    predictions_df = classifiers.classify_articles(spark, *inputs, str(output))
    predictions = {row.doc_id: row for row in predictions_df.collect()}
    ground_truth = run_duckdb_sql(
        quality_sql.ARTICLE_TRUE_TOPICS, planted_folder
    ).to_pylist()
    assert all(
        predictions[row["doc_id"]].true_topic_id == row["true_topic_id"]
        for row in ground_truth
    )
    split_counts = Counter(row.data_role for row in predictions.values())
    assert split_counts == {"train": 150, "held_out": 150, "unlabelled": 63}
    assert {row.topic_id for row in predictions.values()} == TOPIC_WORD_PREFIXES.keys()
    assert predictions[1003].topic_id == predictions[0].topic_id
    accuracy = {
        record[2]: record[1] for record in read_csv_records(output / "accuracy")
    }
    assert float(accuracy["cosine"]) < float(accuracy["classifier"]) == 1
