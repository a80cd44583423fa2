"""Boundary tests for each rule, with hand-computed expected results. All rows are synthetic."""

import json
import math
from datetime import date, timedelta

import pytest

from newsloom.jobs import ingest
from newsloom.operators import affinity, coverage, threads
from newsloom.plans import assignment, quality, streams, updates
from newsloom.sources.store import TableStore
from tests.odd_tables import at, write_edge_case_tables
from tests.support import create_df, rows, write_file

ASSIGNMENTS_SCHEMA = "doc_id long, topic_id long, score double, published_at timestamp, publication string"
BASKETS_SCHEMA = "order_id bigint, items array<bigint>"
START_TIME = at("2016-01-01")


def assigned(spark, values):
    return create_df(
        spark, ASSIGNMENTS_SCHEMA, [(n, *row) for n, row in enumerate(values)]
    )


def baskets(spark, item_lists):
    return create_df(spark, BASKETS_SCHEMA, enumerate(item_lists))


def message(feed_id, doc_id, content, changed_at=START_TIME, published_at=START_TIME):
    return (
        feed_id,
        doc_id,
        content is None,
        None,
        content,
        None,
        published_at,
        *[changed_at] * 2,
    )


def round6(value):
    return round(value, 6)


@pytest.fixture
def archive(tmp_path):
    """Return a factory that writes articles (IDs from 0, reused as titles) and topics (IDs from 1)."""

    def write_archive(bodies, topics=("a",), times=None, weights="[]", **tables):
        dated_bodies = enumerate(zip(bodies, times or [START_TIME] * len(bodies)))
        articles = [
            (n, str(n), body, f"outlet {n}", time) for n, (body, time) in dated_bodies
        ]
        catalog = [
            (n, json.dumps(terms.split()), weights) for n, terms in enumerate(topics, 1)
        ]
        tables |= {"articles": articles, "topic_catalog": catalog, "fine_catalog": []}
        return str(write_edge_case_tables(tmp_path, **tables))

    return write_archive


def test_burst_requires_28_days_of_history_three_articles_and_triple_the_mean(spark):
    # (topic, day, article count). Day 0 is the oldest day in day 28's lookback window.
    counts = [
        (1, 0, 28),
        (1, 28, 3),
        (2, 0, 29),
        (2, 28, 3),
        (2, 29, 3),
        (3, 27, 3),
        (4, 40, 2),
    ]
    values = [
        (t, 1.0, START_TIME + timedelta(day)) for t, day, n in counts for _ in range(n)
    ]
    actual = rows(coverage.detect_bursts(assigned(spark, values)))
    assert actual == [
        (1, date(2016, 1, 29), 3, 28, 28),
        (2, date(2016, 1, 30), 3, 3, 63),
    ]


def test_empty_month_has_null_share_but_is_included_in_smoothing(spark):
    values = [
        (1, 1.0, at("2016-01-31T23:59:59")),
        (None, 0.0, START_TIME),
        (1, 1.0, at("2016-05-01")),
    ]
    shares_df = coverage.compute_monthly_shares(
        assigned(spark, values), create_df(spark, "topic_id long", [(1,)])
    )
    assert [row[2:] for row in rows(shares_df)] == [
        (1, 2, 0.5, 0.5),
        (0, 0, None, 0.5),
        (0, 0, None, 0.5),
        (0, 0, None, None),
        (1, 1, 1.0, 1.0),
    ]


def test_publication_lift_is_its_share_divided_by_overall_share(spark):
    values = [
        (1, 0.2, None, "A"),
        (1, 0.4, None, "A"),
        (2, 1.0, None, "A"),
        (2, 0.5, None, None),
    ]
    shares_df = coverage.compute_publication_shares(
        assigned(spark, [*values, (None, 0.0, None, "A")])
    )
    assert rows(
        shares_df, "publication", "topic_id", "n", "share", "lift", "mean_score"
    ) == [
        (None, 2, 1, 1.0, 2.0, 0.5),
        ("A", 1, 2, round6(2 / 3), round6(4 / 3), 0.3),
        ("A", 2, 1, round6(1 / 3), round6(2 / 3), 1.0),
    ]


def test_three_shared_keywords_link_articles_up_to_72_hours_apart(spark):
    gap = timedelta(hours=72)
    values = [
        (1, START_TIME, list("abcde")),
        (2, START_TIME + gap, list("abcxy")),
        (4, START_TIME, list("ab")),
    ]
    values += [(3, START_TIME + 2 * gap + timedelta(microseconds=1), list("abcde"))]
    keywords_df = create_df(
        spark, "doc_id long, published_at timestamp, keywords array<string>", values
    )
    threads_df = threads.group_into_threads(keywords_df, threads.LinkRule())
    assert rows(threads_df, "doc_id", "thread_id") == [(1, 1), (2, 1), (3, 3), (4, 4)]


def test_association_rule_requires_five_baskets_and_50_percent_confidence(spark):
    baskets_df = baskets(spark, [[1, 2]] * 5 + [[1]] * 5 + [[2]] * 6 + [[3, 4]] * 4)
    rules_df = affinity.derive_association_rules(
        affinity.mine_frequent_itemsets(baskets_df)
    )
    assert rows(rules_df) == [([1], 2, 5, 0.25, 0.5, round6(0.5 / (11 / 20)))]
    assert rows(affinity.recommend(baskets_df, rules_df)) == [
        (n, 1, 2, 0.5) for n in range(5, 10)
    ]


def test_best_sellers_already_in_basket_do_not_count_towards_top_k(spark):
    hit_rates_df = affinity.evaluate_hit_rates(baskets(spark, [[1, 2, 3]] * 60), k=1)
    assert rows(hit_rates_df, "method", "hit_rate") == [
        ("best_sellers", 1.0),
        ("rules", 1.0),
    ]


def test_coherence_of_terms_that_always_never_or_sometimes_cooccur(spark, archive):
    folder = archive(["a b c d", "a b c", "a b e", "a b"], ["a b", "c e", "c d", "a"])
    assert rows(
        quality.topic_coherence(spark, folder), "topic_id", "n_unseen", "coherence"
    ) == [
        (1, 0, 1.0),
        (2, 1, -1.0),
        (3, 0, 0.5),
        (4, 0, None),
    ]


def test_suggested_term_must_appear_in_two_articles_and_no_topic(spark, archive):
    folder = archive(
        ["a new b once", "a new b", "a", "stray", "stray"], ["a", "b unseen"]
    )
    assert rows(quality.suggest_topic_terms(spark, folder)) == [
        (None, 1, "stray", 2, round6(math.log(2))),
        (1, 1, "new", 2, round6(2 / 3 * math.log(2))),
    ]


def test_terms_outside_catalog_lower_weighted_score(spark, archive):
    folder = archive(["a b x y", "z"], ["a b"], weights="[3, 4]")
    actual = rows(
        assignment.assign_topics_weighted(spark, folder), "doc_id", "topic_id", "score"
    )
    assert actual == [(0, 1, round6((0.6 + 0.8) / 2)), (1, None, 0.0)]


def test_duplicate_topic_does_not_make_assignment_ambiguous(spark, archive):
    folder = archive(["a b", "a", "x"], ["a", "a", "b"])
    assert rows(assignment.ambiguous_articles(spark, folder)) == [(0, 1, 1.0, 3, 1.0)]


def test_assignments_are_evaluated_against_labelled_headlines_at_each_cutoff(
    spark, archive
):
    news = [("0", "a,b,c,d,", "2016"), ("1", "x,", "2016"), ("3", "x,", "2016")]
    folder = archive(
        ["a b c d", "a", "b c d", "y"], ["a b c d", "x"], labelled_news=news
    )
    assert rows(quality.assignment_confusion(spark, folder)) == [
        (1, 1, 1),
        (2, None, 1),
        (2, 1, 1),
    ]
    # Matching one of four equally weighted terms scores exactly 0.5.
    curve_df = quality.score_cutoff_curve(spark, folder).filter(
        "cutoff_pct IN (50, 55)"
    )
    assert rows(curve_df) == [
        (1, 50, 3, 2, 1, 1.0, 0.5),
        (1, 55, 2, 1, 1, round6(2 / 3), 1.0),
    ]


def test_term_drift_reports_zero_share_when_term_no_longer_occurs(spark, archive):
    folder = archive(
        ["a b", "a", "a", "x"],
        ["a b"],
        [START_TIME, START_TIME, at("2017-01-01"), START_TIME],
    )
    drift_df = quality.topic_term_drift(spark, folder).filter("term = 'b'")
    assert rows(drift_df, "news_year", "share") == [(2016, 0.5), (2017, 0.0)]


def test_feed_updates_merge_and_split_threads(spark, archive):
    days = [START_TIME + timedelta(day) for day in (0, 6, 0, 3, 6)]
    feed = [
        message(1, 9, "a b c", published_at=days[3]),
        message(2, 3, None),
        message(3, 8, "new"),
    ]
    folder = archive(["a b c"] * 2 + ["x y z"] * 3, times=days, article_feed=feed)
    assert rows(updates.update_story_threads(spark, folder).drop("started_at")) == [
        (0, 0, 3, 0, 2),
        (1, 0, 3, 1, 2),
        (2, 2, 1, 2, 1),
        (4, 4, 1, 2, 1),
        (8, 8, 1, None, 0),
        (9, 0, 3, None, 2),
    ]


def test_restated_trends_break_down_differences_by_cause(spark, archive):
    # After the feed is applied, every article contains "a", so its weight drops to zero.
    feed = [message(1, 1, "a b"), message(2, 2, None), message(3, 7, "a b")]
    folder = archive(["a", "x", "b"], ["a", "b"], article_feed=feed)
    assert rows(updates.restate_topic_trends(spark, folder)) == [
        (None, 2016, 1, 0, 0, -1, 1, 1),
        (1, 2016, 1, 0, 0, 0, -1, 0),
        (2, 2016, 1, 1, 1, 1, 0, 2),
    ]


def test_burst_alert_requires_a_week_of_feed_history_and_twice_the_mean(spark, archive):
    counts = [
        (None, 0, 1),
        ("a", 6, 14),
        ("a", 7, 4),
        ("b", 1, 15),
        ("b", 8, 4),
        ("b", 20, 2),
    ]
    events = [
        (body, START_TIME + timedelta(day)) for body, day, n in counts for _ in range(n)
    ]
    feed = [message(n, 1, *event) for n, event in enumerate(events)]
    folder = archive(["a", "b"], ["a", "b"], article_feed=feed * 2)
    assert rows(streams.stream_topic_bursts(spark, folder)) == [
        (1, date(2016, 1, 8), 4, 14)
    ]


def test_packed_vectors_are_normalized_or_quarantined(spark, tmp_path):
    csv_text = 'vec_id,packed\n1,"3,-4"\n2,"0,0"\n3,"1,x"\n4,\n'
    store = TableStore(spark, str(tmp_path / "out"))
    normalized_df = ingest.normalize_vectors(
        spark, write_file(tmp_path / "v.csv", csv_text), store.path
    )
    assert [list(row[-1]) for row in sorted(normalized_df.collect())] == [
        [0.6, -0.8],
        [0, 0],
    ]
    assert rows(store.read("quarantine"), "vec_id") == [(3,), (4,)]
