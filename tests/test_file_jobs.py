"""File-to-file job tests. All inputs are synthetic, and some are deliberately malformed."""

import json
import logging

import pytest

from newsloom import cli
from newsloom.jobs import baskets, ingest, labelling, trends
from newsloom.operators.catalog import parse_catalog, explode_topic_terms
from newsloom.sources import readers
from newsloom.sources.store import TableStore
from tests.odd_tables import CORPUS_CSV_LINES, LEGACY_LINES
from tests.support import read_csv_records, rows, stop_at_commit, write_file

CSV_HEADER = CORPUS_CSV_LINES[0]


@pytest.fixture
def corpus(tmp_path):
    text = (
        "title,content\n"
        '"Court, ‚Äúday‚Äù","The ""law"",\nthe court"\n'
        "Same,war and army\n"
        "Same,nothing known\n"
        "No body,\n"
    )
    return write_file(tmp_path / "corpus.csv", text)


@pytest.fixture
def catalog(tmp_path):
    text = (
        "[topic],[terms],[termWeights]\r\n"
        '1,"[""court"",""law""]","[0.5,0.25]"\r\n'
        '2,"[""war"",""army""]","[0.4,0.1]"\r\n'
        '3,"[""court"",""law""]","[0.5,0.25]"\r\n'
        '4,"[""cut",'
    )
    return write_file(tmp_path / "catalog.csv", text)


@pytest.fixture
def labelled(tmp_path):
    text = (
        "News,Topic,Year\r\n"
        '"One, long headline that no preview may shorten","court,law,",2016\r\n'
        'Two,"court,law,",2016\r\n'
        'Three,"court,law",2017\r\n'
        'Four,"court,law,",n/a\r\n'
        'Five,"army,war",2016\r\n'
        "Six,none,2017\r\n"
        "Seven,other,17"
    )
    return write_file(tmp_path / "labelled.csv", text)


@pytest.fixture
def groceries(tmp_path):
    header = "order_id,product_id,add_to_cart_order,reordered"
    lines = f"{header}\n1,2,1,0\n1,1,2,1\n1,2,3,1\n,1,1,0\nx,1,1,0\n2,9,1,0"
    names = 'product_id,product_name\n1,"Tea, Green"\n2,"Pie 6"""'
    return write_file(tmp_path / "lines.csv", lines), write_file(
        tmp_path / "products.csv", names
    )


def read_text_lines(folder):
    return [
        line
        for part in folder.glob("*.txt")
        for line in part.read_text("utf-8").splitlines()
    ]


def test_cli_assigns_topics(spark, corpus, catalog, tmp_path, caplog):
    output = tmp_path / "out"
    with caplog.at_level(logging.INFO, "newsloom"):
        cli.main(["assign-topics", corpus, catalog, str(output)])
    assert sorted(read_csv_records(output)) == [
        ["Court, ‚day‚", "court,law"],
        ["Same", "none"],
        ["Same", "war,army"],
    ]
    assert "Court, ‚day‚ | court,law" in caplog.text
    assert "not_json" in caplog.text
    with pytest.raises(FileExistsError):
        labelling.assign_topics(spark, corpus, catalog, str(output))


def test_legacy_assignment_by_title(spark, corpus, catalog, tmp_path):
    options = {"profile": "compat", "corpus_size": 100, "by_title": True}
    labelling.assign_topics(spark, corpus, catalog, str(tmp_path / "out"), **options)
    assert [label for _, label in read_csv_records(tmp_path / "out")] == [
        "court,law,"
    ] * 3


@pytest.mark.parametrize(
    "arguments",
    [[], ["assign-topics", "corpus", "catalog"], ["query", "unknown", "folder"]],
)
def test_cli_rejects_missing_or_invalid_arguments(arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments)
    assert exc_info.value.code == 2


def test_cli_runs_legacy_pipeline_end_to_end(spark, catalog, tmp_path):
    text = "title,content,published_at\nA,war,2016-06-01\nA,war war,2017-06-01\nB,,2016-06-01\n"
    output = tmp_path / "out"
    cli.main(
        [
            "legacy-trend-chart",
            write_file(tmp_path / "a.csv", text),
            catalog,
            str(output),
        ]
    )
    # With legacy scoring, an article that repeats a topic's term gets a topic with no matching terms.
    labelled = sorted(
        record for record in read_csv_records(output / "labelled_news") if "A" in record
    )
    assert labelled == [["A", "court,law,", "2016"], ["A", "court,law,", "2017"]]
    assert ["1", "court,law", "2", "2017", "1", "7.0"] in read_csv_records(
        output / "trends"
    )
    assert TableStore(spark, str(output / "model")).note("model")["n_docs"] == 30


def test_artefacts_and_word_pattern_are_configurable(spark, catalog, tmp_path):
    corpus = write_file(
        tmp_path / "a.csv", "title,content\nA,co~urt\nB,war-torn\nC,other\n"
    )
    options = ["--artefacts", "~", "^", "--word-pattern", "[a-z-]+"]
    cli.main(["assign-topics", corpus, catalog, str(tmp_path / "out"), *options])
    assert dict(read_csv_records(tmp_path / "out")) == {
        "A": "court,law",
        "B": "none",
        "C": "none",
    }


def test_cli_parses_typed_options():
    args = cli.build_parser().parse_args(
        ["topic-trends", "a", "b", "--years", "2015", "2016"]
    )
    assert (args.job, args.years) == (trends.topic_trends, [2015, 2016])
    args = cli.build_parser().parse_args(
        ["assign-topics", "a", "b", "c", "--corpus-size", "5"]
    )
    assert (args.corpus_size, args.by_title, args.stop_words) == (5, False, None)


def test_cli_saves_query_result(spark, odd_folder, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "newsloom"):
        cli.main(
            [
                "query",
                "label_conflicts",
                str(odd_folder),
                "--save",
                str(tmp_path / "out"),
            ]
        )
    assert ("War", 3, 2, "war,army,War,the", 2) in rows(
        spark.read.parquet(str(tmp_path / "out"))
    )


def test_trends_count_identical_topics_twice(spark, labelled, catalog, caplog):
    with caplog.at_level(logging.INFO, "newsloom"):
        trends_df = trends.topic_trends(spark, labelled, catalog)
    assert rows(trends_df, "topic_id", "news_year", "total", "n", "y") == [
        (1, 2016, 4, 2, 8),
        (1, 2017, 4, 1, 7),
        (2, 2016, 0, 0, 7),
        (2, 2017, 0, 0, 7),
        (3, 2016, 4, 2, 10),
        (3, 2017, 4, 1, 9),
    ]
    assert "One, long headline that no preview may shorten" in caplog.text
    assert "Three" not in caplog.text
    assert "1 | court,law | 4\n2 | war,army | 0\n3 | court,law | 4" in caplog.text


def test_topic_headlines_filters_by_label_and_year(spark, labelled, catalog):
    def get_headlines(**filters):
        return rows(
            trends.topic_headlines(spark, labelled, catalog, **filters),
            "topic_id",
            "news",
        )

    assert get_headlines(label="court,law,", year=2017) == [(1, "Three")]
    assert len(get_headlines(label="court,law")) == 4
    assert get_headlines(label="none") == [(None, "Six")]


def test_trend_job_reads_corpus_job_output(spark, odd, tmp_path):
    corpus, catalog, stop_words = odd.paths("articles", "topic_catalog", "stop_words")
    output = tmp_path / "out"
    direct_df = trends.corpus_topic_trends(
        spark, corpus, catalog, str(output), stop_words=stop_words
    )
    chained_df = trends.topic_trends(spark, str(output / "labelled_news"), catalog)
    predicate = "n > 0 AND topic_id <> 7 AND news_year IN (2016, 2017)"
    expected = rows(direct_df.filter(predicate), "topic_id", "news_year", "n")
    assert (
        rows(chained_df.filter(predicate), "topic_id", "news_year", "n")
        == expected
        != []
    )
    assert len(read_csv_records(output / "trends")) == direct_df.count() + 1


def test_catalog_load_writes_rejected_topics(spark, catalog, tmp_path):
    terms_df = ingest.load_topic_catalog(spark, catalog, rejected=str(tmp_path / "out"))
    assert rows(terms_df.filter("pos = 1"), "topic_id", "weight") == [
        (1, 0.25),
        (2, 0.1),
        (3, 0.25),
    ]
    assert read_csv_records(tmp_path / "out")[1:] == [["4", '["cut', "", "not_json"]]


def test_catalog_migration_records_old_and_new_topics(
    spark, odd, corpus, catalog, tmp_path
):
    output = str(tmp_path / "out")
    labelling.catalog_migration(
        spark, corpus, catalog, odd.path("fine_catalog"), output
    )
    assert rows(spark.read.parquet(output)) == [(1, 1, 1), (2, 2, 2), (3, None, None)]


def test_refined_catalog_round_trips(spark, odd, tmp_path):
    inputs = odd.paths("articles", "topic_catalog")
    output = str(tmp_path / "out")
    refined_df = labelling.refine_catalog(spark, *inputs, output, passes=1)
    terms_df = explode_topic_terms(parse_catalog(readers.read_catalog(spark, output)))
    assert rows(terms_df, "topic_id", "pos", "term") == rows(
        refined_df, "topic_id", "pos", "term"
    )


def test_csv_ingestion_is_idempotent_with_stable_ids(spark, tmp_path):
    input_dir = tmp_path / "in box"
    output = str(tmp_path / "out")
    write_file(
        input_dir / "b.csv",
        f'{CSV_HEADER}\nFirst,Post,2016-01-01,law\nlost,quote,,"law\n',
    )
    with stop_at_commit(1):
        ingest.ingest_corpus_csv(spark, str(input_dir), output)
    ingest.ingest_corpus_csv(spark, str(input_dir), output)
    write_file(input_dir / "a.csv", f"{CSV_HEADER}\r\nSecond,Post,,war\r\n")
    ingest.ingest_corpus_csv(spark, str(input_dir), output)
    records_df = ingest.ingest_corpus_csv(spark, str(input_dir), output)

    assert rows(records_df, "line_id", "status") == [
        (2, "ok"),
        (3, "malformed"),
        (5, "ok"),
    ]
    articles_df = readers.read_corpus(spark, f"{output}/articles")
    assert rows(articles_df, "doc_id", "title") == [(2, "First"), (5, "Second")]
    (quarantined_row,) = TableStore(spark, output).read("quarantine").collect()
    assert quarantined_row.file_name.endswith("b.csv")
    assert quarantined_row.raw_line == 'lost,quote,,"law'


def test_long_csv_line_is_not_truncated(spark, tmp_path):
    body = 'word "quoted", ' * 100_000
    write_file(
        tmp_path / "in" / "a.csv", 'Long,Post,,"{}"'.format(body.replace('"', '""'))
    )
    records_df = ingest.ingest_corpus_csv(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert records_df.first().content == body


def test_saved_model_labels_each_delivery_once(spark, corpus, catalog, tmp_path):
    model_path, input_dir, output = (
        str(tmp_path / name) for name in ("model", "in", "out")
    )
    labelling.fit_idf_model(spark, corpus, catalog, model_path)
    write_file(tmp_path / "in" / "1.csv", f"{CSV_HEADER}\nFirst,Post,,law\nbroken\n")
    labelling.label_csv_deliveries(spark, model_path, input_dir, output)
    write_file(tmp_path / "in" / "2.csv", f"{CSV_HEADER}\nSecond,Post,,army war\n")
    result_df = labelling.label_csv_deliveries(spark, model_path, input_dir, output)
    assert rows(result_df, "title", "topic_id", "score") == [
        ("First", 1, 0.707107),
        ("Second", 2, 1),
    ]
    assert rows(TableStore(spark, output).read("quarantine"), "raw_line") == [
        ("broken",)
    ]


def test_invalid_labelled_rows_are_quarantined_with_reason(
    spark, labelled, catalog, tmp_path
):
    news_df = ingest.ingest_labelled_news(
        spark, labelled, catalog, str(tmp_path / "out")
    )
    assert ("Five", 2016, "repaired", 2) in rows(
        news_df, "news", "news_year", "status", "topic_id"
    )
    assert rows(TableStore(spark, str(tmp_path / "out")).read("quarantine")) == [
        ("Four", "court,law,", "n/a", "unusable_year"),
        ("Seven", "other", "17", "unknown_label,unusable_year"),
    ]


def test_order_line_ingestion_is_idempotent(spark, groceries, tmp_path):
    store = TableStore(spark, str(tmp_path / "out"))
    for _ in range(2):
        ingest.ingest_order_lines(spark, *groceries, store.path)
    assert rows(store.read("order_entries")) == [(1, 1, 2, 1, 1), (1, 2, 1, 1, 2)]
    reasons = [reason for (reason,) in rows(store.read("quarantine"), "reason")]
    assert reasons == ["missing_order_id", "unknown_product", "unparsable_order_id"]


def test_rejected_order_line_keeps_raw_text_and_file_name(spark, groceries, tmp_path):
    text = "order_id,product_id,add_to_cart_order,reordered\nx7,1,1,0\n7,1.5,1,0\n7,1,?,0\n"
    store = TableStore(spark, str(tmp_path / "out"))
    ingest.ingest_order_lines(
        spark, write_file(tmp_path / "a.csv", text), groceries[1], store.path
    )
    quarantine_df = store.read("quarantine").filter("file_name LIKE '%/a.csv'")
    assert rows(quarantine_df, "raw_line", "reason") == [
        ("7,1.5,1,0", "unparsable_product_id"),
        ("x7,1,1,0", "unparsable_order_id"),
    ]
    assert rows(store.read("order_entries")) == [(7, 1, None, 0, 1)]


def test_basket_json_preserves_product_names(spark, groceries, tmp_path):
    baskets.build_baskets(spark, *groceries, str(tmp_path / "out"))
    (line,) = read_text_lines(tmp_path / "out")
    assert json.loads(line) == ['Pie 6"', 'Pie 6"', "Tea, Green"]


def test_legacy_basket_export_is_converted_to_json(spark, odd, tmp_path):
    export = write_file(tmp_path / "export.txt", "\n".join(LEGACY_LINES))
    output = tmp_path / "out"
    items_df = baskets.import_legacy_baskets(
        spark, export, odd.path("products"), str(output)
    )
    assert rows(
        items_df.filter("line_id = 1"), "pos", "product_name", "product_id"
    ) == [
        (0, "Tea, Green, 12 oz", 7),
        (1, "Tea, Green", 2),
        (2, "Bag", 1),
        (3, "Tea", 3),
    ]
    assert '["Bag","Tea","Tea, Green","Tea, Green, 12 oz"]' in read_text_lines(
        output / "baskets"
    )
    quarantined_lines = {
        record[-1] for record in read_csv_records(output / "quarantine")
    }
    assert quarantined_lines == {"raw_line", "[WrappedArray(Tea, Gre", "[null]"}


def test_serialized_vectors_are_normalized_or_quarantined(spark, tmp_path):
    input_path = write_file(
        tmp_path / "v.csv", 'vec_id,packed\n1,"3,4"\n2,"0,0"\n3,"1,x"\n4,\n'
    )
    result_df = ingest.normalize_vectors(spark, input_path, str(tmp_path / "out"))
    assert {row.vec_id: list(row.unit) for row in result_df.collect()} == {
        1: [0.6, 0.8],
        2: [0, 0],
    }
    quarantine_df = TableStore(spark, str(tmp_path / "out")).read("quarantine")
    assert rows(quarantine_df, "vec_id", "reason") == [
        (3, "not_a_number"),
        (4, "missing"),
    ]
