"""Test file formats, the table store and scratch space. All file contents are synthetic."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from newsloom import settings
from newsloom.operators.catalog import parse_catalog
from newsloom.operators.scoring import label_articles
from newsloom.sources import filesystem, readers, schemas, writers
from newsloom.sources.scratch import materialize, create_scratch_dir, scratch_scope
from newsloom.sources.store import TableStore
from tests.odd_tables import LABELLED_NEWS, at
from tests.support import Stopped, read_csv_records, create_df, rows, write_file

KEY_VALUE_SCHEMA = "key bigint, value string"


def test_corpus_csv_round_trip(spark, tmp_path):
    articles = [
        (7, ' padded, "quoted" ', 'two\nlines \\" é', None, at("2016-01-01T12:00")),
        (8, "", "", "Post", None),
        (9, None, None, "Post", None),
    ]
    articles_df = create_df(spark, schemas.ARTICLES, articles)
    writers.write_csv(articles_df, str(tmp_path / "corpus"))
    assert rows(readers.read_corpus(spark, str(tmp_path / "corpus"))) == rows(
        articles_df
    )


def test_missing_doc_ids_are_generated_in_file_order(spark, tmp_path):
    header = ",id,content,author,Title\r\n"
    write_file(tmp_path / "b.csv", f"{header}0,5,third,x,C\r\n")
    write_file(tmp_path / "a.csv", f'{header}0,9,"first,\r\nbody",x,A\r\n1,3,,x,B')
    assert rows(
        readers.read_corpus(spark, str(tmp_path)), "doc_id", "title", "content"
    ) == [
        (1, "A", "first,\nbody"),
        (2, "B", None),
        (3, "C", "third"),
    ]


@pytest.mark.parametrize("escape, line_end", [('"', "\n"), ('"', "\r\n"), ("\\", "\n")])
def test_split_csv_read_matches_single_task_read(
    spark, configure, tmp_path, escape, line_end
):
    rng = random.Random(6)
    escaped_quote = f'{escape}"'

    def generate_field():
        parts = rng.choices(
            ["é ", ",", escaped_quote, line_end, f"{escaped_quote},"],
            k=rng.choice([0, 3, 30]),
        )
        return rng.choice(["", "plain", '5" disk', f'"{"".join(parts)}"'])

    records = [
        f"{generate_field()},{generate_field()},{generate_field()}" for _ in range(400)
    ]
    records[7:9] = ["", f'x,"{f"many splits{line_end}" * 300}",y']
    corpus_path = write_file(
        tmp_path / "a.csv", line_end.join([",content,Title", *records])
    )
    news_path = write_file(
        tmp_path / "b.csv", line_end.join(["News,Topic,Year", *records])
    )
    configure("spark.newsloom.csv.escape", escape)
    expected = rows(readers.read_corpus(spark, corpus_path)), rows(
        readers.read_labelled_news(spark, news_path)
    )
    assert len(expected[0]) == 399

    configure("spark.sql.files.maxPartitionBytes", 1000)
    news_df = readers.read_labelled_news(spark, news_path)
    assert (rows(readers.read_corpus(spark, corpus_path)), rows(news_df)) == expected
    assert news_df.select(spark_partition_id()).distinct().count() > 4


@pytest.mark.parametrize("ids", [("A-1", "A-2"), ("1", "1"), ("1", "")])
def test_read_corpus_rejects_invalid_doc_ids(spark, tmp_path, ids):
    csv_text = "doc_id,title,content\n{},A,war\n{},B,peace\n".format(*ids)
    with pytest.raises(ValueError, match="its own doc_id"):
        readers.read_corpus(spark, write_file(tmp_path / "a.csv", csv_text))


def test_join_based_scoring_rejects_duplicate_doc_ids(odd, configure):
    configure(settings.MAX_ROW_SCORED_TERMS.key, 0)
    articles_df = odd.articles().withColumn("doc_id", lit(1))
    with pytest.raises(ValueError, match="its own doc_id"):
        label_articles(articles_df, odd.topics(), odd.read("stop_words"))


def test_read_corpus_requires_title_and_content(spark, tmp_path):
    with pytest.raises(ValueError, match="no column content"):
        readers.read_corpus(
            spark, write_file(tmp_path / "a.csv", "title,body\nA,text\n")
        )


def test_parquet_read_validates_columns_and_generates_ids(spark, tmp_path):
    path = str(tmp_path / "plain")
    create_df(spark, "content string, title string", [("body", "A")]).write.parquet(
        path
    )
    assert rows(readers.read_corpus(spark, path)) == [(1, "A", "body", None, None)]
    with pytest.raises(ValueError, match="no column product_id or product_name"):
        readers.read_products(spark, path)


def test_csv_dialect_is_configurable(spark, configure, tmp_path):
    configure("spark.newsloom.csv.sep", ";")
    configure("spark.newsloom.csv.escape", "\\")
    path = write_file(
        tmp_path / "products.csv", 'product_id;product_name\n1;"6\\"; a,b"\n'
    )
    assert rows(readers.read_products(spark, path)) == [(1, '6"; a,b')]


def test_write_assignments_appends_only_when_requested(spark, tmp_path):
    assignments_df = create_df(spark, "title string, label string", [("A", "a,b")])
    output_dir = tmp_path / "out"
    writers.write_assignments(assignments_df, str(output_dir))
    with pytest.raises(Exception, match="already exists"):
        writers.write_assignments(assignments_df, str(output_dir))
    writers.write_assignments(assignments_df, str(output_dir), append=True)
    assert read_csv_records(output_dir) == [["A", "a,b"]] * 2


def test_read_catalog_handles_doubled_quotes_and_crlf(spark, tmp_path):
    header = "[topic],[terms],[termWeights]"
    csv_text = f'{header}\r\n1,"[""aa"",""b\\""b""]","[0.5,0.25]"\r\n2,"[""c""]",[1]'
    topics_df = parse_catalog(
        readers.read_catalog(spark, write_file(tmp_path / "t.csv", csv_text))
    )
    assert rows(topics_df, "topic_id", "terms", "weights") == [
        (1, ["aa", 'b"b'], [0.5, 0.25]),
        (2, ["c"], [1.0]),
    ]


def test_read_labelled_news_rejects_mismatched_header(spark, tmp_path):
    path = write_file(tmp_path / "news.csv", "Topic,News,Year\na,b,2016\n")
    with pytest.raises(Exception, match="header does not conform"):
        readers.read_labelled_news(spark, path).collect()


def test_labelled_news_csv_round_trip(spark, tmp_path):
    news_df = create_df(spark, schemas.LABELLED_NEWS, LABELLED_NEWS)
    writers.write_labelled_news(news_df, str(tmp_path / "news"))
    assert rows(readers.read_labelled_news(spark, str(tmp_path / "news"))) == rows(
        news_df
    )


def test_line_ids_are_independent_of_file_splits(spark, configure, tmp_path):
    lines = [f"line {i}" if i % 50 else "" for i in range(1, 401)]
    write_file(tmp_path / "1.txt", "\n".join(lines[:301]))
    write_file(tmp_path / "2.txt", "\r\n".join(lines[301:]) + "\r\n")
    configure("spark.sql.files.maxPartitionBytes", 500)
    lines_df = readers.read_lines(spark, str(tmp_path))
    assert rows(lines_df, "line_id", "raw_line") == list(enumerate(lines, start=1))


def test_read_stop_words_from_text_file(spark, tmp_path):
    path = write_file(tmp_path / "stop.txt", "The\n of \n")
    assert rows(readers.read_stop_words(spark, path)) == [("of",), ("the",)]


def count_data_directories(store, table_name):
    return len({Path(file).parent for file in store.read(table_name).inputFiles()})


def test_store_appends_upserts_and_compacts(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    for records in ([(1, "a"), (2, "a")], [(2, "b"), (3, "b")], [], [(3, "c")]):
        with store.commit() as commit:
            commit.upsert("latest", create_df(spark, KEY_VALUE_SCHEMA, records), "key")
            commit.append("history", create_df(spark, KEY_VALUE_SCHEMA, records))
    assert store.read("history").count() == 5
    assert rows(store.read("latest")) == [(1, "a"), (2, "b"), (3, "c")]

    store.compact("latest")
    assert rows(store.read("latest")) == [(1, "a"), (2, "b"), (3, "c")]
    assert count_data_directories(store, "latest") == 1


def test_merge_recent_preserves_rows_and_reduces_directory_count(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    changes = [(i % 3, str(i)) for i in range(8)]
    for change in changes:
        with store.commit() as commit:
            commit.upsert("latest", create_df(spark, KEY_VALUE_SCHEMA, [change]), "key")
            commit.append("history", create_df(spark, KEY_VALUE_SCHEMA, [change]))
        store.merge_recent(fan_in=2)
    assert rows(store.read("latest")) == sorted(dict(changes).items())
    assert rows(store.read("history")) == sorted(changes)
    # A keyed table keeps its base directory; the other seven upserts merge in groups of 4, 2 and 1.
    assert (
        count_data_directories(store, "latest"),
        count_data_directories(store, "history"),
    ) == (4, 1)


def test_key_lookup_reads_only_matching_key_ranges(spark, configure, tmp_path):
    configure(settings.MAX_KEYS_PER_RANGE.key, 10)
    store = TableStore(spark, str(tmp_path / "store"))
    for records in ([(key, "old") for key in range(100)], [(3, "new"), (55, "new")]):
        with store.commit() as commit:
            commit.upsert("latest", create_df(spark, KEY_VALUE_SCHEMA, records), "key")
    pruned_df = store.read(
        "latest", around=create_df(spark, "key bigint", [(3,), (99,), (500,)])
    )
    assert rows(pruned_df) == [
        (k, "new" if k == 3 else "old") for k in (*range(10), *range(90, 100))
    ]
    assert (len(pruned_df.inputFiles()), len(store.read("latest").inputFiles())) == (
        3,
        12,
    )


def test_latest_commit_is_found_without_directory_listing(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path / "store"))
    exists_calls = []
    original_exists = filesystem.exists
    for i in range(100):
        with store.commit() as commit:
            commit.note("last", i)
    monkeypatch.delattr(filesystem, "_glob")
    monkeypatch.setattr(
        filesystem,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    assert TableStore(spark, store.path).note("last") == 99
    assert len(exists_calls) < 25


def test_failed_commit_leaves_no_visible_writes(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    with store.commit() as commit:
        commit.replace("kept", create_df(spark, KEY_VALUE_SCHEMA, [(1, "old")]))
    with pytest.raises(Stopped), store.commit() as commit:
        commit.replace("kept", create_df(spark, KEY_VALUE_SCHEMA, [(1, "new")]))
        commit.append("added", create_df(spark, KEY_VALUE_SCHEMA, [(1, "new")]))
        commit.note("batch", 1)
        raise Stopped
    assert rows(store.read("kept")) == [(1, "old")]
    assert (store.tables(), store.note("batch")) == (["kept"], None)
    with pytest.raises(FileNotFoundError):
        store.read("added")


def test_second_concurrent_writer_to_commit_fails(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    with pytest.raises(FileExistsError), store.commit() as slow_commit:
        slow_commit.note("writer", "slow")
        with store.commit() as quick_commit:
            quick_commit.note("writer", "quick")
    assert store.note("writer") == "quick"


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_data(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(spark.range(3))
    initial_paths = set(checkpoint_dir.iterdir())
    with scratch_scope(spark):
        materialize(spark.range(3))
        assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
    assert set(checkpoint_dir.iterdir()) == initial_paths
    assert outer_df.count() == 3


def test_create_scratch_dir_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=stub_context))
