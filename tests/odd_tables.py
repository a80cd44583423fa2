"""A small dataset of edge-case rows. All text is synthetic, and some is deliberately corrupted."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from newsloom.sources.schemas import TABLES

_ARROW_TYPES = {
    "array<float>": pa.list_(pa.float32()),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def write_table(path: Path, table_name: str, rows: list[tuple]) -> str:
    """Write rows to a Parquet file using the schema of the named source table."""
    fields = [column.split() for column in TABLES[table_name].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )
    return str(path)


def write_edge_case_tables(folder: Path, **overrides: list[tuple]) -> Path:
    """Write all edge-case tables, replacing the rows of any table named in `overrides`."""
    for table_name, rows in {**ROWS_BY_TABLE, **overrides}.items():
        write_table(folder / f"{table_name}.parquet", table_name, rows)
    return folder


_QUAKE_TEXT = "news quake rescue rubble tremor"

ARTICLES = [
    (
        1,
        "Court ‚Äúday‚Äù",
        "News: the court, the COURT; law, case.",
        "Post",
        at("2016-01-01"),
    ),
    (
        2,
        "War",
        'news War! war,\r\n"war" and the \\army\\',
        "Post ",
        at("2015-12-31T23:59:59.999"),
    ),
    (3, None, "An award for software news.", None, None),
    (4, "War", "news coÄöurt, war.", "Post", at("2016-12-31T23:30")),
    (5, "", "the and of news", "post", at("2017-01-01T00:30")),
    (6, "War", None, "Post", at("2014-06-01")),
    (7, None, "news laÄÄöîw café e-mail 2016 army_x ヌモラ", None, at("2017-03-01")),
    (8, "", "news court law case judge war army", "Wire", at("2017-03-01")),
    (-9, "WaÄîr", "NEWS  law\tlaw judge", "Wire", at("2017-03-01T23:59:59")),
    (
        10,
        "Reprint",
        "news court law case judge war army",
        "Wire",
        at("2017-03-01T12:00"),
    ),
    (11, "Quake", f"{_QUAKE_TEXT} one", "Wire", at("2016-05-01")),
    (12, "Quake", f"{_QUAKE_TEXT} two", "Wire", at("2016-05-04")),
    (13, "Quake", f"{_QUAKE_TEXT} two", "Wire", at("2016-05-07T00:00:00.000001")),
    (14, "Quake", f"{_QUAKE_TEXT} two", "Wire", None),
    (15, "Quake", f"{_QUAKE_TEXT} army", "Wire", at("2016-05-08")),
    (16, "Late", "news court law", "Post", at("2017-02-10")),
]

ARTICLE_FEED = [
    (
        1,
        1,
        False,
        "Now war",
        "war army",
        "Post",
        None,
        at("2018-01-02"),
        at("2018-01-03"),
    ),
    (
        2,
        1,
        False,
        "Older",
        "law",
        "Post",
        None,
        at("2018-01-01T23:00"),
        at("2018-01-05"),
    ),
    (3, 2, True, None, None, None, None, at("2018-01-02"), at("2018-01-02")),
    (4, 77, True, None, None, None, None, at("2018-01-02"), at("2018-01-02")),
    (5, 4, True, "Kept text", "court", None, None, at("2018-01-02"), at("2018-01-02")),
    (
        6,
        4,
        False,
        "Back Äú",
        "judge law",
        None,
        None,
        at("2018-01-02"),
        at("2018-01-02"),
    ),
    (
        7,
        6,
        False,
        None,
        "court",
        None,
        at("2018-01-01"),
        at("2018-01-03"),
        at("2018-01-03"),
    ),
    (8, 8, False, "No body", None, "Wire", None, at("2018-01-03"), at("2018-01-03")),
    (
        9,
        88,
        False,
        "New",
        "",
        None,
        None,
        at("2018-01-03"),
        at("2018-01-04T00:00:00.000001"),
    ),
    (10, 2, False, "Overtaken", "army", None, None, at("2018-01-01"), at("2018-01-06")),
    (11, 88, False, "Newer", "Army", None, None, at("2018-01-04"), at("2018-01-04")),
    (12, 77, False, "Stale", "law", None, None, at("2018-01-01"), at("2018-01-07")),
    (
        1,
        1,
        False,
        "Now war",
        "war army",
        "Post",
        None,
        at("2018-01-02"),
        at("2018-01-03"),
    ),
]

TOPIC_CATALOG = [
    (5, '["war","army","War","the"]', "[0.4,0.3,0.2,0.1]"),
    (2, '[ "court" , "law","case","judge" ]', "[4, 3, 2e0, 1]"),
    (7, '["war","army","War","the"]', "[0.1,0.9,0.2,0.1]"),
    (1, '["news"]', "[1]"),
    (8, '["unseen","e-mail","","two words"]', "[0,0,0,0]"),
    (9, '["2016","caf","it\'s","${x}"]', "[0.5]"),
    (10, '["law",1]', "[1,1]"),
    (11, "[]", "[]"),
]

FINE_CATALOG = [
    (1, '["law","judge"]', '[0.5,"0.25"]'),
    (2, '["quake","rescue","army"," war"]', None),
    (3, None, "[1]"),
    (4, '["cut","of', "[1,1]"),
    (5, "['single']", "[1]"),
    (6, '["a",null]', "[1,1]"),
    (7, '["trailing"] text', "[1]"),
    (8, '{"terms":"law"}', "[1]"),
    (9, '["JUDGE","law","caf\\u00e9"]', "[0.3,0.2,0.1]"),
    (10, '[["law"]]', "[1]"),
]

CORPUS_CSV_LINES = [
    "title,publication,date,content",
    '"A, ""quoted"" Äútitle",Post,2016-02-29,"court, law"',
    "Plain,Äö,2015-02-29,war \\ army",
    ',"",2016-1-1,Äö',
    "No body,Post, 2016-01-01,",
    'Quoted nothing,Post,"2016-01-01",""',
    "Ancient,Post,1066-10-14,army",
    "Too ancient,Post,0000-01-01,army",
    "",
    "too,few,fields",
    "one,too,many,fields,here",
    'lost,quote,2016-01-01,"law',
    'stray"quote,Post,2016-01-01,law',
    '"""",Post,2016-01-01T00:00,laÄÄöîw',
    "Plain,Äö,2015-02-29,war \\ army",
]

_COURT = "court,law,case,judge"
_WAR = "war,army,War,the"

LABELLED_NEWS = [
    ("War", f"{_WAR},", "2016"),
    ("War", f"{_WAR},", "2016"),
    ("War", _COURT, "2017"),
    ("Court ‚day‚", f"{_COURT},", "2017"),
    ("Court ‚day‚", _WAR, "2017"),
    ("Reprint", f"{_COURT},,", "2016.0"),
    ("Reprint", " LAW ,court,,case,judge", " 2017"),
    ('Quake, "big"', "none", "2016"),
    ('Quake, "big"', "none,", "2016\n"),
    ("Quake", "news,", None),
    ("Quake", ",", "n/a"),
    ("", _WAR, "2015"),
    (None, _WAR, "2017"),
    ("Blank", "", ""),
    (None, None, None),
]

PRODUCTS = [
    (1, "Bag"),
    (2, "Tea, Green"),
    (3, "Tea"),
    (4, 'Pie 6" \\ é\t'),
    (5, None),
    (6, "Tea"),
    (7, "Tea, Green, 12 oz"),
    (8, "Green, Bag"),
    (10, "apple"),
    (11, "Never sold"),
]

ORDER_LINES = [
    *(
        (order, product, 1, order % 2)
        for order in range(1, 8)
        for product in (1, 2, 10)
    ),
    *((order, 3, 2, None) for order in range(3, 10)),
    *((order, product, 3, 0) for order in (20, 21, 22) for product in (4, 6)),
    *((order, product, 3, 0) for order in (23, 24, 25) for product in (6, 7)),
    *((order, 1, None, 2) for order in range(30, 90)),
    (1, 2, 0, 2),
    (1, 2, -1, 0),
    (1, 2, -1, 0),
    (10, 5, 1, 1),
    (11, 99, 1, 1),
    (12, None, 1, 1),
    (None, 1, 1, 1),
    (None, None, None, None),
]

LEGACY_LINES = [
    "[WrappedArray(Tea, Green, 12 oz, Tea, Green, Bag, Tea)]",
    '[WrappedArray(tea, Green, Bag, Pie 6" \\ é\t, , Bag,Tea)]',
    "[WrappedArray(Bag, Bag)]",
    "[WrappedArray(Bag, Bag)]",
    "[WrappedArray(, )]",
    "[WrappedArray()]",
    "[WrappedArray(Tea, Gre",
    "[null]",
    "",
]


def _pad_embedding(*components: float | None) -> list:
    return [*components, *[0.0] * (64 - len(components))]


EMBEDDINGS = [
    (1, _pad_embedding(3, 4), 2),
    (2, _pad_embedding(0.1, 0.0, 7), 1),
    (3, _pad_embedding(6, 8), 3),
    (4, _pad_embedding(), 4),
    (5, _pad_embedding(-1, -1, -1), None),
    (6, _pad_embedding(1, 1, 1), None),
    (7, _pad_embedding(float("nan")), 1),
    (8, _pad_embedding(float("-inf")), 1),
    (9, _pad_embedding(None), 1),
    (10, [1.0, 2.0], 1),
    (11, [], 1),
    (12, None, 1),
]

ROWS_BY_TABLE = {
    "article_feed": ARTICLE_FEED,
    "articles": ARTICLES,
    "corpus_csv": [
        (i, f"{i // 7}.csv", line) for i, line in enumerate(CORPUS_CSV_LINES, start=1)
    ],
    "embeddings": EMBEDDINGS,
    "fine_catalog": FINE_CATALOG,
    "labelled_news": LABELLED_NEWS,
    "legacy_baskets": [(i, None, line) for i, line in enumerate(LEGACY_LINES, start=1)],
    "order_lines": ORDER_LINES,
    "products": PRODUCTS,
    "stop_words": [("the",), ("and",), ("of",), ("an",), ("for",), ("it's",)],
    "topic_catalog": TOPIC_CATALOG,
}

# Pass these overrides to write_edge_case_tables to populate only catalogs, products and stop words.
EMPTY_INPUT_TABLES = {
    table: []
    for table in ROWS_BY_TABLE
    if table not in ("topic_catalog", "fine_catalog", "products", "stop_words")
}
