"""Fuzz the line parsers against Python reference implementations using edge-case characters."""

import csv
import json
import random

from newsloom.functions.json_lists import parse_number_list, parse_string_list
from newsloom.operators.baskets import parse_legacy_baskets
from newsloom.operators.deliveries import parse_deliveries
from newsloom.sources import schemas
from tests.support import create_df


def create_lines_df(spark, lines):
    return create_df(
        spark, schemas.FILE_LINES, ((n, "a.csv", line) for n, line in enumerate(lines))
    )


def parse_csv_line_strict(line):
    """Return the fields if there are four and they serialize back to the same line, else None."""
    (fields,) = csv.reader([line])
    remaining = f"{line},"
    for field in fields:
        is_quoted = remaining.startswith('"')
        serialized = (
            '"{}",'.format(field.replace('"', '""')) if is_quoted else f"{field},"
        )
        if not remaining.startswith(serialized) or (not is_quoted and '"' in field):
            return None
        remaining = remaining.removeprefix(serialized)
    return [field or None for field in fields] if len(fields) == 4 else None


def test_parse_deliveries_matches_reference(spark):
    rng = random.Random(6)
    fragments = [",", ",", '"', '""', "a", " ", "\\"]
    lines = [
        "".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(20_000)
    ]
    expected = [parse_csv_line_strict(line) for line in lines]
    assert sum(fields is not None for fields in expected) > 500
    for record in parse_deliveries(create_lines_df(spark, lines)).collect():
        title, publication, _, content = expected[record.line_id] or [None] * 4
        assert (record.status == "malformed") == (expected[record.line_id] is None)
        assert (record.title, record.publication, record.content) == (
            title,
            publication,
            content,
        )


def parse_items_by_longest_match(text, names):
    """Parse basket items, greedily matching names of up to four comma-separated segments."""
    segments, items = text.split(", "), []
    while segments:
        match_lengths = (n for n in (4, 3, 2) if ", ".join(segments[:n]) in names)
        match_length = next(match_lengths, 1)
        name, segments = ", ".join(segments[:match_length]), segments[match_length:]
        items.append((name, names.index(name) if name in names else None))
    return items


def test_parse_legacy_baskets_matches_reference(spark):
    rng = random.Random(7)

    def generate_text(max_segments):
        return ", ".join(
            rng.choices(["a", "b", "c,", " a", ""], k=rng.randint(1, max_segments))
        )

    names = [generate_text(4) for _ in range(60)]
    texts = [generate_text(12) for _ in range(2_000)]
    texts.append(", ".join(rng.choices(names, k=2_000)))
    lines_df = create_lines_df(spark, (f"[WrappedArray({text})]" for text in texts))
    parsed_df = parse_legacy_baskets(
        lines_df, create_df(spark, schemas.PRODUCTS, enumerate(names))
    )
    actual = {
        line_id: list(map(tuple, items)) for line_id, items in parsed_df.collect()
    }
    assert actual == {
        n: parse_items_by_longest_match(text, names)
        for n, text in enumerate(texts)
        if text
    }


def parse_json_list(text, *allowed_types):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return (
        value
        if isinstance(value, list) and all(type(x) in allowed_types for x in value)
        else None
    )


def test_json_list_parsers_match_reference(spark):
    rng = random.Random(8)
    fragments = [
        '"a"',
        '"\\""',
        '"',
        ",",
        ",",
        " ",
        "1",
        "0",
        ".5",
        "-",
        "e1",
        "null",
        "]",
        "\\",
    ]
    list_bodies = {
        "".join(rng.choices(fragments, k=rng.randint(0, 4))) for _ in range(20_000)
    }
    df = create_df(spark, "text string", ((f"[{body}]",) for body in list_bodies))
    parsed_df = df.select(
        "text", parse_string_list(df.text), parse_number_list(df.text)
    )
    for text, strings, numbers in parsed_df.collect():
        assert (strings, numbers) == (
            parse_json_list(text, str),
            parse_json_list(text, int, float),
        ), text
