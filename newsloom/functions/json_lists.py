"""Strict parsing of flat JSON lists.

``from_json`` coerces numbers to strings and accepts single quotes and trailing text, so malformed
lists would pass as valid. The text is therefore validated with a regex first.
"""

from pyspark.sql import Column
from pyspark.sql.functions import from_json, when

# Possessive quantifiers keep the JVM regex engine from recursing on long lists.
_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"


def parse_string_list(text: Column) -> Column:
    """A JSON list of strings as ``array<string>``; null for any other text."""
    return when(_is_json_list_of(text, _STRING), from_json(text, "array<string>"))


def parse_number_list(text: Column) -> Column:
    """A JSON list of numbers as ``array<double>``; null for any other text."""
    return when(_is_json_list_of(text, _NUMBER), from_json(text, "array<double>"))


def _is_json_list_of(text: Column, item_regex: str) -> Column:
    items_regex = f"(?:{item_regex}{_SPACE}(?:,{_SPACE}{item_regex}{_SPACE})*+)?+"
    return text.rlike(rf"\A{_SPACE}\[{_SPACE}{items_regex}\]{_SPACE}\z")
