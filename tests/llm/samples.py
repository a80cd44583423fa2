"""Small test corpora. All texts, languages and toxic words are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ta", "nu", "pe", "so", "ri"],
    "bb": ["sch", "ei", "ung", "ör", "ach", "en", "tz", "be"],
    "cc": ["ят", "ко", "ми", "до", "ру", "не", "ст", "ва"],
}
TOXIC_WORDS = ["grobnik", "vexlurd", "snarfwit", "blightoad"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "123 !?",
    "x",
    "Ünï 漢字 😀\x00 z\x0b\x1fy",
    "w" * 70_000,
]

# Column names that collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    "doc identity fingerprint component_id size draw name target tilt cutoff rate place copies "
    "score toxic item part keys file row tier chunk count col _metadata"
).split() + ["a.b"]


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )
    return " ".join(words)


def add_toxic_words(rng: random.Random, text: str) -> str:
    words = text.split()
    for _ in range(2 + len(words) // 50):
        words.insert(rng.randint(0, len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, None, None) for doc_id, text in enumerate(texts)],
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit(f"own {name}").alias(name) for name in COLLIDING_COLUMNS)
    )


def assert_input_columns_preserved(result_df: DataFrame) -> None:
    actual = (
        result_df.select([f"`{name}`" for name in COLLIDING_COLUMNS])
        .distinct()
        .collect()
    )
    assert actual == [tuple(f"own {name}" for name in COLLIDING_COLUMNS)]
