"""Validate the JSON lists in topic catalogs and convert them to term tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    collect_list,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
)

from newsloom.functions.arrays import let_bind
from newsloom.functions.json_lists import parse_number_list, parse_string_list
from newsloom.functions.labels import NO_TOPIC, lowercase_terms, topic_label
from newsloom.operators.ranking import add_row_index_small


def parse_catalog(catalog: DataFrame) -> DataFrame:
    """Return the valid topics as ``topic_id, label, terms, weights``.

    A valid topic has an id and a non-empty JSON list of strings. ``weights`` is null unless
    ``term_weights`` is a JSON list with one number per term.
    """
    parsed = catalog.select(
        "topic_id",
        parse_string_list(col("terms")).alias("terms"),
        parse_number_list(col("term_weights")).alias("weights"),
    )
    return parsed.filter(col("topic_id").isNotNull() & (size("terms") > 0)).select(
        "topic_id",
        topic_label("terms").alias("label"),
        "terms",
        when(size("weights") == size("terms"), col("weights")).alias("weights"),
    )


def get_rejected_topics(catalog: DataFrame) -> DataFrame:
    """Return the rows that :func:`parse_catalog` drops, with the rejection ``reason``."""
    terms = col("terms")
    reason = (
        when(col("topic_id").isNull(), "missing_topic_id")
        .when(terms.isNull(), "missing_terms")
        .when(size(parse_string_list(terms)) > 0, None)
        .when(parse_string_list(terms).isNotNull(), "empty_list")
        .when(try_parse_json(terms).isNull(), "not_json")
        .otherwise("not_a_list_of_strings")
    )
    return catalog.withColumn("reason", reason).filter(col("reason").isNotNull())


def explode_topic_terms(topics: DataFrame) -> DataFrame:
    """Return one row per topic and distinct lower-cased ``term``, with its ``pos`` and ``weight``.

    Duplicate terms keep the position and weight of their first occurrence.
    """
    entries = let_bind(
        lowercase_terms("terms"),
        lambda lowercased: transform(
            array_distinct(lowercased),
            lambda term, pos: struct(
                pos.alias("pos"),
                term.alias("term"),
                get("weights", array_position(lowercased, term).cast("int") - 1).alias(
                    "weight"
                ),
            ),
        ),
    )
    return topics.select("*", inline(entries)).drop("terms", "weights")


def add_topic_index(topics: DataFrame) -> DataFrame:
    """Add a zero-based ``topic_index`` ordered by ``topic_id``."""
    indexed = add_row_index_small(topics, ["topic_id"], "topic_index")
    return indexed.withColumn("topic_index", col("topic_index").cast("int"))


def find_canonical_topics(terms: DataFrame) -> DataFrame:
    """Map each ``topic_id`` to ``original``, the lowest id with the same term set (possibly its own)."""
    term_sets = terms.groupBy("topic_id").agg(
        sort_array(collect_list("term")).alias("term_set")
    )
    canonical_ids = term_sets.groupBy("term_set").agg(
        F.min("topic_id").alias("original")
    )
    return term_sets.join(canonical_ids, "term_set").drop("term_set")


def with_no_topic_row(topics: DataFrame) -> DataFrame:
    """Return ``topic_id, label`` for every topic, plus a placeholder row for unassigned articles."""
    no_topic_row = topics.sparkSession.range(0, 1, 1, 1).select(
        lit(None).cast("bigint").alias("topic_id"), lit(NO_TOPIC).alias("label")
    )
    return topics.select("topic_id", "label").unionByName(no_topic_row)


def to_catalog(terms: DataFrame) -> DataFrame:
    """Aggregate ``topic_id, pos, term, weight`` rows into catalog rows with JSON lists."""
    entries = sort_array(collect_list(struct("pos", "term", "weight")))
    return terms.groupBy("topic_id").agg(
        to_json(entries["term"]).alias("terms"),
        to_json(entries["weight"]).alias("term_weights"),
    )
