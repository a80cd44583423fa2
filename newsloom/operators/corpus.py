"""Clean and tokenize raw articles and compute their term counts.

A *corpus* is a table of cleaned articles with non-null ``content``. *Docs* replace that column with
``term_counts``, an ``array<struct<term, occurrences>>``. Other columns are passed through.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    flatten,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
)

from newsloom.functions.arrays import (
    let_bind,
    count_terms,
    filter_by_membership,
    string_array,
)
from newsloom.functions.text import ARTEFACTS, WORD_PATTERN, clean_text, split_words
from newsloom.operators.joins import lookup_join
from newsloom.settings import MAX_INLINE_WORDS, MAX_SEARCHED_TERMS
from newsloom.sources.scratch import materialize


def drop_null_content(articles: DataFrame) -> DataFrame:
    """Drop articles with null ``content``. Empty strings are kept."""
    return articles.filter(col("content").isNotNull())


def clean_articles(
    articles: DataFrame, artefacts: Sequence[str] = ARTEFACTS
) -> DataFrame:
    """Build a corpus: drop articles with null content and strip artefacts from title and body."""
    text_cols = [name for name in ("title", "content") if name in articles.columns]
    return drop_null_content(articles).withColumns(
        {name: clean_text(name, artefacts) for name in text_cols}
    )


def tokenize(
    corpus: DataFrame, stop_words: DataFrame, pattern: str = WORD_PATTERN
) -> DataFrame:
    """Replace ``content`` with ``tokens``: its words in order, with stop words removed."""
    tokenized = corpus.withColumn("tokens", split_words("content", pattern)).drop(
        "content"
    )
    return filter_words(tokenized, "tokens", stop_words, keep=False)


def count_all_terms(corpus: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return docs with term counts for all tokens except stop words."""
    return _to_term_counts(tokenize(corpus, stop_words))


def count_listed_terms(
    corpus: DataFrame, terms: DataFrame, pattern: str = WORD_PATTERN
) -> DataFrame:
    """Return docs with counts for ``terms`` only. The result is much smaller than the text."""
    tokenized = corpus.withColumn("tokens", split_words("content", pattern)).drop(
        "content"
    )
    return count_listed_tokens(tokenized, terms)


def count_listed_tokens(tokenized: DataFrame, terms: DataFrame) -> DataFrame:
    """Like :func:`count_listed_terms`, but for articles that already have ``tokens``."""
    return _to_term_counts(filter_words(tokenized, "tokens", terms, keep=True))


def filter_words(
    df: DataFrame, column: str, words: DataFrame, *, keep: bool
) -> DataFrame:
    """Keep or drop the elements of an array column that are in the one-column table ``words``.

    A short word list is inlined in the query plan to avoid a shuffle. A longer one is joined.
    """
    inline_words = _collect_words_if_small(words, MAX_INLINE_WORDS.of(df.sparkSession))
    if inline_words is not None:
        return df.withColumn(
            column, filter_by_membership(column, inline_words, keep=keep)
        )
    indexed = materialize(df.withColumn("_row", monotonically_increasing_id()))
    exploded = indexed.select("_row", posexplode(column).alias("pos", "word"))
    filtered = lookup_join(
        exploded, words.toDF("word"), "word", "left_semi" if keep else "left_anti"
    )
    ordered_words = sort_array(collect_list(struct("pos", "word")))["word"]
    regrouped = filtered.groupBy("_row").agg(ordered_words.alias("_kept"))
    return (
        indexed.join(regrouped, "_row", "left")
        .withColumn(column, coalesce("_kept", string_array([])))
        .select(*df.columns)
    )


def find_substrings(tokenized: DataFrame, terms: DataFrame) -> DataFrame:
    """Add ``contained``: the distinct ``terms`` that are substrings of any of the ``tokens``.

    A short term list is searched for directly in the text. Otherwise the tokens' substrings are
    enumerated and looked up, so the cost does not depend on the number of terms.
    """
    terms = terms.toDF("term").filter(~col("term").contains(" "))
    inline_terms = _collect_words_if_small(
        terms, MAX_SEARCHED_TERMS.of(tokenized.sparkSession)
    )
    if inline_terms is not None:
        matches = let_bind(
            array_join(array_distinct("tokens"), " "),
            lambda text: F.filter(
                string_array(inline_terms), lambda t: (text != "") & text.contains(t)
            ),
        )
        return tokenized.withColumn("contained", matches)

    min_length, max_length = terms.agg(
        F.min(F.length("term")), F.max(F.length("term"))
    ).first()

    def extract_substrings(token: Column) -> Column:
        def extract_ngrams(length: Column) -> Column:
            starts = sequence(lit(1), F.length(token) - length + 1)
            return transform(starts, lambda start: token.substr(start, length))

        lengths = sequence(lit(min_length), least(F.length(token), lit(max_length)))
        return flatten(transform(lengths, extract_ngrams))

    eligible_tokens = F.filter(
        array_distinct("tokens"), lambda token: F.length(token) >= min_length
    )
    substrings = array_distinct(flatten(transform(eligible_tokens, extract_substrings)))
    return filter_words(
        tokenized.withColumn("contained", substrings), "contained", terms, keep=True
    )


def _to_term_counts(tokenized: DataFrame) -> DataFrame:
    return tokenized.withColumn("term_counts", count_terms("tokens")).drop("tokens")


def _collect_words_if_small(words: DataFrame, limit: int) -> list[str] | None:
    rows = words.take(limit + 1)
    if len(rows) > limit:
        return None
    return sorted({word for (word,) in rows if word is not None})
