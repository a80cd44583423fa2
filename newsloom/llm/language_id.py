"""Language identification: pick the language whose byte model encodes a text in the fewest bits.

The models are trained in Spark on a bounded sample of labelled texts and then broadcast, so
inference needs no shuffle.
"""

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    floor,
    lit,
    log1p,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from newsloom.llm.columns import byte_count
from newsloom.llm.context_tree import ContextTree, extract_byte_ngrams
from newsloom.llm.workers import map_texts, share, iter_text_slices
from newsloom.operators.joins import lookup_join
from newsloom.sources.scratch import checkpoint

UNDETERMINED = "und"

# Maximum number of n-grams to collect and broadcast, across all languages.
MAX_GRAMS = 4_000_000
_SLICE_BYTES = 2 << 20
# Extra bytes added to each text's bit budget, so one rare letter does not reject a short text.
_SPARE_BYTES = 4
_PREDICTION_SCHEMA = "struct<lang string, score double, bits_per_byte double>"


class LanguageIdentifier:
    def __init__(
        self, spark: SparkSession, trees: dict[str, ContextTree], order: int
    ) -> None:
        self.languages = sorted(trees)
        self._trees = share(spark, [trees[language] for language in self.languages])
        self._order = order

    def identify(self, text: Column | str) -> Column:
        """Predict the language of the whole text as a ``lang, score, bits_per_byte`` struct.

        ``score`` is the language's normalized likelihood, and ``bits_per_byte`` is the code length
        per byte under its model. Ties go to the first language in code point order. The result is
        ``und`` with score 0 and null bits if the text is null or has no letters, or if no language
        was trained.
        """
        if not self.languages:
            return struct(lit(UNDETERMINED), lit(0.0), lit(None)).cast(
                _PREDICTION_SCHEMA
            )
        languages = self.languages
        trees = self._trees
        order = self._order

        def identify_slice(texts: pa.Array) -> pa.Array:
            bits = _compute_code_lengths(texts, trees.value, order)
            score = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
            best_language = pa.array(languages).take(bits.argmin(axis=0))
            byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
            has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
            fields = [
                pc.if_else(has_letter, best_language, UNDETERMINED),
                pc.if_else(has_letter, score, 0),
                pc.if_else(
                    has_letter, bits.min(axis=0) / np.maximum(byte_lengths, 1), None
                ),
            ]
            return pa.StructArray.from_arrays(
                fields, ["lang", "score", "bits_per_byte"]
            )

        return map_texts(text, identify_slice, _PREDICTION_SCHEMA, _SLICE_BYTES)


def fit_language_identifier(
    examples: DataFrame, order: int = 3, sample_bytes: int = 2 << 20
) -> LanguageIdentifier:
    """Train on ``doc_id, text, lang`` examples, using contexts of up to ``order`` bytes.

    Each language contributes a deterministic random sample of whole texts, capped at
    ``sample_bytes`` unless its first few texts alone exceed that. Rows without a language or text
    are ignored, and texts are deduplicated within each language.
    """
    if not 0 <= order <= 6:
        raise ValueError("The order must be between 0 and 6.")

    def count_byte_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                for texts in iter_text_slices(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ):
                    ngrams, counts = np.unique(
                        extract_byte_ngrams(_as_bytes(texts), order), return_counts=True
                    )
                    languages = pa.repeat(language, len(ngrams))
                    yield pa.record_batch(
                        {"lang": languages, "gram": ngrams, "n": counts}
                    )

    counts_df = checkpoint(
        _sample_per_language(examples, sample_bytes)
        .mapInArrow(count_byte_ngrams, "lang string, gram bigint, n bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    if counts_df.count() > MAX_GRAMS:
        raise ValueError(
            "The models are too large to broadcast. Lower the order or the sample."
        )

    table, trees = counts_df.toArrow(), {}
    for language in table["lang"].unique().to_pylist():
        lang_counts = table.filter(pc.field("lang") == language)
        trees[language] = ContextTree(
            lang_counts["gram"].to_numpy(), lang_counts["n"].to_numpy(), order
        )
    return LanguageIdentifier(examples.sparkSession, trees, order)


def filter_by_language(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Keep rows, unchanged, whose ``text`` is in one of ``languages`` with at least ``min_score``.

    Text in an unseen script still has a most likely language, so a row is also dropped if its code
    length exceeds ``max_bits_per_byte``. The default corresponds to the size of the raw bytes.

    ``languages`` defaults to all trained languages. If none were trained and none are specified,
    there is no model to filter with, and only texts without letters are dropped.
    """
    if languages is None and not identifier.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    allowed_languages = identifier.languages if languages is None else list(languages)
    allowed_bits = max_bits_per_byte * (
        1 + try_divide(lit(_SPARE_BYTES), byte_count("text"))
    )

    def is_accepted(prediction: Column) -> Column:
        is_match = prediction["lang"].isin(allowed_languages) & (
            prediction["score"] >= min_score
        )
        return is_match & (prediction["bits_per_byte"] <= allowed_bits)

    return docs.filter(exists(array(identifier.identify("text")), is_accepted))


def _sample_per_language(examples: DataFrame, sample_bytes: int) -> DataFrame:
    """Hash rows into exponentially growing tiers and keep each language's tiers up to the budget."""
    row_hash = shiftrightunsigned(xxhash64("doc_id", "text"), 1)
    tiered_df = examples.filter(col("lang").isNotNull() & (col("text") != "")).select(
        "lang", "text", floor(8 * log1p(row_hash)).alias("tier")
    )
    cumulative_window = Window.partitionBy("lang").orderBy("tier")
    max_tiers_df = checkpoint(
        tiered_df.groupBy("lang", "tier")
        .agg(F.sum(byte_count("text")).alias("bytes"))
        .withColumn("fits", F.sum("bytes").over(cumulative_window) <= sample_bytes)
        .groupBy("lang")
        .agg(
            coalesce(F.max(when(col("fits"), col("tier"))), F.min("tier")).alias("last")
        )
    )
    sampled_df = lookup_join(tiered_df, max_tiers_df, "lang").filter(
        col("tier") <= col("last")
    )
    return sampled_df.select("lang", "text").distinct()


def _compute_code_lengths(
    texts: pa.Array, trees: list[ContextTree], order: int
) -> np.ndarray:
    """Return each text's code length in bits, one row per tree, scoring each distinct n-gram once."""
    raw_texts = _as_bytes(texts)
    ngrams = pa.array(extract_byte_ngrams(raw_texts, order)).dictionary_encode()
    unique_ngrams = ngrams.dictionary.to_numpy()
    indices = ngrams.indices.to_numpy()
    lengths = np.array([len(text) for text in raw_texts])
    starts = (np.cumsum(lengths) - lengths)[lengths > 0]
    bits = np.zeros((len(trees), len(raw_texts)))
    for row, tree in zip(bits, trees):
        row[lengths > 0] = np.add.reduceat(
            tree.code_lengths(unique_ngrams).take(indices), starts
        )
    return bits


def _as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.fill_null("").cast(pa.binary()).to_pylist()
