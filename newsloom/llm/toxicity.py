"""Toxicity classification using compression distance.

Each window of a text is compressed twice with zstandard: once with a dictionary trained on toxic
text and once with one trained on ordinary text. A window is flagged if the toxic dictionary saves
at least a calibrated number of bytes, and logistic regression maps the counts to a probability.

Toxic text consists mostly of ordinary words, so dictionaries optimized for compression ratio differ
mainly by noise. These are trained to be discriminative instead. The toxic dictionary holds the
words that distinguish toxic text. The ordinary dictionary holds look-alikes: ordinary words that
the toxic entries would also compress. The toxic dictionary ends with those same bytes, so a
non-toxic window compresses to the same length with both.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    exp,
    get,
    getbit,
    isnull,
    lit,
    log,
    log1p,
    lower,
    octet_length,
    pmod,
    posexplode,
    regexp_replace,
    shiftright,
    split,
    transform,
    trim,
    when,
    xxhash64,
)

from newsloom.llm.workers import map_texts
from newsloom.operators.joins import lookup_join
from newsloom.sources.scratch import materialize

# Every task holds both dictionaries. A longer word list raises an error instead of being truncated.
MAX_WORDS = 500_000

# Candidate thresholds for flagging a window, in bytes saved. Calibration selects one.
_THRESHOLDS = (1, 2, 3, 4, 6)
# One in this many examples is held out from dictionary training for calibration.
_CALIBRATION_ONE_IN = 4
# Minimum toxic-to-ordinary frequency ratio and minimum G statistic for a toxic word.
_MIN_RATIO = 10
_MIN_EVIDENCE = 12
# Prior logistic regression coefficients: intercept, flagged-window slope and total-window slope.
_PRIOR_CURVE = (-3.0, 7.0, 0.0)
_PRIOR_STRENGTH = 0.05
# Without compressible padding, zstandard stores a short window raw and ignores its last bytes.
_MARGIN = bytes(24)
_CANDIDATES_AT_ONCE = 65_536


@dataclass(frozen=True)
class Dictionaries:
    """The raw content of both compression dictionaries, and the window size in words."""

    toxic: bytes
    ordinary: bytes
    window_words: int

    @classmethod
    def of(
        cls, toxic: Sequence[str], ordinary: Sequence[str], window_words: int
    ) -> "Dictionaries":
        def serialize(words: Sequence[str]) -> bytes:
            return _MARGIN + b"".join(
                _append_checksums([word.encode() for word in words])
            )

        return cls(serialize([*toxic, *ordinary]), serialize(ordinary), window_words)

    def savings(self, normalized_texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's bytes saved by the toxic dictionary, and its source text's index."""
        toxic, ordinary = (
            _build_compressor(c, len(self.toxic)) for c in (self.toxic, self.ordinary)
        )
        windows, text_indices = _build_windows(normalized_texts, self.window_words)
        lengths = _compressed_lengths(toxic, windows)

        # The toxic dictionary contains the ordinary one, so skip windows where it finds no match.
        sizes, size_indices = np.unique(
            np.fromiter(map(len, windows), int), return_inverse=True
        )
        noise = (
            Random(0).randbytes(size - 2 * len(_MARGIN)) for size in sizes.tolist()
        )
        baseline_lengths = _compressed_lengths(
            toxic, (_MARGIN + body + _MARGIN for body in noise)
        )
        matched = lengths < baseline_lengths[size_indices]
        savings = np.zeros_like(lengths)
        savings[matched] = (
            _compressed_lengths(ordinary, windows[matched]) - lengths[matched]
        )
        return savings, text_indices

    def evidence(self, normalized_text: Column) -> Column:
        """Return an array of the total window count, then the flagged count for each threshold."""

        def count_windows(texts: pa.Array) -> pa.Array:
            savings, text_indices = self.savings(texts)
            subsets = [
                text_indices,
                *(text_indices[savings >= threshold] for threshold in _THRESHOLDS),
            ]
            counts = np.column_stack(
                [np.bincount(idx, minlength=len(texts)) for idx in subsets]
            )
            return pa.array(counts.tolist(), pa.list_(pa.int32()))

        return map_texts(normalized_text, count_windows, "array<int>")


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: Dictionaries
    threshold: int
    curve: tuple[float, float, float]

    def score(self, text: Column | str) -> Column:
        """Return the probability that each text is toxic. Null is treated as an empty string."""
        intercept, flagged_coef, total_coef = self.curve
        flagged_idx = 1 + _THRESHOLDS.index(self.threshold)

        def to_probability(counts: Column) -> Column:
            logit = flagged_coef * log1p(counts[flagged_idx]) + total_coef * log1p(
                counts[0]
            )
            return 1 / (1 + exp(-intercept - logit))

        return transform(
            array(self.dictionaries.evidence(_normalize_text(text))), to_probability
        )[0]


def build_labelled_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``text, toxic`` for the documents whose integer ``doc_id`` has a label.

    Null labels are ignored, and a document with conflicting labels counts as toxic. Labels for each
    block of 64 consecutive ids are packed into two bitmaps, so far more of them fit in a broadcast
    join, which avoids shuffling the texts.
    """
    doc_id = col("doc_id").cast("bigint")
    is_toxic = col("toxic").cast("boolean")
    block_id = shiftright(doc_id, 6).alias("run")
    bit_pos = doc_id.bitwiseAND(63).cast("int")
    bit = call_function("shiftleft", lit(1).cast("bigint"), bit_pos)
    bitmaps = (
        labels.filter(is_toxic.isNotNull())
        .groupBy(block_id)
        .agg(bit_or(bit), bit_or(when(is_toxic, bit).otherwise(0)))
        .toDF("run", "labelled_bits", "toxic_bits")
    )
    return (
        lookup_join(docs.select("doc_id", "text", block_id), bitmaps, "run")
        .filter(getbit("labelled_bits", bit_pos) == 1)
        .select("text", getbit("toxic_bits", bit_pos).cast("int").alias("toxic"))
    )


def fit_toxicity_model(examples: DataFrame, window_words: int = 8) -> ToxicityModel:
    """Fit a model on all ``text, toxic`` examples, ignoring those with a null label.

    The dictionaries include every discriminative word and all the look-alikes needed to offset
    them. Raises ``ValueError`` if either list exceeds ``MAX_WORDS``. Without examples of both
    classes, the dictionaries are identical and every text gets the same low score.
    """
    normalized_df = materialize(
        examples.filter(col("toxic").isNotNull()).select(
            _normalize_text("text").alias("plain"),
            col("toxic").cast("boolean").alias("toxic"),
        )
    )
    # Split by text hash so that duplicates cannot leak from training into the calibration set.
    is_holdout = pmod(xxhash64("plain"), lit(_CALIBRATION_ONE_IN)) == 0
    word_counts = materialize(_count_words_by_class(normalized_df.filter(~is_holdout)))
    toxic_words = _select_toxic_words(word_counts)
    ordinary_words = _select_look_alikes(word_counts, toxic_words)
    dictionaries = Dictionaries.of(toxic_words, ordinary_words, window_words)
    if not toxic_words:
        return ToxicityModel(dictionaries, _THRESHOLDS[0], _PRIOR_CURVE)
    return _calibrate(normalized_df.filter(is_holdout), dictionaries)


def drop_toxic(docs: DataFrame, model: ToxicityModel, cutoff: float = 0.5) -> DataFrame:
    """Return the rows whose ``text`` scores below ``cutoff``, unchanged."""
    return docs.filter(model.score("text") < cutoff)


def _normalize_text(text: Column | str) -> Column:
    """Lowercase and collapse non-alphanumeric runs, so case and punctuation cannot hide a match."""
    lowered = lower(coalesce(text, lit("")))
    return trim(regexp_replace(lowered, r"[^\p{L}\p{M}\p{N}]+", " "))


def _append_checksums(words: Sequence[bytes]) -> list[bytes]:
    """Append each word's checksum as a delimiter, so a whole-word match saves more than a stem."""
    return [word + xxhash.xxh32_digest(word) for word in words]


def _build_windows(
    normalized_texts: pa.Array, window_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return padded windows of checksum-delimited words, and each window's source text index."""
    has_words = pc.not_equal(normalized_texts, "")
    word_lists = pc.split_pattern(normalized_texts.filter(has_words), " ")
    words = word_lists.flatten().cast(pa.binary()).dictionary_encode()
    tokens = pa.array(
        _append_checksums(np.asarray(words.dictionary)), pa.binary()
    ).take(words.indices)

    n_words = word_lists.value_lengths().to_numpy()
    text_indices = np.arange(len(n_words)).repeat(-(-n_words // window_words))
    window_indices = np.arange(len(text_indices)) - text_indices.searchsorted(
        text_indices
    )
    starts = (n_words.cumsum() - n_words)[text_indices] + window_words * window_indices
    bodies = pc.binary_join(
        pa.ListArray.from_arrays(np.append(starts, len(tokens)), tokens), b""
    )
    windows = pc.binary_join_element_wise(_MARGIN, bodies, _MARGIN, b"")
    return np.asarray(windows), np.flatnonzero(has_words)[text_indices]


def _compressed_lengths(
    compressor: zstandard.ZstdCompressor, chunks: Iterable[bytes]
) -> np.ndarray:
    return np.fromiter(map(len, map(compressor.compress, chunks)), int)


def _build_compressor(content: bytes, max_offset: int) -> zstandard.ZstdCompressor:
    """Build a compressor with a window and tables sized to match up to ``max_offset`` bytes back."""
    table_log = max(16, max_offset.bit_length())
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2,
        min_match=6,
        search_log=6,
        hash_log=table_log,
        chain_log=table_log,
        window_log=table_log + 2,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _count_words_by_class(normalized_df: DataFrame) -> DataFrame:
    """Return per-class word counts as ``word, n_toxic, n_ordinary``.

    In toxic text, a word is counted once per distinct preceding word. Otherwise a heavily
    duplicated toxic document would make all of its words look toxic.
    """
    tokens = normalized_df.select("toxic", split("plain", " ").alias("words")).select(
        "toxic", "words", posexplode("words").alias("place", "word")
    )
    context = when(col("toxic"), F.hash(get("words", col("place") - 1)))
    return (
        tokens.groupBy("word", context.alias("context"))
        .count()
        .groupBy("word")
        .agg(
            count("context").alias("n_toxic"),
            F.sum(when(isnull("context"), col("count")).otherwise(0)).alias(
                "n_ordinary"
            ),
        )
    )


def _select_toxic_words(words: DataFrame) -> list[str]:
    """Select discriminative toxic words, the most significant last, where matches cost least."""
    total_toxic, total_ordinary = words.agg(
        F.sum("n_toxic"), F.sum("n_ordinary")
    ).first()
    if not total_toxic or not total_ordinary:
        return []
    n_toxic = col("n_toxic")
    n_ordinary = col("n_ordinary")

    def g_test_term(observed: Column, class_total: int) -> Column:
        expected = (n_toxic + n_ordinary) * (
            class_total / (total_toxic + total_ordinary)
        )
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(
            0.0
        )

    g_statistic = g_test_term(n_toxic, total_toxic) + g_test_term(
        n_ordinary, total_ordinary
    )
    meets_min_ratio = n_toxic / total_toxic >= _MIN_RATIO * n_ordinary / total_ordinary
    candidates = words.filter(meets_min_ratio & (g_statistic >= _MIN_EVIDENCE))
    return _enforce_dictionary_limit(
        _select_top_words(candidates, g_statistic, MAX_WORDS + 1)
    )[::-1]


def _select_look_alikes(words: DataFrame, toxic_words: list[str]) -> list[str]:
    """Greedily select a small set of ordinary words that cancels out spurious toxic-word matches."""
    if not toxic_words:
        return []
    selected: list[str] = []
    may_have_more = True
    while may_have_more:
        excluded = words.sparkSession.createDataFrame(
            pa.table({"word": [*toxic_words, *selected]})
        )
        remaining = words.filter(col("n_ordinary") > 0).join(
            broadcast(excluded), "word", "left_anti"
        )
        has_savings = (
            Dictionaries.of(toxic_words, selected, 1).evidence(col("word"))[1] > 0
        )
        pending = _select_top_words(
            remaining.filter(has_savings), col("n_ordinary"), _CANDIDATES_AT_ONCE
        )
        may_have_more = len(pending) == _CANDIDATES_AT_ONCE
        while pending:
            step = 8 + len(selected) // 4
            selected, pending = (
                _enforce_dictionary_limit(selected + pending[:step]),
                pending[step:],
            )
            savings, _ = Dictionaries.of(toxic_words, selected, 1).savings(
                pa.array(pending, pa.string())
            )
            pending = [word for word, saving in zip(pending, savings) if saving > 0]
    return selected


def _enforce_dictionary_limit(words: list[str]) -> list[str]:
    if len(words) > MAX_WORDS:
        raise ValueError(f"A dictionary has at most {MAX_WORDS} words of its own.")
    return words


def _select_top_words(words: DataFrame, score: Column, limit: int) -> list[str]:
    """Return the top ``limit`` words by ``score``, among those short enough for a dictionary."""
    eligible = words.filter(octet_length("word").between(1, 64))
    return [
        row.word
        for row in eligible.orderBy(score.desc(), "word").limit(limit).collect()
    ]


def _calibrate(holdout_df: DataFrame, dictionaries: Dictionaries) -> ToxicityModel:
    """Fit a logistic regression for each threshold and return the model with the lowest loss.

    Ties go to the highest threshold, which is least sensitive to spurious matches.
    """
    counts_df = holdout_df.select(
        "toxic", dictionaries.evidence(col("plain")).alias("counts")
    )
    # Bin both counts on a coarse log scale to bound the collected rows for any number of examples.
    histogram = (
        counts_df.select(
            posexplode(F.slice("counts", 2, len(_THRESHOLDS))).alias(
                "place", "suspect"
            ),
            col("counts")[0].alias("windows"),
            "toxic",
        )
        .groupBy(
            "place", F.round(log1p("suspect"), 1), F.round(log1p("windows"), 1), "toxic"
        )
        .count()
        .collect()
    )
    table = np.array(sorted(histogram), float).reshape(-1, 5)
    fits = [
        _fit_logistic_regression(*table[table[:, 0] == i, 1:].T)
        for i in range(len(_THRESHOLDS))
    ]
    (_, coefs), threshold = min(
        zip(fits, _THRESHOLDS), key=lambda fit: (fit[0], -fit[1])
    )
    return ToxicityModel(dictionaries, threshold, coefs)


def _fit_logistic_regression(
    log_flagged: np.ndarray,
    log_total: np.ndarray,
    labels: np.ndarray,
    weight: np.ndarray,
) -> tuple[float, tuple[float, ...]]:
    """Fit a weighted logistic regression by damped Newton steps. Return loss and coefficients."""
    features = np.column_stack([np.ones_like(log_flagged), log_flagged, log_total])

    def loss(coefs: np.ndarray) -> float:
        logits = features @ coefs
        penalty = _PRIOR_STRENGTH * np.square(coefs - _PRIOR_CURVE).sum() / 2
        return float(weight @ (np.logaddexp(0, logits) - labels * logits) + penalty)

    coefs = np.array(_PRIOR_CURVE)
    for _ in range(30):
        probs = np.exp(-np.logaddexp(0, -features @ coefs))
        gradient = features.T @ (weight * (probs - labels)) + _PRIOR_STRENGTH * (
            coefs - _PRIOR_CURVE
        )
        hessian = (features.T * weight * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + _PRIOR_STRENGTH * np.eye(3), gradient)
        coefs = min((coefs - step / 2**halvings for halvings in range(12)), key=loss)
    return loss(coefs), tuple(coefs.tolist())
