"""Latent Dirichlet allocation (LDA) using incremental variational inference.

Articles are hash-partitioned into a few batches, and each step runs one Spark job over one batch.
Tasks infer their articles' topic mixtures and return only the expected topic-term counts. These
replace the batch's previous counts, so the model counts every article exactly once
(Archambeau and Ermis, "Incremental variational inference for latent Dirichlet allocation", 2015).
By contrast, MLlib's online optimiser samples its batches at random and misses some articles.

Counts are persisted in scratch tables between steps. Only the fitted model, or just its top terms,
is collected to the driver.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
)

from newsloom.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCHES = 4

_TERM_PRIOR = 0.05
_LEARNING_STEPS = 12
_INFERENCE_STEPS = 50
_ARTICLES_AT_ONCE = 256
# Tree aggregation fan-in: each task sums the counts of at most this many upstream tasks.
_COLLECTED_TASKS = 16
# Counts are serialised as one row per block of this many terms.
_TERMS_IN_A_ROW = 1 << 14
# ``part`` is the source task or batch ID, or ``_ALL_BATCHES`` for the total across batches.
_PACKED = "part bigint, first bigint, terms binary, totals binary"
_ALL_BATCHES = -1
# ``monotonically_increasing_id`` starts each partition at a multiple of this value.
_IDS_IN_A_TASK = 1 << 33

# Scores each term in each topic, given topic-term counts and the corresponding term IDs.
TermScorer = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class StoredCounts:
    """A fitted model stored in a scratch table. ``shape`` is ``(n_topics, n_terms)``."""

    packed: DataFrame
    shape: tuple[int, int]

    def collect(self) -> np.ndarray:
        """Collect all counts to the driver as a matrix with one row per topic."""
        return _unpack_counts(
            self.packed.toArrow().to_struct_array(), self.shape, np.float64
        )

    def shortlist(
        self, top_k: int, scorer: TermScorer | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the IDs (ascending), counts and probabilities of the candidate top terms.

        Tasks select each topic's ``top_k`` terms per block, ranked by ``scorer`` or, by default,
        by probability. These include each topic's global top terms; no other counts are collected.
        """
        n_topics, n_terms = self.shape

        def select_top_terms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_struct_array()):
                first = row["first"].as_py()
                term_ids = np.arange(
                    first, min(first + _TERMS_IN_A_ROW, n_terms), dtype=np.int32
                )
                counts = np.zeros((n_topics, len(term_ids)))
                _accumulate_packed_counts(counts.T, row, np.float64)
                scores = scorer(counts, term_ids) if scorer else probabilities(counts)
                top_indices = np.unique(
                    (-scores).argsort(axis=1, stable=True)[:, :top_k]
                )
                arrays = (
                    term_ids[top_indices],
                    counts.T[top_indices],
                    (counts + _TERM_PRIOR).sum(axis=1),
                )
                columns = [[first], *([values.tobytes()] for values in arrays)]
                yield pa.record_batch(columns, ["first", "terms", "totals", "sums"])

        schema = "first bigint, terms binary, totals binary, sums binary"
        stored_blocks = self.packed.mapInArrow(select_top_terms, schema).toArrow()
        # A term block has no row until at least one article has been processed.
        missing_offsets = set(range(0, n_terms, _TERMS_IN_A_ROW)) - set(
            stored_blocks["first"].to_pylist()
        )
        empty_blocks = select_top_terms(
            _pack_counts(_ALL_BATCHES, first, np.zeros((0, n_topics)))
            for first in missing_offsets
        )
        blocks = pa.concat_tables(
            [
                stored_blocks,
                *(pa.table(row).cast(stored_blocks.schema) for row in empty_blocks),
            ]
        )
        terms, totals, sums = (
            b"".join(c.to_pylist()) for c in blocks.sort_by("first").columns[1:]
        )
        counts, block_sums = (
            np.frombuffer(data).reshape(-1, n_topics).T for data in (totals, sums)
        )
        weights = (counts + _TERM_PRIOR) / block_sums.sum(axis=1, keepdims=True)
        return np.frombuffer(terms, np.int32), counts, weights


def build_bag_of_words(tokenized_df: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Encode each article's ``tokens`` as sparse term counts, returning ``terms, counts, batch``.

    The output is partitioned by ``batch`` on disk, so each step reads only its own batch.
    """
    spark = tokenized_df.sparkSession
    broadcast_vocabulary = spark.sparkContext.broadcast(vocabulary)

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for articles in batches:
            terms, counts = _count_vocabulary_terms(
                articles["tokens"], broadcast_vocabulary.value
            )
            yield pa.record_batch(
                {"batch": articles["batch"], "terms": terms, "counts": counts}
            )

    batched_df = tokenized_df.select(
        pmod(F.hash("tokens"), lit(BATCHES)).alias("batch"), "tokens"
    )
    bags_df = batched_df.mapInArrow(
        count_terms, "batch int, terms array<int>, counts array<int>"
    )
    return materialize(bags_df, partition_by="batch")


def fit_counts(
    bags: DataFrame, n_terms: int, n_topics: int, passes: int, seed: int
) -> np.ndarray:
    """Fit LDA and return the expected term counts as a matrix with one row per topic."""
    return fit_stored(bags, n_terms, n_topics, passes, seed).collect()


def fit_stored(
    bags: DataFrame, n_terms: int, n_topics: int, passes: int, seed: int
) -> StoredCounts:
    """Fit LDA as in :func:`fit_counts`, without collecting the counts to the driver."""
    shape = (n_topics, n_terms)
    n_steps = passes * BATCHES
    counts_by_batch = {}
    empty_counts = _pack_counts(_ALL_BATCHES, 0, np.zeros((0, n_topics)))
    model_df = bags.sparkSession.createDataFrame(pa.table(empty_counts))
    for step in range(n_steps):
        # Noise breaks the symmetry between topics until every batch has been processed.
        batch, noise_scale = step % BATCHES, max(0, 1 - step / BATCHES)
        partial_df = _compute_expected_counts(
            bags.filter(col("batch") == batch), model_df, shape, noise_scale, seed
        )
        other_batch_dfs = [
            counts_df
            for batch_id, counts_df in counts_by_batch.items()
            if batch_id != batch
        ]
        dtype = np.float64 if step == n_steps - 1 else np.float32
        stored_df = materialize(
            _replace_batch_counts(batch, partial_df, other_batch_dfs, n_topics, dtype)
        )
        counts_by_batch[batch], model_df = (
            stored_df.filter(col("part") == part) for part in (batch, _ALL_BATCHES)
        )
    return StoredCounts(model_df, shape)


def probabilities(counts: np.ndarray) -> np.ndarray:
    """Return each topic's smoothed probability distribution over terms."""
    return (counts + _TERM_PRIOR) / (counts + _TERM_PRIOR).sum(axis=1, keepdims=True)


def mixture(spark: SparkSession, vocabulary: pa.Array, counts: np.ndarray) -> Column:
    """Infer topic proportions from ``tokens``; uniform if all tokens are out of vocabulary."""
    broadcast_model = spark.sparkContext.broadcast(
        (vocabulary, _compute_term_weights(counts))
    )

    def infer(tokens: pa.Array) -> pa.Array:
        model_vocabulary, weights = broadcast_model.value
        chunks = _infer_topic_proportions(
            *_count_vocabulary_terms(tokens, model_vocabulary),
            weights,
            _INFERENCE_STEPS
        )
        gamma = np.hstack([chunk[0] for chunk in chunks]).astype(np.float64)
        return pa.array(list((gamma / gamma.sum(axis=0)).T), pa.list_(pa.float64()))

    return arrow_udf(infer, "array<double>")("tokens")


def _count_vocabulary_terms(
    tokens: pa.Array, vocabulary: pa.Array
) -> tuple[pa.Array, pa.Array]:
    term_ids = pc.index_in(tokens.flatten(), vocabulary).fill_null(-1).to_numpy()
    article_indices = np.arange(len(tokens)).repeat(tokens.value_lengths())
    packed_keys, counts = np.unique(
        (article_indices << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    offsets = (
        (packed_keys >> 32).searchsorted(np.arange(len(tokens) + 1)).astype(np.int32)
    )
    return tuple(
        pa.ListArray.from_arrays(offsets, v.astype(np.int32))
        for v in (packed_keys, counts)
    )


def _compute_expected_counts(
    bags: DataFrame,
    model: DataFrame,
    shape: tuple[int, int],
    noise_scale: float,
    seed: int,
) -> DataFrame:
    """Run the E-step on a batch. Each task emits counts only for the terms in its articles.

    The partial counts are tree-aggregated until at most ``_COLLECTED_TASKS`` parts remain.
    """
    n_topics, n_terms = shape

    def load_weights(packed: pa.ListScalar) -> np.ndarray:
        counts = _unpack_counts(packed.values, shape)
        if noise_scale:
            counts += np.random.default_rng(seed).gamma(100, 0.01, shape) * noise_scale
        return _compute_term_weights(counts)

    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_terms, n_topics))
        weights = None
        for batch in batches:
            if weights is None:
                weights = load_weights(batch["model"][0])
            chunks = _infer_topic_proportions(
                batch["terms"], batch["counts"], weights, _LEARNING_STEPS
            )
            for _, term_ids, expected_counts in chunks:
                unique_ids, inverse_indices = np.unique(term_ids, return_inverse=True)
                totals[unique_ids] += np.transpose(
                    [np.bincount(inverse_indices, row) for row in expected_counts]
                )
        for first in range(0, n_terms, _TERMS_IN_A_ROW):
            yield _pack_counts(
                TaskContext.get().partitionId(), first, totals[first:][:_TERMS_IN_A_ROW]
            )

    def sum_partial_counts(rows: pa.Table) -> pa.Table:
        totals = np.zeros((_TERMS_IN_A_ROW, n_topics))
        for row in rows.to_struct_array():
            _accumulate_packed_counts(totals, row)
        return pa.table(
            _pack_counts(rows["part"][0].as_py(), rows["first"][0].as_py(), totals)
        )

    n_tasks = bags.sparkSession.sparkContext.defaultParallelism
    articles_df = _attach_packed_model(
        bags.select("terms", "counts").coalesce(n_tasks), model
    )
    partial_df = articles_df.mapInArrow(compute_partition_counts, _PACKED)
    while n_tasks > _COLLECTED_TASKS:
        n_tasks = math.ceil(n_tasks / _COLLECTED_TASKS)
        groups = partial_df.withColumn("part", col("part") % n_tasks).groupBy(
            "part", "first"
        )
        partial_df = groups.applyInArrow(sum_partial_counts, _PACKED)
    return partial_df


def _attach_packed_model(articles: DataFrame, model: DataFrame) -> DataFrame:
    """Add a ``model`` column: the packed model on each partition's first row, null elsewhere."""
    single_row_df = model.coalesce(1).agg(collect_list(struct("*")).alias("model"))
    model_lookup_df = single_row_df.select(
        posexplode(array("model", lit(None))).alias("place", "model")
    )
    join_key = (monotonically_increasing_id() % _IDS_IN_A_TASK > 0).cast("int")
    # The hint makes each task read the model directly. A broadcast would collect it to the driver.
    joined_df = articles.withColumn("place", join_key).join(
        model_lookup_df.hint("shuffle_replicate_nl"), "place"
    )
    return joined_df.drop("place")


def _replace_batch_counts(
    batch: int,
    partial_df: DataFrame,
    other_batch_dfs: list[DataFrame],
    n_topics: int,
    dtype: type,
) -> DataFrame:
    """Return a batch's summed partial counts, along with the updated total across all batches."""

    def sum_batch_counts(rows: pa.Table) -> pa.Table:
        totals = np.zeros((BATCHES, _TERMS_IN_A_ROW, n_topics))
        for row in rows.to_struct_array():
            _accumulate_packed_counts(totals[row["part"].as_py()], row)
        counts_by_batch = totals.astype(np.float32)
        first = rows["first"][0].as_py()
        global_counts = _pack_counts(
            _ALL_BATCHES, first, counts_by_batch.sum(axis=0, dtype=dtype), dtype
        )
        return pa.Table.from_batches(
            [_pack_counts(batch, first, counts_by_batch[batch]), global_counts]
        )

    combined_df = reduce(
        DataFrame.unionByName,
        other_batch_dfs,
        partial_df.withColumn("part", lit(batch)),
    )
    return combined_df.groupBy("first").applyInArrow(sum_batch_counts, _PACKED)


def _pack_counts(
    part: int, first: int, totals: np.ndarray, dtype: type = np.float32
) -> pa.RecordBatch:
    """Serialise the block starting at term ID ``first`` as a sparse ``_PACKED`` row."""
    nonzero_indices = np.flatnonzero(totals.any(axis=1))
    packed_terms = nonzero_indices.astype(np.int32).tobytes()
    packed_totals = totals[nonzero_indices].astype(dtype).tobytes()
    return pa.record_batch(
        {
            "part": [part],
            "first": [first],
            "terms": [packed_terms],
            "totals": [packed_totals],
        }
    )


def _unpack_counts(
    rows: Iterable[pa.StructScalar], shape: tuple[int, int], dtype: type = np.float32
) -> np.ndarray:
    """Deserialise ``_PACKED`` rows into a count matrix with one row per topic."""
    counts = np.zeros(shape)
    for row in rows:
        _accumulate_packed_counts(counts.T[row["first"].as_py() :], row, dtype)
    return counts


def _accumulate_packed_counts(
    totals: np.ndarray, row: pa.StructScalar, dtype: type = np.float32
) -> None:
    counts = np.frombuffer(row["totals"].as_buffer(), dtype).reshape(
        -1, totals.shape[1]
    )
    totals[np.frombuffer(row["terms"].as_buffer(), np.int32)] += counts


def _infer_topic_proportions(
    terms: pa.Array, counts: pa.Array, weights: np.ndarray, n_steps: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(gamma, term_ids, expected_counts)`` for each chunk of articles.

    ``gamma`` holds the unnormalised topic proportions. Both matrices have one row per topic.
    """
    n_topics = len(weights)
    for start in range(0, len(terms), _ARTICLES_AT_ONCE):
        chunk = slice(start, start + _ARTICLES_AT_ONCE)
        lengths = terms[chunk].value_lengths().to_numpy()
        term_ids = terms[chunk].flatten().to_numpy()
        term_counts = counts[chunk].flatten().to_numpy().astype(np.float32)
        term_weights = weights.take(term_ids, 1)
        offsets = (lengths.cumsum() - lengths)[lengths > 0]
        gamma = np.ones((n_topics, len(lengths)), np.float32)
        for _ in range(n_steps):
            expected_counts = _exp_digamma(gamma).repeat(lengths, axis=1) * term_weights
            expected_counts *= term_counts / (expected_counts.sum(axis=0) + 1e-30)
            gamma[:, lengths > 0] = (
                np.add.reduceat(expected_counts, offsets, axis=1) + 1 / n_topics
            )
        yield gamma, term_ids, expected_counts


def _compute_term_weights(counts: np.ndarray) -> np.ndarray:
    """Return the geometric means of the term probabilities, scaled to a maximum of 1 per term."""
    smoothed = (counts + _TERM_PRIOR).astype(np.float32)
    weights = _exp_digamma(smoothed) / _exp_digamma(smoothed.sum(axis=1, keepdims=True))
    return weights / weights.max(axis=0)


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate ``exp(digamma(x))`` to four digits.

    Applies the digamma recurrence twice, followed by an asymptotic expansion.
    """
    return (x + 1.5 + 1 / (24 * x + 36)) * np.exp(-1 / x - 1 / (x + 1))
