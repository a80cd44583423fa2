"""Text scoring with an n-gram model whose counts are stored in log-frequency Bloom filters.

The model uses interpolated absolute discounting with a discount of one::

    P(w | context) = (repeats(context w) + successors(context) * P(w | shorter context))
                     / (repeats(context) + successors(context))

A singleton n-gram therefore adds to its context's successor count but takes no space in a filter.
The base case is the exact unigram distribution with 0.1 added to every count.

The model is broadcast if it is small enough. Otherwise lookups are shuffled to the model's blocks,
with identical results: each chunk of texts sends its distinct hashes and receives only their
counts, in the same order.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
)

from newsloom.llm.columns import byte_count
from newsloom.llm.count_tables import ExactCounts, LogFrequencyFilter
from newsloom.llm.ngram_counts import (
    BLOCK_SCHEMA,
    COUNT_TABLE_TYPES,
    build_block_table,
    count_ngrams,
    iter_ngram_hashes,
    get_packed_parts,
    split_by_block,
    tokenize,
)
from newsloom.llm.workers import SharedArray, map_texts, iter_text_slices
from newsloom.operators.shards import compute_shard_count
from newsloom.settings import ConfigLimit
from newsloom.sources.scratch import checkpoint

# Maximum size of a model that is broadcast.
MODEL_BYTES = ConfigLimit("spark.newsloom.llm.modelBytes", 256 << 20)

# Bytes of text per model block, and per chunk of texts whose lookups are batched together.
BLOCK_TEXT_BYTES = ConfigLimit("spark.newsloom.llm.blockTextBytes", 6 << 20)

_SMOOTHING_PSEUDOCOUNT = 0.1
_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"

# Count tables queried by each kind of lookup. A single token is also the shortest context.
_TABLES_BY_LOOKUP = {
    "contexts": ("words", "context_repeats", "successors"),
    "grams": ("repeats",),
}

_CountTables = Mapping[str, ExactCounts | LogFrequencyFilter]


@dataclass(frozen=True)
class Smoothing:
    """The model's scoring logic, independent of where its counts are stored."""

    order: int
    train_tokens: int
    vocabulary: int

    def probes(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return the sorted, distinct hashes that :meth:`score` may look up, by lookup kind."""
        tokens, starts = tokenize(texts)
        contexts, ngrams = zip(*iter_ngram_hashes(tokens, starts, self.order))
        return {
            "contexts": _sorted_unique_hashes(tokens, *contexts[1:]),
            "grams": _sorted_unique_hashes(*ngrams),
        }

    def score(self, texts: pa.Array, tables: _CountTables) -> pa.Array:
        def get_counts(hashes: np.ndarray, *table_names: str) -> list[np.ndarray]:
            unique_hashes, inverse = np.unique(hashes, return_inverse=True)
            return [
                tables[name].look_up(unique_hashes)[inverse] for name in table_names
            ]

        tokens, starts = tokenize(texts)
        [counts] = get_counts(tokens, "words")
        base_prob = (counts + _SMOOTHING_PSEUDOCOUNT) / (
            self.train_tokens + _SMOOTHING_PSEUDOCOUNT * (self.vocabulary + 1)
        )
        prob, may_repeat = base_prob, counts > 1
        for contexts, ngrams in iter_ngram_hashes(tokens, starts, self.order):
            total, successors = get_counts(contexts, "context_repeats", "successors")
            # Discard impossible counts as false positives: an n-gram repeats only if its parts do.
            total[successors == 0] = 0
            may_repeat &= total > 0
            repeats = np.zeros_like(total)
            [repeats[may_repeat]] = get_counts(ngrams[may_repeat], "repeats")
            repeats = np.minimum(repeats, total)
            successors = np.maximum(successors, 1)
            prob = (repeats + successors * prob) / (total + successors)
            may_repeat = repeats > 0

        terms = (
            np.ones_like(counts),
            np.sign(counts),
            np.log10(base_prob),
            np.log10(prob),
        )
        sums = [np.add.reduceat(term, starts) for term in terms]
        return pa.StructArray.from_arrays(
            sums, ["n_tokens", "n_known", "base_score", "score"]
        )


@dataclass(frozen=True)
class LanguageModel:
    blocks: DataFrame
    n_blocks: int
    n_bytes: int
    smoothing: Smoothing

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, base_score, score`` for each ``doc_id, text`` row.

        Tokens are the words, with A-Z lowercased, plus one end token; a null or empty text has only
        the end token. ``n_known`` counts the tokens seen in training. ``score`` is the text's log10
        probability, and ``base_score`` is the same under the unigram distribution alone. Duplicate
        rows are each scored, and other columns are ignored.
        """
        can_broadcast = self.n_bytes <= MODEL_BYTES.of(docs.sparkSession)
        scored_df = (
            self._score_in_place(docs)
            if can_broadcast
            else self._score_by_exchange(docs)
        )
        return scored_df.select("doc_id", "scores.*")

    def _score_in_place(self, docs: DataFrame) -> DataFrame:
        smoothing = self.smoothing
        broadcasts = {name: self._broadcast(name) for name in COUNT_TABLE_TYPES}

        def score_slice(texts: pa.Array) -> pa.Array:
            tables = {
                n: COUNT_TABLE_TYPES[n](array.words, starts)
                for n, (array, starts) in broadcasts.items()
            }
            return smoothing.score(texts, tables)

        return docs.select(
            "doc_id", map_texts("text", score_slice, _SCORES_SCHEMA).alias("scores")
        )

    def _broadcast(self, table_name: str) -> tuple[SharedArray, np.ndarray]:
        """Broadcast a count table as 64-bit words and return it with each block's word offset."""
        blocks_df = self.blocks.filter(col("table") == table_name)
        sizes = np.zeros(self.n_blocks + 1, int)
        for block, size in blocks_df.select("shard", length("packed")).collect():
            sizes[block + 1] = size
        offsets = sizes.cumsum()
        parts = (
            (offsets[row.shard], row.packed) for row in blocks_df.toLocalIterator()
        )
        return SharedArray(blocks_df.sparkSession, offsets[-1], parts), offsets // 8

    def _score_by_exchange(self, docs: DataFrame) -> DataFrame:
        smoothing = self.smoothing
        n_blocks = self.n_blocks
        n_chunks = _estimate_block_count(docs)
        chunk_bytes = BLOCK_TEXT_BYTES.of(docs.sparkSession)

        def pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                start = 0
                for texts in iter_text_slices(batch["text"], chunk_bytes):
                    rows = batch.slice(start, len(texts))
                    start = start + len(texts)
                    yield pa.record_batch({"content": [_serialize_chunk(rows)]})

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk_id, content in zip(batch["chunk"], batch["content"]):
                    hashes_by_kind = smoothing.probes(
                        _deserialize_chunk(content)["text"]
                    )
                    rows = [
                        (kind, block, hashes[block_slice].tobytes())
                        for kind, hashes in hashes_by_kind.items()
                        for block, block_slice in split_by_block(hashes, n_blocks)
                    ]
                    chunk_ids = pa.repeat(chunk_id, len(rows))
                    yield from build_block_table(rows).append_column(
                        "chunk", chunk_ids
                    ).to_batches()

        def score_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
            rows = _deserialize_chunk(chunk["content"][0])
            responses = responses.sort_by("shard")
            tables = {}
            for kind, hashes in smoothing.probes(rows["text"]).items():
                for name in _TABLES_BY_LOOKUP[kind]:
                    counts = b"".join(
                        map(zstandard.decompress, get_packed_parts(responses, name))
                    )
                    entries = ExactCounts.pack(hashes, np.frombuffer(counts, np.int64))
                    tables[name] = ExactCounts.unpack([entries])
            scores = smoothing.score(rows["text"], tables)
            return pa.table({"doc_id": rows["doc_id"], "scores": scores})

        # Chunk ids depend on row position, so the chunks must be persisted. Use a checkpoint
        # because, unlike Parquet, it reads these large rows back one at a time.
        packed_df = docs.select("doc_id", "text").mapInArrow(
            pack_chunks, "content binary"
        )
        chunks_df = checkpoint(
            packed_df.withColumn("chunk", monotonically_increasing_id())
        )
        exchange_schema = f"{BLOCK_SCHEMA}, chunk bigint"
        requests_df = chunks_df.mapInArrow(build_requests, exchange_schema)

        # Replicate each block to spread the lookups when the corpus is larger than the training set.
        n_replicas = math.ceil(n_chunks / n_blocks)
        blocks_df = self.blocks.withColumn(
            "copy", explode(sequence(lit(0), lit(n_replicas - 1)))
        )
        responses_df = (
            requests_df.withColumn("copy", pmod(F.hash("chunk"), lit(n_replicas)))
            .groupBy("shard", "copy")
            .cogroup(blocks_df.groupBy("shard", "copy"))
            .applyInArrow(_lookup_counts, exchange_schema)
        )
        id_type = docs.schema["doc_id"].dataType.simpleString()
        return (
            chunks_df.groupBy("chunk")
            .cogroup(responses_df.groupBy("chunk"))
            .applyInArrow(
                score_chunk, f"doc_id {id_type}, scores struct<{_SCORES_SCHEMA}>"
            )
        )


def fit_language_model(docs: DataFrame, order: int = 2) -> LanguageModel:
    """Train a model by counting n-grams of up to ``order`` tokens in the ``text`` column.

    Null is treated as empty text, and duplicate rows are each counted. If the input is empty, the
    vocabulary contains only the unknown token and every text scores 0.
    """
    if order < 2:
        raise ValueError("The order must be at least 2.")

    def compute_unigram_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, counts = ExactCounts.unpack(batch["packed"].to_pylist()).entries()
            yield pa.record_batch(
                {"tokens": [int(counts.sum())], "words": [len(counts)]}
            )

    n_blocks = _estimate_block_count(docs, order - 1)
    blocks_df = count_ngrams(docs, order, n_blocks)
    stats_df = blocks_df.filter(col("table") == "words").mapInArrow(
        compute_unigram_stats, "tokens long, words long"
    )
    n_tokens, vocab_size = stats_df.agg(F.sum("tokens"), F.sum("words")).first()
    n_bytes = blocks_df.agg(F.sum(length("packed"))).first()[0]
    return LanguageModel(
        blocks_df,
        n_blocks,
        n_bytes or 0,
        Smoothing(order, n_tokens or 0, vocab_size or 0),
    )


def _estimate_block_count(docs: DataFrame, ngrams_per_token: int = 1) -> int:
    text_bytes = docs.agg(F.sum(byte_count("text") + 1)).first()[0] or 0
    spark = docs.sparkSession
    return compute_shard_count(
        spark, ngrams_per_token * text_bytes, BLOCK_TEXT_BYTES.of(spark)
    )


def _sorted_unique_hashes(*hashes: np.ndarray) -> np.ndarray:
    """Concatenate, sort and deduplicate the given hash arrays."""
    sorted_hashes = np.sort(np.concatenate(hashes))
    return sorted_hashes[np.diff(sorted_hashes, prepend=~sorted_hashes[:1]) != 0]


def _serialize_chunk(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_batch(rows)
    return zstandard.compress(sink.getvalue())


def _deserialize_chunk(content: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(zstandard.decompress(content.as_py())).read_next_batch()


def _lookup_counts(questions: pa.Table, block: pa.Table) -> pa.Table:
    """Look up each chunk's requested hashes in one block and return their counts per table."""
    tables = {
        name: COUNT_TABLE_TYPES[name].unpack(get_packed_parts(block, name) or [b""])
        for name in COUNT_TABLE_TYPES
    }
    responses, chunk_ids = [], []
    for kind, table_names in _TABLES_BY_LOOKUP.items():
        requests = questions.filter(pc.field("table") == kind).to_pylist()
        hashes = np.frombuffer(
            b"".join(request["packed"] for request in requests), np.uint64
        )
        ends = np.cumsum(
            [len(request["packed"]) // 8 for request in requests], dtype=int
        )
        for name in table_names:
            for request, counts in zip(
                requests, np.split(tables[name].look_up(hashes), ends)
            ):
                responses.append(
                    (name, request["shard"], zstandard.compress(counts.tobytes()))
                )
                chunk_ids.append(request["chunk"])
    return build_block_table(responses).append_column(
        "chunk", pa.array(chunk_ids, pa.int64())
    )
