"""Count every word and n-gram in a corpus into block-partitioned count tables.

Words and n-grams are identified by 64-bit hashes. Each task pre-aggregates the counts for a slice
of texts and shuffles one packed array to each block. Blocks are range-partitioned on the hash of
the full n-gram, so neither frequent words nor frequent contexts cause skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from newsloom.llm.count_tables import (
    ExactCounts,
    LogFrequencyFilter,
    hash_to_block,
    quantize_counts,
    mix_hashes,
)
from newsloom.llm.workers import iter_text_slices
from newsloom.operators.shards import apply_to_shards
from newsloom.sources.scratch import materialize

COUNT_TABLE_TYPES = {
    # Occurrence count of each token.
    "words": ExactCounts,
    # Repeat count of each higher-order n-gram, i.e. its occurrences after the first.
    "repeats": LogFrequencyFilter,
    # For each context with a repeated n-gram: total repeats and number of distinct next tokens.
    "context_repeats": LogFrequencyFilter,
    "successors": LogFrequencyFilter,
}
BLOCK_SCHEMA = "table string, shard int, packed binary"

# The empty string is the end-of-text token. It is also the context of a text's first word.
_END_TOKEN_HASH = xxhash.xxh64_intdigest(b"")
_SLICE_BYTES = 4 << 20


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all tokens and the offset of each text's first token."""
    padded_texts = pc.binary_join_element_wise(
        texts.fill_null("").cast(pa.string()), "", " "
    )
    # The trailing space produces exactly one empty token, at the end of each text.
    token_lists = pc.ascii_split_whitespace(
        pc.ascii_ltrim_whitespace(pc.ascii_lower(padded_texts))
    )
    words = token_lists.flatten().cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, np.asarray(words.dictionary)), np.uint64
    )
    return hashes[words.indices.to_numpy()], token_lists.offsets.to_numpy()[:-1]


def iter_ngram_hashes(
    tokens: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each token's context hash and n-gram hash, for each length from 2 to ``order``."""
    ngrams = tokens
    for length in range(2, order + 1):
        contexts = np.roll(ngrams, 1)
        contexts[offsets] = _END_TOKEN_HASH + (length - 2)
        ngrams = _hash_ngrams(contexts, tokens)
        yield contexts, ngrams


def split_by_block(hashes: np.ndarray, num_blocks: int) -> Iterator[tuple[int, slice]]:
    """Return a ``(block, slice)`` pair for each non-empty block. ``hashes`` must be sorted."""
    block_ids = hash_to_block(hashes, num_blocks)
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
    return zip(block_ids[starts].tolist(), map(slice, starts, [*starts[1:], None]))


def build_block_table(rows: list[tuple[str, int, bytes]]) -> pa.Table:
    schema = pa.schema(
        {"table": pa.string(), "shard": pa.int32(), "packed": pa.binary()}
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def get_packed_parts(rows: pa.Table, table_name: str) -> list[bytes]:
    return rows["packed"].filter(pc.equal(rows["table"], table_name)).to_pylist()


def count_ngrams(docs: DataFrame, order: int, num_blocks: int) -> DataFrame:
    """Build all ``COUNT_TABLE_TYPES`` tables as ``BLOCK_SCHEMA`` rows, scanning ``text`` once."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_text_slices(batch["text"], _SLICE_BYTES):
                yield from build_block_table(
                    list(_count_slice(texts, order, num_blocks))
                ).to_batches()

    partial_df = docs.select("text").mapInArrow(count_batches, BLOCK_SCHEMA)
    merged_df = apply_to_shards(
        partial_df,
        lambda rows: _merge_ngrams(rows, num_blocks),
        BLOCK_SCHEMA,
        num_blocks,
    )
    merged_df = materialize(merged_df)
    is_final = col("table").isin(*COUNT_TABLE_TYPES)
    contexts_df = apply_to_shards(
        merged_df.filter(~is_final), _merge_contexts, BLOCK_SCHEMA, num_blocks
    )
    return merged_df.filter(is_final).unionByName(materialize(contexts_df))


def _hash_ngrams(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Hash n-grams. 32 bits of the token hash are enough to distinguish a context's successors."""
    return mix_hashes(mix_hashes(contexts) + tokens.astype(np.uint32))


def _count_slice(
    texts: pa.Array, order: int, num_blocks: int
) -> Iterator[tuple[str, int, bytes]]:
    tokens, offsets = tokenize(texts)
    words, counts = np.unique(tokens, return_counts=True)
    for block, span in split_by_block(words, num_blocks):
        yield "word_counts", block, _pack_columns(
            words[span], counts[span].astype(np.uint32)
        )
    for length, (contexts, ngrams) in enumerate(
        iter_ngram_hashes(tokens, offsets, order), start=2
    ):
        ngrams, indices, counts = _sum_by_hash(ngrams, np.ones(len(ngrams), np.uint32))
        columns = (
            contexts[indices],
            tokens[indices].astype(np.uint32),
            counts.astype(np.uint32),
        )
        table_name = "longest_grams" if length == order else "shorter_grams"
        for block, span in split_by_block(ngrams, num_blocks):
            yield table_name, block, _pack_columns(
                *(column[span] for column in columns)
            )


def _merge_ngrams(rows: pa.Table, num_blocks: int) -> pa.Table:
    """Finalize a block's word and repeat counts, and emit partial aggregates for contexts.

    A context's number of distinct successors equals its occurrences minus its repeats, so n-grams
    that occur only once can be dropped.
    """
    block = rows["shard"][0].as_py()
    words, _, counts = _sum_by_hash(
        *_unpack_columns(get_packed_parts(rows, "word_counts"), np.uint64, np.uint32)
    )
    output_rows = [
        ("words", block, ExactCounts.pack(words, counts)),
        ("occurrences", block, _pack_columns(words[counts > 1], counts[counts > 1])),
    ]
    repeated_ngrams = []
    for table_name in ("shorter_grams", "longest_grams"):
        parts = get_packed_parts(rows, table_name)
        contexts, tokens, counts = _unpack_columns(
            parts, np.uint64, np.uint32, np.uint32
        )
        ngrams, indices, counts = _sum_by_hash(_hash_ngrams(contexts, tokens), counts)
        ngrams = ngrams[counts > 1]
        indices = indices[counts > 1]
        counts = counts[counts > 1]
        repeated_ngrams.append((ngrams, contexts[indices], counts - 1))
        if table_name == "shorter_grams":
            output_rows.append(("occurrences", block, _pack_columns(ngrams, counts)))

    ngrams, contexts, repeats = map(np.concatenate, zip(*repeated_ngrams))
    output_rows.append(("repeats", block, LogFrequencyFilter.pack(ngrams, repeats)))
    contexts, _, exact_sums, quantized_sums = _sum_by_hash(
        contexts, repeats, quantize_counts(repeats)
    )
    for target_block, span in split_by_block(contexts, num_blocks):
        output_rows.append(
            (
                "repeat_sums",
                target_block,
                _pack_columns(contexts[span], exact_sums[span], quantized_sums[span]),
            )
        )
    return build_block_table(output_rows)


def _merge_contexts(rows: pa.Table) -> pa.Table:
    block = rows["shard"][0].as_py()
    hashes, _, counts = _sum_by_hash(
        *_unpack_columns(get_packed_parts(rows, "occurrences"), np.uint64, np.int64)
    )
    partial_sums = _unpack_columns(
        get_packed_parts(rows, "repeat_sums"), np.uint64, np.int64, np.int64
    )
    contexts, _, repeats, quantized_sums = _sum_by_hash(*partial_sums)
    successors = (
        ExactCounts.unpack([ExactCounts.pack(hashes, counts)]).look_up(contexts)
        - repeats
    )
    # The padding hashes for long contexts before the start of a text never occur as n-grams.
    is_observed = successors > 0
    tables = {
        "context_repeats": quantized_sums[is_observed],
        "successors": successors[is_observed],
    }
    return build_block_table(
        [
            (name, block, LogFrequencyFilter.pack(contexts[is_observed], tables[name]))
            for name in tables
        ]
    )


def _sum_by_hash(hashes: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct hashes, one input index for each, and per-hash column sums."""
    sort_order = hashes.argsort()
    sorted_hashes = hashes[sort_order]
    starts = np.flatnonzero(np.diff(sorted_hashes, prepend=~sorted_hashes[:1]))
    sums = (
        np.add.reduceat(column[sort_order], starts, dtype=np.int64)
        for column in columns
    )
    return sorted_hashes[starts], sort_order[starts], *sums


def _pack_columns(*columns: np.ndarray) -> bytes:
    return b"".join(column.tobytes() for column in columns)


def _unpack_columns(parts: list[bytes], *dtypes: type) -> list[np.ndarray]:
    """Deserialize buffers from :func:`_pack_columns` and concatenate them column by column."""
    widths = [np.dtype(dtype).itemsize for dtype in dtypes]
    columns = [[] for _ in dtypes]
    for part in [b"", *parts]:
        n_rows = len(part) // sum(widths)
        for i, dtype in enumerate(dtypes):
            columns[i].append(
                np.frombuffer(part, dtype, n_rows, n_rows * sum(widths[:i]))
            )
    return [np.concatenate(column) for column in columns]
